SELECT file_path, line_no,
       CASE WHEN raw['cloud'] = '' THEN 'Unknown' ELSE clean['cloud'] END AS cloud,
       trunc(figure['year'])::INTEGER AS year,
       trunc(figure['month'])::INTEGER AS month,
       CASE WHEN clean['region'] = '' THEN 'unknown' ELSE clean['region'] END AS region,
       CASE WHEN clean['arch'] IN ('AMD', 'ARM') THEN clean['arch'] ELSE 'Intel' END AS arch,
       coalesce(clean['family'], '') AS family,
       figure['vcpu_hours'] AS vcpu_hours,
       figure['vcpus'] AS vcpus
FROM vcpu_file_records
WHERE fate = 'loaded'
