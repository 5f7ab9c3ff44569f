-- Each image's probe in the first region that offers it, with the instance types whose dry run passed.
SELECT *,
       [run.instance_type FOR run IN dry_runs
        IF run.instance_type IS NOT NULL AND (run.exit_code = 0 OR run.reply LIKE '%DryRunOperation%')] AS passed
FROM image_probes
WHERE state = 'available'
QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY region_ord) = 1
