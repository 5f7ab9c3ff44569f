SELECT doc_id, body->>'$.InstanceType' AS instance_type, body->>'$.AvailabilityZone' AS availability_zone,
       TRY_CAST(regexp_extract(body->>'$.TotalInstanceCount', '^\s*[+-]?\d+\s*$') AS BIGINT) AS capacity_requested,
       try_strptime(body->>'$.StartDate', '%Y-%m-%dT%H:%M:%SZ') AS start_time,
       try_strptime(body->>'$.EndDate', '%Y-%m-%dT%H:%M:%SZ') AS end_time
FROM valid_documents
WHERE kind = 'capacity_reservation' AND (body->>'$.State') = 'failed'
  AND (body->>'$.InstanceType')[1:4] IN ('m6a.', 'c6a.', 'r6a.', 'm7a.', 'c7a.', 'r7a.')
