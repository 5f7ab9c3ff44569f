SELECT doc_id, body->>'$.arn' AS arn, body->>'$.region' AS region, body->>'$.statusCode' AS status,
       try_strptime(body->>'$.startTime', '%Y-%m-%dT%H:%M:%SZ') AS start_time
FROM valid_documents
WHERE kind = 'health_event' AND (body->>'$.eventTypeCode') = 'AWS_EC2_INSUFFICIENT_CAPACITY'
  AND (body->>'$.statusCode') IN ('open', 'upcoming')
