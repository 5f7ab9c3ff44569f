SELECT body->>'$.configuration.instanceType' AS instance_type, body->>'$.availabilityZone' AS availability_zone,
       count(*) AS instances
FROM valid_documents
WHERE kind = 'aws_config' AND (body->>'$.resourceType') = 'AWS::EC2::Instance'
  AND (body->>'$.configuration.state.name') = 'running'
GROUP BY ALL
