-- The instances with their region and the value of their first Name tag.
SELECT *, regexp_replace(availability_zone, '[a-z]$', '') AS region,
       [tag.value FOR tag IN tags IF tag.key = 'Name'][1] AS name
FROM ec2_instances
