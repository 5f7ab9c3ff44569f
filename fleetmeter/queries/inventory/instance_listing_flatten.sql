WITH pages AS (
    SELECT doc_id, json_extract(body, '$.Reservations[*]') AS listed FROM valid_documents WHERE kind = 'ec2_page'
), reservations AS (
    SELECT doc_id, generate_subscripts(listed, 1)::INTEGER AS reservation_pos, unnest(listed) AS reservation FROM pages
), instances AS (
    SELECT *, generate_subscripts(json_extract(reservation, '$.Instances[*]'), 1)::INTEGER AS instance_pos,
           unnest(json_extract(reservation, '$.Instances[*]')) AS instance
    FROM reservations
)
SELECT doc_id, reservation_pos, instance_pos, reservation->>'$.ReservationId' AS reservation_id,
       instance->>'$.InstanceId' AS instance_id, instance->>'$.InstanceType' AS instance_type,
       instance->>'$.Placement.AvailabilityZone' AS availability_zone,
       regexp_replace(availability_zone, '[a-z]$', '') AS region, instance->>'$.State.Name' AS state
FROM instances
