SELECT doc_id, body->>'$.resource.data.name' AS name,
       string_split(body->>'$.resource.data.zone', '/')[-1] AS zone,
       string_split(body->>'$.resource.data.machineType', '/')[-1] AS machine_type,
       body->>'$.resource.data.status' AS status
FROM valid_documents
WHERE kind = 'gcp_asset' AND json_type(body, '$.resource.data') = 'OBJECT'
