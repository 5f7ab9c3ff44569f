-- The inventory documents, with null in place of a body that is not JSON.
SELECT doc_id, kind, CASE WHEN json_valid(body) THEN body END AS body FROM resource_docs
