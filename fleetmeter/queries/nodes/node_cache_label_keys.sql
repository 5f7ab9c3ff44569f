SELECT node_name, count(label_key)::INTEGER AS key_count,
       coalesce(string_agg(label_key, ',' ORDER BY label_key), '') AS label_keys
FROM node_dumps
LEFT JOIN (SELECT * FROM node_label_keys WHERE contains(label_key, 'custom.io/ccd-group')) USING (node_name)
GROUP BY ALL
