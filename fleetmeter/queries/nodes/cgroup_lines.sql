-- Every line of every node's cgroup listing.
WITH split AS (
    SELECT node_name, regexp_split_to_array(cgroup_text, '\r?\n') AS lines FROM node_dumps
), single AS (
    SELECT node_name, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM split
)
SELECT node_name, place, string_split(line, ':')[1] AS path, substr(line, length(path) + 2) AS cores FROM single
