WITH items AS (
    SELECT DISTINCT * FROM ec2_year_charges WHERE qualifies AND resource_id != '' AND instance_type != ''
), steps AS (
    SELECT *, lag(arch) OVER (PARTITION BY resource_id ORDER BY used_at, line_item_id) AS from_arch FROM items
)
SELECT year, month, from_arch, arch AS to_arch,
       count(*) AS moves, count(DISTINCT resource_id) AS instances, sum(vcpu) AS vcpus
FROM steps
WHERE from_arch != arch
GROUP BY ALL
