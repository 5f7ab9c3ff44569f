SELECT scarce.region, scarce.availability_zone, scarce.instance_type, scarce.failure_rate,
       other.instance_type AS fallback_type, other.failure_rate AS fallback_rate
FROM capacity_hotspots scarce
LEFT JOIN capacity_hotspots other
    ON other.region = scarce.region AND other.availability_zone = scarce.availability_zone
    AND string_split(other.instance_type, '.')[-1] = string_split(scarce.instance_type, '.')[-1]
    AND other.failure_rate < scarce.failure_rate
WHERE scarce.failures > 0 AND scarce.availability_zone IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY scarce.region, scarce.availability_zone, scarce.instance_type
    ORDER BY other.failure_rate, other.attempts DESC, other.instance_type) = 1
