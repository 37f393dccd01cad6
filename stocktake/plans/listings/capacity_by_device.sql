SELECT device_fk, sum(capacity)::BIGINT AS capacity_mb, sum(free_capacity)::BIGINT AS free_mb
FROM mountpoints
WHERE device_fk IS NOT NULL
GROUP BY device_fk
