SELECT mountpoint_pk, device_fk, capacity / sum(capacity) OVER (PARTITION BY device_fk) AS share
FROM mountpoints
WHERE capacity > 0 AND device_fk IS NOT NULL
