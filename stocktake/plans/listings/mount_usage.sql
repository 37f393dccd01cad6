SELECT
    mountpoint_pk,
    capacity - free_capacity AS used_mb,
    used_mb / nullif(capacity, 0) * 100 AS used_percent
FROM mountpoints
