SELECT
    mountpoint_pk,
    round(capacity / 1024)::BIGINT AS size_gb,
    round(free_capacity / 1024)::BIGINT AS free_gb
FROM mountpoints
