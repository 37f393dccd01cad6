SELECT
    mountpoint_pk,
    CASE
        WHEN (capacity > 0 AND free_capacity BETWEEN 0 AND capacity) IS NOT TRUE THEN 'unknown'
        WHEN free_capacity * 20 <= capacity THEN 'critical'
        ELSE 'ok'
    END AS state
FROM mountpoints
