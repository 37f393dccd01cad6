SELECT
    link.device_fk,
    round(coalesce(sum(capacity) FILTER (windows_local), 0) / 1024)::BIGINT AS local_size_gb,
    round(coalesce(sum(free_capacity) FILTER (windows_local), 0) / 1024)::BIGINT AS local_free_gb,
    round(coalesce(sum(capacity) FILTER (windows_remote), 0) / 1024)::BIGINT AS remote_size_gb,
    round(coalesce(sum(free_capacity) FILTER (windows_remote), 0) / 1024)::BIGINT AS remote_free_gb,
    'WIN' AS mp_type
FROM device_resources link
JOIN ${classified_mounts} ON mountpoint_pk = resource_fk
WHERE lower(relation) = 'mountpoint' AND link.device_fk IS NOT NULL
GROUP BY link.device_fk
HAVING bool_or(windows_local)
