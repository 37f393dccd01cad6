-- How much local and remote storage each device has, from the parts of the all-devices report.
WITH sizes AS (
    SELECT
        device_fk,
        sum(local_size_gb) AS local_size_gb,
        sum(remote_size_gb) AS remote_size_gb,
        sum(remote_free_gb) AS remote_free_gb
    FROM (SELECT * FROM windows_storage UNION ALL SELECT * FROM unix_storage)
    GROUP BY device_fk
)
SELECT
    device_pk,
    name AS device_name,
    local_size_gb,
    remote_size_gb,
    remote_free_gb,
    building_name,
    total_cores,
    local_disk_count,
    network_shares,
    mount_points,
    dns_records,
    cpu_model
FROM sizes
JOIN view_device_v2 ON device_pk = device_fk
LEFT JOIN hardware_location USING (device_pk)
LEFT JOIN compute_profile USING (device_pk)
LEFT JOIN discovery_counts USING (device_pk)
LEFT JOIN network_shares USING (device_fk)
LEFT JOIN mounted_filesystems USING (device_fk)
LEFT JOIN ip_dns_summary USING (device_fk)
LEFT JOIN cpu_parts USING (device_fk);
