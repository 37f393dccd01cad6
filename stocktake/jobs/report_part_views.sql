SELECT
    device_pk,
    name AS device_name,
    list_sum([windows.local_size_gb, unix.local_size_gb])::BIGINT AS local_size_gb,
    list_sum([windows.remote_size_gb, unix.remote_size_gb])::BIGINT AS remote_size_gb,
    list_sum([windows.remote_free_gb, unix.remote_free_gb])::BIGINT AS remote_free_gb,
    building_name,
    total_cores,
    local_disk_count,
    network_shares,
    mount_points,
    dns_records,
    cpu_model
FROM ${windows_storage} windows
FULL JOIN ${unix_storage} unix USING (device_fk)
LEFT JOIN ${network_shares} USING (device_fk)
LEFT JOIN ${mounted_filesystems} USING (device_fk)
LEFT JOIN ${ip_dns_summary} USING (device_fk)
LEFT JOIN ${cpu_parts} USING (device_fk)
JOIN devices ON device_pk = device_fk
JOIN ${hardware_location} USING (device_pk)
JOIN ${compute_profile} USING (device_pk)
JOIN ${discovery_counts} USING (device_pk)
