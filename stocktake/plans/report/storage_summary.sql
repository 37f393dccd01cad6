SELECT
    device_fk,
    mp_type,
    local_size_gb - local_free_gb AS used_space,
    local_size_gb AS total_space,
    local_free_gb AS total_free_space
FROM (FROM ${windows_storage} UNION ALL FROM ${unix_storage})
