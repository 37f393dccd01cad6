SELECT
    *,
    coalesce(total_cpus * core_per_cpu, total_cpus) AS cores,
    if(ram_size_type = 'GB', ram * 1024, ram) AS any_ram_mb,
    CASE WHEN isfinite(any_ram_mb) THEN any_ram_mb END AS ram_mb
FROM devices
