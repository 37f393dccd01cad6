SELECT
    device_pk,
    total_cpus AS cpu_sockets,
    core_per_cpu AS cores_per_cpu,
    cpu_speed,
    coalesce(total_cpus * core_per_cpu, total_cpus) AS total_cores,
    if(threads_per_core >= 2, 'YES', 'NO') AS hyperthreaded,
    if(ram_size_type = 'GB', ram * 1024, ram) AS ram
FROM devices
