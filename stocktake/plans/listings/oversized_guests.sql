SELECT device_pk, name, service_level, total_cpus, core_per_cpu
FROM devices
WHERE type = 'virtual' AND service_level <> 'Production' AND total_cpus >= 2 AND core_per_cpu > 4
