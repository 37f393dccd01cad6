SELECT
    host.device_pk,
    count(guest.device_pk) AS guests,
    host.cores AS host_cores,
    coalesce(sum(guest.cores), 0)::BIGINT AS guest_cores,
    CASE WHEN host.cores > 0 THEN guest_cores / host.cores END AS core_ratio,
    host.ram_mb AS host_ram_mb,
    coalesce(sum(guest.ram_mb), 0) AS guest_ram_mb,
    CASE WHEN host.ram_mb > 0 THEN guest_ram_mb / host.ram_mb END AS ram_ratio
FROM ${sized_devices} host
LEFT JOIN ${sized_devices} guest
    ON guest.host_device_fk = host.device_pk
    AND guest.device_pk <> host.device_pk
    AND guest.type = 'virtual'
    AND guest.in_service
WHERE host.virtual_host
GROUP BY host.device_pk, host.cores, host.ram_mb
