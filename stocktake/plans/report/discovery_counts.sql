SELECT
    device_pk,
    found.software AS software_discovered,
    found.services AS services_discovered,
    found.components AS application_components_discovered,
    mounted.disks AS local_disk_count,
    mounted.mounts AS mounts_discovered,
    (SELECT count(*) FROM ip_addresses WHERE device_fk = device_pk) AS ip_addresses_discovered,
    found.parts AS parts_discovered
FROM devices,
LATERAL (
    SELECT
        count(*) FILTER (kind = 'software') AS software,
        count(*) FILTER (kind = 'service') AS services,
        count(*) FILTER (kind = 'appcomp') AS components,
        count(*) FILTER (kind = 'device_part') AS parts
    FROM discoveries
    WHERE device_fk = device_pk
) found,
LATERAL (
    SELECT count(*) FILTER (counted_disk) AS disks, count(*) AS mounts
    FROM ${classified_mounts}
    WHERE device_fk = device_pk
) mounted
