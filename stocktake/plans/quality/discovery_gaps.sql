WITH flagged AS (
    SELECT
        device_pk,
        name,
        NOT EXISTS (FROM discoveries WHERE device_fk = device_pk AND kind = 'software')
            AS no_software,
        NOT EXISTS (FROM discoveries WHERE device_fk = device_pk AND kind = 'service')
            AS no_services,
        NOT EXISTS (FROM mountpoints WHERE device_fk = device_pk) AS no_mounts,
        NOT EXISTS (FROM ip_addresses WHERE device_fk = device_pk) AS no_addresses,
        (last_edited >= TIMESTAMP '2025-06-01') IS NOT TRUE AS stale
    FROM devices
    WHERE in_service
)
SELECT * FROM flagged WHERE no_software OR no_services OR no_mounts OR no_addresses OR stale
