WITH RECURSIVE needs AS (
    SELECT device_pk AS dependent, host_device_fk AS provider FROM devices
    UNION
    SELECT client.device_pk, server.device_pk
    FROM ${remote_mounts}
    JOIN devices client ON client.device_pk = device_fk
    JOIN devices server ON lower(trim(server.name, ' ')) = split_part(host, '.', 1)
),
reached (building_fk, device_pk, hops) USING KEY (building_fk, device_pk) AS (
    SELECT calculated_building_fk, device_pk, 0
    FROM devices
    WHERE calculated_building_fk IS NOT NULL
    UNION ALL
    SELECT DISTINCT last.building_fk, dependent, last.hops + 1
    FROM reached last
    JOIN needs ON provider = last.device_pk
    ANTI JOIN recurring.reached known
        ON known.building_fk = last.building_fk AND known.device_pk = dependent
)
SELECT building_fk, hops, count(*) AS devices, count(*) FILTER (in_service) AS in_service_devices
FROM reached
JOIN devices USING (device_pk)
GROUP BY building_fk, hops
