WITH RECURSIVE chains (device_pk, hosts) AS (
    SELECT device_pk, []::BIGINT[]
    FROM devices guest
    WHERE NOT EXISTS (FROM devices WHERE device_pk = guest.host_device_fk)
    UNION ALL
    SELECT guest.device_pk, list_append(hosts, chains.device_pk)
    FROM chains
    JOIN devices guest ON guest.host_device_fk = chains.device_pk
),
loads AS (
    SELECT host AS device_pk, count(*) AS dependents
    FROM (SELECT unnest(hosts) AS host FROM chains)
    GROUP BY host
)
SELECT
    device_pk,
    CASE WHEN hosts IS NOT NULL THEN coalesce(hosts[1], device_pk) END AS root_device_pk,
    len(hosts)::INTEGER AS depth,
    CASE WHEN hosts IS NOT NULL THEN coalesce(loads.dependents, 0) END AS dependents,
    hosts IS NULL AS looped
FROM devices
LEFT JOIN chains USING (device_pk)
LEFT JOIN loads USING (device_pk)
