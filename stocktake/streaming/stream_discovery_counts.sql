SELECT
    device_fk,
    count(*) FILTER (kind = 'software') AS software_discovered,
    count(*) FILTER (kind = 'service') AS services_discovered,
    count(*) FILTER (kind = 'appcomp') AS application_components_discovered,
    count(*) FILTER (kind = 'networkshare') AS shares_discovered,
    count(*) FILTER (kind = 'device_part') AS parts_discovered,
    max(seen_at) AS last_seen
FROM discoveries
WHERE device_fk IS NOT NULL
GROUP BY device_fk
