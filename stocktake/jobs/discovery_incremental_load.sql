SELECT
    device_fk, kind, name, version, partmodel_fk,
    min(seen_at) AS first_seen,
    max(seen_at) AS last_seen,
    count(*) AS sightings,
    max(received_at) AS last_received
FROM discoveries
WHERE device_fk IS NOT NULL
GROUP BY ALL
