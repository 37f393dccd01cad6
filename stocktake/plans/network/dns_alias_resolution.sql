WITH RECURSIVE records AS (
    SELECT lower(record.name || '.' || zone.name) AS full_name, type, content
    FROM dns_records record
    JOIN lookups zone ON zone.kind = 'dnszone' AND zone.lookup_pk = dnszone_fk
    WHERE full_name IS NOT NULL AND content <> ''
),
pointers AS (
    SELECT DISTINCT full_name AS source, regexp_replace(lower(content), '\.\z', '') AS target
    FROM records
    WHERE type = 'CNAME'
),
walks (alias, reached, visited) AS (
    SELECT source, target, [target] FROM pointers
    UNION ALL
    SELECT alias, target, list_append(visited, target)
    FROM walks
    JOIN pointers ON source = reached
    WHERE NOT list_contains(visited, target)
),
outcomes AS (
    SELECT
        alias,
        min({'hops': len(visited), 'endpoint': reached})
            FILTER (reached IN (SELECT full_name FROM records WHERE type IN ('A', 'AAAA'))) AS best,
        bool_or(reached NOT IN (SELECT source FROM pointers)) AS dangles
    FROM walks
    GROUP BY alias
)
SELECT
    alias,
    CASE WHEN best IS NOT NULL THEN 'resolved' WHEN dangles THEN 'dangling' ELSE 'loop' END
        AS status,
    best.hops::INTEGER AS hops,
    best.endpoint AS endpoint
FROM outcomes
