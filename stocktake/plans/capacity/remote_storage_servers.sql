WITH served AS (
    SELECT
        *,
        if(regexp_matches(host, '[a-z]'), split_part(host, '.', 1), host) AS server,
        row_number() OVER (PARTITION BY server, path ORDER BY capacity DESC NULLS LAST) AS place
    FROM ${remote_mounts}
)
SELECT
    server,
    count(*) AS mounts,
    count(DISTINCT device_fk) AS devices,
    count(DISTINCT path) AS shares,
    coalesce(sum(capacity) FILTER (place = 1), 0)::BIGINT AS capacity_mb
FROM served
GROUP BY server
