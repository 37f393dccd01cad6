WITH copies AS (
    SELECT title, version, device_pk, coalesce(total_cpus * core_per_cpu, total_cpus, 0) AS cores
    FROM ${software_findings}
    JOIN devices ON device_pk = device_fk AND in_service
),
versions AS (
    SELECT title, count(*) AS versions, first(version ORDER BY holders DESC, version) AS top_version
    FROM (
        SELECT title, version, count(DISTINCT device_pk) AS holders
        FROM copies
        WHERE version <> ''
        GROUP BY title, version
    )
    GROUP BY title
),
licences AS (
    SELECT title, count(*) AS devices, sum(cores)::BIGINT AS cores
    FROM (SELECT DISTINCT title, device_pk, cores FROM copies)
    GROUP BY title
)
SELECT title, devices, cores, coalesce(versions, 0) AS versions, top_version
FROM licences
LEFT JOIN versions USING (title)
