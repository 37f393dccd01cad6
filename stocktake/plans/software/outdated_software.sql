WITH numbered AS (
    SELECT
        device_fk,
        title,
        version,
        list_resize(try_cast(split(version, '.') AS BIGINT[]), 4, 0) AS numbers
    FROM ${software_findings}
    WHERE version SIMILAR TO '\d{1,9}(\.\d{1,9}){0,3}'
)
SELECT
    device_fk,
    title,
    version AS installed_version,
    first(version) OVER (PARTITION BY title ORDER BY numbers DESC, version DESC) AS newest_version,
    dense_rank() OVER (PARTITION BY title ORDER BY numbers DESC) - 1 AS versions_behind
FROM numbered
QUALIFY versions_behind > 0
    AND row_number() OVER (PARTITION BY device_fk, title ORDER BY numbers DESC, version DESC) = 1
