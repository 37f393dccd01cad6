WITH texts AS (
    SELECT type AS device_type, COLUMNS(* EXCLUDE (device_pk, type))::VARCHAR
    FROM (
        SELECT * REPLACE (if(ram = 0, 0, ram) AS ram, if(cpu_speed = 0, 0, cpu_speed) AS cpu_speed)
        FROM devices
    )
)
SELECT
    device_type,
    column_name,
    count(*) AS devices,
    count(*) - count(value) AS null_values,
    count(*) FILTER (trim(value, ' ') = '') AS blank_values,
    count(DISTINCT value) FILTER (trim(value, ' ') <> '') AS distinct_values,
    (devices - null_values - blank_values) / devices AS filled_share
FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (device_type))))
GROUP BY device_type, column_name
