WITH parsed AS (
    SELECT
        try_cast(split(split_part(ip_address, '/', 1), '.') AS BIGINT[]) AS octets,
        try_cast(split_part(ip_address, '/', 2) AS INTEGER) AS prefix
    FROM ip_addresses
    WHERE ip_address SIMILAR TO '(0|[1-9]\d{0,2})(\.(0|[1-9]\d{0,2})){3}(/(0|[1-9]\d?))?'
),
recorded AS MATERIALIZED (
    SELECT ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] AS number, prefix
    FROM parsed
    WHERE list_max(octets) <= 255 AND coalesce(prefix, 0) <= 32
),
subnets AS (
    SELECT DISTINCT prefix, 1::BIGINT << (32 - prefix) AS size, number // size * size AS network
    FROM recorded
    WHERE prefix IS NOT NULL
),
members AS (
    SELECT
        *,
        number - 1 - lag(number, 1, network - 1) OVER (PARTITION BY network, prefix ORDER BY number)
            AS free_before
    FROM subnets
    JOIN (SELECT DISTINCT number FROM recorded) ON number BETWEEN network AND network + size - 1
)
SELECT
    format(
        '{}.{}.{}.{}/{}',
        network >> 24, (network >> 16) & 255, (network >> 8) & 255, network & 255, prefix
    ) AS subnet,
    size,
    count(*) AS used,
    count(*) / size AS used_share,
    greatest(max(free_before), network + size - 1 - max(number)) AS longest_free_run
FROM members
GROUP BY network, prefix, size
