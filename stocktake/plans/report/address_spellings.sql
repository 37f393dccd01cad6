SELECT
    *,
    split_part(ip_address, '/', 1) AS host,
    CASE
        WHEN contains(ip_address, '/') THEN ip_address
        WHEN contains(ip_address, ':') THEN ip_address || '/128'
        ELSE ip_address || '/32'
    END AS address
FROM ip_addresses
WHERE split_part(ip_address, '/', 1) <> ''
