SELECT
    host,
    device_pk,
    count(*) OVER (PARTITION BY host) AS holders,
    count(*) AS entries,
    row_number() OVER (PARTITION BY host ORDER BY last_edited DESC NULLS LAST, device_pk) = 1
        AS is_newest
FROM ${address_spellings}
JOIN devices ON device_pk = device_fk AND in_service
GROUP BY host, device_pk, last_edited
QUALIFY holders > 1
