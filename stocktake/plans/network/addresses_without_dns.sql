WITH mentions AS (
    SELECT ipaddress_pk, bool_or(lookup_pk IS NOT NULL) AS in_known_zone
    FROM ${address_spellings}
    JOIN dns_records ON contains(content, host)
    LEFT JOIN lookups ON kind = 'dnszone' AND lookup_pk = dnszone_fk
    GROUP BY ipaddress_pk
)
SELECT
    ipaddress_pk,
    device_fk,
    name AS device_name,
    address,
    if(in_known_zone IS NULL, 'no_record', 'unknown_zone') AS reason
FROM ${address_spellings}
JOIN devices ON device_pk = device_fk
LEFT JOIN mentions USING (ipaddress_pk)
WHERE in_known_zone IS NOT TRUE
