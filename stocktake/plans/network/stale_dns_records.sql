SELECT
    dnsrecord_pk,
    record.name || '.' || zone.name AS full_name,
    content,
    CASE
        WHEN count(ipaddress_pk) = 0 THEN 'unknown_address'
        WHEN count(device_pk) = 0 THEN 'no_device'
        ELSE 'not_in_service'
    END AS reason
FROM dns_records record
LEFT JOIN lookups zone ON zone.kind = 'dnszone' AND zone.lookup_pk = dnszone_fk
LEFT JOIN ${address_spellings} ON host = content
LEFT JOIN devices ON device_pk = device_fk
WHERE record.type IN ('A', 'AAAA')
GROUP BY dnsrecord_pk, full_name, content
HAVING count(*) FILTER (in_service) = 0
