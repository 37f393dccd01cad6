SELECT ipaddress_pk, device_fk, host, dnsrecord_pk
FROM ${address_spellings}
JOIN dns_records ON contains(content, host)
WHERE type = 'TXT'
