SELECT dnsrecord_pk, lookups.name AS zone, dns_records.name, type, content
FROM dns_records
JOIN lookups ON kind = 'dnszone' AND lookup_pk = dnszone_fk
