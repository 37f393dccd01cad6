SELECT dnsrecord_pk, dns_records.name || '.' || lookups.name AS full_name
FROM dns_records
LEFT JOIN lookups ON kind = 'dnszone' AND lookup_pk = dnszone_fk
