SELECT device_fk, address, label, record.name || '.' || zone.name AS full_name
FROM ${address_spellings}
JOIN dns_records record ON contains(record.content, host)
JOIN lookups zone ON zone.lookup_pk = record.dnszone_fk AND zone.kind = 'dnszone'
WHERE device_fk IS NOT NULL
