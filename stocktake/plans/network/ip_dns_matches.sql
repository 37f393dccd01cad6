SELECT
    ipaddress_pk,
    dnsrecord_pk,
    device_fk,
    host,
    regexp_matches(' ' || content || ' ', '[^A-Za-z0-9.]' || regexp_escape(host) || '[^A-Za-z0-9.]')
        AS whole_address
FROM ${address_spellings}
JOIN dns_records ON contains(content, host)
