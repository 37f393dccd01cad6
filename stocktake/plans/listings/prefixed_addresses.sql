SELECT
    ipaddress_pk,
    device_fk,
    ip_address || if(ip_address LIKE '%/%', '', if(ip_address LIKE '%:%', '/128', '/32')) AS address
FROM ip_addresses
