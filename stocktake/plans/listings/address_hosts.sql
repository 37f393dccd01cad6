SELECT ipaddress_pk, device_fk, split_part(ip_address, '/', 1) AS host FROM ip_addresses
