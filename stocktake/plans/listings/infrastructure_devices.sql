SELECT device_pk, name, virtual_host, network_device
FROM devices
WHERE in_service AND (virtual_host OR network_device)
