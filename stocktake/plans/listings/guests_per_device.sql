SELECT
    device_pk,
    name,
    (SELECT count(*) FROM devices guest WHERE guest.host_device_fk = host.device_pk) AS guests
FROM devices host
