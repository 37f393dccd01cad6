SELECT kind, count(*) AS findings, count(*) - count(device_fk) AS without_device
FROM discoveries
GROUP BY kind
