SELECT mounts, count(*) AS devices
FROM (SELECT count(*) AS mounts FROM mountpoints WHERE device_fk IS NOT NULL GROUP BY device_fk)
GROUP BY mounts
