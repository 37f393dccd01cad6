SELECT type, service_level, count(*) AS devices FROM devices GROUP BY 1, 2
