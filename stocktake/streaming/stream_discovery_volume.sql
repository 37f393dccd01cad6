SELECT
    time_bucket(INTERVAL 6 HOUR, seen_at) - to_hours(hours_back) AS window_start,
    calculated_building_fk AS building_fk,
    count(*) AS findings,
    count(*) FILTER (received_at > seen_at + INTERVAL 1 HOUR) AS late_findings,
    max(received_at) AS last_received
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM discoveries WHERE seen_at IS NOT NULL)
LEFT JOIN devices ON device_pk = device_fk
GROUP BY window_start, building_fk
