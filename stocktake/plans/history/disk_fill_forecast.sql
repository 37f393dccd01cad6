SELECT
    device_pk,
    count(*) AS observations,
    regr_slope(capacity - free_capacity, epoch_us(snapshot_at) / 86400e6) AS growth_mb_per_day,
    arg_max(free_capacity, snapshot_at) AS free_mb,
    CASE WHEN round(growth_mb_per_day, 9) >= 1 THEN greatest(free_mb, 0) / growth_mb_per_day END
        AS days_to_full
FROM (SELECT DISTINCT * FROM device_snapshots WHERE capacity - free_capacity IS NOT NULL)
GROUP BY device_pk
HAVING count(*) >= 3
