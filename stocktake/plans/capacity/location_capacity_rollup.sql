WITH levels AS (
    SELECT
        CASE grouping(calculated_building_fk, calculated_room_fk, calculated_rack_fk)
            WHEN 0 THEN 'rack' WHEN 1 THEN 'room' WHEN 3 THEN 'building' ELSE 'total'
        END AS level,
        calculated_building_fk AS building_fk,
        calculated_room_fk AS room_fk,
        calculated_rack_fk AS rack_fk,
        count(*) AS devices,
        coalesce(sum(cores), 0)::BIGINT AS cores,
        coalesce(sum(ram_mb), 0) AS ram_mb,
        coalesce(sum(size) FILTER (isfinite(size)), 0) AS rack_units
    FROM ${sized_devices}
    LEFT JOIN lookups ON kind = 'hardware' AND lookup_pk = hardware_fk
    GROUP BY ROLLUP (calculated_building_fk, calculated_room_fk, calculated_rack_fk)
    HAVING count(*) > 0
)
SELECT
    level, building_fk, room_fk, rack_fk, name AS building_name, devices, cores, ram_mb, rack_units
FROM levels
LEFT JOIN lookups ON kind = 'building' AND lookup_pk = building_fk
