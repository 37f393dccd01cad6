SELECT
    device_pk,
    (SELECT name FROM lookups WHERE kind = 'vendor' AND lookup_pk = model.vendor_fk)
        AS manufacturer,
    model.name AS hardware_model,
    model.size AS size_ru,
    (SELECT name FROM lookups WHERE kind = 'room' AND lookup_pk = storage_room_fk) AS storage_room,
    (SELECT name FROM lookups WHERE kind = 'building' AND lookup_pk = calculated_building_fk)
        AS building_name,
    (SELECT name FROM lookups WHERE kind = 'room' AND lookup_pk = calculated_room_fk) AS room_name,
    rack.rack_row AS row_name,
    rack.name AS rack_name
FROM devices
LEFT JOIN lookups model ON model.kind = 'hardware' AND model.lookup_pk = hardware_fk
LEFT JOIN lookups rack ON rack.kind = 'rack' AND rack.lookup_pk = calculated_rack_fk
