WITH products AS (
    SELECT product.lookup_pk, product.kind, vendor.name
    FROM lookups product
    JOIN lookups vendor ON vendor.kind = 'vendor' AND vendor.lookup_pk = product.vendor_fk
)
SELECT
    device_pk,
    (SELECT name FROM products WHERE kind = 'hardware' AND lookup_pk = hardware_fk)
        AS hardware_vendor,
    (SELECT name FROM products WHERE kind = 'os' AND lookup_pk = os_fk) AS os_vendor
FROM devices
