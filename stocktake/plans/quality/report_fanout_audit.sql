WITH counted AS (
    SELECT
        device_pk,
        (SELECT count(*) FROM cloud_instances WHERE device_fk = device_pk) AS cloud_rows,
        (
            SELECT count(*)
            FROM device_resources
            WHERE device_fk = device_pk AND lower(relation) = 'purchaselineitem'
        ) AS purchase_rows,
        (
            SELECT count(*)
            FROM lookups
            WHERE kind = 'oseoleos' AND lookups.os_fk = devices.os_fk AND version = os_version
        ) AS lifecycle_rows,
        (SELECT count(*) FROM ${storage_summary} WHERE device_fk = device_pk) AS storage_rows
    FROM devices
)
SELECT
    *,
    greatest(cloud_rows, 1) * greatest(purchase_rows, 1)
        * greatest(lifecycle_rows, 1) * greatest(storage_rows, 1) AS combined_rows
FROM counted
WHERE combined_rows > 1
