WITH silences AS (
    SELECT
        device_pk,
        devices.name,
        max(seen_at) AS last_seen,
        epoch_us((SELECT max(received_at) FROM discoveries)) - epoch_us(max(seen_at)) AS silence
    FROM devices
    LEFT JOIN discoveries ON device_fk = device_pk
    WHERE in_service
    GROUP BY device_pk, devices.name
)
SELECT device_pk, name, last_seen, silence // 86_400_000_000 AS silent_days
FROM silences
WHERE last_seen IS NULL OR silence > 90 * 86_400_000_000
