SELECT DISTINCT
    software.device_fk,
    title,
    software.seen_at AS software_seen_at,
    service.seen_at AS service_seen_at,
    (epoch_us(service.seen_at) - epoch_us(software.seen_at)) // 1_000_000 AS delay_seconds
FROM ${software_findings} software
JOIN discoveries service
    ON service.kind = 'service'
    AND service.device_fk = software.device_fk
    AND lower(trim(service.name, ' ')) = title
    AND service.seen_at BETWEEN software.seen_at AND software.seen_at + INTERVAL 60 MINUTE
