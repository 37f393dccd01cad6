SELECT
    device_pk,
    count(*) AS report_rows,
    EXISTS (FROM discoveries WHERE device_fk = device_pk AND received_at >= TIMESTAMP '2025-06-24')
        AS refreshed,
    min("Software Discovered") AS software_discovered,
    min("Services Discovered") AS services_discovered,
    min(network_shares) AS network_shares,
    min("CPU Model") AS cpu_model
FROM ${device_report}
GROUP BY device_pk
