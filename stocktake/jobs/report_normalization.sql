WITH report AS MATERIALIZED ${device_report},
details AS (
    SELECT DISTINCT device_pk, detail.table_name, detail.texts, detail.figures
    FROM (
        SELECT device_pk, unnest([
            {
                table_name: 'cloud',
                texts: [
                    account, "Cloud Service Provider", "Cloud Service Name", "Cloud Instance ID",
                    "Cloud Instance Name", "Cloud Instance Type", "Cloud Instance Status",
                    "Cloud Location", "Cloud Notes"
                ],
                figures: [vendor_fk::VARCHAR]
            },
            {
                table_name: 'purchase',
                texts: ["Order Number", "Cost Center", "Cost Center Description"],
                figures: ["PO Date"::VARCHAR, "PO Cost"::VARCHAR, "Line Item Cost"::VARCHAR]
            },
            {
                table_name: 'lifecycle',
                texts: [],
                figures: ["OS_End of Life", "OS_End of Support"]::VARCHAR[]
            },
            {
                table_name: 'storage',
                texts: [],
                figures: ["Used Space", "Total Space", "Total Free Space"]::VARCHAR[]
            },
            {
                table_name: 'device',
                texts: [
                    "Device_Name", "Service_Level", "Device_Type", "Device Subtype",
                    "Virtual_Subtype", "Device_Serial", "OS_Arch", "Hyperthreaded", "OS Vendor",
                    "OS Category", "OS Name", "OS Version", "OS Version Number", "Manufacturer",
                    "Hardware Model", "Asset Number", "BIOS Version", "BIOS Revision",
                    "Storage Room", "Building Name", "Room Name", "Row Name", "Rack Name",
                    network_shares, mount_points, all_listener_device_ips, all_labels,
                    "DNS Records", "CPU Model", "CPU Manufacturer"
                ],
                figures: ["Last_Discovered", "BIOS Release Date"]::VARCHAR[]
                    || ["In Service", "Virtual Host", "Network Device"]::VARCHAR[]
                    || [
                        "CPU Sockets", "Cores Per CPU", "CPU Speed", "Total Cores", "RAM",
                        "Software Discovered", "Services Discovered", "Local Disk Count",
                        "Application Components Discovered", "Mounts Discovered",
                        "IP Addresses Discovered", "Parts Discovered", "Size (RU)"
                    ]::VARCHAR[]
            }
        ]) AS detail
        FROM report
    )
)
SELECT
    table_name,
    device_pk,
    count(*) AS records,
    sum(list_count(texts || figures))::BIGINT AS filled_values,
    coalesce(sum(list_sum([strlen(text) FOR text IN texts])), 0)::BIGINT AS text_bytes
FROM details
GROUP BY table_name, device_pk
HAVING table_name = 'device' OR filled_values > 0
