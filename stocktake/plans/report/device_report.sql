WITH combined AS (
    FROM (
        SELECT * EXCLUDE (cpu_speed, ram, os_name, os_version), device_pk AS device_fk FROM devices
    )
    JOIN ${compute_profile} USING (device_pk)
    JOIN ${hardware_location} USING (device_pk)
    JOIN ${os_lifecycle} USING (device_pk)
    JOIN ${discovery_counts} USING (device_pk)
    JOIN ${purchase_costs} USING (device_pk)
    JOIN ${device_cloud_instances} USING (device_pk)
    LEFT JOIN ${storage_summary} USING (device_fk)
    LEFT JOIN ${cpu_parts} USING (device_fk)
    LEFT JOIN ${network_shares} USING (device_fk)
    LEFT JOIN ${mounted_filesystems} USING (device_fk)
    LEFT JOIN ${ip_dns_summary} USING (device_fk)
)
-- The report's headings, in order.
SELECT DISTINCT
    device_pk,
    last_edited AS "Last_Discovered",
    name AS "Device_Name",
    in_service AS "In Service",
    service_level AS "Service_Level",
    type AS "Device_Type",
    physicalsubtype AS "Device Subtype",
    virtualsubtype AS "Virtual_Subtype",
    serial_no AS "Device_Serial",
    virtual_host AS "Virtual Host",
    network_device AS "Network Device",
    os_architecture AS "OS_Arch",
    cpu_sockets AS "CPU Sockets",
    cores_per_cpu AS "Cores Per CPU",
    cpu_speed AS "CPU Speed",
    total_cores AS "Total Cores",
    hyperthreaded AS "Hyperthreaded",
    ram AS "RAM",
    os_vendor AS "OS Vendor",
    os_category AS "OS Category",
    os_name AS "OS Name",
    os_version AS "OS Version",
    os_version_number AS "OS Version Number",
    os_end_of_life AS "OS_End of Life",
    os_end_of_support AS "OS_End of Support",
    manufacturer AS "Manufacturer",
    hardware_model AS "Hardware Model",
    asset_no AS "Asset Number",
    software_discovered AS "Software Discovered",
    services_discovered AS "Services Discovered",
    application_components_discovered AS "Application Components Discovered",
    local_disk_count AS "Local Disk Count",
    mounts_discovered AS "Mounts Discovered",
    ip_addresses_discovered AS "IP Addresses Discovered",
    parts_discovered AS "Parts Discovered",
    bios_version AS "BIOS Version",
    bios_revision AS "BIOS Revision",
    bios_release_date AS "BIOS Release Date",
    storage_room AS "Storage Room",
    building_name AS "Building Name",
    room_name AS "Room Name",
    row_name AS "Row Name",
    rack_name AS "Rack Name",
    size_ru AS "Size (RU)",
    network_shares,
    mount_points,
    vendor_fk,
    account,
    cloud_service_provider AS "Cloud Service Provider",
    cloud_service_name AS "Cloud Service Name",
    cloud_instance_id AS "Cloud Instance ID",
    cloud_instance_name AS "Cloud Instance Name",
    cloud_instance_type AS "Cloud Instance Type",
    cloud_instance_status AS "Cloud Instance Status",
    cloud_location AS "Cloud Location",
    cloud_notes AS "Cloud Notes",
    po_date AS "PO Date",
    po_cost AS "PO Cost",
    line_item_cost AS "Line Item Cost",
    order_number AS "Order Number",
    cost_center AS "Cost Center",
    cost_center_description AS "Cost Center Description",
    all_listener_device_ips,
    all_labels,
    dns_records AS "DNS Records",
    used_space AS "Used Space",
    total_space AS "Total Space",
    total_free_space AS "Total Free Space",
    cpu_model AS "CPU Model",
    cpu_manufacturer AS "CPU Manufacturer"
FROM combined
