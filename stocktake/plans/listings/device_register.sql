SELECT
    device_pk, name AS "Device Name", serial_no AS "Serial Number", cpu_speed AS "CPU Speed (GHz)"
FROM devices
