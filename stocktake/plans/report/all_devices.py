"""The all-devices report: a denormalized, 70-column view of each device."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, xxhash64
from pyspark.sql.types import StructType

from stocktake.operators.joins import skew_join, pad_childless_parents
from stocktake.plans.relations import select_devices_as_fk, select_os_lifecycles
from stocktake.plans.report import attributes, counts, lists, procurement, storage
from stocktake.session import run_concurrently
from stocktake.sources.inventory import Inventory
from stocktake.workspace import materialize

# Maps internal column names to report headers, in output order.
REPORT_HEADERS = {
    "device_fk": "device_pk",
    "last_edited": "Last_Discovered",
    "name": "Device_Name",
    "in_service": "In Service",
    "service_level": "Service_Level",
    "type": "Device_Type",
    "physicalsubtype": "Device Subtype",
    "virtualsubtype": "Virtual_Subtype",
    "serial_no": "Device_Serial",
    "virtual_host": "Virtual Host",
    "network_device": "Network Device",
    "os_architecture": "OS_Arch",
    "cpu_sockets": "CPU Sockets",
    "cores_per_cpu": "Cores Per CPU",
    "cpu_speed": "CPU Speed",
    "total_cores": "Total Cores",
    "hyperthreaded": "Hyperthreaded",
    "ram": "RAM",
    "os_vendor": "OS Vendor",
    "os_category": "OS Category",
    "os_name": "OS Name",
    "os_version": "OS Version",
    "os_version_number": "OS Version Number",
    "os_end_of_life": "OS_End of Life",
    "os_end_of_support": "OS_End of Support",
    "manufacturer": "Manufacturer",
    "hardware_model": "Hardware Model",
    "asset_no": "Asset Number",
    "software_discovered": "Software Discovered",
    "services_discovered": "Services Discovered",
    "application_components_discovered": "Application Components Discovered",
    "local_disk_count": "Local Disk Count",
    "mounts_discovered": "Mounts Discovered",
    "ip_addresses_discovered": "IP Addresses Discovered",
    "parts_discovered": "Parts Discovered",
    "bios_version": "BIOS Version",
    "bios_revision": "BIOS Revision",
    "bios_release_date": "BIOS Release Date",
    "storage_room": "Storage Room",
    "building_name": "Building Name",
    "room_name": "Room Name",
    "row_name": "Row Name",
    "rack_name": "Rack Name",
    "size_ru": "Size (RU)",
    "network_shares": "network_shares",
    "mount_points": "mount_points",
    "vendor_fk": "vendor_fk",
    "account": "account",
    "cloud_service_provider": "Cloud Service Provider",
    "cloud_service_name": "Cloud Service Name",
    "cloud_instance_id": "Cloud Instance ID",
    "cloud_instance_name": "Cloud Instance Name",
    "cloud_instance_type": "Cloud Instance Type",
    "cloud_instance_status": "Cloud Instance Status",
    "cloud_location": "Cloud Location",
    "cloud_notes": "Cloud Notes",
    "po_date": "PO Date",
    "po_cost": "PO Cost",
    "line_item_cost": "Line Item Cost",
    "order_number": "Order Number",
    "cost_center": "Cost Center",
    "cost_center_description": "Cost Center Description",
    "all_listener_device_ips": "all_listener_device_ips",
    "all_labels": "all_labels",
    "dns_records": "DNS Records",
    "used_space": "Used Space",
    "total_space": "Total Space",
    "total_free_space": "Total Free Space",
    "cpu_model": "CPU Model",
    "cpu_manufacturer": "CPU Manufacturer",
}

# Non-string columns, grouped by Spark SQL type.
_COLUMNS_BY_TYPE = {
    "bigint": (
        *("device_fk", "vendor_fk", "cpu_sockets", "cores_per_cpu", "total_cores"),
        *counts.COUNT_COLUMNS,
        *("used_space", "total_space", "total_free_space"),
    ),
    "double": ("cpu_speed", "ram", "size_ru"),
    "decimal(18,2)": ("po_cost", "line_item_cost"),
    "boolean": ("in_service", "virtual_host", "network_device"),
    "date": ("os_end_of_life", "os_end_of_support", "bios_release_date", "po_date"),
    "timestamp_ntz": ("last_edited",),
}


def report_schema() -> StructType:
    """Return the schema for reading a saved report."""
    types = {
        column: dtype
        for dtype, columns in _COLUMNS_BY_TYPE.items()
        for column in columns
    }
    fields = (
        f"`{header}` {types.get(column, 'string')}"
        for column, header in REPORT_HEADERS.items()
    )
    return StructType.fromDDL(", ".join(fields))


def _build_counts_and_lists(
    df: DataFrame, count_fn: Callable, list_fn: Callable
) -> tuple:
    """Return per-device counts and lists, reusing the counts to detect very long lists."""
    counts_df = materialize(count_fn(df))
    return counts_df, list_fn(df, counts_df)


def _build_storage_summary(tables: Inventory, truncate_each: bool) -> DataFrame:
    """Return deduplicated storage metrics, with one or two rows per device."""
    totals = storage.sum_storage(
        tables.mountpoints, tables.device_resources, truncate_each
    )
    return storage.summarize_storage(totals).drop("mp_type").distinct()


def _enrich_devices(tables: Inventory) -> DataFrame:
    """Add derived and lookup attributes, with one row per device and distinct OS lifecycle."""
    lookups = tables.lookups
    return (
        tables.devices.withColumnRenamed("device_pk", "device_fk")
        .transform(attributes.with_compute_profile)
        .transform(attributes.with_hardware_location, lookups)
        .transform(
            attributes.with_os_lifecycle,
            lookups,
            select_os_lifecycles(lookups).distinct(),
        )
    )


def _build_procurement_details(tables: Inventory) -> DataFrame:
    """Join distinct purchases to distinct cloud instances, keeping at least one row per device."""
    purchases = procurement.enrich_purchases(
        tables.device_resources, tables.purchase_lines, tables.purchases
    ).drop("purchaselineitem_pk")
    instances = procurement.enrich_cloud_instances(
        tables.cloud_instances, tables.lookups
    )
    device_keys = select_devices_as_fk(tables.devices)
    padded_dfs = (
        pad_childless_parents(df.distinct(), device_keys, "device_fk")
        for df in (purchases, instances)
    )
    return skew_join(*padded_dfs, "device_fk")


def build_report(tables: Inventory, truncate_each: bool = False) -> DataFrame:
    """Build the unsorted report. See the storage module for `truncate_each`.

    A device has one row per combination of its cloud instances, purchases, lifecycle entries and
    mount styles, with no duplicate rows. Because device keys are unique, deduplicating those four
    inputs separately is sufficient and avoids a shuffle on all 70 columns.
    """
    # List aggregations eagerly inspect their input to choose a plan, so build these concurrently.
    (
        (finding_counts, shares),
        (mount_counts, filesystems),
        devices_df,
        procurement_df,
        *other_dfs,
    ) = run_concurrently(
        tables.spark,
        lambda: _build_counts_and_lists(
            tables.discoveries, counts.count_findings, lists.list_network_shares
        ),
        lambda: _build_counts_and_lists(
            tables.mountpoints, counts.count_mounts, lists.list_filesystems
        ),
        lambda: _enrich_devices(tables),
        lambda: _build_procurement_details(tables),
        lambda: _build_storage_summary(tables, truncate_each),
        lambda: lists.list_cpus(tables.discoveries, tables.lookups),
        lambda: lists.list_dns_names(
            tables.ip_addresses, tables.dns_records, tables.lookups
        ),
    )
    report = counts.join_counts(
        select_devices_as_fk(tables.devices),
        finding_counts,
        mount_counts,
        tables.ip_addresses,
    )
    # These joins have few rows per device and share a partitioning. Purchases and instances are
    # unbounded, so they come last, in a skew join that can split a device across tasks.
    for df in (shares, filesystems, *other_dfs):
        report = report.join(df, "device_fk", "left")
    report = skew_join(
        report.join(devices_df, "device_fk"), procurement_df, "device_fk"
    )
    return report.selectExpr(
        *(f"{column} AS `{header}`" for column, header in REPORT_HEADERS.items())
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Sort by device name in byte order with nulls last, then by device key.

    A row hash breaks ties within a device. This makes the order deterministic and lets the sort
    spread a heavily skewed device across several tasks.
    """
    hashed_df = report.withColumn("row_hash", xxhash64("*"))
    return hashed_df.orderBy(
        asc_nulls_last("Device_Name"), "device_pk", "row_hash"
    ).drop("row_hash")


def device_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-devices report, sorted by device name."""
    return sort_report(build_report(Inventory(spark, data_dir)))
