"""Common listing queries for devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, lit

from stocktake.functions.aggregates import or_zero
from stocktake.plans.relations import select_os_lifecycles, look_up
from stocktake.sources.inventory import Inventory


def device_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """List devices with spreadsheet-friendly column names."""
    return Inventory(spark, data_dir).devices.select(
        "device_pk",
        col("name").alias("Device Name"),
        col("serial_no").alias("Serial Number"),
        col("cpu_speed").alias("CPU Speed (GHz)"),
    )


def devices_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """List devices sorted by name in byte order, with nulls last."""
    devices = Inventory(spark, data_dir).devices.select("name", "device_pk", "type")
    return devices.orderBy(asc_nulls_last("name"), "device_pk")


def devices_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices by type and service level."""
    grouped = Inventory(spark, data_dir).devices.groupBy("type", "service_level")
    return grouped.agg(count("*").alias("devices"))


def device_subtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most specific known type of each device."""
    subtype = coalesce("physicalsubtype", "virtualsubtype", "type", lit("unknown"))
    return Inventory(spark, data_dir).devices.select(
        "device_pk", subtype.alias("subtype")
    )


def oversized_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-production VMs with multiple sockets and more than four cores per socket."""
    devices = Inventory(spark, data_dir).devices
    return devices.where(
        (col("type") == "virtual")
        & (col("service_level") != "Production")
        & (col("total_cpus") >= 2)
        & (col("core_per_cpu") > 4)
    ).select("device_pk", "name", "service_level", "total_cpus", "core_per_cpu")


def infrastructure_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List in-service hypervisors and network devices. Null flags are treated as false."""
    is_infrastructure = col("virtual_host") | col("network_device")
    devices = Inventory(spark, data_dir).devices.where(
        col("in_service") & is_infrastructure
    )
    return devices.select("device_pk", "name", "virtual_host", "network_device")


def unplaced_hardware(spark: SparkSession, data_dir: str) -> DataFrame:
    """List devices that have a hardware model but no rack or storage room."""
    has_no_location = (
        col("calculated_rack_fk").isNull() & col("storage_room_fk").isNull()
    )
    devices = Inventory(spark, data_dir).devices.where(
        col("hardware_fk").isNotNull() & has_no_location
    )
    return devices.select("device_pk", "name", "hardware_fk")


def guests_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the guests hosted by each device, returning 0 for devices with none."""
    devices = Inventory(spark, data_dir).devices
    guest_counts = devices.groupBy(col("host_device_fk").alias("device_pk")).count()
    joined = devices.select("device_pk", "name").join(guest_counts, "device_pk", "left")
    return joined.select("device_pk", "name", or_zero("count").alias("guests"))


def device_support_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each device with every end-of-support date recorded for its OS and version."""
    tables = Inventory(spark, data_dir)
    joined = tables.devices.join(
        select_os_lifecycles(tables.lookups), ["os_fk", "os_version"], "left"
    )
    return joined.select("device_pk", "os_name", "os_version", "eos")


def device_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hardware vendor and OS vendor of each device."""
    tables = Inventory(spark, data_dir)
    lookups = tables.lookups
    return (
        tables.devices.transform(
            look_up, lookups, "hardware", "hardware_fk", maker_fk="vendor_fk"
        )
        .transform(look_up, lookups, "os", "os_fk", publisher_fk="vendor_fk")
        .transform(look_up, lookups, "vendor", "maker_fk", hardware_vendor="name")
        .transform(look_up, lookups, "vendor", "publisher_fk", os_vendor="name")
        .select("device_pk", "hardware_vendor", "os_vendor")
    )


def device_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union serial numbers and cloud instance IDs so that a device can be looked up by either."""
    tables = Inventory(spark, data_dir)
    serials = tables.devices.select("device_pk", lit("serial"), "serial_no")
    instances = tables.cloud_instances.select(
        "device_fk", lit("instance"), "instance_id"
    )
    return serials.union(instances).toDF("device_fk", "scheme", "identifier").dropna()
