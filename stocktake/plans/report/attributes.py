"""Compute, operating system, hardware and location attributes of devices.

The transforms add columns directly to device rows, so the report avoids a join back to devices.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stocktake.functions import hardware
from stocktake.plans.relations import select_os_lifecycles, look_up
from stocktake.sources.inventory import Inventory


def with_compute_profile(devices: DataFrame) -> DataFrame:
    """Add socket and core counts and the hyperthreading flag, and convert `ram` to megabytes."""
    return devices.withColumns(
        {
            "cpu_sockets": col("total_cpus"),
            "cores_per_cpu": col("core_per_cpu"),
            "total_cores": hardware.total_cores(),
            "hyperthreaded": hardware.hyperthreaded(),
            "ram": hardware.ram_mb(),
        }
    )


def with_os_lifecycle(
    devices: DataFrame, lookups: DataFrame, lifecycles: DataFrame
) -> DataFrame:
    """Add the OS vendor and category, and left join `lifecycles`, producing one row per match."""
    return (
        devices.transform(
            look_up,
            lookups,
            "os",
            "os_fk",
            os_category="category_name",
            os_vendor_fk="vendor_fk",
        )
        .transform(look_up, lookups, "vendor", "os_vendor_fk", os_vendor="name")
        .join(lifecycles, ["os_fk", "os_version"], "left")
        .withColumns(
            {
                "os_name": hardware.os_display_name(),
                "os_version_number": col("os_version_no"),
                "os_end_of_life": col("eol"),
                "os_end_of_support": col("eos"),
            }
        )
    )


def with_hardware_location(devices: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add manufacturer, model and size, plus four locations, each joined on its own foreign key."""
    lookup_specs = [
        (
            "hardware",
            "hardware_fk",
            {"hardware_model": "name", "size_ru": "size", "maker_fk": "vendor_fk"},
        ),
        ("vendor", "maker_fk", {"manufacturer": "name"}),
        ("room", "storage_room_fk", {"storage_room": "name"}),
        ("building", "calculated_building_fk", {"building_name": "name"}),
        ("room", "calculated_room_fk", {"room_name": "name"}),
        ("rack", "calculated_rack_fk", {"row_name": "rack_row", "rack_name": "name"}),
    ]
    for kind, join_key, columns in lookup_specs:
        devices = look_up(devices, lookups, kind, join_key, **columns)
    return devices


def describe_compute(devices: DataFrame) -> DataFrame:
    """Return the device key and the report's CPU and memory columns."""
    return with_compute_profile(devices).select(
        "device_pk",
        "cpu_sockets",
        "cores_per_cpu",
        "cpu_speed",
        "total_cores",
        "hyperthreaded",
        "ram",
    )


def describe_systems(devices: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the device key and the report's OS columns, with one row per lifecycle entry."""
    return with_os_lifecycle(devices, lookups, select_os_lifecycles(lookups)).select(
        "device_pk",
        "os_vendor",
        "os_category",
        "os_name",
        "os_version",
        "os_version_number",
        "os_end_of_life",
        "os_end_of_support",
    )


def describe_hardware(devices: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the device key and the report's hardware and location columns."""
    return with_hardware_location(devices, lookups).select(
        "device_pk",
        "manufacturer",
        "hardware_model",
        "size_ru",
        "storage_room",
        "building_name",
        "room_name",
        "row_name",
        "rack_name",
    )


def compute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's sockets, total cores, hyperthreading flag and RAM in megabytes."""
    return describe_compute(Inventory(spark, data_dir).devices)


def os_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's OS with its vendor and its end-of-life and end-of-support dates."""
    tables = Inventory(spark, data_dir)
    return describe_systems(tables.devices, tables.lookups)


def hardware_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's manufacturer, model, rack units, storage room and rack location."""
    tables = Inventory(spark, data_dir)
    return describe_hardware(tables.devices, tables.lookups)
