"""Vendor exposure: the number of devices that depend on each vendor."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from stocktake.functions.aggregates import or_zero
from stocktake.plans.relations import (
    select_devices_as_fk,
    select_lookup,
    select_processors,
)
from stocktake.sources.inventory import Inventory


def count_vendor_exposure(
    devices: DataFrame,
    lookups: DataFrame,
    discoveries: DataFrame,
    cloud_instances: DataFrame,
) -> DataFrame:
    """Count distinct known devices per vendor, by role (hardware, OS, CPU, cloud) and overall."""

    def join_vendor_lookup(kind: str, join_key: str) -> DataFrame:
        return select_devices_as_fk(devices, join_key).join(
            select_lookup(lookups, kind, join_key, vendor_fk="vendor_fk"), join_key
        )

    sources_by_role = {
        "hardware_devices": join_vendor_lookup("hardware", "hardware_fk"),
        "os_devices": join_vendor_lookup("os", "os_fk"),
        "cpu_devices": select_processors(discoveries, lookups),
        "cloud_devices": cloud_instances,
    }
    vendor_links = (
        df.select(
            "device_fk", col("vendor_fk").alias("vendor_pk"), lit(role).alias("role")
        )
        for role, df in sources_by_role.items()
    )
    counts = (
        reduce(DataFrame.union, vendor_links)
        .groupBy("vendor_pk", "device_fk")
        .agg(*(bool_or(col("role") == role).alias(role) for role in sources_by_role))
        .join(select_devices_as_fk(devices), "device_fk")
        .groupBy("vendor_pk")
        .agg(
            *(count_if(role).alias(role) for role in sources_by_role),
            count("*").alias("any_devices")
        )
    )
    vendors = select_lookup(lookups, "vendor", "vendor_pk", vendor_name="name")
    return vendors.join(counts, "vendor_pk", "left").withColumns(
        {name: or_zero(name) for name in (*sources_by_role, "any_devices")}
    )


def vendor_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices that depend on each vendor for hardware, OS, CPU or cloud."""
    tables = Inventory(spark, data_dir)
    return count_vendor_exposure(
        tables.devices, tables.lookups, tables.discoveries, tables.cloud_instances
    )
