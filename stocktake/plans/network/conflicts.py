"""Detection of IP addresses assigned to multiple devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from stocktake.functions.addresses import strip_prefix_length
from stocktake.functions.aggregates import latest_device_pk
from stocktake.operators.joins import skew_join
from stocktake.sources.inventory import Inventory


def find_address_conflicts(ip_addresses: DataFrame, devices: DataFrame) -> DataFrame:
    """Return one row per conflicting IP and in-service device, flagging the last edited device.

    Devices are counted rather than self-joined, so even a widely shared IP yields one row each.
    """
    assignments = ip_addresses.select(
        strip_prefix_length(col("ip_address")).alias("host"),
        col("device_fk").alias("device_pk"),
    ).where(col("host") != "")
    active_devices = devices.where("in_service").select("device_pk", "last_edited")
    active_assignments = (
        skew_join(assignments, active_devices, "device_pk")
        .groupBy("host", "device_pk", "last_edited")
        .agg(count("*").alias("entries"))
    )
    conflicts = (
        active_assignments.groupBy("host")
        .agg(count("*").alias("holders"), latest_device_pk().alias("newest"))
        .where(col("holders") > 1)
    )
    is_newest = (col("device_pk") == col("newest")).alias("is_newest")
    return skew_join(active_assignments, conflicts, "host").select(
        "host", "device_pk", "holders", "entries", is_newest
    )


def address_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IP addresses assigned to two or more in-service devices."""
    tables = Inventory(spark, data_dir)
    return find_address_conflicts(tables.ip_addresses, tables.devices)
