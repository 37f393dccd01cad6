"""Disk utilization and remote file server usage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    row_number,
    substring_index,
    when,
)

from stocktake.functions.aggregates import total
from stocktake.functions.filesystems import (
    has_valid_sizes,
    remote_host,
    remote_path,
    used_fraction,
)
from stocktake.plans.relations import select_devices_as_fk
from stocktake.sources.inventory import Inventory


def rank_fullest_mounts(
    mountpoints: DataFrame, devices: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` fullest mounts of in-service devices in each building.

    Spark rewrites the row number filter as a window group limit applied before the shuffle, so
    each task shuffles at most `top_n` rows per building, however large the building is.
    """
    building = col("calculated_building_fk").alias("building_fk")
    usage_window = Window.partitionBy("building_fk").orderBy(
        desc("used_share"), desc("capacity"), "mountpoint_pk"
    )
    return (
        mountpoints.where(has_valid_sizes())
        .join(select_devices_as_fk(devices.where("in_service"), building), "device_fk")
        .withColumn("used_share", used_fraction())
        .select(
            "building_fk",
            row_number().over(usage_window).alias("place"),
            "mountpoint_pk",
            "device_fk",
            "mountpoint",
            "capacity",
            "used_share",
        )
        .where(col("place") <= top_n)
    )


def measure_file_servers(mountpoints: DataFrame) -> DataFrame:
    """Aggregate mounts, clients and shares per server, counting each share once at its maximum size.

    A server is identified by its hostname without the domain, or by its full IP address.
    """
    host = col("host")
    server = when(host.rlike("[a-z]"), substring_index(host, ".", 1)).otherwise(host)
    remote_mounts = (
        mountpoints.withColumn("host", remote_host())
        .where(host.isNotNull())
        .select(
            server.alias("server"), remote_path().alias("path"), "device_fk", "capacity"
        )
    )
    client_counts = remote_mounts.groupBy("server").agg(
        count("*").alias("mounts"), count_distinct("device_fk").alias("devices")
    )
    share_totals = (
        remote_mounts.groupBy("server", "path")
        .agg(F.max("capacity").alias("capacity"))
        .groupBy("server")
        .agg(count("*").alias("shares"), total("capacity").alias("capacity_mb"))
    )
    return client_counts.join(share_totals, "server")


def fullest_mounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 fullest mounts of in-service devices in each building."""
    tables = Inventory(spark, data_dir)
    return rank_fullest_mounts(tables.mountpoints, tables.devices)


def remote_storage_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client device count and total capacity of each file server."""
    return measure_file_servers(Inventory(spark, data_dir).mountpoints)
