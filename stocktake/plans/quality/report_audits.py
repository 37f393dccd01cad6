"""Audits of join fan-out and storage rule coverage in the all-devices report."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, when

from stocktake.functions import filesystems
from stocktake.functions.aggregates import or_zero, total
from stocktake.operators.joins import skew_join
from stocktake.plans.relations import (
    select_devices_as_fk,
    select_os_lifecycles,
    select_purchase_links,
)
from stocktake.plans.report.storage import sum_storage
from stocktake.sources.inventory import Inventory


def audit_fanout(tables: Inventory) -> DataFrame:
    """Return per-join row counts for devices with multiple report rows before deduplication.

    The total is the product of the four counts, so the joined rows are never materialized.
    """
    os_keys = ["os_fk", "os_version"]
    lifecycles = select_os_lifecycles(tables.lookups).groupBy(os_keys)
    fanout_counts = skew_join(
        select_devices_as_fk(tables.devices, *os_keys),
        lifecycles.agg(count("*").alias("lifecycle_rows")),
        os_keys,
        "left",
    )
    child_tables = {
        "cloud_rows": tables.cloud_instances,
        "purchase_rows": select_purchase_links(tables.device_resources),
        "storage_rows": sum_storage(tables.mountpoints, tables.device_resources),
    }
    for name, df in child_tables.items():
        counts = df.groupBy("device_fk").agg(count("*").alias(name))
        fanout_counts = fanout_counts.join(counts, "device_fk", "left")

    count_cols = ("cloud_rows", "purchase_rows", "lifecycle_rows", "storage_rows")
    return fanout_counts.select(
        col("device_fk").alias("device_pk"),
        *(or_zero(name).alias(name) for name in count_cols),
        math.prod(coalesce(name, lit(1)) for name in count_cols).alias("combined_rows"),
    ).where(col("combined_rows") > 1)


def audit_mount_rules(mountpoints: DataFrame) -> DataFrame:
    """Count mounts matching each rule, and those matching no storage rule, per filesystem type."""
    storage_rules = {
        "windows_local": filesystems.is_windows_local(),
        "windows_remote": filesystems.is_windows_remote(),
        "unix_local": filesystems.is_unix_local(),
        "unix_remote": filesystems.is_unix_remote(),
    }
    is_uncovered = ~greatest(*storage_rules, lit(False))
    return (
        mountpoints.withColumns(storage_rules)
        .groupBy(filesystems.fstype().alias("fstype"))
        .agg(
            count("*").alias("mounts"),
            count_if(filesystems.is_local_disk()).alias("counted_disks"),
            *(count_if(name).alias(name) for name in storage_rules),
            count_if(is_uncovered).alias("uncovered"),
            total(when(is_uncovered, col("capacity"))).alias("uncovered_mb"),
        )
    )


def report_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify devices that fan out in the report and the one-to-many joins responsible."""
    return audit_fanout(Inventory(spark, data_dir))


def mount_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the report's three definitions of a local disk per filesystem type."""
    return audit_mount_rules(Inventory(spark, data_dir).mountpoints)
