"""Stratified sampling of devices for a physical inventory audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from stocktake.operators.numbering import add_group_row_numbers
from stocktake.sources.inventory import Inventory


def draw_audit_sample(devices: DataFrame, percent: int, seed: int) -> DataFrame:
    """Sample exactly `percent` percent of each building's physical devices, rounded up.

    Devices are ranked by a seeded hash of their primary key, so the sample is deterministic
    for a given seed regardless of row order or partitioning.
    """
    physical_devices = devices.where(col("type") == "physical").select(
        col("calculated_building_fk").alias("building_fk"),
        xxhash64(lit(seed), "device_pk").alias("ticket"),
        "device_pk",
        "serial_no",
    )
    return (
        add_group_row_numbers(
            physical_devices, ["building_fk"], ["ticket", "device_pk"]
        )
        .where((col("position") - 1) * 100 < col("group_size") * percent)
        .select(
            "building_fk",
            col("position").alias("draw_no"),
            col("group_size").alias("building_devices"),
            "device_pk",
            "serial_no",
        )
    )


def audit_sample(
    spark: SparkSession, data_dir: str, *, percent: int = 5, seed: int = 7
) -> DataFrame:
    """Return a reproducible random sample of physical devices, stratified by building."""
    return draw_audit_sample(Inventory(spark, data_dir).devices, percent, seed)
