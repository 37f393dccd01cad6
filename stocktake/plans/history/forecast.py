"""Forecasts of when each system disk will be full, based on historical growth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    first,
    greatest,
    lit,
    max_by,
    regr_slope,
    when,
)

from stocktake.functions.times import SECONDS_PER_DAY, seconds_between
from stocktake.plans.history.runs import device_timeline_window
from stocktake.sources.inventory import Inventory

# Allows for floating-point error in the fit, so growth exactly at the minimum gets a forecast.
_TOLERANCE = 1e-12


def forecast_disk_fill(
    snapshots: DataFrame, min_observations: int = 3, min_growth_mb: float = 1.0
) -> DataFrame:
    """Fit each device's daily disk growth by least squares and estimate the days until full.

    `days_to_full` is null if daily growth is below `min_growth_mb`. Time is measured from the
    device's first observation for numerical stability.
    """
    sizes = snapshots.select("device_pk", "snapshot_at", "capacity", "free_capacity")
    observations = sizes.dropna().distinct()
    elapsed = seconds_between(
        first("snapshot_at").over(device_timeline_window()), col("snapshot_at")
    )
    used_mb = col("capacity") - col("free_capacity")
    growth = col("growth_mb_per_day")
    days_to_full = greatest("free_mb", lit(0)) / growth
    return (
        observations.withColumn("day", elapsed.cast("double") / SECONDS_PER_DAY)
        .groupBy("device_pk")
        .agg(
            count("*").alias("observations"),
            regr_slope(used_mb, "day").alias("growth_mb_per_day"),
            max_by("free_capacity", "snapshot_at").alias("free_mb"),
        )
        .where(col("observations") >= min_observations)
        .withColumn(
            "days_to_full",
            when(growth > min_growth_mb * (1 - _TOLERANCE), days_to_full),
        )
    )


def disk_fill_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's disk growth across snapshots and the days until the disk is full."""
    return forecast_disk_fill(Inventory(spark, data_dir).device_snapshots)
