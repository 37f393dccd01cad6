"""Approximate distinct device counts using theta sketches.

A theta sketch retains the smallest hash values, so its estimate is independent of duplicates, row
order and partitioning, and is exact until the sketch reaches capacity.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from stocktake.plans.relations import select_titled_findings, filter_has_device
from stocktake.sources.inventory import Inventory

# A sketch holds 2^14 hashes: 128 KB at most, for a standard error of 0.8 percent.
SKETCH_BITS = 14

PERIODS_IN_DAYS = (1, 7, 30)


def _device_sketch() -> Column:
    return theta_sketch_agg("device_fk", SKETCH_BITS)


def estimate_reach(discoveries: DataFrame) -> DataFrame:
    """Return exact finding counts and approximate device counts per software or service title."""
    return (
        filter_has_device(select_titled_findings(discoveries, "software", "service"))
        .groupBy("kind", "title")
        .agg(
            count("*").alias("findings"),
            theta_sketch_estimate(_device_sketch()).alias("approx_devices"),
        )
    )


def estimate_active_devices(discoveries: DataFrame) -> DataFrame:
    """Estimate distinct devices over each trailing period, for every day with findings.

    Findings are scanned once to build daily sketches. Each sketch is then exploded to the days
    whose trailing periods include it, which avoids an unpartitioned window over all dates.
    """
    daily_sketches = (
        discoveries.dropna(subset=["device_fk", "seen_at"])
        .groupBy(col("seen_at").cast("date").alias("day"))
        .agg(count("*").alias("findings"), _device_sketch().alias("sketch"))
    )

    def estimate_trailing_devices(period_days: int) -> Column:
        merged = theta_union_agg(
            when(col("age") < period_days, col("sketch")), SKETCH_BITS
        )
        return theta_sketch_estimate(merged).alias(f"devices_{period_days}d")

    return (
        daily_sketches.withColumn(
            "age", explode(lit(list(range(max(PERIODS_IN_DAYS)))))
        )
        .groupBy(date_add("day", "age").alias("seen_date"))
        .agg(
            F.sum(when(col("age") == 0, col("findings"))).alias("findings"),
            *map(estimate_trailing_devices, PERIODS_IN_DAYS),
        )
        .where(col("findings").isNotNull())
    )


def approx_software_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct devices for each software title and service."""
    return estimate_reach(Inventory(spark, data_dir).discoveries)


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices seen by discovery per day and over the trailing 7 and 30 days."""
    return estimate_active_devices(Inventory(spark, data_dir).discoveries)
