"""A companion to the report with exactly one row per device and additive metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stocktake.functions.aggregates import MONEY_TOTAL_TYPE, or_zero
from stocktake.functions.hardware import finite_or_null, ram_mb, total_cores
from stocktake.plans.capacity.cloud import get_latest_instances
from stocktake.plans.costs.allocation import allocate_costs
from stocktake.plans.relations import select_devices_as_fk
from stocktake.plans.report.storage import sum_storage
from stocktake.sources.inventory import Inventory


def summarize_devices(tables: Inventory) -> DataFrame:
    """Return each device's cores, RAM, storage, distinct cloud instance count and allocated cost.

    Storage is summed across both mount styles.
    """
    summary = select_devices_as_fk(
        tables.devices,
        "name",
        "in_service",
        "service_level",
        total_cores().alias("cores"),
        finite_or_null(ram_mb()).alias("ram_mb"),
    )
    instances = get_latest_instances(tables.cloud_instances, "device_fk")
    costs = allocate_costs(
        tables.purchase_lines, tables.device_resources, tables.purchases
    )
    storage = sum_storage(tables.mountpoints, tables.device_resources)
    for df, metric_cols in (
        (storage, ["local_size_gb", "local_free_gb"]),
        (instances.withColumn("cloud_instances", lit(1)), ["cloud_instances"]),
        (costs, ["allocated_cost"]),
    ):
        totals = df.groupBy("device_fk").agg(
            *(F.sum(name).alias(name) for name in metric_cols)
        )
        summary = summary.join(totals, "device_fk", "left")
        summary = summary.withColumns({name: or_zero(name) for name in metric_cols})
    summary = summary.withColumn(
        "allocated_cost", col("allocated_cost").cast(MONEY_TOTAL_TYPE)
    )
    return summary.withColumnRenamed("device_fk", "device_pk")


def device_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per device with additive core, RAM, storage, instance and cost metrics."""
    return summarize_devices(Inventory(spark, data_dir))
