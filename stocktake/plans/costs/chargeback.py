"""Charge purchase costs back to applications, including the costs of their devices' hosts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stocktake.functions.aggregates import or_zero
from stocktake.operators.forests import allocate_to_descendants
from stocktake.operators.joins import skew_join, pad_childless_parents
from stocktake.plans.costs.allocation import allocate_costs
from stocktake.plans.relations import select_devices_as_fk, select_titled_findings
from stocktake.sources.inventory import Inventory


def charge_applications(
    devices: DataFrame, allocations: DataFrame, discoveries: DataFrame
) -> DataFrame:
    """Compute each application's device count, direct cost and hosting cost.

    `allocations` is the output of `allocate_costs`. A host's entire cost is split equally among its
    guests, recursively; a device whose host chain has a cycle retains its own cost. Each device's
    retained cost is split equally among its application components, or assigned to a null
    application if it has none. The result therefore sums to the allocated cost of all known devices.
    """
    direct_costs = allocations.groupBy("device_fk").agg(
        F.sum("allocated_cost").cast("double").alias("own")
    )
    device_costs = select_devices_as_fk(devices, "host_device_fk").join(
        direct_costs, "device_fk", "left"
    )
    retained_costs = allocate_to_descendants(
        device_costs.select("device_fk", "host_device_fk", or_zero("own")).toDF(
            "node", "parent", "own"
        )
    ).withColumnRenamed("node", "device_fk")

    discovered_apps = (
        select_titled_findings(discoveries, "appcomp")
        .select("device_fk", "title")
        .distinct()
    )
    device_apps = pad_childless_parents(
        discovered_apps, select_devices_as_fk(devices), "device_fk"
    )
    costs_with_app_count = retained_costs.join(
        device_apps.groupBy("device_fk").count(), "device_fk"
    )
    return (
        skew_join(device_apps, costs_with_app_count, "device_fk")
        .groupBy(col("title").alias("application"))
        .agg(
            count("*").alias("devices"),
            F.sum(col("own") / col("count")).alias("direct_cost"),
            F.sum(col("received") / col("count")).alias("hosting_cost"),
        )
    )


def application_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate purchase costs from hosts to guests, then to the applications running on them."""
    tables = Inventory(spark, data_dir)
    allocations = allocate_costs(
        tables.purchase_lines, tables.device_resources, tables.purchases
    )
    return charge_applications(tables.devices, allocations, tables.discoveries)
