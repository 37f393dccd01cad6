"""Allocate purchase costs to devices so they can be summed without double counting."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, sign, when

from stocktake.functions.aggregates import MONEY_TOTAL_TYPE
from stocktake.operators.joins import skew_join
from stocktake.operators.numbering import add_group_row_numbers
from stocktake.plans.relations import select_purchase_links
from stocktake.sources.inventory import Inventory

_CENT = Decimal("0.01")


def allocate_costs(
    purchase_lines: DataFrame, device_resources: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Allocate line item costs per device and cost centre, preserving totals to the cent.

    Each line item is split evenly, and remainder cents go one each to the lowest device keys. A
    licence may cover much of the fleet, so devices are numbered without a window partitioned by
    line item, which would be skewed.
    """
    line_key = "purchaselineitem_pk"
    cost_centers = purchases.select(col("purchase_pk").alias("purchase_fk"), "cc_code")
    priced_lines = (
        purchase_lines.where(col("cost").isNotNull())
        .join(cost_centers, "purchase_fk", "left")
        .select(line_key, "cc_code", (col("cost") * 100).cast("long").alias("cents"))
    )
    links = add_group_row_numbers(
        select_purchase_links(device_resources).distinct(), [line_key], ["device_fk"]
    )

    cents = col("cents")
    device_count = col("group_size")
    extra_cent = when(
        col("position") <= F.abs(cents) % device_count, sign(cents).cast("long")
    )
    allocated_cents = call_function("div", cents, device_count) + extra_cent.otherwise(
        0
    )
    return (
        skew_join(links, priced_lines, line_key)
        .groupBy("device_fk", "cc_code")
        .agg(
            count("*").alias("line_items"),
            F.sum(allocated_cents * _CENT)
            .cast(MONEY_TOTAL_TYPE)
            .alias("allocated_cost"),
        )
    )


def device_cost_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return allocated line item costs per device and cost centre, exact to the cent."""
    tables = Inventory(spark, data_dir)
    return allocate_costs(
        tables.purchase_lines, tables.device_resources, tables.purchases
    )
