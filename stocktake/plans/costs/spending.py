"""Purchase order reconciliation and spending over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, quarter, when, year

from stocktake.functions.aggregates import (
    MONEY_TOTAL_TYPE,
    most_frequent,
    or_zero,
    total,
)
from stocktake.functions.times import period_start_date
from stocktake.operators.joins import skew_join
from stocktake.plans.relations import select_devices_as_fk, select_purchase_links
from stocktake.sources.inventory import Inventory


def reconcile_purchases(
    purchases: DataFrame,
    purchase_lines: DataFrame,
    device_resources: DataFrame,
    devices: DataFrame,
) -> DataFrame:
    """Compare each order's cost with its line total, and sum the lines with no known device."""
    assigned_lines = (
        select_purchase_links(device_resources)
        .join(select_devices_as_fk(devices), "device_fk", "left_semi")
        .groupBy("purchaselineitem_pk")
        .agg(count("*").alias("links"))
    )
    line_totals = (
        purchase_lines.join(assigned_lines, "purchaselineitem_pk", "left")
        .groupBy(col("purchase_fk").alias("purchase_pk"))
        .agg(
            count("*").alias("line_items"),
            count("cost").alias("priced_items"),
            F.sum("cost").alias("line_total"),
            F.sum(when(col("links").isNull(), col("cost"))).alias("unassigned_cost"),
        )
    )
    difference = col("cost") - or_zero("line_total")
    status = (
        when(col("line_items").isNull(), "no_lines")
        .when(
            col("cost").isNull() | (col("priced_items") < col("line_items")),
            "incomplete",
        )
        .when(difference == 0, "balanced")
        .otherwise("mismatch")
    )
    return purchases.join(line_totals, "purchase_pk", "left").select(
        "purchase_pk",
        "order_no",
        col("cost").alias("po_cost"),
        or_zero("line_items").alias("line_items"),
        or_zero("line_total").cast(MONEY_TOTAL_TYPE).alias("line_total"),
        or_zero("unassigned_cost").cast(MONEY_TOTAL_TYPE).alias("unassigned_cost"),
        difference.cast(MONEY_TOTAL_TYPE).alias("difference"),
        status.alias("status"),
    )


def track_spending(purchases: DataFrame) -> DataFrame:
    """Aggregate spend by cost centre and quarter, using each centre's most frequent description."""
    orders = purchases.where(col("po_date").isNotNull())
    descriptions = (
        orders.groupBy("cc_code", "cc_description")
        .agg(count("*").alias("uses"))
        .groupBy("cc_code")
        .agg(most_frequent(col("cc_description"), col("uses")).alias("cc_description"))
    )
    quarter_start = period_start_date(col("po_date"), "quarter").alias("quarter_start")
    quarterly_spend = orders.groupBy("cc_code", quarter_start).agg(
        count("*").alias("order_count"),
        total("cost").cast(MONEY_TOTAL_TYPE).alias("spend"),
    )
    quarter_index = year("quarter_start") * 4 + quarter("quarter_start")
    cumulative_window = Window.partitionBy("cc_code").orderBy(quarter_index)
    prior_year_window = cumulative_window.rangeBetween(-4, -4)
    return skew_join(quarterly_spend, descriptions, "cc_code", null_safe=True).select(
        "cc_code",
        "quarter_start",
        "cc_description",
        "order_count",
        "spend",
        F.sum("spend")
        .over(cumulative_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("running_spend"),
        F.sum("spend")
        .over(prior_year_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("prior_year_spend"),
    )


def purchase_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order with its line items and report costs not assigned to a known device."""
    tables = Inventory(spark, data_dir)
    return reconcile_purchases(
        tables.purchases, tables.purchase_lines, tables.device_resources, tables.devices
    )


def cost_center_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly spend per cost centre, with a running total and prior-year comparison."""
    return track_spending(Inventory(spark, data_dir).purchases)
