"""Common listing queries for purchase orders, cloud instances and device resource links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, when

from stocktake.operators.joins import left_join_many
from stocktake.plans.relations import select_purchase_links
from stocktake.sources.inventory import Inventory


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all line items with their order number and date, where available."""
    tables = Inventory(spark, data_dir)
    orders = tables.purchases.select("purchase_pk", "order_no", "po_date")
    lines = tables.purchase_lines.join(
        orders, col("purchase_fk") == col("purchase_pk"), "left"
    )
    return lines.select("purchaselineitem_pk", "cost", "order_no", "po_date")


def devices_by_order_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line item and device link; unlinked items appear once with a null device."""
    links = select_purchase_links(Inventory(spark, data_dir).device_resources)
    lines = order_lines(spark, data_dir).select("purchaselineitem_pk", "order_no")
    return left_join_many(lines, links, "purchaselineitem_pk")


def reused_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate order numbers with the total cost of each."""
    return (
        Inventory(spark, data_dir)
        .purchases.groupBy("order_no")
        .agg(count("order_no").alias("orders"), F.sum("cost").alias("cost"))
        .where(col("orders") > 1)
        .drop("orders")
    )


def instance_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each cloud instance's billable resources from its status."""
    status = lower("status")
    charged_for = (
        when(status == "running", "compute and storage")
        .when(status == "stopped", "storage")
        .when(status == "terminated", "nothing")
        .otherwise("unknown")
    )
    instances = Inventory(spark, data_dir).cloud_instances
    return instances.select(
        "cloudinstance_pk", "account", charged_for.alias("charged_for")
    )


def links_by_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links by relation, ignoring case."""
    links = Inventory(spark, data_dir).device_resources
    return links.groupBy(lower("relation").alias("relation")).agg(
        count("*").alias("links")
    )
