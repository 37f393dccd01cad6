"""Device procurement details: cloud instances and purchases. A device may have many of either."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stocktake.operators.joins import left_join_many
from stocktake.plans.relations import (
    select_devices_as_fk,
    look_up,
    select_purchase_links,
)
from stocktake.sources.inventory import Inventory


def enrich_cloud_instances(cloud_instances: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return one row per cloud instance, keyed by `device_fk`, with its provider name."""
    enriched_df = look_up(
        cloud_instances, lookups, "vendor", "vendor_fk", cloud_service_provider="name"
    )
    return enriched_df.select(
        "device_fk",
        "vendor_fk",
        "account",
        "cloud_service_provider",
        col("service_name").alias("cloud_service_name"),
        col("instance_id").alias("cloud_instance_id"),
        col("instance_name").alias("cloud_instance_name"),
        col("instance_type").alias("cloud_instance_type"),
        col("status").alias("cloud_instance_status"),
        col("location").alias("cloud_location"),
        col("notes").alias("cloud_notes"),
    )


def enrich_purchases(
    device_resources: DataFrame, purchase_lines: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return one row per purchase link, keyed by `device_fk`, with line item and order details.

    A missing line item or order yields nulls. The full cost is repeated for every device, so
    costs must not be summed across these rows.
    """
    orders = purchases.select(
        col("purchase_pk").alias("purchase_fk"),
        "po_date",
        col("cost").alias("po_cost"),
        col("order_no").alias("order_number"),
        col("cc_code").alias("cost_center"),
        col("cc_description").alias("cost_center_description"),
    )
    lines = purchase_lines.join(orders, "purchase_fk", "left")
    links = select_purchase_links(device_resources).withColumnRenamed(
        "purchaselineitem_pk", "line_fk"
    )
    return links.join(
        lines, col("line_fk") == col("purchaselineitem_pk"), "left"
    ).select(
        "device_fk",
        "purchaselineitem_pk",
        "po_date",
        "po_cost",
        col("cost").alias("line_item_cost"),
        "order_number",
        "cost_center",
        "cost_center_description",
    )


def left_join_device_details(devices: DataFrame, details: DataFrame) -> DataFrame:
    """Left join devices to `details`, keeping one null-filled row for each unmatched device."""
    return left_join_many(select_devices_as_fk(devices), details, "device_fk")


def instances_by_device(
    devices: DataFrame, instances: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Left join devices to the output of `enrich_cloud_instances`, keyed by `device_pk`."""
    details = enrich_cloud_instances(instances, lookups)
    return left_join_device_details(devices, details).withColumnRenamed(
        "device_fk", "device_pk"
    )


def purchases_by_device(
    devices: DataFrame,
    device_resources: DataFrame,
    lines: DataFrame,
    purchases: DataFrame,
) -> DataFrame:
    """Left join devices to the output of `enrich_purchases`, keyed by `device_pk`."""
    details = enrich_purchases(device_resources, lines, purchases)
    return left_join_device_details(devices, details).withColumnRenamed(
        "device_fk", "device_pk"
    )


def device_cloud_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device with the account, provider and details of each of its cloud instances."""
    tables = Inventory(spark, data_dir)
    return instances_by_device(tables.devices, tables.cloud_instances, tables.lookups)


def purchase_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device with its purchase line items, orders and cost centers."""
    tables = Inventory(spark, data_dir)
    return purchases_by_device(
        tables.devices, tables.device_resources, tables.purchase_lines, tables.purchases
    )
