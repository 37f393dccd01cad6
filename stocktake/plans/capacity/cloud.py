"""Cloud footprint by provider, account and location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lower,
    max_by,
    struct,
    when,
)

from stocktake.plans.relations import look_up
from stocktake.sources.inventory import Inventory

_STATUSES = ("running", "stopped", "terminated")


def get_latest_instances(cloud_instances: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from each instance's latest record. Null IDs are not deduplicated."""
    fallback_key = when(col("instance_id").isNull(), col("cloudinstance_pk"))
    latest = max_by(struct(*columns), "cloudinstance_pk").alias("latest")
    return (
        cloud_instances.groupBy("instance_id", fallback_key)
        .agg(latest)
        .select("latest.*")
    )


def count_cloud_footprint(
    cloud_instances: DataFrame, lookups: DataFrame, devices: DataFrame
) -> DataFrame:
    """Count instances by status, and their known devices, per provider, account and location."""
    group_cols = ["vendor_fk", "account", "location"]
    status = lower("status")
    measures = {
        "instances": count("*"),
        **{name: count_if(status == name) for name in _STATUSES},
        "other_status": count("*") - count_if(status.isin(*_STATUSES)),
        "devices": count_distinct("device_pk"),
    }
    counts = (
        get_latest_instances(cloud_instances, *group_cols, "status", "device_fk")
        .join(devices.select("device_pk"), col("device_fk") == col("device_pk"), "left")
        .groupBy(group_cols)
        .agg(*(expr.alias(name) for name, expr in measures.items()))
    )
    enriched = look_up(counts, lookups, "vendor", "vendor_fk", provider="name")
    return enriched.select(*group_cols, "provider", *measures)


def cloud_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cloud instances by provider, account and location, broken down by status."""
    tables = Inventory(spark, data_dir)
    return count_cloud_footprint(tables.cloud_instances, tables.lookups, tables.devices)
