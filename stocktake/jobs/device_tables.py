"""Persisted tables for current device state and device history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_replace,
    struct,
    when,
)

from stocktake.files import join_path
from stocktake.plans.history.changes import TRACKED_COLUMNS, condense_history
from stocktake.sources.inventory import Inventory
from stocktake.sources.stored_table import StoredTable
from stocktake.workspace import resolve_work_folder

_VALUE_COLUMNS = ("last_edited", *TRACKED_COLUMNS)


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the deduplicated device rows from the latest snapshot."""
    latest_ts = snapshots.agg(F.max("snapshot_at")).scalar()
    return (
        snapshots.where(col("snapshot_at") == latest_ts)
        .select("device_pk", *_VALUE_COLUMNS)
        .distinct()
    )


def merge_devices(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Upsert `source_df` into `target_df` and return the result with each device's `action`.

    A source row replaces the entire target row only if it was edited more recently, so merging
    the same source again leaves device values unchanged.
    """
    target, source = col("stored"), col("offered")
    is_newer = coalesce(
        source["last_edited"] > target["last_edited"], source["last_edited"].isNotNull()
    )
    action = (
        when(target.isNull(), "inserted")
        .when(source.isNull(), "absent")
        .when(is_newer, "updated")
        .otherwise("kept")
    )
    return (
        target_df.select("device_pk", struct(*_VALUE_COLUMNS).alias("stored"))
        .join(
            source_df.select("device_pk", struct(*_VALUE_COLUMNS).alias("offered")),
            "device_pk",
            "full",
        )
        .withColumn(
            "merged", when(target.isNull() | is_newer, source).otherwise(target)
        )
        .select("device_pk", "merged.*", action.alias("action"))
    )


def device_upsert(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert the latest snapshot into a persisted table initialized from the devices table."""
    tables = Inventory(spark, data_dir)
    target = StoredTable(
        spark, join_path(resolve_work_folder(spark, work_dir, "upsert"), "devices")
    )
    target.replace(tables.devices.select("device_pk", *_VALUE_COLUMNS), label="initial")
    run_time = regexp_replace(F.max("snapshot_at").cast("string"), r"\D", "")
    (run_id,) = tables.device_snapshots.agg(
        concat_ws("-", lit("run"), run_time)
    ).first()
    source_df = get_latest_snapshot(tables.device_snapshots)
    # An already merged run keeps its recorded actions unless it has late-arriving devices.
    target.replace(
        merge_devices(target.read(), source_df), label=f"{run_id}-{source_df.count()}"
    )
    return target.read()


def device_history(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Persist the snapshots as an SCD Type 2 table with one validity interval per device state."""
    target = StoredTable(
        spark, join_path(resolve_work_folder(spark, work_dir, "history"), "history")
    )
    target.replace(condense_history(Inventory(spark, data_dir).device_snapshots))
    return target.read()
