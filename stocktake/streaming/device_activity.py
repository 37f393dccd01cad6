"""Running aggregates with one state row per device. Partial aggregation handles hot keys.

There is no watermark, so findings are counted no matter how late they arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit

from stocktake.files import join_path
from stocktake.functions.times import SECONDS_PER_DAY, seconds_between
from stocktake.plans.relations import filter_has_device
from stocktake.plans.report.counts import finding_count_aggs
from stocktake.sources import schemas
from stocktake.sources.inventory import Inventory
from stocktake.sources.stored_table import StoredTable, upsert_by
from stocktake.streaming.runner import process_updates, read_stream
from stocktake.workspace import resolve_work_folder

_SILENT_DEVICE_SCHEMA = schemas.make_schema(
    device_pk=schemas.KEY,
    name=schemas.TEXT,
    last_seen=schemas.TIME,
    silent_days=schemas.INTEGER,
)


def _open_device_table(device_stats: DataFrame, path: str) -> StoredTable:
    return StoredTable(
        device_stats.sparkSession, path, device_stats.schema, upsert_by("device_fk")
    )


def update_discovery_counts(findings: DataFrame, work_dir: str) -> DataFrame:
    """Update the stored per-device counts from a stream of findings and return them."""
    counts = (
        filter_has_device(findings)
        .groupBy("device_fk")
        .agg(*finding_count_aggs(), F.max("seen_at").alias("last_seen"))
    )
    table = _open_device_table(counts, join_path(work_dir, "counts"))
    process_updates(counts, work_dir, table)
    return table.read()


def list_silent_devices(
    activity: DataFrame, devices: DataFrame, days: int
) -> DataFrame:
    """Return in-service devices never seen, or last seen over `days` before the latest arrival."""
    reference_time = activity.agg(F.max("last_received")).scalar()
    inactive_seconds = seconds_between(col("last_seen"), reference_time)
    return (
        devices.where("in_service")
        .join(activity, col("device_pk") == col("device_fk"), "left")
        .where(col("last_seen").isNull() | (inactive_seconds > days * SECONDS_PER_DAY))
        .withColumn(
            "silent_days", call_function("div", inactive_seconds, lit(SECONDS_PER_DAY))
        )
        .select(_SILENT_DEVICE_SCHEMA.names)
    )


def update_silent_devices(
    findings: DataFrame, devices: DataFrame, work_dir: str, days: int = 90
) -> DataFrame:
    """Update the stored table of silent devices from a stream of findings.

    Findings with a null device key are kept as a separate group because they also advance the
    reference time.
    """
    activity = findings.groupBy("device_fk").agg(
        F.max("seen_at").alias("last_seen"), F.max("received_at").alias("last_received")
    )
    activity_table = _open_device_table(activity, join_path(work_dir, "activity"))
    silent_table = StoredTable(
        devices.sparkSession, join_path(work_dir, "silent"), _SILENT_DEVICE_SCHEMA
    )

    def refresh_silent_devices(label: str) -> None:
        silent_table.replace(
            list_silent_devices(activity_table.read(), devices, days), label
        )

    process_updates(activity, work_dir, activity_table, after=refresh_silent_devices)
    if not silent_table.labels():
        refresh_silent_devices("no-findings")
    return silent_table.read()


def stream_discovery_counts(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Maintain per-device counts for each of the five kinds of finding."""
    findings = read_stream(spark, data_dir, "discoveries")
    return update_discovery_counts(
        findings, resolve_work_folder(spark, work_dir, "counts")
    )


def stream_silent_devices(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Maintain a table of in-service devices with no findings for more than 90 days."""
    findings = read_stream(spark, data_dir, "discoveries")
    devices = Inventory(spark, data_dir).devices
    return update_silent_devices(
        findings, devices, resolve_work_folder(spark, work_dir, "silent")
    )
