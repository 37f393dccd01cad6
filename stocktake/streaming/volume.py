"""Count total and late findings per building over a 24-hour sliding window."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, window

from stocktake.files import join_path
from stocktake.operators.joins import skew_join
from stocktake.plans.relations import select_devices_as_fk
from stocktake.sources import schemas
from stocktake.sources.inventory import Inventory
from stocktake.sources.stored_table import StoredTable, merge_by_aggregate
from stocktake.streaming.runner import process_available, read_stream
from stocktake.workspace import resolve_work_folder

WINDOW = "24 hours"
SLIDE = "6 hours"
LATE_AFTER = "1 hour"

_VOLUME_SCHEMA = schemas.make_schema(
    window_start=schemas.TIME,
    building_fk=schemas.KEY,
    findings=schemas.INTEGER,
    late_findings=schemas.INTEGER,
    last_received=schemas.TIME,
)


def _aggregate_volume(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.sum("findings").alias("findings"),
        F.sum("late_findings").alias("late_findings"),
        F.max("last_received").alias("last_received"),
    )


def measure_volume(findings: DataFrame, devices: DataFrame) -> DataFrame:
    """Aggregate one batch of findings by sliding window and building.

    Findings are pre-aggregated per device and slide interval, so the device join has no hot keys
    and only the counts are expanded into the four windows that overlap each interval.
    """
    is_late = col("received_at") > col("seen_at") + expr(f"INTERVAL {LATE_AFTER}")
    slide_counts = findings.groupBy(
        "device_fk", window("seen_at", SLIDE)["start"].alias("slide")
    ).agg(
        count("*").alias("findings"),
        count_if(is_late).alias("late_findings"),
        F.max("received_at").alias("last_received"),
    )
    buildings = select_devices_as_fk(
        devices, col("calculated_building_fk").alias("building_fk")
    )
    enriched_df = skew_join(slide_counts, buildings, "device_fk", "left")
    window_start = window("slide", WINDOW, SLIDE)["start"].alias("window_start")
    return _aggregate_volume(enriched_df.groupBy(window_start, "building_fk"))


def update_volume(findings: DataFrame, devices: DataFrame, work_dir: str) -> DataFrame:
    """Merge a stream of findings into the stored window aggregates. Late rows are never dropped."""
    merge = merge_by_aggregate(
        lambda df: _aggregate_volume(df.groupBy("window_start", "building_fk"))
    )
    table = StoredTable(
        devices.sparkSession, join_path(work_dir, "volume"), _VOLUME_SCHEMA, merge
    )
    process_available(
        findings,
        work_dir,
        lambda batch, label: table.add(measure_volume(batch, devices), label),
    )
    return table.read()


def stream_discovery_volume(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Maintain total and late finding counts per building and 24-hour sliding window."""
    findings = read_stream(spark, data_dir, "discoveries")
    devices = Inventory(spark, data_dir).devices
    return update_volume(
        findings, devices, resolve_work_folder(spark, work_dir, "volume")
    )
