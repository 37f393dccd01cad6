"""Sessionization of each device's findings into scans separated by inactivity gaps.

Spark's session windows emit a scan only after the watermark closes it to late rows, and process
all of a device's findings in one task. This module instead merges scan intervals across batches.
"""

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from stocktake.files import join_path
from stocktake.functions.times import SECONDS_PER_MINUTE, time_bucket, seconds_between
from stocktake.sources import schemas
from stocktake.sources.stored_table import StoredTable, merge_by_aggregate
from stocktake.streaming.runner import process_available, read_stream
from stocktake.workspace import resolve_work_folder

# Maximum gap between consecutive findings in the same scan.
MAX_GAP_SECONDS = 30 * SECONDS_PER_MINUTE

_SCAN_SCHEMA = schemas.make_schema(
    device_fk=schemas.KEY,
    scan_start=schemas.TIME,
    scan_end=schemas.TIME,
    findings=schemas.INTEGER,
    software_findings=schemas.INTEGER,
)


def _merge_scans(groups: GroupedData) -> DataFrame:
    return groups.agg(
        F.min("scan_start").alias("scan_start"),
        F.max("scan_end").alias("scan_end"),
        F.sum("findings").alias("findings"),
        F.sum("software_findings").alias("software_findings"),
    ).select(_SCAN_SCHEMA.names)


def fuse_scans(pieces: DataFrame) -> DataFrame:
    """Merge each device's scan intervals that overlap or are at most `MAX_GAP_SECONDS` apart."""
    device_window = Window.partitionBy("device_fk").orderBy("scan_start")
    prev_max_end = F.max("scan_end").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = seconds_between(prev_max_end, col("scan_start"))
    numbered = pieces.withColumn(
        "after_silence", gap_seconds > MAX_GAP_SECONDS
    ).withColumn("scan_no", count_if("after_silence").over(device_window))
    return _merge_scans(numbered.groupBy("device_fk", "scan_no"))


def sessionize_scans(findings: DataFrame) -> DataFrame:
    """Group one batch of findings into scan sessions.

    A device's findings in the same `MAX_GAP_SECONDS` time bucket always belong to the same scan.
    Pre-aggregating by bucket caps the window input at 48 rows per device per day, even for hot keys.
    """
    intervals = findings.dropna(subset=["device_fk", "seen_at"]).select(
        "device_fk",
        col("seen_at").alias("scan_start"),
        col("seen_at").alias("scan_end"),
        lit(1).alias("findings"),
        (col("kind") == "software").cast("int").alias("software_findings"),
    )
    bucket = time_bucket(col("scan_start"), MAX_GAP_SECONDS)
    return fuse_scans(_merge_scans(intervals.groupBy("device_fk", bucket)))


def update_scans(findings: DataFrame, work_dir: str) -> DataFrame:
    """Merge a stream of findings into the stored scans and return them, including open sessions."""
    table = StoredTable(
        findings.sparkSession,
        join_path(work_dir, "scans"),
        _SCAN_SCHEMA,
        merge_by_aggregate(fuse_scans),
    )
    process_available(
        findings,
        work_dir,
        lambda batch, label: table.add(sessionize_scans(batch), label),
    )
    return table.read()


def stream_scan_sessions(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Maintain each device's scan sessions, extending or merging them as late findings arrive."""
    findings = read_stream(spark, data_dir, "discoveries")
    return update_scans(findings, resolve_work_folder(spark, work_dir, "scans"))
