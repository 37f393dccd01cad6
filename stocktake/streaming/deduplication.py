"""Streaming deduplication of findings.

Duplicates can arrive arbitrarily late, so no watermark could safely evict a finding from a state
store. The output table serves as the deduplication state instead, and each batch is checked only
against the partitions for its `seen_at` dates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.files import join_path
from stocktake.operators.joins import skew_join
from stocktake.streaming.runner import process_available, read_stream, open_daily_table
from stocktake.workspace import resolve_work_folder

FINDING_KEY = ["device_fk", "kind", "name", "version", "partmodel_fk", "seen_at"]


def append_new_findings(findings: DataFrame, work_dir: str) -> DataFrame:
    """Append the findings that are not stored yet, and return the stored table."""
    spark = findings.sparkSession
    table = open_daily_table(
        spark, join_path(work_dir, "findings"), findings.schema, "seen_at"
    )

    def commit_batch(batch: DataFrame, label: str) -> None:
        deduped = batch.groupBy(FINDING_KEY).agg(
            F.min("received_at").alias("received_at")
        )
        stored_keys = table.read(table.parts_of(batch)).select(FINDING_KEY)
        table.add(
            skew_join(deduped, stored_keys, FINDING_KEY, "left_anti", null_safe=True),
            label,
        )

    process_available(findings, work_dir, commit_batch)
    return table.read()


def stream_discovery_dedup(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the discoveries stream, storing one row per finding."""
    findings = read_stream(spark, data_dir, "discoveries")
    return append_new_findings(
        findings, resolve_work_folder(spark, work_dir, "findings")
    )
