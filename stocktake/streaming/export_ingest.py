"""Streaming ingestion of CSV exports, keeping the latest record for each device."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from stocktake.files import join_path
from stocktake.jobs.imports import (
    EXPORT_SCHEMA,
    validate_records,
    get_rejected_records,
    get_valid_records,
)
from stocktake.sources import schemas
from stocktake.sources.stored_table import StoredTable, merge_by_aggregate, upsert_by
from stocktake.streaming.runner import process_available, read_stream
from stocktake.workspace import materialized, resolve_work_folder

_LATEST_RECORD_SCHEMA = StructType(
    [
        *EXPORT_SCHEMA,
        *schemas.make_schema(file_name=schemas.TEXT, record_no=schemas.INTEGER),
    ]
)


def newest_records(records: DataFrame) -> DataFrame:
    """Return each device's last edited record; break ties by highest file name, then record number."""
    sort_key = struct("last_edited", "file_name", "record_no")
    latest_record = max_by(struct(*_LATEST_RECORD_SCHEMA.names), sort_key).alias(
        "newest"
    )
    return records.groupBy("device_pk").agg(latest_record).select("newest.*")


def ingest_exports(export_records: DataFrame, work_dir: str) -> DataFrame:
    """Upsert a stream of complete export files into ``devices``; send rejects to ``quarantine``."""
    spark = export_records.sparkSession
    devices = StoredTable(
        spark,
        join_path(work_dir, "devices"),
        _LATEST_RECORD_SCHEMA,
        merge_by_aggregate(newest_records),
    )
    quarantine = StoredTable(
        spark,
        join_path(work_dir, "quarantine"),
        merge=upsert_by("file_name", "record_no"),
    )

    def commit_batch(batch: DataFrame, label: str) -> None:
        with materialized(validate_records(batch)) as validated:
            quarantine.add(get_rejected_records(validated), label)
            devices.add(newest_records(get_valid_records(validated)), label)

    process_available(export_records, work_dir, commit_batch)
    return devices.read()


def stream_export_ingest(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Maintain a table with the latest exported record for each device."""
    # A batch size limit could put an export's records in a different batch from its header.
    export_records = read_stream(
        spark, data_dir, "export_records", max_batch_bytes=None
    )
    return ingest_exports(
        export_records, resolve_work_folder(spark, work_dir, "export-ingest")
    )
