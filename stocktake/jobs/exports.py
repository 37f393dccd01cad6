"""Run the report or a saved query and export the result as a timestamped CSV snapshot."""

import json
import logging
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stocktake.files import Folder
from stocktake.jobs.saved_sql import read_bundled_query, read_saved_query, run_sql
from stocktake.jobs.settings import Settings, load_settings
from stocktake.plans.report.all_devices import build_report, sort_report
from stocktake.sources.csv_files import read_csv
from stocktake.sources.inventory import Inventory
from stocktake.sources.snapshots import (
    resolve_new_snapshot_folder,
    read_with_record_numbers,
    snapshot_name,
    write_snapshot,
)
from stocktake.sources.views import VIEW_TABLES
from stocktake.workspace import resolve_work_folder

log = logging.getLogger(__name__)

REPORT_NAME = "all_devices"
DEFAULT_RUN_TIME = datetime(2025, 7, 1, 2)


@dataclass(frozen=True)
class ExportResult:
    """The name and path of a written snapshot, and the schema needed to read it back."""

    name: str
    path: str
    schema: StructType


def _log_export_start(settings: Settings, query: str) -> None:
    level = logging.INFO if settings.verbose else logging.DEBUG
    log.log(
        level,
        "running %s over %s into %s",
        query,
        settings.data_path,
        settings.output_path,
    )


def _save(
    df: DataFrame, settings: Settings, query_name: str, run_at: datetime
) -> ExportResult:
    path = write_snapshot(df, settings.output_path, query_name, run_at)
    return ExportResult(snapshot_name(query_name, run_at), path, df.schema)


def export_report(
    spark: SparkSession, settings_path: str | Path, run_at: datetime
) -> ExportResult:
    """Validate the settings, output folder and input tables, then export the sorted report."""
    settings = load_settings(spark, settings_path)
    resolve_new_snapshot_folder(spark, settings.output_path, REPORT_NAME, run_at)
    inventory = Inventory(spark, settings.data_path, settings.data_format)
    inventory.check(VIEW_TABLES)
    _log_export_start(settings, "the all-devices report")
    report_df = sort_report(build_report(inventory, settings.truncate_each_mount))
    return _save(report_df, settings, REPORT_NAME, run_at)


def export_saved_query(
    spark: SparkSession,
    settings_path: str | Path,
    query_path: str | Path,
    run_at: datetime,
) -> ExportResult:
    """Run a saved query and export the result as a snapshot named after the query file."""
    settings = load_settings(spark, settings_path)
    sql_text = read_saved_query(spark, query_path)
    query_name = Path(query_path).stem
    resolve_new_snapshot_folder(spark, settings.output_path, query_name, run_at)
    _log_export_start(settings, str(query_path))
    inventory = Inventory(spark, settings.data_path, settings.data_format)
    return _save(
        run_sql(inventory, sql_text, settings.truncate_each_mount),
        settings,
        query_name,
        run_at,
    )


def _write_shared_file(spark: SparkSession, name: str, text: str) -> str:
    return Folder(spark, resolve_work_folder(spark, None, "export-input")).write_text(
        name, text
    )


def _write_settings_file(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> str:
    """Write a settings file to the shared folder for exporting `data_dir` to `work_dir`."""
    config = {
        "data_path": str(data_dir),
        "output_path": resolve_work_folder(spark, work_dir, "exports"),
    }
    return _write_shared_file(spark, "settings.json", json.dumps(config))


def device_report_export(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Export the all-devices report and return the snapshot's records, numbered in file order."""
    settings_path = _write_settings_file(spark, data_dir, work_dir)
    export = export_report(spark, settings_path, run_at)
    records_df = read_with_record_numbers(
        spark, export.path, export.schema, "device_pk", "Device_Name"
    )
    return records_df.select(lit(export.name), "*").toDF(
        "snapshot", "record_no", "device_pk", "device_name"
    )


def saved_query_export(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_TIME,
    query: str = "hardware_models",
) -> DataFrame:
    """Export a bundled saved query and return the rows read back from the snapshot."""
    settings_path = _write_settings_file(spark, data_dir, work_dir)
    query_path = _write_shared_file(spark, f"{query}.sql", read_bundled_query(query))
    export = export_saved_query(spark, settings_path, query_path, run_at)
    snapshot_df = read_csv(spark, export.path, export.schema)
    return snapshot_df.select(lit(export.name).alias("snapshot"), "*")
