"""Jobs that write output: CSV exports, data loads and persisted tables.

Each job writes to `work_dir` and resumes from any existing state there. If `work_dir` is not set,
the job starts from scratch in a new directory under the cluster's checkpoint directory.
"""

from stocktake.jobs.archive import snapshot_archive
from stocktake.jobs.catalog import inventory_views, view_rows
from stocktake.jobs.comparisons import report_changes
from stocktake.jobs.deliveries import discovery_incremental_load
from stocktake.jobs.device_tables import device_history, device_upsert
from stocktake.jobs.exports import device_report_export, saved_query_export
from stocktake.jobs.extracts import (
    csv_round_trip,
    device_table_extract,
    purchase_extract,
    storage_snapshot,
)
from stocktake.jobs.imports import csv_export_audit, csv_export_load, export_catalog
from stocktake.jobs.normalization import report_normalization
from stocktake.jobs.report_refresh import device_report_refresh
from stocktake.jobs.saved_sql import report_part_views, saved_query

__all__ = [
    "csv_export_audit",
    "csv_export_load",
    "csv_round_trip",
    "device_history",
    "device_report_export",
    "device_report_refresh",
    "device_table_extract",
    "device_upsert",
    "discovery_incremental_load",
    "export_catalog",
    "inventory_views",
    "purchase_extract",
    "report_changes",
    "report_normalization",
    "report_part_views",
    "saved_query",
    "saved_query_export",
    "snapshot_archive",
    "storage_snapshot",
    "view_rows",
]
