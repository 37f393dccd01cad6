"""CSV extracts for tools outside Spark, read back after writing to show that no data is lost."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stocktake.files import join_path
from stocktake.jobs.exports import DEFAULT_RUN_TIME
from stocktake.plans.relations import select_devices_as_fk
from stocktake.plans.report.procurement import purchase_costs
from stocktake.plans.report.storage import storage_summary
from stocktake.sources.csv_files import read_csv, write_csv
from stocktake.sources.inventory import Inventory
from stocktake.sources.snapshots import write_snapshot
from stocktake.workspace import resolve_work_folder


def round_trip_csv(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as CSV to a new folder and read it back with the same schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def csv_round_trip(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Export cloud instances, including free-text notes, joined with their device details."""
    inventory = Inventory(spark, data_dir)
    instance_cols = [
        "cloudinstance_pk",
        "device_fk",
        "account",
        "instance_id",
        "status",
        "notes",
    ]
    device_cols = ["last_edited", "in_service", "cpu_speed", "bios_release_date"]
    joined_df = inventory.cloud_instances.join(
        select_devices_as_fk(inventory.devices, *device_cols), "device_fk", "left"
    )
    path = join_path(
        resolve_work_folder(spark, work_dir, "extracts"), "cloud_notes.csv"
    )
    return round_trip_csv(joined_df.select(*instance_cols, *device_cols), path)


def purchase_extract(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Export each device's purchases, preserving cents and leading zeros in cost centres."""
    path = join_path(
        resolve_work_folder(spark, work_dir, "extracts"), "purchase_costs.csv"
    )
    return round_trip_csv(purchase_costs(spark, data_dir), path)


def device_table_extract(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Export the device table in the CSV inventory layout and read it back via `Inventory`."""
    csv_inventory = Inventory(
        spark, resolve_work_folder(spark, work_dir, "extracts"), "csv"
    )
    write_csv(Inventory(spark, data_dir).devices, csv_inventory.path("devices"))
    return csv_inventory.devices


def storage_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write the storage summary as a timestamped snapshot, retaining earlier snapshots."""
    summary_df = storage_summary(spark, data_dir)
    path = write_snapshot(
        summary_df,
        resolve_work_folder(spark, work_dir, "exports"),
        "storage_summary",
        run_at,
    )
    return read_csv(spark, path, summary_df.schema)
