"""Archive each historical run of the device query as a separate CSV snapshot."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, split_part
from pyspark.sql.types import StructType

from stocktake.files import Folder, join_path
from stocktake.sources.csv_files import read_csv, write_csv
from stocktake.sources.inventory import Inventory
from stocktake.sources.schemas import TABLE_SCHEMAS
from stocktake.sources.snapshots import get_output_folder, snapshot_name_column
from stocktake.workspace import resolve_work_folder

QUERY_NAME = "devices"

ARCHIVE_SCHEMA = StructType(
    [
        field
        for field in TABLE_SCHEMAS["device_snapshots"]
        if field.name != "snapshot_at"
    ]
)


def _snapshot_name_column() -> Column:
    return snapshot_name_column(QUERY_NAME, col("snapshot_at")).alias("snapshot")


def _write_runs(
    snapshots: DataFrame, run_times: Mapping[str, str], archive: Folder
) -> None:
    """Write a batch of runs in one pass. `run_times` maps snapshot names to exact timestamps."""
    timestamps = [lit(ts).cast("timestamp_ntz") for ts in run_times.values()]
    df = snapshots.where(col("snapshot_at").isin(timestamps)).distinct()
    with archive.staging() as staging:
        runs_dir = staging.child("runs")
        write_csv(
            df.select(*ARCHIVE_SCHEMA.names, _snapshot_name_column()),
            runs_dir.path,
            ["snapshot"],
        )
        for name in run_times:
            runs_dir.child(f"snapshot={name}").rename_to(archive.child(name))


def archive_runs(
    snapshots: DataFrame, archive_dir: str, batch_size: int = 32
) -> list[str]:
    """Write the runs missing from `archive_dir` and return the snapshot paths for all runs.

    Snapshots are renamed into place only when complete, so a restart can safely skip existing ones.
    If several runs fall within the same second, only the latest is kept.
    """
    archive = get_output_folder(snapshots.sparkSession, archive_dir)
    runs = snapshots.select("snapshot_at").distinct().groupBy(_snapshot_name_column())
    run_times = dict(runs.agg(F.max("snapshot_at").cast("string")).collect())
    missing = sorted(run_times.keys() - set(archive.names()))
    for start in range(0, len(missing), batch_size):
        batch = missing[start : start + batch_size]
        _write_runs(snapshots, {name: run_times[name] for name in batch}, archive)
    return [join_path(archive_dir, name) for name in sorted(run_times)]


def summarize_archive(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the archived files and return one summary row per snapshot."""
    snapshot_name = split_part("_metadata.file_path", lit("/"), lit(-2))
    return (
        read_csv(spark, paths, ARCHIVE_SCHEMA)
        .groupBy(snapshot_name.alias("snapshot"))
        .agg(
            count("*").alias("records"),
            count_if("in_service").alias("in_service_devices"),
            count_if(col("name").isNull()).alias("unnamed_devices"),
            F.max("last_edited").alias("newest_edit"),
        )
    )


def snapshot_archive(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Archive all device query runs, resuming if interrupted, and summarize each snapshot."""
    snapshots = Inventory(spark, data_dir).device_snapshots
    paths = archive_runs(snapshots, resolve_work_folder(spark, work_dir, "archive"))
    return summarize_archive(spark, paths)
