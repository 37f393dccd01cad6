"""Detection of operating system upgrades and rollbacks from out-of-order snapshot rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    equal_null,
    lag,
    lit,
    pmod,
    struct,
    xxhash64,
)

from stocktake.files import join_path
from stocktake.plans.history.runs import device_timeline_window
from stocktake.sources import schemas
from stocktake.sources.parted_table import PartitionedTable
from stocktake.streaming.runner import process_available, read_stream
from stocktake.workspace import resolve_work_folder

_OBSERVATION_COLUMNS = ["device_pk", "snapshot_at", "os_name", "os_version"]

# The table is hash-partitioned by device, so a batch reads only its own devices' partitions.
# Changing the partition count changes the storage layout.
_NUM_PARTITIONS = 64

_TRANSITION_SCHEMA = schemas.make_schema(
    device_pk=schemas.KEY,
    snapshot_at=schemas.TIME,
    previous_at=schemas.TIME,
    old_os_name=schemas.TEXT,
    old_os_version=schemas.TEXT,
    os_name=schemas.TEXT,
    os_version=schemas.TEXT,
)


def compute_revised_transitions(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Pair each new row, and each stored row directly after a new one, with its predecessor."""
    incoming = batch.select(*_OBSERVATION_COLUMNS, lit(True).alias("is_new"))
    history = stored.join(
        batch.select("device_pk").distinct(), "device_pk", "left_semi"
    )

    def lag_column(name: str) -> Column:
        return lag(name).over(device_timeline_window())

    return (
        incoming.union(history.select(*_OBSERVATION_COLUMNS, lit(False)))
        .groupBy(_OBSERVATION_COLUMNS)
        .agg(bool_and("is_new").alias("is_new"))
        .withColumns(
            {
                "previous_at": lag_column("snapshot_at"),
                "old_os_name": lag_column("os_name"),
                "old_os_version": lag_column("os_version"),
                "follows_new": lag_column("is_new"),
            }
        )
        .where(col("is_new") | col("follows_new"))
        .select(_TRANSITION_SCHEMA.names)
    )


def _get_latest_revisions(steps: DataFrame) -> DataFrame:
    """Return each transition's latest revision by `previous_at`, which revisions only increase."""
    revision = struct(*_TRANSITION_SCHEMA.names[2:])
    latest = steps.groupBy("device_pk", "snapshot_at").agg(
        F.max(revision).alias("step")
    )
    return latest.select("device_pk", "snapshot_at", "step.*")


def update_os_changes(snapshots: DataFrame, work_dir: str) -> DataFrame:
    """Process a stream of snapshot rows and return all OS changes detected so far.

    Transitions with no OS change are also stored, since a late row may turn them into changes.
    """
    table = PartitionedTable(
        snapshots.sparkSession,
        join_path(work_dir, "steps"),
        _TRANSITION_SCHEMA,
        pmod(xxhash64("device_pk"), lit(_NUM_PARTITIONS)),
        _get_latest_revisions,
    )

    def commit_batch(batch: DataFrame, label: str) -> None:
        table.add(
            compute_revised_transitions(table.read(table.parts_of(batch)), batch), label
        )

    process_available(snapshots.select(_OBSERVATION_COLUMNS), work_dir, commit_batch)
    same_os = equal_null("os_name", "old_os_name") & equal_null(
        "os_version", "old_os_version"
    )
    return table.read().where(col("previous_at").isNotNull() & ~same_os)


def stream_os_changes(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Maintain each device's OS change history, correcting it as late rows arrive."""
    snapshots = read_stream(spark, data_dir, "device_snapshots")
    return update_os_changes(
        snapshots, resolve_work_folder(spark, work_dir, "os-changes")
    )
