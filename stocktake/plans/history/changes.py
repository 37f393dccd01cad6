"""Change detection between consecutive runs of the saved device query."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    equal_null,
    inline,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from stocktake.functions.aggregates import or_zero
from stocktake.operators.joins import skew_join
from stocktake.plans.history.runs import device_timeline_window, build_state_transitions
from stocktake.sources.inventory import Inventory
from stocktake.workspace import materialize

# The columns that make up a device's state.
TRACKED_COLUMNS = (
    "name",
    "in_service",
    "service_level",
    "os_name",
    "os_version",
    "total_cpus",
)


def _is_distinct_from(left: str, right: str) -> Column:
    return ~equal_null(left, right)


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the devices added, removed or changed in each run, with the changed columns."""

    def build_event(time: str, change: Column, columns: Column) -> Column:
        return struct(
            col(time).alias("snapshot_at"),
            change.alias("change"),
            columns.alias("changed_columns"),
        )

    in_previous_run = col("before").isNotNull()
    changed_columns = (
        when(_is_distinct_from(f"before.{name}", f"state.{name}"), name)
        for name in TRACKED_COLUMNS
    )
    added_or_changed = when(
        (col("run_no") > 0) & _is_distinct_from("before", "state"),
        when(in_previous_run, "changed").otherwise("added"),
    )
    removed = when(col("next_run").isNotNull() & col("after").isNull(), "removed")
    events = array(
        build_event(
            "snapshot_at",
            added_or_changed,
            when(in_previous_run, concat_ws(",", *changed_columns)),
        ),
        build_event("next_run", removed, lit(None).cast("string")),
    )
    return (
        build_state_transitions(snapshots, TRACKED_COLUMNS)
        .select("device_pk", inline(events))
        .where(col("change").isNotNull())
        .select("snapshot_at", "device_pk", "change", "changed_columns")
    )


def condense_history(snapshots: DataFrame) -> DataFrame:
    """Collapse consecutive runs with the same device state into one SCD Type 2 version.

    Only the first row of each version is kept. Its `valid_to` comes from the next version's first
    row, or else from the device's last row, which avoids regrouping the sorted rows.
    """
    device_window = device_timeline_window()
    current_run_window = device_window.rangeBetween(
        Window.currentRow, Window.currentRow
    )
    all_runs_window = device_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    change_count = count_if(_is_distinct_from("before", "state"))
    transitions = build_state_transitions(snapshots, TRACKED_COLUMNS).withColumns(
        {
            "version_no": change_count.over(device_window).cast("int"),
            "starts_stretch": change_count.over(current_run_window) > 0,
            "previous_end": lag("next_run").over(device_window),
            "last_end": last("next_run").over(all_runs_window),
        }
    )
    return transitions.where("starts_stretch").select(
        "device_pk",
        "version_no",
        col("snapshot_at").alias("valid_from"),
        coalesce(lead("previous_end").over(device_window), "last_end").alias(
            "valid_to"
        ),
        "state.*",
    )


def track_fleet_changes(snapshots: DataFrame) -> DataFrame:
    """Count devices, arrivals and departures per OS version and run, including zero counts."""
    os_columns = ["os_name", "os_version"]
    counts = materialize(
        build_state_transitions(snapshots, os_columns)
        .groupBy("snapshot_at", "state.os_name", "state.os_version")
        .agg(
            count("*").alias("devices"),
            count_if(_is_distinct_from("before", "state")).alias("arrived"),
        )
    )
    fleet_sizes = counts.groupBy("snapshot_at").agg(F.sum("devices").alias("fleet"))
    all_runs = fleet_sizes.agg(collect_list(struct("snapshot_at", "fleet"))).scalar()
    os_versions = counts.select(os_columns).distinct().withColumn("runs", all_runs)
    grid = os_versions.select(*os_columns, inline("runs"))

    device_count = or_zero("devices")
    arrival_count = or_zero("arrived")
    previous_count = lag(device_count, 1, 0).over(
        Window.partitionBy(os_columns).orderBy("snapshot_at")
    )
    return skew_join(
        grid, counts, ["snapshot_at", *os_columns], "left", null_safe=True
    ).select(
        "snapshot_at",
        *os_columns,
        device_count.alias("devices"),
        (device_count / col("fleet")).alias("fleet_share"),
        arrival_count.alias("arrived"),
        (previous_count + arrival_count - device_count).alias("departed"),
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run of the device query with the previous run."""
    return diff_snapshots(Inventory(spark, data_dir).device_snapshots)


def fleet_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device count of each OS version across runs."""
    return track_fleet_changes(Inventory(spark, data_dir).device_snapshots)
