"""Runs of the saved device query and per-device state transitions between them.

After deduplication a device has at most one row per run, and the number of runs depends on the
schedule, not the fleet size. Per-device window partitions are therefore small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    get,
    lead,
    posexplode,
    rank,
    row_number,
    sort_array,
    struct,
    when,
)

from stocktake.workspace import materialize

# A device is a hot key if the top-k sketch reports it with a row count above the threshold.
_CROWD = 1000
_MAX_ITEMS_TRACKED = 1000


def device_timeline_window() -> WindowSpec:
    """Return a window partitioned by device and ordered by snapshot time."""
    return Window.partitionBy("device_pk").orderBy("snapshot_at")


def list_runs(snapshots: DataFrame) -> DataFrame:
    """Return each distinct `snapshot_at` with its zero-based `run_no` and `next_run` timestamp."""
    run_times = snapshots.agg(sort_array(collect_set("snapshot_at")).alias("times"))
    return run_times.select(
        "times", posexplode("times").alias("run_no", "snapshot_at")
    ).select("snapshot_at", "run_no", get("times", col("run_no") + 1).alias("next_run"))


def _find_hot_devices(df: DataFrame) -> list[int]:
    """Return the most frequent device keys whose estimated count exceeds the hot key threshold."""
    (top_devices,) = df.agg(
        expr(f"approx_top_k(device_pk, {_MAX_ITEMS_TRACKED}, {_MAX_ITEMS_TRACKED})")
    ).first()
    return [device_pk for device_pk, count in top_devices if count > _CROWD]


def _deduplicate_snapshots(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate rows using the same shuffle and sort that `device_timeline_window` needs.

    Hot keys are deduplicated first so that their duplicates do not overload a single task. Which
    keys are classified as hot does not affect the result.
    """
    if hot_keys := _find_hot_devices(df):
        is_hot_key = col("device_pk").isin(hot_keys).eqNullSafe(True)
        df = df.where(is_hot_key).distinct().unionByName(df.where(~is_hot_key))
    dedup_window = Window.partitionBy("device_pk").orderBy("snapshot_at", *columns)
    is_first = row_number().over(dedup_window) == rank().over(dedup_window)
    return df.withColumn("is_first", is_first).where("is_first").drop("is_first")


def build_state_transitions(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per device and run it appears in, including the columns of `list_runs`.

    `state` is a struct of `columns`. `before` and `after` hold the state in the previous and next
    run, and are null if the device was absent or there is no such run.
    """
    deduplicated = _deduplicate_snapshots(
        snapshots.select("device_pk", "snapshot_at", *columns), columns
    )
    with_runs = deduplicated.join(materialize(list_runs(snapshots)), "snapshot_at")

    def get_adjacent_state(offset: int) -> Column:
        run_no = lead("run_no", offset).over(device_timeline_window())
        state = lead("state", offset).over(device_timeline_window())
        return when(run_no == col("run_no") + offset, state)

    return (
        with_runs.withColumn("state", struct(*columns))
        .drop(*columns)
        .withColumns({"before": get_adjacent_state(-1), "after": get_adjacent_state(1)})
    )
