"""Test that device history is built in one shuffle and handles duplicate or missing data."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, when

from stocktake.plans.history import runs
from stocktake.plans.history.changes import condense_history
from tests.support import get_final_plan, make_df, make_records, sorted_rows

MON, TUE, WED, THU = (datetime(2025, 1, day) for day in range(6, 10))


def make_snapshots(spark, rows):
    return make_df(
        spark, "device_snapshots", make_records("device_pk snapshot_at name", *rows)
    )


def test_history_uses_single_shuffle(spark):
    rows = [
        (device, snapshot_at, "a")
        for device in range(200)
        for snapshot_at in (MON, TUE, TUE)
    ]
    plan = get_final_plan(condense_history(make_snapshots(spark, rows)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count(" Sort [") == 1


@pytest.mark.parametrize("copies", [1, 2, 600])
def test_history_handles_nulls_and_duplicates(spark, copies):
    rows = [(1, MON, None), (1, TUE, None), (1, THU, None), (1, None, "no run")]
    rows += [(None, MON, "a"), (None, TUE, "")]
    history = condense_history(
        make_snapshots(spark, rows * copies + [(2, WED, "b")] * 2)
    )
    assert sorted_rows(
        history, "device_pk", "version_no", "valid_from", "valid_to", "name"
    ) == [
        (1, 1, MON, WED, None),
        (1, 2, THU, None, None),
        (2, 1, WED, THU, "b"),
        (None, 1, MON, TUE, "a"),
        (None, 2, TUE, WED, ""),
    ]


def test_keeps_conflicting_rows_for_same_device_and_snapshot(spark):
    history = condense_history(
        make_snapshots(spark, [(1, MON, "a"), (1, TUE, None), (1, TUE, "b")] * 2)
    )
    assert sorted_rows(history, "name", "version_no", "valid_from", "valid_to") == [
        ("a", 1, MON, TUE),
        ("b", 3, TUE, None),
        (None, 3, TUE, None),
    ]


def test_history_is_empty_without_snapshots(spark):
    assert condense_history(make_snapshots(spark, [])).collect() == []


def test_hot_device_is_deduplicated_before_shuffle(spark):
    device = when(col("id") % 5 == 0, 0).otherwise(col("id"))
    snapshot_at = lit("2025-01-06").cast("timestamp_ntz")
    snapshots = (
        spark.range(20_000)
        .select(device, snapshot_at, device)
        .toDF("device_pk", "snapshot_at", "name")
    )
    transitions = runs.build_state_transitions(snapshots, ["name"])
    assert runs._find_hot_devices(snapshots) == [0]
    assert (
        "HashAggregate"
        in get_final_plan(transitions).split("Exchange hashpartitioning")[-1]
    )
    assert transitions.count() == 16_001
