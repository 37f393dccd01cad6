"""Test that streaming results are independent of batching, arrival order and restarts."""

import random
from collections import Counter
from datetime import datetime, timedelta
from unittest import mock

import pyarrow.parquet as pq
import pytest

from stocktake import streaming
from stocktake.sources.parted_table import PartitionedTable
from stocktake.sources.stored_table import StoredTable
from stocktake.streaming.device_activity import update_discovery_counts
from stocktake.streaming.runner import read_stream
from tests.support import (
    make_arrow_table,
    assert_matches_plain_sql,
    read_rows,
    make_records,
    sorted_rows,
    stopped_after,
)

# Job name -> (source table, commits per micro-batch).
JOBS = {
    "stream_discovery_counts": ("discoveries", 1),
    "stream_discovery_dedup": ("discoveries", 1),
    "stream_discovery_volume": ("discoveries", 1),
    "stream_scan_sessions": ("discoveries", 1),
    "stream_silent_devices": ("discoveries", 2),
    "stream_started_software": ("discoveries", 2),
    "stream_os_changes": ("device_snapshots", 1),
    "stream_export_ingest": ("export_records", 2),
}
NOON = datetime(2025, 1, 1, 12)


class StreamingJobHarness:
    """Write input files to an inventory source table and run the streaming job that reads it."""

    def __init__(self, spark, base_dir, job, devices=()):
        self.spark = spark
        self.job = job
        self.table = JOBS[job][0]
        self.data_dir = str(base_dir)
        self.work_dir = str(base_dir / "work")
        self.inbox = base_dir / f"{self.table}.parquet"
        self.inbox.mkdir()
        pq.write_table(
            make_arrow_table("devices", devices), base_dir / "devices.parquet"
        )

    def deliver(self, rows):
        file_index = len(list(self.inbox.iterdir()))
        pq.write_table(
            make_arrow_table(self.table, rows), self.inbox / f"{file_index}.parquet"
        )
        return self

    def run(self):
        return getattr(streaming, self.job)(
            self.spark, self.data_dir, work_dir=self.work_dir
        )


def split_into_three_batches(table_name, rows):
    """Split rows into three random batches. Exports are split by file, with some redelivered."""
    if table_name == "export_records":
        files = sorted({row["file_name"] for row in rows})
        groups = (files[::3], files[1::3] + files[:4], files[2::3] + files[-4:])
        return [[row for row in rows if row["file_name"] in group] for group in groups]
    shuffled = random.Random(1).sample(rows, len(rows))
    return [shuffled[start::3] for start in range(3)]


def assert_findings_deduplicated(result_df, input_rows):
    """Assert one row per finding. Any duplicate may be kept, so reference SQL cannot be used."""
    input_tuples = {
        tuple(row[name] for name in result_df.columns) for row in input_rows
    }
    output_rows = sorted_rows(result_df)
    assert set(output_rows) <= input_tuples
    assert Counter(row[:-1] for row in output_rows) == {
        row[:-1]: 1 for row in input_tuples
    }


@pytest.mark.parametrize("job", JOBS)
def test_micro_batches_with_restarts_match_single_batch_result(
    spark, odd_rows, tmp_path, job
):
    harness = StreamingJobHarness(spark, tmp_path, job, odd_rows["devices"])
    first, second, third = split_into_three_batches(
        harness.table, odd_rows[harness.table]
    )
    harness.deliver(first).run()
    harness.deliver(second)
    for _ in range(JOBS[job][1]):
        with stopped_after(commits=1):
            harness.run()
    result_df = harness.deliver(third).run()
    if job == "stream_discovery_dedup":
        assert_findings_deduplicated(result_df, odd_rows[harness.table])
    else:
        assert_matches_plain_sql(result_df, job, harness.data_dir)


def test_sample_findings_are_deduplicated(spark, sample_dir):
    result_df = streaming.stream_discovery_dedup(spark, sample_dir)
    assert_findings_deduplicated(result_df, read_rows(sample_dir, "discoveries"))


def test_backlog_is_split_into_micro_batches(spark, odd_rows, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "stream_discovery_counts")
    for rows in split_into_three_batches(harness.table, odd_rows[harness.table]):
        harness.deliver(rows)
    stream_df = read_stream(spark, harness.data_dir, harness.table, max_batch_bytes=1)
    counts_df = update_discovery_counts(stream_df, harness.work_dir)
    assert_matches_plain_sql(counts_df, harness.job, harness.data_dir)
    assert len(StoredTable(spark, f"{harness.work_dir}/counts").labels()) == 3


def count_stored_rows_scanned(harness, rows):
    """Process `rows` as a batch and count the stored rows in the partition files it reads."""
    scanned_files = []
    original_read = PartitionedTable.read

    def spy_read(table, parts=None):
        stored_df = original_read(table, parts)
        scanned_files.extend([] if parts is None else stored_df.inputFiles())
        return stored_df

    with mock.patch.object(PartitionedTable, "read", spy_read):
        harness.deliver(rows).run()
    return harness.spark.read.parquet(*scanned_files).count()


@pytest.mark.parametrize("job", ["stream_discovery_dedup", "stream_started_software"])
def test_late_row_adds_only_its_date_partition_to_scan(spark, tmp_path, job):
    def make_named_discoveries(*days, minutes):
        timestamps = (
            NOON + timedelta(days=day, minutes=n)
            for day in days
            for n in range(minutes)
        )
        return [row | {"name": "db"} for row in make_discoveries(*timestamps)]

    harness = StreamingJobHarness(spark, tmp_path, job)
    harness.deliver(make_named_discoveries(*range(0, 151, 10), minutes=50)).run()
    assert (
        count_stored_rows_scanned(harness, make_named_discoveries(0, 150, minutes=1))
        == 100
    )


def test_snapshot_batch_scans_only_affected_device_partitions(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "stream_os_changes")
    columns = "device_pk snapshot_at"
    harness.deliver(
        make_records(columns, *((device, NOON) for device in range(3200)))
    ).run()
    new_rows = make_records(
        columns, (1, NOON + timedelta(days=1)), (2, NOON - timedelta(days=150))
    )
    assert count_stored_rows_scanned(harness, new_rows) < 150


def make_discoveries(*timestamps, device=1):
    return make_records(
        "device_fk kind seen_at received_at",
        *((device, "software", ts, ts) for ts in timestamps),
    )


def test_late_finding_merges_two_scan_sessions(spark, tmp_path):
    midpoint = NOON + timedelta(minutes=30)
    end = NOON + timedelta(hours=1)
    harness = StreamingJobHarness(spark, tmp_path, "stream_scan_sessions")
    assert harness.deliver(make_discoveries(NOON, end)).run().count() == 2
    assert sorted_rows(harness.deliver(make_discoveries(midpoint)).run()) == [
        (1, NOON, end, 3, 3)
    ]


@pytest.mark.parametrize("order", [1, -1])
def test_software_and_service_events_join_across_midnight_and_batches(
    spark, tmp_path, order
):
    found_at = datetime(2025, 1, 1, 23, 30)
    running_at = datetime(2025, 1, 2, 0, 30)
    harness = StreamingJobHarness(spark, tmp_path, "stream_started_software")
    for event in [(1, "software", "Db ", found_at), (1, "service", "db", running_at)][
        ::order
    ]:
        result_df = harness.deliver(
            make_records("device_fk kind name seen_at", event)
        ).run()
    assert sorted_rows(result_df) == [(1, "db", found_at, running_at, 3600)]


@pytest.mark.parametrize("commits", [1, 2, 3])
def test_restart_between_date_partition_commits_loses_no_matches(
    spark, tmp_path, commits
):
    days = [NOON, NOON + timedelta(days=5)]
    rows = [(1, kind, "db", day) for day in days for kind in ("software", "service")]
    harness = StreamingJobHarness(spark, tmp_path, "stream_started_software")
    with stopped_after(commits):
        harness.deliver(make_records("device_fk kind name seen_at", *rows)).run()
    result_df = harness.deliver(
        make_records("device_fk kind name seen_at", *rows)
    ).run()
    assert sorted_rows(result_df) == [(1, "db", day, day, 0) for day in days]


def test_inactive_device_is_flagged_then_cleared_by_new_activity(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, "stream_silent_devices", [{"device_pk": 1, "in_service": True}]
    )
    deadline = NOON + timedelta(days=90)
    assert sorted_rows(harness.run()) == [(1, None, None, None)]
    assert (
        sorted_rows(
            harness.deliver(
                make_discoveries(NOON) + make_discoveries(deadline, device=None)
            ).run()
        )
        == []
    )
    harness.deliver(make_discoveries(deadline + timedelta(microseconds=1), device=None))
    assert sorted_rows(harness.run()) == [(1, None, NOON, 90)]
    assert sorted_rows(harness.deliver(make_discoveries(deadline)).run()) == []


def test_late_snapshot_corrects_reported_os_change(spark, tmp_path):
    first, second, third = (NOON + timedelta(days=days) for days in range(3))
    columns = "device_pk snapshot_at os_version"
    harness = StreamingJobHarness(spark, tmp_path, "stream_os_changes")
    harness.deliver(make_records(columns, (1, first, "8"), (1, third, "9")))
    assert sorted_rows(harness.run(), "previous_at", "snapshot_at") == [(first, third)]
    harness.deliver(make_records(columns, (1, second, "9")))
    assert sorted_rows(harness.run(), "previous_at", "snapshot_at") == [(first, second)]
