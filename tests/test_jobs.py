"""Test that interrupted jobs resume and produce the same results as uninterrupted runs."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from stocktake import jobs
from stocktake.jobs.deliveries import SightingsStore
from stocktake.jobs.imports import EXPORT_HEADER, validate_records, load_exports
from stocktake.jobs.normalization import normalize_snapshot
from stocktake.jobs.report_refresh import open_report_table
from stocktake.plans.report.all_devices import build_report
from stocktake.sources.inventory import Inventory
from stocktake.sources.snapshots import write_snapshot
from stocktake.sources.stored_table import StoredTable
from tests.support import (
    make_arrow_table,
    assert_matches_plain_sql,
    make_df,
    make_records,
    sorted_rows,
    stopped_after,
    write_tables,
)


def get_part_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def test_archive_resumes_without_rewriting_complete_snapshots(spark, odd_dir, tmp_path):
    with stopped_after(commits=2):
        jobs.snapshot_archive(spark, odd_dir, work_dir=str(tmp_path))
    mtimes_before = get_part_file_mtimes(tmp_path)
    assert len(list(tmp_path.iterdir())) == 2
    result = jobs.snapshot_archive(spark, odd_dir, work_dir=str(tmp_path))
    assert_matches_plain_sql(result, "snapshot_archive", odd_dir)
    assert mtimes_before.items() < get_part_file_mtimes(tmp_path).items()


def test_incremental_load_resumes_and_merges_exactly_once(
    spark, odd_dir, odd_rows, tmp_path
):
    store = SightingsStore(spark, str(tmp_path))
    options = {"work_dir": str(tmp_path)}
    jobs.discovery_incremental_load(spark, odd_dir, before=date(1970, 1, 1), **options)
    with stopped_after(commits=1):
        jobs.discovery_incremental_load(spark, odd_dir, **options)
    assert list(store.sightings.latest_labels()) == ["1969-12"]
    with stopped_after(commits=5):
        jobs.discovery_incremental_load(spark, odd_dir, **options)
    assert list(store.sightings.latest_labels()) == ["1969-12", "1970-01", "2025-03"]

    for _ in range(2):
        result = jobs.discovery_incremental_load(spark, odd_dir, **options)
        assert_matches_plain_sql(result, "discovery_incremental_load", odd_dir)
    null_device_rows = [
        row for row in odd_rows["discoveries"] if row["device_fk"] is None
    ]
    assert store.quarantine.read().count() == len(null_device_rows)


def test_merge_completes_partial_and_backfilled_months(
    spark, odd_dir, odd_rows, tmp_path
):
    rows = odd_rows["discoveries"]
    store = SightingsStore(spark, str(tmp_path))
    for cutoff in (datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 20)):
        received_rows = [
            row for row in rows if datetime(2025, 1, 1) < row["received_at"] < cutoff
        ]
        store.merge_deliveries(make_df(spark, "discoveries", received_rows))
    store.merge_deliveries(make_df(spark, "discoveries", rows))
    assert_matches_plain_sql(
        store.sightings.read(), "discovery_incremental_load", odd_dir
    )
    assert store.quarantine.read().count() == sum(
        row["device_fk"] is None for row in rows
    )


def test_late_arriving_rows_update_only_affected_months(spark, tmp_path):
    def make_discoveries(*timestamps):
        rows = [
            (device, "software", ts, ts) for ts in timestamps for device in (1, None)
        ]
        return make_records("device_fk kind seen_at received_at", *rows)

    def load(*timestamps):
        data_dir = write_tables(
            tmp_path / "tables", discoveries=make_discoveries(*timestamps)
        )
        result = jobs.discovery_incremental_load(
            spark, data_dir, work_dir=str(work_dir)
        )
        return sorted_rows(result, "first_seen", "last_seen", "sightings")

    work_dir = tmp_path / "work"
    january = datetime(2025, 1, 9)
    march = datetime(2025, 3, 9, 12)
    initial = [january, datetime(2025, 2, 9), march]
    assert load(*initial) == [(january, march, 3)]
    mtimes_before = get_part_file_mtimes(work_dir)
    late = [march, datetime(2025, 3, 9, 11), datetime(2025, 1, 2)]
    assert load(*initial, *late) == [(late[2], march, 6)]
    quarantine = SightingsStore(spark, str(work_dir)).quarantine.read()
    assert sorted_rows(quarantine, "received_at") == [
        (ts,) for ts in sorted(initial + late)
    ]

    mtimes_after = get_part_file_mtimes(work_dir)
    assert {path.parts[-3] for path in mtimes_after.keys() - mtimes_before.keys()} == {
        "2025-01",
        "2025-03",
    }
    assert (
        load(*initial, *late) == [(late[2], march, 6)]
        and get_part_file_mtimes(work_dir) == mtimes_after
    )


def test_upsert_is_resumable_and_idempotent(spark, odd_dir, odd_rows, tmp_path):
    with stopped_after(commits=1):
        jobs.device_upsert(spark, odd_dir, work_dir=str(tmp_path))
    assert StoredTable(spark, str(tmp_path / "devices")).read().count() == len(
        odd_rows["devices"]
    )
    first = jobs.device_upsert(spark, odd_dir, work_dir=str(tmp_path))
    assert_matches_plain_sql(first, "device_upsert", odd_dir)
    mtimes_before = get_part_file_mtimes(tmp_path)
    second = jobs.device_upsert(spark, odd_dir, work_dir=str(tmp_path))
    assert (
        sorted_rows(second) == sorted_rows(first)
        and get_part_file_mtimes(tmp_path) == mtimes_before
    )


def test_incremental_refresh_matches_full_report(spark, odd_dir, odd_rows, tmp_path):
    report = open_report_table(spark, str(tmp_path))
    for _ in ("ledger", "report"):
        with stopped_after(commits=1):
            jobs.device_report_refresh(spark, odd_dir, work_dir=str(tmp_path))
    assert report.read().select("device_pk").distinct().count() == len(
        odd_rows["devices"]
    )
    for _ in range(2):
        jobs.device_report_refresh(spark, odd_dir, work_dir=str(tmp_path))
        assert_matches_plain_sql(report.read(), "device_report", odd_dir)


def test_subsequent_refresh_does_not_roll_back_and_requires_only_findings(
    spark, tmp_path
):
    def refresh(*days):
        findings = make_records(
            "device_fk kind received_at", *((1, "software", day) for day in days)
        )
        devices = make_records("device_pk", (1,), (2,))
        data_dir = write_tables(
            tmp_path / "tables", devices=devices, discoveries=findings
        )
        if work_dir.exists():
            for name in ("dns_records", "mountpoints"):
                (tmp_path / "tables" / f"{name}.parquet").write_text(
                    "unreadable on purpose"
                )
        return jobs.device_report_refresh(spark, data_dir, work_dir=str(work_dir))

    work_dir = tmp_path / "work"
    old = datetime(2025, 1, 1)
    new = datetime(2025, 7, 1)
    report = open_report_table(spark, str(work_dir))
    assert sorted_rows(refresh(old, new), "device_pk", "software_discovered") == [
        (1, 2),
        (2, 0),
    ]
    mtimes_before = get_part_file_mtimes(work_dir)
    refresh(old, new)
    assert get_part_file_mtimes(work_dir) == mtimes_before

    with stopped_after(commits=1):
        refresh(old, new, new, old)
    assert sorted_rows(report.read(), "device_pk", "Software Discovered") == [
        (1, 4),
        (2, 0),
    ]
    assert sorted_rows(refresh(old, new, new, old), "software_discovered") == [
        (0,),
        (4,),
    ]
    assert sorted_rows(spark.read.parquet(report.live_paths()[-1]), "device_pk") == [
        (1,)
    ]


def test_report_changes_requires_only_devices_discoveries_and_lookups(
    spark, odd_dir, odd_rows, tmp_path
):
    for name in ("devices", "discoveries", "lookups"):
        pq.write_table(
            make_arrow_table(name, odd_rows[name]), tmp_path / f"{name}.parquet"
        )
    assert_matches_plain_sql(
        jobs.report_changes(spark, str(tmp_path)), "report_changes", odd_dir
    )


def test_joining_normalized_tables_reconstructs_report(spark, odd_dir, tmp_path):
    report = build_report(Inventory(spark, odd_dir))
    snapshot = write_snapshot(report, str(tmp_path), "any", datetime(2025, 7, 1))
    tables = normalize_snapshot(spark, snapshot, str(tmp_path))
    joined = tables.pop("device")
    for details in tables.values():
        joined = joined.join(details, "device_pk", "left")
    assert_matches_plain_sql(joined.select(report.columns), "device_report", odd_dir)

    invalid_snapshot = write_snapshot(
        tables["cloud"], str(tmp_path), "other", datetime(2025, 7, 1)
    )
    with pytest.raises(ValueError, match="header"):
        normalize_snapshot(spark, invalid_snapshot, str(tmp_path))


def test_export_records_are_loaded_or_quarantined_with_reason(spark, tmp_path):
    # Synthetic malformed records, mapped to their expected quarantine reasons.
    invalid_records = {
        '1,,"open,,,,': "bad_quoting",
        "1,,,,,,\n": "bad_quoting",
        "": "too_short",
        "1,,,,,,,": "too_long",
        ",,,,,,": "bad_device_pk",
        "1,2025-02-30 00:00:00,,,,,": "bad_last_edited",
        "1,,,yes,,,": "bad_in_service",
        "1,,,,1e3,,": "bad_ram",
        "1,,,,,2025-1-1,": "bad_bios_release_date",
    }
    valid_record = '007,2025-03-09 02:30:00,"",TRUE,"","2024-02-29"," a,""b""\r\n\\"'
    rows = [
        ("a.csv", *record)
        for record in enumerate([EXPORT_HEADER, valid_record, *invalid_records])
    ]
    rows += [("b.csv", 1, "2,,,,,,"), ("c.csv", 0, "other"), ("c.csv", 1, "3,,,,,,")]
    duplicated_records = make_records("file_name record_no record_text", *rows, *rows)

    loaded = load_exports(
        make_df(spark, "export_records", duplicated_records), str(tmp_path)
    )
    expected_values = (
        7,
        datetime(2025, 3, 9, 2, 30),
        "",
        True,
        None,
        date(2024, 2, 29),
        ' a,"b"\r\n\\',
    )
    assert sorted_rows(loaded) == [("a.csv", 1, *expected_values)]
    quarantine = StoredTable(spark, str(tmp_path / "quarantine")).read()
    expected_reasons = invalid_records | {
        "2,,,,,,": "missing_header",
        "3,,,,,,": "different_header",
    }
    assert sorted_rows(quarantine, "record_text", "reason") == sorted(
        expected_reasons.items()
    )


def test_long_records_are_validated_without_truncation(spark):
    # Synthetic oversized records: a multi-megabyte quoted field, and a huge number of fields.
    notes = 'é",\n' * 500_000
    quoted = '1,,,,,,"' + notes.replace('"', '""') + '"'
    texts = [EXPORT_HEADER, quoted, quoted + "x", "," * 500_000]
    rows = make_records(
        "file_name record_no record_text", *(("a", *row) for row in enumerate(texts))
    )
    validated = validate_records(make_df(spark, "export_records", rows))
    assert sorted_rows(validated, "record_no", "notes", "reason") == [
        (1, notes, None),
        (2, None, "bad_quoting"),
        (3, None, "too_long"),
    ]
