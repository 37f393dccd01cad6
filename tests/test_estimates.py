"""Test approximate aggregations against exact results."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, when

from stocktake.plans import estimates
from stocktake.plans.estimates.distributions import estimate_frequent_releases
from stocktake.plans.estimates.reach import estimate_active_devices, estimate_reach
from tests.support import read_rows, sorted_rows, normalize_title


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_reach_approximates_distinct_device_count(spark, data_dir):
    devices = defaultdict(list)
    for row in read_rows(data_dir, "discoveries"):
        is_valid = row["device_fk"] is not None and normalize_title(row)
        if is_valid and row["kind"] in ("software", "service"):
            devices[row["kind"], normalize_title(row)].append(row["device_fk"])
    actual = sorted_rows(estimates.approx_software_reach(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(devices)
    for kind, title, finding_count, estimate in actual:
        assert finding_count == len(devices[kind, title])
        assert estimate >= 1 and close(estimate, len(set(devices[kind, title])))


def test_trailing_windows_use_calendar_days(spark, data_dir):
    devices = defaultdict(list)
    for row in read_rows(data_dir, "discoveries"):
        if row["device_fk"] is not None and row["seen_at"] is not None:
            devices[row["seen_at"].date()].append(row["device_fk"])
    actual = sorted_rows(estimates.approx_active_devices(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (day, len(seen)) for day, seen in devices.items()
    )
    for day, _, *window_estimates in actual:
        for window_days, estimate in zip((1, 7, 30), window_estimates):
            days = (day - timedelta(days=offset) for offset in range(window_days))
            assert close(estimate, len(set().union(*(devices[d] for d in days))))


def test_saturated_sketches_are_accurate_and_ignore_order_and_duplicates(spark):
    findings = spark.range(200_000).selectExpr(
        "id AS device_fk",
        "'software' AS kind",
        "'editor' AS name",
        "make_timestamp_ntz(2025, 1, 1 + id % 2, 0, 0, 0) AS seen_at",
    )
    (original,) = estimate_reach(findings.coalesce(1)).collect()
    (duplicated,) = estimate_reach(findings.union(findings).repartition(7)).collect()
    assert original.approx_devices == duplicated.approx_devices and close(
        original.approx_devices, 200_000
    )
    _, (_, _, one_day, seven_days, _) = sorted_rows(estimate_active_devices(findings))
    assert close(one_day, 100_000) and close(seven_days, 200_000)


def test_percentiles_are_group_values_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir, "mountpoints"):
        capacity = row["capacity"]
        free = row["free_capacity"]
        fstype = row["fstype_name"]
        if capacity and free is not None and 0 <= free <= capacity:
            groups[fstype and fstype.lower()].append(
                (capacity, (capacity - free) / capacity)
            )
    actual = sorted_rows(estimates.approx_mount_quantiles(spark, data_dir))
    assert Counter(row[0] for row in actual) == dict.fromkeys(groups, 3)
    for fstype, pct, mount_count, *quantiles in actual:
        assert mount_count == len(groups[fstype])
        for estimate, values in zip(quantiles, zip(*groups[fstype])):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) * 100
                <= (pct + 1) * mount_count
            )
            assert (
                sum(value <= estimate for value in values) * 100
                >= (pct - 1) * mount_count
            )


def assert_frequency_estimates(result, exact):
    total, rows = exact.total(), result.collect()
    actual = {(row.title, row.version): row.approx_findings for row in rows}
    assert len(actual) == len(rows) and {row.total_findings for row in rows} == {total}
    assert {
        release for release, count in exact.items() if count >= 0.002 * total
    } <= actual.keys()
    for release, estimate in actual.items():
        assert (
            exact[release] >= 0.001 * total
            and abs(estimate - exact[release]) <= 0.0005 * total
        )


def test_finds_all_frequent_releases(spark, data_dir):
    software = (
        row for row in read_rows(data_dir, "discoveries") if row["kind"] == "software"
    )
    exact = Counter(
        (normalize_title(row), row["version"])
        for row in software
        if normalize_title(row)
    )
    assert_frequency_estimates(
        estimates.approx_frequent_releases(spark, data_dir), exact
    )


def test_finds_frequent_releases_when_cardinality_exceeds_sketch_capacity(spark):
    name = when(col("id") % 500 < 100, col("id") % 500).otherwise(col("id"))
    findings = spark.range(0, 400_000, numPartitions=5).select(
        lit("software").alias("kind"),
        name.cast("string").alias("name"),
        lit("1").alias("version"),
    )
    exact = Counter((str(n % 500 if n % 500 < 100 else n), "1") for n in range(400_000))
    assert_frequency_estimates(estimate_frequent_releases(findings), exact)
