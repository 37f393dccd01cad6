"""Test audit sampling and cloned device detection against their specifications."""

import itertools
import math
from collections import Counter, defaultdict

import pytest

from stocktake.plans import quality, software
from stocktake.plans.quality.sampling import draw_audit_sample
from tests.support import read_rows, sorted_rows, normalize_title


@pytest.mark.parametrize("inventory", ["sample_dir", "odd_dir"])
def test_audit_samples_five_percent_per_building_rounded_up(spark, request, inventory):
    data_dir = request.getfixturevalue(inventory)
    physical_devices = {
        (row["calculated_building_fk"], row["device_pk"], row["serial_no"])
        for row in read_rows(data_dir, "devices")
        if row["type"] == "physical"
    }
    stratum_sizes = Counter(building for building, _, _ in physical_devices)
    sample = sorted_rows(quality.audit_sample(spark, data_dir))
    assert Counter(row[:3] for row in sample) == {
        (building, index + 1, size): 1
        for building, size in stratum_sizes.items()
        for index in range(math.ceil(size / 20))
    }
    sampled_devices = {
        (building, device, serial) for building, _, _, device, serial in sample
    }
    assert len(sampled_devices) == len(sample) and sampled_devices <= physical_devices


def test_sample_is_deterministic_per_seed_and_unbiased_across_keys(spark):
    devices_df = spark.range(20_000).selectExpr(
        "id AS device_pk",
        "'physical' AS type",
        "1L AS calculated_building_fk",
        "'' AS serial_no",
    )
    sample = sorted_rows(draw_audit_sample(devices_df, 5, seed=7), "device_pk")
    assert sample == sorted_rows(
        draw_audit_sample(devices_df.repartition(3), 5, seed=7), "device_pk"
    )
    other_seed_sample = sorted_rows(
        draw_audit_sample(devices_df, 5, seed=8), "device_pk"
    )
    assert len(sample) == 1000 and len(set(sample) & set(other_seed_sample)) < 100
    assert abs(sum(key < 10_000 for (key,) in sample) - 500) <= 2 * math.sqrt(1000)


def test_similar_profiles_approximate_brute_force_jaccard(spark, sample_dir):
    profiles = defaultdict(set)
    for row in read_rows(sample_dir, "discoveries"):
        if (
            row["kind"] == "software"
            and row["device_fk"] is not None
            and normalize_title(row)
        ):
            profiles[row["device_fk"]].add((normalize_title(row), row["version"]))
    expected = set()
    for a, b in itertools.combinations(sorted(profiles), 2):
        overlap_size = len(profiles[a] & profiles[b])
        union_size = len(profiles[a]) + len(profiles[b]) - overlap_size
        if (
            min(len(profiles[a]), len(profiles[b])) >= 10
            and overlap_size * 5 >= union_size * 4
        ):
            expected.add((a, b, overlap_size, overlap_size / union_size))
    actual = sorted_rows(software.similar_software_profiles(spark, sample_dir))
    near_duplicates = {pair for pair in expected if pair[3] < 1}
    missed_pairs = expected - set(actual)
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert missed_pairs <= near_duplicates and len(missed_pairs) <= 0.02 * len(
        near_duplicates
    )
