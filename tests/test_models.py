"""Test the models on held-out devices, insufficient training data and edge cases."""

import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from stocktake.plans import models
from stocktake.plans.models.device_costs import estimate_device_costs
from stocktake.plans.models.service_levels import classify_service_levels
from stocktake.plans.models.size_classes import cluster_size_classes
from stocktake.sources.inventory import Inventory
from tests.support import make_df, read_rows, make_records, sorted_rows, table


@pytest.fixture(scope="module")
def classified(spark, sample_dir):
    return models.service_level_classifier(spark, sample_dir)


def assert_beats_majority_baseline(rows):
    majority_label = statistics.mode(
        row.service_level for row in rows if row.split == "train"
    )
    test_rows = [row for row in rows if row.split == "test"]
    accuracy = statistics.mean(
        row.predicted_level == row.service_level for row in test_rows
    )
    baseline = statistics.mean(row.service_level == majority_label for row in test_rows)
    assert len(test_rows) >= 150 and accuracy >= baseline + 0.15


def test_classifier_beats_majority_baseline_on_held_out_devices(classified):
    assert_beats_majority_baseline(classified.collect())


def test_base_image_titles_do_not_displace_predictive_features(spark, sample_dir):
    tables = Inventory(spark, sample_dir)
    base_image = tables.devices.selectExpr(
        "device_pk AS device_fk",
        "'software' AS kind",
        "explode(transform(sequence(1, 1100), n -> 'base ' || n)) AS name",
    )
    findings = tables.discoveries.unionByName(base_image, allowMissingColumns=True)
    assert_beats_majority_baseline(
        classify_service_levels(tables.devices, findings).collect()
    )


def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, sample_dir, classified
):
    tables = Inventory(spark, sample_dir)
    masked_label = when(col("device_pk") % 5 == 0, "Other").otherwise(
        col("service_level")
    )
    devices = tables.devices.withColumn("service_level", masked_label).repartition(3)
    columns = ("device_pk", "predicted_level", "confidence")
    result = classify_service_levels(devices, tables.discoveries.repartition(5))
    assert sorted_rows(result, *columns) == sorted_rows(classified, *columns)


def test_classifier_predicts_training_label_for_every_edge_case_device(
    spark, odd_dir, odd_rows
):
    rows = models.service_level_classifier(spark, odd_dir).collect()
    training_labels = {row.service_level for row in rows if row.split == "train"}
    assert len(rows) == len(odd_rows["devices"])
    for row in rows:
        expected_split = "test" if row.device_pk % 5 == 0 else "train"
        assert row.split == (expected_split if row.service_level else "unlabelled")
        assert row.predicted_level in training_labels and 0 < row.confidence <= 1


@pytest.mark.parametrize(
    ("level", "expected"), [("QA", ("QA", 1.0)), ("", (None, None))]
)
def test_classifier_handles_one_or_zero_training_labels(spark, level, expected):
    devices = make_df(
        spark,
        "devices",
        make_records("device_pk service_level", (1, level), (5, "Other")),
    )
    result = classify_service_levels(devices, make_df(spark, "discoveries", []))
    assert sorted_rows(result, "predicted_level", "confidence") == [expected] * 2


def test_cost_model_beats_median_baseline_on_held_out_devices(spark, sample_dir):
    rows = models.device_cost_model(spark, sample_dir).collect()
    median = statistics.median(row.known_cost for row in rows if row.split == "train")
    test_rows = [row for row in rows if row.split == "test"]
    error = statistics.mean(
        abs(math.log(row.estimated_cost / row.known_cost)) for row in test_rows
    )
    baseline = statistics.mean(
        abs(math.log(median / row.known_cost)) for row in test_rows
    )
    assert len(test_rows) >= 50 and error <= 0.7 * baseline


def test_cost_model_handles_high_cardinality_hardware_models(spark):
    rows = [(key, "physical", key // 5) for key in range(25_000)]
    devices = make_df(
        spark, "devices", make_records("device_pk type hardware_fk", *rows)
    )
    costs = devices.selectExpr(
        "device_pk", "exp(hardware_fk % 2 * 2 + 5) AS known_cost"
    )
    result = estimate_device_costs(devices, costs, make_df(spark, "lookups", []))
    errors = result.where("split = 'test'").selectExpr(
        "abs(ln(estimated_cost / known_cost))"
    )
    assert (
        statistics.quantiles((error for (error,) in errors.collect()), n=20)[-1] < 0.3
    )


def test_edge_case_devices_get_allocated_costs_and_finite_estimates(
    spark, odd_dir, odd_rows
):
    devices_by_line = defaultdict(set)
    for link in odd_rows["device_resources"]:
        if (link["relation"] or "").lower() == "purchaselineitem" and link[
            "device_fk"
        ] is not None:
            devices_by_line[link["resource_fk"]].add(link["device_fk"])
    known_costs = Counter()
    for line in odd_rows["purchase_lines"]:
        devices = devices_by_line[line["purchaselineitem_pk"]]
        if (line["cost"] or 0) > 0:
            known_costs.update(
                {device: float(line["cost"]) / len(devices) for device in devices}
            )

    rows = sorted_rows(models.device_cost_model(spark, odd_dir))
    physical_devices = [
        row["device_pk"] for row in odd_rows["devices"] if row["type"] == "physical"
    ]
    assert [row[0] for row in rows] == sorted(physical_devices)
    for device, _, cost, estimate in rows:
        assert (
            cost == pytest.approx(known_costs.get(device)) and 0 < estimate < math.inf
        )


@pytest.mark.parametrize(
    ("costs", "expected"),
    [([(5, 9.0)], None), ([(1, 7.0)], 7.0), ([(1, 4.0), (2, 16.0)], 8.0)],
)
def test_cost_model_handles_constant_features(spark, costs, expected):
    devices = make_df(
        spark, "devices", [{"device_pk": key, "type": "physical"} for key in (1, 2, 5)]
    )
    known_costs = table(spark, "device_pk long, known_cost double", costs)
    result = estimate_device_costs(devices, known_costs, make_df(spark, "lookups", []))
    assert sorted_rows(result, "estimated_cost") == [(expected,)] * 3


def assert_valid_size_classes(rows) -> float:
    """Validate the clusters and return the ratio of within-cluster to total sum of squares."""
    clusters, centroids = defaultdict(list), {}
    for row in rows:
        clusters[row.size_class].append((math.log2(row.cores), math.log2(row.ram_mb)))
        centroids[row.size_class] = (
            math.log2(row.center_cores),
            math.log2(row.center_ram_mb),
        )
    points = [point for cluster in clusters.values() for point in cluster]

    def compute_centroid(cluster):
        return tuple(map(statistics.mean, zip(*cluster)))

    classes_by_size = sorted(
        centroids, key=lambda size_class: centroids[size_class][::-1]
    )
    assert classes_by_size == list(range(1, min(6, len(set(points))) + 1))
    within_cluster_sse = 0
    for size_class, cluster in clusters.items():
        assert centroids[size_class] == pytest.approx(
            compute_centroid(cluster), abs=1e-9
        )
        for point in cluster:
            distance = math.dist(point, centroids[size_class])
            assert (
                distance
                <= min(math.dist(point, centroid) for centroid in centroids.values())
                + 1e-9
            )
            within_cluster_sse += distance**2
    global_centroid = compute_centroid(points)
    return within_cluster_sse / (
        sum(math.dist(point, global_centroid) ** 2 for point in points) or 1
    )


def test_size_classes_are_compact_and_deterministic(spark, sample_dir):
    result = models.device_sizing_clusters(spark, sample_dir)
    assert assert_valid_size_classes(result.collect()) <= 0.3
    reordered = make_df(
        spark, "devices", read_rows(sample_dir, "devices")[::-1]
    ).repartition(3)
    assert sorted_rows(cluster_size_classes(reordered)) == sorted_rows(result)


def test_size_classes_exclude_invalid_sizes(spark, odd_dir):
    assert_valid_size_classes(models.device_sizing_clusters(spark, odd_dir).collect())


@pytest.mark.parametrize(
    "sizes", [[3], [1, 2, 3, 4, 5, 6], [100, 101, 102, 103, 104, 1e9, 1e30]]
)
def test_size_classes_are_never_empty(spark, sizes):
    devices = make_records(
        "device_pk total_cpus ram", *((n, 2, ram) for n, ram in enumerate(sizes * 2))
    )
    assert_valid_size_classes(
        cluster_size_classes(make_df(spark, "devices", devices)).collect()
    )
