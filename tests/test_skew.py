"""Test that plans stay parallel when a hot key holds a third of the rows and broadcast is off."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when, xxhash64

from stocktake.operators.joins import left_join_many, skew_join
from stocktake.plans import capacity, network, report
from stocktake.queries import QUERIES
from tests.support import assert_matches_plain_sql, get_final_plan

NUM_ROWS = 120_000


@pytest.fixture
def skewed(spark, small_partitions):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return (
        spark.range(0, NUM_ROWS, numPartitions=16)
        .select(key, xxhash64("id"))
        .toDF("key", "v")
    )


def max_rows_per_task(df):
    """Return the largest row count produced by any task in the final stage."""
    by_task = df.withColumn("task", spark_partition_id()).groupBy("task")
    return max(
        row_count for _, row_count, _ in by_task.agg(count("*"), F.max("v")).collect()
    )


def test_regular_join_to_aggregate_sends_hot_key_to_one_task(skewed):
    assert (
        max_rows_per_task(skewed.join(skewed.groupBy("key").count(), "key"))
        >= NUM_ROWS / 3
    )


def test_skew_join_splits_hot_key(skewed):
    assert (
        max_rows_per_task(skew_join(skewed, skewed.groupBy("key").count(), "key"))
        < NUM_ROWS / 10
    )


def test_left_join_many_splits_hot_parent_key(spark, skewed):
    parents_df = spark.range(NUM_ROWS).toDF("key")
    assert max_rows_per_task(left_join_many(parents_df, skewed, "key")) < NUM_ROWS / 10


@pytest.mark.parametrize(
    "name", ["device_report_export", "device_cost_allocation", "outdated_software"]
)
def test_results_do_not_depend_on_partitioning(
    spark, small_partitions, sample_dir, name
):
    assert_matches_plain_sql(QUERIES[name](spark, sample_dir), name, sample_dir)


@pytest.mark.parametrize(
    "query", [report.device_report, network.ip_dns_matches, network.subnet_utilization]
)
def test_plans_avoid_non_scalable_operators(spark, small_partitions, odd_dir, query):
    plan = get_final_plan(query(spark, odd_dir))
    for operator in ("Broadcast", "CartesianProduct", "Python", "SinglePartition"):
        assert operator not in plan


def test_discovery_counts_prunes_unused_columns(spark, odd_dir):
    plan = get_final_plan(report.discovery_counts(spark, odd_dir))
    assert "ReadSchema: struct<device_fk:bigint,kind:string>" in plan
    assert plan.count("FileScan") == 4


def test_fullest_mounts_applies_limit_before_shuffle(spark, odd_dir):
    plan = get_final_plan(capacity.fullest_mounts(spark, odd_dir))
    assert "row_number(), 20, Partial" in plan


def test_ip_dns_summary_uses_single_shuffle(spark, odd_dir):
    assert get_final_plan(report.ip_dns_summary(spark, odd_dir)).count("Exchange") == 1
