"""Test that sharded models match unsharded predictions without collecting weights to the driver."""

import itertools
import json
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import Observation
from pyspark.sql.functions import count

from stocktake.operators import lbfgs
from stocktake.plans.models.service_levels import classify_service_levels
from tests.support import make_df, make_records, sorted_rows


def generate_synthetic_devices(spark, num_devices, own_titles):
    """Generate devices and findings with one predictive title and `own_titles` unique titles."""
    levels = [
        "Production",
        "QA",
        "Staging",
        "Production",
        "Recovery",
        "Development",
        None,
    ]
    rows = [(key, levels[key % 7], key % 3) for key in range(num_devices)]
    devices_df = make_df(
        spark, "devices", make_records("device_pk service_level total_cpus", *rows)
    )
    unique_titles_expr = (
        f"transform(sequence(1, {own_titles}), n -> device_pk || ' tool ' || n)"
    )
    predictive_title_expr = (
        "'role ' || if(device_pk % 4 = 0, device_pk % 3, device_pk % 7)"
    )
    findings_df = devices_df.where("device_pk % 11 > 0").selectExpr(
        "device_pk AS device_fk",
        "'software' AS kind",
        f"explode(array_append({unique_titles_expr}, {predictive_title_expr})) AS name",
    )
    return devices_df, findings_df


@contextmanager
def event_log(spark, folder):
    """Log Spark events from the `with` block to a single uncompressed file in `folder`."""
    context, jvm = spark._jsc.sc(), spark._jvm
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield folder / "events"
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()


def test_task_results_stay_small_with_many_titles(spark, tmp_path):
    with event_log(spark, tmp_path) as log_path:
        assert (
            classify_service_levels(
                *generate_synthetic_devices(spark, 200, own_titles=250)
            ).count()
            == 200
        )
    events = map(json.loads, log_path.read_text().splitlines())
    result_bytes = sum(
        event["Task Metrics"]["Result Size"]
        for event in events
        if "Task Metrics" in event
    )
    # There are about 150,000 weights, so collecting them would add 1.2 MB per iteration.
    assert 0 < result_bytes < 10_000_000


def test_sharded_predictions_match_unsharded_after_cache_loss(spark):
    devices_df, findings_df = generate_synthetic_devices(spark, 300, own_titles=2)
    devices_df = devices_df.union(devices_df.where("device_pk < 10"))
    expected = sorted_rows(classify_service_levels(devices_df, findings_df))
    original_direction = lbfgs._direction
    step_counter = itertools.count(1)

    def evict_cache_once(products):
        if next(step_counter) == 13:
            for rdd_id in spark._jsc.getPersistentRDDs():
                spark._jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
        return original_direction(products)

    with mock.patch.object(lbfgs, "_direction", evict_cache_once):
        sharded_df = classify_service_levels(
            devices_df, findings_df, weights_per_shard=800
        )
    assert next(step_counter) > 13 and sorted_rows(sharded_df) == expected


def test_handles_more_shards_than_features_and_more_blocks_than_devices(spark):
    rows = [
        (1, "QA", 2),
        (2, "Production", 8),
        (3, "Production", 8),
        (4, None, 2),
        (5, "QA", 64),
    ]
    devices_df = make_df(
        spark, "devices", make_records("device_pk service_level total_cpus", *rows)
    )
    findings_df = make_df(spark, "discoveries", [])
    # Using an Observation makes the session non-serializable, so models must not capture it.
    devices_df.observe(Observation(), count("*")).collect()
    initial_rdd_ids = set(spark._jsc.getPersistentRDDs())
    sharded_df = classify_service_levels(devices_df, findings_df, weights_per_shard=1)
    assert set(spark._jsc.getPersistentRDDs()) <= initial_rdd_ids
    assert sorted_rows(sharded_df) == sorted_rows(
        classify_service_levels(devices_df, findings_df)
    )
