"""As-of join of findings to the state of their device at the time they were seen."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lag, lead

from stocktake.functions.times import period_start_date
from stocktake.operators.joins import skew_join
from stocktake.plans.history.runs import device_timeline_window, list_runs
from stocktake.plans.relations import select_devices_as_fk
from stocktake.sources.inventory import Inventory
from stocktake.workspace import materialize


def _service_level_periods(snapshots: DataFrame) -> DataFrame:
    """Return service level intervals per device, each valid from its first run to the next change."""
    is_first = lag("snapshot_at").over(device_timeline_window()).isNull()
    is_change = (
        ~lag("service_level")
        .over(device_timeline_window())
        .eqNullSafe(col("service_level"))
    )
    changes = (
        snapshots.select("device_pk", "snapshot_at", "service_level")
        .distinct()
        .withColumn("starts_period", is_first | is_change)
        .where("starts_period")
    )
    return select_devices_as_fk(
        changes,
        "service_level",
        col("snapshot_at").alias("valid_from"),
        lead("snapshot_at").over(device_timeline_window()).alias("valid_to"),
    )


def _is_in_interval(time: str, start: str, end: str) -> Column:
    return (col(start) <= col(time)) & (col(end).isNull() | (col(time) < col(end)))


def _count_findings_between_runs(
    discoveries: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Count findings by device, kind and `since`: the later of the last run and the month start.

    Device state is constant between runs, so findings can be pre-aggregated before the join. This
    reduces even a hot device to a few rows per run.
    """
    runs = list_runs(snapshots).withColumn(
        "run_month", period_start_date(col("snapshot_at"), "month")
    )
    month_start = period_start_date(col("seen_at"), "month")
    in_run_interval = _is_in_interval("seen_at", "snapshot_at", "next_run")
    bucket_start = coalesce("snapshot_at", month_start.cast("timestamp_ntz"))
    return (
        discoveries.dropna(subset=["device_fk", "seen_at"])
        .join(
            materialize(runs),
            (month_start == col("run_month")) & in_run_interval,
            "left",
        )
        .groupBy("device_fk", "kind", bucket_start.alias("since"))
        .agg(count("*").alias("findings"))
    )


def count_findings_as_of(discoveries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count findings by month, kind and the service level in the latest snapshot as of each finding.

    The as-of join is an equi-join on the device key against its few service level intervals.
    """
    counts = _count_findings_between_runs(discoveries, snapshots)
    in_period = _is_in_interval("since", "valid_from", "valid_to")
    return (
        skew_join(
            counts,
            _service_level_periods(snapshots),
            "device_fk",
            "left",
            where=in_period,
        )
        .groupBy(
            period_start_date(col("since"), "month").alias("month_start"),
            "kind",
            col("valid_from").isNotNull().alias("has_snapshot"),
            "service_level",
        )
        .agg(
            F.sum("findings").alias("findings"),
            count_distinct("device_fk").alias("devices"),
        )
    )


def discoveries_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings by the service level their device had when they were seen."""
    tables = Inventory(spark, data_dir)
    return count_findings_as_of(tables.discoveries, tables.device_snapshots)
