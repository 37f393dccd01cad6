"""Incrementally refresh a stored all-devices report."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, first

from stocktake.files import join_path
from stocktake.functions.aggregates import or_zero
from stocktake.operators.joins import skew_join
from stocktake.plans.relations import select_devices_as_fk
from stocktake.plans.report.all_devices import REPORT_HEADERS, build_report
from stocktake.plans.report.findings import (
    FINDING_HEADERS,
    find_updated_devices,
    build_finding_columns,
    received_since,
)
from stocktake.sources.inventory import Inventory
from stocktake.sources.stored_table import StoredTable, upsert_by
from stocktake.workspace import Scratch, resolve_work_folder

DEFAULT_CUTOFF = datetime(2025, 6, 24)

_INITIAL_LABEL = "initial"


def open_report_table(spark: SparkSession, work_dir: str) -> StoredTable:
    """Open the report table. Commits upsert by `device_pk`, replacing all rows of each device."""
    return StoredTable(
        spark, join_path(work_dir, "report"), merge=upsert_by("device_pk")
    )


def _with_finding_counts(device_keys: DataFrame, discoveries: DataFrame) -> DataFrame:
    counts_df = device_keys.join(
        discoveries.groupBy("device_fk").count(), "device_fk", "left"
    )
    return counts_df.withColumn("findings", or_zero("count")).drop("count")


class ReportStore:
    """The stored report and a ledger of the number of findings processed per device.

    Changes are detected by comparing counts, so late-arriving findings are included. The ledger
    never runs ahead of the report, so a failure between the two commits only causes the next
    refresh to reprocess the same rows.
    """

    def __init__(self, spark: SparkSession, work_dir: str):
        self.report = open_report_table(spark, work_dir)
        self.ledger = StoredTable(
            spark, join_path(work_dir, "ledger"), merge=upsert_by("device_fk")
        )

    def start(self, inventory: Inventory) -> None:
        """Run the initial full load, unless the report is already stored."""
        if _INITIAL_LABEL not in self.report.labels():
            counts_df = _with_finding_counts(
                select_devices_as_fk(inventory.devices), inventory.discoveries
            )
            self.ledger.replace(counts_df, _INITIAL_LABEL)
            self.report.replace(build_report(inventory), _INITIAL_LABEL)

    def refresh(self, discoveries: DataFrame, lookups: DataFrame) -> None:
        """Upsert the rows of devices with new findings. Write nothing if there are none."""
        processed_df = self.ledger.read().withColumnRenamed("findings", "taken")
        stale_df = (
            _with_finding_counts(processed_df, discoveries)
            .where("findings != taken")
            .drop("taken")
        )
        with Scratch() as scratch:
            stale_df, metrics = scratch.save_measured(stale_df, devices=count("*"))
            if metrics["devices"]:
                findings_df = build_finding_columns(
                    stale_df.select("device_fk"), discoveries, lookups, scratch
                )
                report_df = self.report.read()
                updates_df = skew_join(
                    report_df.drop(*FINDING_HEADERS), findings_df, "device_pk"
                )
                self.report.add(updates_df.select(report_df.columns))
                self.ledger.add(stale_df)


def summarize_refresh(report_df: DataFrame, refreshed_keys: DataFrame) -> DataFrame:
    """Return one row per device in the stored report, with values derived from its findings."""
    summary_cols = (
        "software_discovered",
        "services_discovered",
        "network_shares",
        "cpu_model",
    )
    agg_exprs = (first(REPORT_HEADERS[name]).alias(name) for name in summary_cols)
    return (
        report_df.groupBy("device_pk")
        .agg(count("*").alias("report_rows"), *agg_exprs)
        .join(refreshed_keys, col("device_pk") == col("device_fk"), "left")
        .withColumn("refreshed", col("device_fk").isNotNull())
        .select("device_pk", "report_rows", "refreshed", *summary_cols)
    )


def device_report_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Initialize the report as of `cutoff` if needed, then refresh devices with new findings."""
    inventory = Inventory(spark, data_dir)
    store = ReportStore(spark, resolve_work_folder(spark, work_dir, "refresh"))
    store.start(
        inventory.with_tables(
            discoveries=inventory.discoveries.where(~received_since(cutoff))
        )
    )
    store.refresh(inventory.discoveries, inventory.lookups)
    return summarize_refresh(
        store.report.read(), find_updated_devices(inventory.discoveries, cutoff)
    )
