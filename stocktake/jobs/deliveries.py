"""Incrementally load monthly batches of findings into a persisted inventory."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    regexp_replace,
)

from stocktake.files import join_path
from stocktake.functions.times import period_start_date
from stocktake.plans.relations import filter_has_device
from stocktake.sources import schemas
from stocktake.sources.inventory import Inventory
from stocktake.sources.parted_table import PartitionedTable
from stocktake.workspace import resolve_work_folder

# Columns that identify a discovered item, regardless of when it was seen.
ITEM_KEY = ("device_fk", "kind", "name", "version", "partmodel_fk")

_SIGHTINGS_SCHEMA = schemas.make_schema(
    device_fk=schemas.KEY,
    kind=schemas.TEXT,
    name=schemas.TEXT,
    version=schemas.TEXT,
    partmodel_fk=schemas.KEY,
    first_seen=schemas.TIME,
    last_seen=schemas.TIME,
    sightings=schemas.INTEGER,
    last_received=schemas.TIME,
)


def _aggregate_sightings(rows: DataFrame, *within: str) -> DataFrame:
    return rows.groupBy(*within, *ITEM_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
        F.max("last_received").alias("last_received"),
    )


def _month_of(timestamp_col: str) -> Column:
    return regexp_replace(col(timestamp_col).cast("date").cast("string"), r"-\d\d$", "")


def _get_pending_months(
    table: PartitionedTable, source_labels: dict[str, str]
) -> dict[str, str]:
    committed = table.latest_labels()
    return {
        month: label
        for month, label in source_labels.items()
        if committed.get(month) != label
    }


class SightingsStore:
    """Stores each item's first and last sightings and quarantines findings without a device.

    Both tables are partitioned by `received_at` month, and sightings are merged on read.
    Each partition commit is labeled with its source row count and checksum. The commit also
    serves as the load checkpoint, so data and progress cannot get out of sync.
    """

    def __init__(self, spark: SparkSession, work_dir: str):
        self.sightings = PartitionedTable(
            spark,
            join_path(work_dir, "sightings"),
            _SIGHTINGS_SCHEMA,
            _month_of("last_received"),
            _aggregate_sightings,
        )
        self.quarantine = PartitionedTable(
            spark,
            join_path(work_dir, "quarantine"),
            schemas.TABLE_SCHEMAS["discoveries"],
            _month_of("received_at"),
        )

    def merge_deliveries(
        self,
        discoveries: DataFrame,
        before: date = date.max,
        file_col: Column | None = None,
    ) -> None:
        """Write only the new or changed monthly partitions, oldest first.

        `discoveries` must contain all rows for each month it covers; other partitions are kept.
        Change detection uses only `received_at`. If `file_col` gives each row's source file, only
        files containing new or changed months are read in full. Months that start on or after
        `before` are deferred to a later run.
        """
        month, file_col = _month_of("received_at"), (
            lit("") if file_col is None else file_col
        )
        eligible_df = discoveries.where(
            period_start_date(col("received_at"), "month") < before
        )
        checksum = F.sum(F.hash("received_at").cast("decimal(28)"))
        fingerprint = concat_ws("-", count("*"), F.abs(checksum))
        month_stats = (
            eligible_df.groupBy(month).agg(fingerprint, collect_set(file_col)).collect()
        )
        source_labels = {name: label for name, label, _ in month_stats}
        quarantine_months, sighting_months = (
            _get_pending_months(table, source_labels)
            for table in (self.quarantine, self.sightings)
        )

        def filter_by_months(months: dict[str, str]) -> DataFrame:
            files = {
                path
                for name, _, paths in month_stats
                if name in months
                for path in paths
            }
            return discoveries.where(
                file_col.isin(sorted(files)) & month.isin(list(months))
            )

        self.quarantine.replace(
            filter_by_months(quarantine_months).where("device_fk IS NULL"),
            quarantine_months,
        )
        sightings = filter_has_device(filter_by_months(sighting_months)).withColumns(
            {
                "month": month,
                "first_seen": col("seen_at"),
                "last_seen": col("seen_at"),
                "sightings": lit(1),
                "last_received": col("received_at"),
            }
        )
        self.sightings.replace(
            _aggregate_sightings(sightings, "month").drop("month"), sighting_months
        )


def discovery_incremental_load(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    before: date = date.max
) -> DataFrame:
    """Merge monthly batches into a persisted inventory. The load is resumable and idempotent."""
    store = SightingsStore(spark, resolve_work_folder(spark, work_dir, "deliveries"))
    discoveries = Inventory(spark, data_dir).discoveries
    store.merge_deliveries(discoveries, before, col("_metadata.file_path"))
    return store.sightings.read()
