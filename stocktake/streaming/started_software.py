"""Join the software and service streams to find software seen running soon after discovery.

Either side can arrive arbitrarily late, so a stream-stream join could never evict state. Sightings
are stored in a table instead, and each batch reads only the daily partitions near its event times.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr

from stocktake.files import join_path
from stocktake.functions.times import SECONDS_PER_MINUTE, time_bucket, seconds_between
from stocktake.operators.joins import skew_join
from stocktake.plans.relations import filter_findings, select_titled_findings
from stocktake.sources import schemas
from stocktake.streaming.runner import process_available, read_stream, open_daily_table
from stocktake.workspace import materialized, resolve_work_folder

MAX_DELAY_MINUTES = 60

_SIGHTING_KEY = ["device_fk", "kind", "title", "seen_at"]

_PAIR_SCHEMA = schemas.make_schema(
    device_fk=schemas.KEY,
    title=schemas.TEXT,
    software_seen_at=schemas.TIME,
    service_seen_at=schemas.TIME,
    delay_seconds=schemas.INTEGER,
)


def join_sightings(
    software_sightings: DataFrame, service_sightings: DataFrame
) -> DataFrame:
    """Join the software rows of the first deduplicated input to the service rows of the second.

    The join key includes a time bucket, so a hot device's sightings are compared only with those
    close in time.
    """
    max_delay = MAX_DELAY_MINUTES * SECONDS_PER_MINUTE
    period = time_bucket(col("seen_at"), max_delay)
    software = filter_findings(software_sightings, "software").select(
        "device_fk",
        "title",
        col("seen_at").alias("software_seen_at"),
        period.alias("period"),
    )
    services = filter_findings(service_sightings, "service").select(
        "device_fk",
        "title",
        col("seen_at").alias("service_seen_at"),
        explode(array(period - 1, period)).alias("period"),
    )
    delay = seconds_between(col("software_seen_at"), col("service_seen_at"))
    pairs = skew_join(
        software,
        services,
        ["device_fk", "title", "period"],
        where=delay.between(0, max_delay),
    )
    return pairs.withColumn("delay_seconds", delay.cast("long")).select(
        _PAIR_SCHEMA.names
    )


def append_started_software(discoveries: DataFrame, work_dir: str) -> DataFrame:
    """Append new software-service pairs from a stream of findings and return all stored pairs."""
    spark = discoveries.sparkSession
    stream = (
        select_titled_findings(discoveries, "software", "service")
        .select(_SIGHTING_KEY)
        .dropna()
    )
    sightings = open_daily_table(
        spark, join_path(work_dir, "sightings"), stream.schema, "seen_at"
    )
    pairs = open_daily_table(
        spark, join_path(work_dir, "pairs"), _PAIR_SCHEMA, "software_seen_at"
    )
    seen_at = col("seen_at")
    max_delay = expr(f"INTERVAL {MAX_DELAY_MINUTES} MINUTES")
    time_bounds = explode(array(seen_at - max_delay, seen_at + max_delay)).alias(
        "seen_at"
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        existing_df = sightings.read(sightings.parts_of(batch.select(time_bounds)))
        with materialized(
            batch.distinct().join(existing_df, _SIGHTING_KEY, "left_anti")
        ) as new_df:
            # Write pairs first: once a sighting is stored, a retried batch filters it out.
            new_pairs = join_sightings(new_df, new_df.union(existing_df)).union(
                join_sightings(existing_df, new_df)
            )
            pairs.add(new_pairs, label)
            sightings.add(new_df, label)

    process_available(stream, work_dir, process_batch)
    return pairs.read()


def stream_started_software(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Maintain a table of software seen as a service within an hour of its discovery."""
    discoveries = read_stream(spark, data_dir, "discoveries")
    return append_started_software(
        discoveries, resolve_work_folder(spark, work_dir, "started")
    )
