"""Helpers for reading tables as streams and processing all available data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stocktake.files import Folder, join_path, escape_glob
from stocktake.session import session_options
from stocktake.sources.parted_table import PartitionedTable
from stocktake.sources.schemas import TABLE_SCHEMAS
from stocktake.sources.stored_table import StoredTable

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_batch_bytes: int | None = 256 << 30,
) -> DataFrame:
    """Stream a table's files with its declared schema, limiting batches by `max_batch_bytes`."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    name = f"{table}.parquet"
    source = Folder(spark, data_dir).child(name)
    if source.exists() and not source.is_directory():
        # The file source requires a directory or a glob, so pass a single file as a glob.
        name = "{" + name + "}"
    return reader.parquet(join_path(escape_glob(data_dir), name))


def _state_store_options(spark: SparkSession) -> dict[str, str]:
    """Return options for one off-heap RocksDB state store per core, unless set in the session."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    return {key: spark.conf.get(key, value) for key, value in defaults.items()}


def process_available(
    stream: DataFrame,
    work_dir: str,
    commit_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> None:
    """Call `commit_batch` with each new micro-batch and its label until the backlog is processed.

    On restart, Spark replays the unfinished batch with the same rows and label. Stored tables
    commit each label only once, so the replay is idempotent.
    """
    spark = stream.sparkSession
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(lambda batch, batch_id: commit_batch(batch, f"batch-{batch_id}"))
        .option("checkpointLocation", join_path(work_dir, "checkpoint"))
        .trigger(availableNow=True)
    )
    with session_options(
        spark, _state_store_options(spark) if output_mode == "update" else {}
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_updates(
    aggregate: DataFrame,
    work_dir: str,
    table: StoredTable,
    after: Callable[[str], None] | None = None,
) -> None:
    """Sync a stored table with a streaming aggregate, calling `after` for each batch."""

    def commit_batch(updates: DataFrame, label: str) -> None:
        if label in table.labels():
            # The batch is already committed, but Spark saves its state only if it is consumed.
            updates.write.format("noop").mode("append").save()
        table.add(updates, label)
        if after is not None:
            after(label)

    process_available(aggregate, work_dir, commit_batch, "update")


def open_daily_table(
    spark: SparkSession, path: str, schema: StructType, timestamp_col: str
) -> PartitionedTable:
    """Open an append-only table partitioned by the date of `timestamp_col`."""
    return PartitionedTable(spark, path, schema, col(timestamp_col).cast("date"))
