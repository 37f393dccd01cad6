"""Row numbers within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from stocktake.operators.joins import skew_join
from stocktake.workspace import materialize


def add_group_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`.

    A window function would sort an entire group in one task. Range partitioning by the group and
    order columns lets a large group span many tasks instead. Range boundaries come from sampling,
    so the sorted rows are materialized to keep the two subsequent reads consistent.
    """
    sort_cols = [*group_cols, *order_cols]
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed_df = sorted_df.withColumns(
        {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    )
    return add_row_numbers_from_chunks(
        materialize(indexed_df), group_cols, piece="_range", serial="_serial"
    )


def add_row_numbers_from_chunks(
    df: DataFrame, group_cols: Sequence[str], piece: str, serial: str
) -> DataFrame:
    """Add `position` and `group_size` to rows that are split into ordered chunks, such as files.

    `piece` identifies the chunk, and `serial` must increase consecutively across a group's rows
    within each chunk. The window functions process only one row per group and chunk.
    """
    chunk_stats = df.groupBy(*group_cols, piece).agg(
        count("*").alias("_rows"), F.min(serial).alias("_first")
    )
    group_window = Window.partitionBy(*group_cols)
    num_preceding_rows = F.sum("_rows").over(group_window.orderBy(piece)) - col("_rows")
    offsets = chunk_stats.select(
        *group_cols,
        piece,
        (num_preceding_rows + 1 - col("_first")).alias("_shift"),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    return (
        skew_join(df, offsets, [*group_cols, piece], null_safe=True)
        .withColumn("position", col(serial) + col("_shift"))
        .drop(piece, serial, "_shift")
    )
