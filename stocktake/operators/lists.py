"""Aggregation of values into delimited strings, in a deterministic order.

Nulls are skipped, empty strings are kept, and a list with no entries is null.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_set,
    concat,
    count,
    expr,
    lit,
    repeat,
    sort_array,
    spark_partition_id,
    transform,
    when,
)

from stocktake.operators.joins import skew_join
from stocktake.workspace import materialize

# Keys with more rows than this are aggregated in chunks of roughly this size.
_PIECE = 250_000

# Chunk size when duplicates are not pre-aggregated. Smaller because tasks sort those rows twice.
_UNCOUNTED_PIECE = 50_000


def concat_distinct(value: Column | str, separator: str) -> Column:
    """Return an aggregate expression that concatenates a group's distinct values in byte order.

    Intended for low-cardinality columns. Otherwise, use `aggregate_aligned_lists`.
    """
    return when(count(value) > 0, array_join(sort_array(collect_set(value)), separator))


def _concat_groups(
    groups: GroupedData,
    order_cols: Sequence[str],
    columns: Sequence[str],
    separator: str,
) -> DataFrame:
    """Concatenate each of `columns` within each group, repeating every row `copies` times."""
    fields = ", ".join(
        f"`{name}` IS NULL, `{name}`" for name in [*order_cols, *columns]
    )
    entries = expr(f"sort_array(collect_list(struct({fields}, copies))) AS entries")
    count_cols = {f"{name}_count": name for name in columns}

    def concat_column(count_col: str, name: str) -> Column:
        def repeat_value(entry: Column) -> Column:
            value = entry[name]
            return concat(
                value, repeat(concat(lit(separator), value), entry["copies"] - 1)
            )

        return when(
            col(count_col) > 0,
            array_join(transform("entries", repeat_value), separator),
        )

    return (
        groups.agg(
            entries,
            *(count(name).alias(count_col) for count_col, name in count_cols.items()),
        )
        .withColumns(
            {
                name: concat_column(count_col, name)
                for count_col, name in count_cols.items()
            }
        )
        .drop("entries", *count_cols)
    )


def _concat_groups_by_range(
    value_counts: DataFrame,
    key: str,
    columns: Sequence[str],
    separator: str,
    num_chunks: int,
) -> DataFrame:
    """Sort and concatenate each range partition separately, then combine the chunks in order."""
    partitioned = value_counts.repartitionByRange(
        num_chunks, key, *map(asc_nulls_last, columns)
    )
    with_chunk_ids = partitioned.withColumn(
        "piece", spark_partition_id()
    ).repartitionById(num_chunks, "piece")
    chunks = _concat_groups(
        with_chunk_ids.groupBy(key, "piece"), [], columns, separator
    )
    return _concat_groups(
        chunks.withColumn("copies", lit(1)).groupBy(key), ["piece"], columns, separator
    )


def _repartition_by_row_count(rows: DataFrame, key: str, num_rows: int) -> DataFrame:
    """Repartition by `key`, sizing partitions by rows rather than bytes as they compress well."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, math.ceil(num_rows / _UNCOUNTED_PIECE)), key
    )


def aggregate_aligned_lists(
    rows: DataFrame,
    key: str,
    columns: Sequence[str],
    separator: str,
    distinct: bool = False,
    sizes: DataFrame | None = None,
    few_repeats: bool = False,
) -> DataFrame:
    """Return one row per key with a delimited list per column, deduplicating rows if `distinct`.

    All lists use the same row order: ascending by `columns`, with nulls last. Their entries are
    therefore aligned by position as long as none is null.

    Duplicates are pre-aggregated into counts and hot keys are processed in chunks, so only the
    final string must fit in one task. Detecting hot keys takes an extra pass over `rows`, unless
    `sizes` already provides the row `count` for each key.

    Pre-aggregating duplicates requires an extra shuffle. With `few_repeats`, it is only done for
    hot keys; the result is the same either way.
    """
    copies = lit(1) if distinct else count("*").cast("int")
    value_counts = rows.groupBy(key, *columns).agg(copies.alias("copies"))
    skip_preaggregation = few_repeats and not distinct
    entries, chunk_size = (
        (rows, _UNCOUNTED_PIECE) if skip_preaggregation else (value_counts, _PIECE)
    )
    sizes = rows.groupBy(key).count() if sizes is None else sizes.select(key, "count")
    group_size = col("count")
    num_rows, num_hot_rows = sizes.agg(
        F.sum(group_size), F.sum(when(group_size > chunk_size, group_size))
    ).first()

    def concat_unchunked(df: DataFrame) -> DataFrame:
        if skip_preaggregation:
            df = _repartition_by_row_count(df, key, num_rows or 0).withColumn(
                "copies", lit(1)
            )
        return _concat_groups(df.groupBy(key), [], columns, separator)

    if num_hot_rows is None:
        return concat_unchunked(entries)

    hot_keys = materialize(sizes.where(group_size > chunk_size))
    regular_entries = skew_join(entries, hot_keys, key, "left_anti", null_safe=True)
    hot_entries = skew_join(value_counts, hot_keys, key, "left_semi", null_safe=True)
    hot_lists = _concat_groups_by_range(
        hot_entries, key, columns, separator, math.ceil(num_hot_rows / chunk_size)
    )
    return concat_unchunked(regular_entries).unionByName(hot_lists)
