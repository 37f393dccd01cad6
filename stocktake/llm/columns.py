"""Computing columns from batches of values, beside whatever columns a table already has."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from stocktake.llm.arrays import CHUNK_BYTES, chunks


def chunked_udf(
    compute: Callable[[pa.Array], pa.Array], result_type: str, limit: int = CHUNK_BYTES
) -> Callable[[Column | str], Column]:
    """A column function that hands `compute` its texts or lists in chunks of bounded size."""

    def by_chunk(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(compute, chunks(batch, limit))

    by_chunk.__name__ = compute.__name__.lstrip("_")
    # Otherwise a filter on the result is pushed below it, and the work is done twice.
    return arrow_udf(by_chunk, result_type).asNondeterministic()


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name like `name` that no column of `rows` has in any letter case."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a struct as columns, in place of any that have their names."""
    name = unique_column_name(rows, "record")
    rows = rows.withColumn(name, record)
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: col(name)[field] for field in fields}).drop(name)


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))
