"""Utilization of declared IPv4 subnets.

A *span* summarizes the used addresses in a range: the `first` and `last` address, the `used` count,
and the longest free `gap` between them. Spans of adjacent ranges can be merged. Subnets of /16 or
smaller are aggregated from individual addresses and larger ones from /16 blocks, so no window
partition exceeds 65,536 rows, even for a declared /0.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    lag,
    lit,
    when,
)

from stocktake.functions.addresses import (
    ipv4_to_long,
    long_to_ipv4,
    is_ipv4,
    prefix_length,
)
from stocktake.sources.inventory import Inventory
from stocktake.workspace import materialize

_BLOCK_PREFIX = 16


def _subnet_size(prefix: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), 32 - prefix)


def _network_address(ip_long: Column, prefix: Column) -> Column:
    return ip_long - ip_long % _subnet_size(prefix)


def _roll_up_spans(
    spans: DataFrame, scope_prefix: int, prefixes: list[int]
) -> DataFrame:
    """Merge spans per non-empty `network` for each of `prefixes` (all must be >= `scope_prefix`)."""
    first, prefix = col("first"), col("prefix")
    scope_window = Window.partitionBy("scope").orderBy("first")
    network_spans = (
        spans.select(
            "first",
            "last",
            "used",
            "gap",
            _network_address(first, lit(scope_prefix)).alias("scope"),
        )
        .withColumn("previous", lag("last").over(scope_window))
        .withColumn("prefix", explode(lit(prefixes).cast("array<int>")))
        .withColumn("network", _network_address(first, prefix))
    )
    gap_before = when(col("previous") >= col("network"), first - col("previous") - 1)
    return network_spans.groupBy("scope", "network", "prefix").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("used").alias("used"),
        F.max(greatest("gap", gap_before)).alias("gap"),
    )


def measure_subnets(ip_addresses: DataFrame) -> DataFrame:
    """Compute each declared subnet's size, distinct used address count and longest free range."""
    address = col("ip_address")
    prefix = col("prefix")
    network = col("network")
    parsed_ips = materialize(
        ip_addresses.where(is_ipv4(address))
        .select(
            ipv4_to_long(address).alias("first"), prefix_length(address).alias("prefix")
        )
        .distinct()
    )
    subnets = parsed_ips.dropna().select(
        _network_address(col("first"), prefix).alias("network"), prefix
    )
    prefixes = set(subnets.agg(collect_set("prefix")).first()[0])

    address_spans = (
        parsed_ips.select("first")
        .distinct()
        .withColumns({"last": col("first"), "used": lit(1), "gap": lit(0)})
    )
    narrow_prefixes = sorted({max(length, _BLOCK_PREFIX) for length in prefixes})
    narrow_spans = _roll_up_spans(address_spans, _BLOCK_PREFIX, narrow_prefixes)
    wide_prefixes = sorted(prefixes.difference(narrow_prefixes))
    wide_spans = _roll_up_spans(
        narrow_spans.where(prefix == _BLOCK_PREFIX), 0, wide_prefixes
    )

    size = _subnet_size(prefix)
    leading_gap = col("first") - network
    trailing_gap = network + size - 1 - col("last")
    return (
        narrow_spans.unionByName(wide_spans)
        .join(subnets.distinct(), ["network", "prefix"])
        .select(
            concat(long_to_ipv4(network), lit("/"), prefix.cast("string")).alias(
                "subnet"
            ),
            size.alias("size"),
            "used",
            (col("used") / size).alias("used_share"),
            greatest(leading_gap, "gap", trailing_gap).alias("longest_free_run"),
        )
    )


def subnet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the utilization and longest contiguous free range of each declared IPv4 subnet."""
    return measure_subnets(Inventory(spark, data_dir).ip_addresses)
