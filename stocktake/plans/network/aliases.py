"""Resolution of DNS CNAME chains to names with address records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    lit,
    lower,
    regexp_replace,
    struct,
    when,
)

from stocktake.operators.joins import skew_join
from stocktake.operators.paths import shortest_distances
from stocktake.plans.network.dns import ADDRESS_RECORD_TYPES
from stocktake.plans.relations import select_lookup
from stocktake.sources.inventory import Inventory
from stocktake.workspace import materialize

# Terminal states of a CNAME chain. If both are reachable, the lower value takes precedence.
_ENDPOINT, _DEAD_END = 0, 1


def _build_alias_edges(dns_records: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return distinct CNAME edges from `node` to `target`, with `goal` set on terminal edges."""
    records = (
        dns_records.join(
            select_lookup(lookups, "dnszone", "dnszone_fk", zone="name"), "dnszone_fk"
        )
        .where(
            col("name").isNotNull() & col("zone").isNotNull() & (col("content") != "")
        )
        .where(col("type").isin("CNAME", *ADDRESS_RECORD_TYPES))
        .withColumn("node", lower(concat("name", lit("."), "zone")))
    )
    is_alias = col("type") == "CNAME"
    dns_names = records.groupBy(col("node").alias("target")).agg(
        bool_or(~is_alias).alias("has_address")
    )
    target = regexp_replace(lower("content"), r"\.\z", "").alias("target")
    edges = records.where(is_alias).select("node", target).distinct()
    goal = when(col("has_address"), _ENDPOINT).when(
        col("has_address").isNull(), _DEAD_END
    )
    return skew_join(edges, dns_names, "target", "left").select(
        "node", "target", goal.alias("goal")
    )


def resolve_aliases(dns_records: DataFrame, lookups: DataFrame) -> DataFrame:
    """Resolve each alias to the nearest name with an address, or flag it as dangling or a loop."""
    edges = materialize(_build_alias_edges(dns_records, lookups))
    has_goal = col("goal").isNotNull()
    initial_distances = (
        edges.where(has_goal)
        .groupBy("node", "goal")
        .agg(lit(1).alias("hops"), F.min("target").alias("endpoint"))
    )
    intermediate_edges = edges.where(~has_goal).select(
        "node", "target", lit(1).alias("length")
    )
    resolution = when(has_goal, struct("goal", "hops", "endpoint"))
    best_resolutions = (
        shortest_distances(intermediate_edges, initial_distances)
        .unionByName(edges.select("node"), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min(resolution).alias("best"))
    )
    is_resolved, is_dangling = (
        col("best.goal") == goal for goal in (_ENDPOINT, _DEAD_END)
    )
    return best_resolutions.select(
        col("node").alias("alias"),
        when(is_resolved, "resolved")
        .when(is_dangling, "dangling")
        .otherwise("loop")
        .alias("status"),
        when(is_resolved, col("best.hops").cast("int")).alias("hops"),
        when(is_resolved, col("best.endpoint")).alias("endpoint"),
    )


def dns_alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each DNS alias to a name with an address, reporting dangling chains and loops."""
    tables = Inventory(spark, data_dir)
    return resolve_aliases(tables.dns_records, tables.lookups)
