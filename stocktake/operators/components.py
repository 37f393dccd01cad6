"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

Edges point from a `high` node to a `low` node. The edge count never grows, a node's neighbours are
only accessed through aggregations, and each iteration halves the length of long chains.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from stocktake.operators.joins import skew_join
from stocktake.workspace import SavedStep, save_step


def _find_min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` node with that node's minimum lower neighbour, if it has one."""
    return skew_join(edges, _find_min_neighbours(edges, "low"), "low", "left").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Rewire each node and its other lower neighbours to point to its minimum neighbour."""
    needs_rewiring = col("low") != col("lowest")
    return skew_join(edges, _find_min_neighbours(edges, "high"), "high").select(
        when(needs_rewiring, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        (col("moved") | needs_rewiring).alias("moved"),
    )


def contract_to_stars(edges: DataFrame) -> SavedStep:
    """Rewire `edges` until each `high` node has a single edge, to its component's minimum node."""
    step = save_step(edges.distinct(), lit(True))
    while step.count:
        rewired_edges = _small_star(_large_star(step.rows.select("high", "low")))
        edges = rewired_edges.groupBy("high", "low").agg(
            bool_or("moved").alias("moved")
        )
        step = save_step(edges, col("moved"), replaces=step)
    return step


def find_components_by_tags(
    memberships: DataFrame, node: str, tag_cols: Sequence[str]
) -> DataFrame:
    """Find the connected components of nodes that share tags, directly or transitively.

    Returns `node` and `component` (the component's minimum node) for every node except the minimum
    itself. Nodes that share a tag are linked to that tag's minimum node rather than pairwise, so
    even a very common tag produces only one edge per node.
    """
    tag_bounds = memberships.groupBy(*tag_cols).agg(
        F.min(node).alias("low"), F.max(node).alias("greatest")
    )
    shared_tags = tag_bounds.where(col("low") < col("greatest"))
    edges = (
        skew_join(memberships, shared_tags, tag_cols)
        .select(col(node).alias("high"), "low")
        .where(col("high") != col("low"))
    )
    star_edges = contract_to_stars(edges).rows
    return star_edges.select(col("high").alias(node), col("low").alias("component"))


def with_component(rows: DataFrame, components: DataFrame, node: str) -> DataFrame:
    """Add the `component` of each row's node, given the result of `find_components_by_tags`."""
    joined = skew_join(rows, components, node, "left")
    return joined.withColumn("component", coalesce("component", node))
