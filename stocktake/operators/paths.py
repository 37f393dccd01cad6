"""Shortest-path distances in a directed graph that may contain branches, cycles and long paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, lit, struct

from stocktake.operators.joins import skew_join
from stocktake.session import run_concurrently
from stocktake.workspace import SavedStep, save_step

_MAX_SHORTCUT_DEGREE = 4


def _relax_distances(
    distances: DataFrame, edges: DataFrame, payload_cols: list[str]
) -> DataFrame:
    """Relax each node's distances through its successors; `fresh` flags those that improved."""
    target_distances = distances.withColumnsRenamed(
        {"node": "target", "fresh": "fresh_distance"}
    )
    needs_relaxation = col("fresh") | col("fresh_distance")
    candidates = skew_join(
        edges, target_distances, "target", where=needs_relaxation
    ).select(
        "node",
        "goal",
        (col("hops") + col("length")).alias("hops"),
        *payload_cols,
        lit(True).alias("fresh"),
    )
    return (
        candidates.unionByName(distances.withColumn("fresh", lit(False)))
        .groupBy("node", "goal")
        .agg(F.min(struct("hops", *payload_cols, "fresh")).alias("best"))
        .select("node", "goal", "best.*")
    )


def _shortcut_edges(edges: DataFrame, max_path_length: int) -> DataFrame:
    """Shortcut edges to their targets' successors, and drop edges that point to sink nodes.

    Runs alongside `_relax_distances`. A branching node is bypassed only if both it and its
    predecessor have an out-degree of at most `_MAX_SHORTCUT_DEGREE`, so no node ever gains more
    edges than the square of that limit.
    """
    out_degrees = edges.groupBy("node").agg(count("*").alias("ways"))
    edges_with_degree = skew_join(edges.drop("fresh"), out_degrees, "node")
    # One row per edge of a low-degree node, plus a null-edge row per node for when it is not bypassed.
    next_hops = (
        edges_with_degree.where(col("ways") <= _MAX_SHORTCUT_DEGREE)
        .unionByName(out_degrees, allowMissingColumns=True)
        .selectExpr(
            "node AS target", "target AS next", "length AS further", "ways AS ways_on"
        )
    )
    can_bypass = (col("ways_on") == 1) | (
        greatest("ways", "ways_on") <= _MAX_SHORTCUT_DEGREE
    )
    joined = skew_join(
        edges_with_degree,
        next_hops,
        "target",
        where=col("next").isNotNull() == can_bypass,
    )
    return (
        joined.selectExpr(
            "node",
            "coalesce(next, target) AS target",
            "length + coalesce(further, 0) AS length",
            "next IS NOT NULL AS fresh",
        )
        .where((col("node") != col("target")) & (col("length") <= max_path_length))
        .groupBy("node", "target")
        .agg(F.min("length").alias("length"), bool_or("fresh").alias("fresh"))
    )


def _checkpoint_iteration(edges: DataFrame, distances: DataFrame) -> list[SavedStep]:
    """Checkpoint one iteration, counting the remaining edges and the improved distances."""
    return run_concurrently(
        edges.sparkSession,
        lambda: save_step(edges, lit(True)),
        lambda: save_step(distances, col("fresh")),
    )


def shortest_distances(edges: DataFrame, initial_distances: DataFrame) -> DataFrame:
    """Return the minimum `hops` from each `node` to each reachable `goal`.

    `edges` point from a `node` to a `target` and have a `length` of 0 or 1. `initial_distances`
    holds the known `hops`, one row per `node` and `goal`. Any additional columns in it are
    propagated with the distance and break ties, with the smallest values taking precedence.

    Uses Bellman-Ford with pointer jumping, so the number of iterations is logarithmic in the
    length of a chain, even one with low-degree branches throughout.
    """
    payload_cols = [
        name
        for name in initial_distances.columns
        if name not in ("node", "goal", "hops")
    ]

    def init_state(df: DataFrame, distance_col: str) -> DataFrame:
        return df.withColumns(
            {distance_col: col(distance_col).cast("long"), "fresh": lit(True)}
        )

    graph, distances = _checkpoint_iteration(
        init_state(edges, "length"), init_state(initial_distances, "hops")
    )
    max_path_length = graph.count
    while graph.count and distances.count:
        previous_steps = (graph, distances)
        graph, distances = _checkpoint_iteration(
            _shortcut_edges(graph.rows, max_path_length),
            _relax_distances(distances.rows, graph.rows, payload_cols),
        )
        for step in previous_steps:
            step.folder.discard()
    graph.folder.discard()
    return distances.rows.drop("fresh")
