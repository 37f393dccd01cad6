"""Root finding and top-down allocation in parent-child hierarchies, using pointer jumping."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from stocktake.functions.aggregates import or_zero
from stocktake.operators.joins import skew_join
from stocktake.workspace import materialized, save_step


def _pointer_jump_step(nodes: DataFrame, reach: int) -> DataFrame:
    """Run one pointer-jumping iteration, doubling the distance covered above and below each node.

    Each input row summarises the nodes fewer than `reach` hops away: the highest ancestor in that
    range (`root`, at `depth`) and the number of descendants in it, including the node itself
    (`size`). `ahead` is the ancestor exactly `reach` hops up, or null if there is none.
    """
    ancestors = nodes.select(
        col("node").alias("ahead"), struct("root", "depth", "ahead").alias("above")
    )
    unresolved = nodes.where(col("ahead").isNotNull())
    advanced = skew_join(unresolved, ancestors, "ahead").select(
        "node",
        "above.root",
        (col("above.depth") + reach).alias("depth"),
        "above.ahead",
        "size",
    )
    descendant_counts = unresolved.groupBy(col("ahead").alias("node")).agg(
        F.sum("size").alias("below")
    )
    return (
        advanced.unionByName(nodes.where(col("ahead").isNull()))
        .join(descendant_counts, "node", "left")
        .withColumn("size", col("size") + or_zero("below"))
        .drop("below")
    )


def _run_pointer_jumping(
    nodes: DataFrame, double: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Apply `double` until only nodes in or below a cycle have a non-null `ahead` pointer."""
    is_unresolved = col("ahead").isNotNull()
    step = save_step(nodes, is_unresolved)
    reach = 1
    previous_count = None
    # Each iteration resolves at least one node, unless only nodes in or below a cycle remain.
    while step.count not in (0, previous_count):
        previous_count = step.count
        step = save_step(double(step.rows, reach), is_unresolved, replaces=step)
        reach *= 2
    return step.rows


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the `root`, `depth` and number of `descendants` of each `node`.

    `parents` has one row per `node`, whose `parent` is another node or null. Nodes in or below a
    cycle are flagged as `looped` and have nulls in the other result columns.

    Pointer jumping takes a number of iterations logarithmic in the maximum depth, and stores one
    row per node, whereas a transitive closure would store one per node-ancestor pair.
    """
    initial_state = parents.select(
        "node",
        col("node").alias("root"),
        lit(0).alias("depth"),
        col("parent").alias("ahead"),
        lit(1).cast("long").alias("size"),
    )
    is_unresolved = col("ahead").isNotNull()
    return _run_pointer_jumping(initial_state, _pointer_jump_step).select(
        "node",
        when(~is_unresolved, col("root")).alias("root"),
        when(~is_unresolved, col("depth")).alias("depth"),
        when(~is_unresolved, col("size") - 1).alias("descendants"),
        is_unresolved.alias("looped"),
    )


def _propagate_shares_step(nodes: DataFrame, _reach: int) -> DataFrame:
    """Run one pointer-jumping iteration of the allocation.

    `received` is the amount allocated from ancestors up to and including `ahead`. `share` is the
    node's fraction of whatever `ahead` receives from its own ancestors.
    """
    ancestors = nodes.select(
        col("node").alias("ahead"), struct("received", "share", "ahead").alias("above")
    )
    advanced = skew_join(
        nodes.where(col("ahead").isNotNull()), ancestors, "ahead"
    ).withColumns(
        {
            "received": col("received") + col("share") * col("above.received"),
            "share": col("share") * col("above.share"),
            "ahead": col("above.ahead"),
        }
    )
    return advanced.drop("above").unionByName(nodes.where(col("ahead").isNull()))


def allocate_to_descendants(amounts: DataFrame) -> DataFrame:
    """Allocate amounts to leaf nodes, returning each `node`'s final `own` and `received` amounts.

    `amounts` has one row per `node`, with its `parent` and `own` amount. A node with children splits
    its own and received amounts equally among them. A node whose parent is missing is treated as a
    root. A node in or below a cycle keeps its own amount and receives nothing.
    """
    with materialized(amounts) as nodes:
        child_counts = nodes.groupBy(col("parent").alias("node")).agg(
            count("*").alias("children")
        )
        nodes = nodes.join(child_counts, "node", "left")
        parents = nodes.where("children > 0").selectExpr(
            "node AS parent",
            "node AS ahead",
            "own / children AS received",
            "1 / children AS share",
        )
        initial_state = skew_join(nodes, parents, "parent", "left").fillna(
            {"received": 0, "share": 0}
        )
        allocated = _run_pointer_jumping(
            initial_state.drop("parent"), _propagate_shares_step
        )
    return allocated.selectExpr(
        "node",
        "if(ahead IS NOT NULL OR children IS NULL, own, 0) AS own",
        "if(ahead IS NULL AND children IS NULL, received, 0) AS received",
    )
