"""Conversations from trees of replies, in DataFrame operations alone.

Self-joins double how far each message sees towards its root, so a tree of depth d takes log2(d) of
them. Leaves then know their whole branch's score and are ranked, and the chosen ones are unfolded
into paths through the same jumps. Texts stay out of all this, and are joined once at the end.

Those of a small tree are shuffled once, by tree. A large tree is joined by message instead, which
spreads it over many tasks, and only its chosen texts then come together.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    first,
    lag,
    length,
    lit,
    nanvl,
    row_number,
    sort_array,
    struct,
    when,
)

from stocktake.llm.chat_template import TURN_END, escape, turn_header
from stocktake.llm.columns import text_or_empty
from stocktake.operators.joins import skew_join
from stocktake.workspace import Scratch, materialize

_SMALL_TREE_ROWS = 512


def _node_key(message_id: str) -> Column:
    """A message's key. Inside a struct, null ids equal each other."""
    return struct("tree_id", col(message_id).alias("message_id"))


def _filter_reached_root(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, levels).where(col("up").isNull())


def _build_ancestor_levels(links: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """For k = 0, 1, ...: the nodes that were still climbing, each with the one 2 ** k steps `up`.

    `steps` and `total` count the messages passed and sum their scores. `up` is null once the root
    is among them. The climb ends when a join brings no node there, which leaves only cycles.
    """
    parent_id = col("parent_id").cast(links.schema["message_id"].dataType)
    messages = links.groupBy("tree_id", "message_id").agg(
        F.min(parent_id).alias("parent_id"),
        F.max(nanvl(col("score").cast("double"), lit(None))).alias("score"),
    )
    level = messages.select(
        _node_key("message_id").alias("node"),
        when(col("parent_id").isNotNull(), _node_key("parent_id")).alias("up"),
        lit(1).cast("long").alias("steps"),
        coalesce("score", lit(0.0)).alias("total"),
    )
    levels = []
    while True:
        level, count = scratch.save_measured(
            level, all=F.count("*"), climbing=F.count("up")
        )
        levels.append(level)
        if not count["climbing"] or (
            count["climbing"] == count["all"] and len(levels) > 1
        ):
            return levels
        climbing = level.where(col("up").isNotNull())
        above = climbing.unionByName(_filter_reached_root(levels)).toDF(
            "up", "next", "more_steps", "more"
        )
        level = skew_join(climbing, above, "up", "left").selectExpr(
            "node",
            "next AS up",
            "steps + coalesce(more_steps, 0) AS steps",
            "total + coalesce(more, 0) AS total",
        )


def select_top_branches(links: DataFrame, branches: int = 1) -> DataFrame:
    """The best `branches` root-to-leaf paths of each tree, with one row for each message on them.

    `links` has (tree_id, message_id, parent_id, score), and the result (tree_id, branch,
    branch_score, depth, message_id). Branches rank from 1 by the mean score of their messages;
    ties go to the longer, then to the smaller leaf id. A missing score counts as 0.

    A message whose parent is null or absent is a root. Messages on or below a cycle have no root,
    and are on no path. Rows that share both ids are one message, with their least parent and
    greatest score. A null tree or message id is an id like any other.
    """
    with Scratch() as scratch:
        levels = _build_ancestor_levels(links, scratch)
        parents = levels[0].selectExpr("up AS node", "true AS has_replies").distinct()
        best_first = Window.partitionBy("node.tree_id").orderBy(
            desc("branch_score"), desc("depth"), asc_nulls_last("node.message_id")
        )
        # An anti-join would be pushed into each level, and read all the parents for each.
        paths = (
            _filter_reached_root(levels)
            .join(parents, "node", "left")
            .where("has_replies IS NULL")
            .selectExpr("node", "total / steps AS branch_score", "steps - 1 AS depth")
            .withColumn("branch", row_number().over(best_first))
            .where(col("branch") <= branches)
        )
        for power in reversed(range(len(levels) - 1)):
            jumps = levels[power].select("node", "up")
            both = f"struct(node, depth), struct(up AS node, depth - {1 << power} AS depth)"
            paths = (
                skew_join(paths, jumps, "node", "left")
                .selectExpr("branch", "branch_score", f"inline(array({both}))")
                .where("depth >= 0")
            )
        return materialize(
            paths.select(
                "node.tree_id", "branch", "branch_score", "depth", "node.message_id"
            )
        )


def _partition_turns_by_tree(turns: DataFrame, paths: DataFrame) -> DataFrame:
    """Each branch's turns with their `depth`, partitioned so that formatting needs no shuffle."""
    by_branch = paths.repartition("tree").groupBy("tree", "branch")
    routes = by_branch.agg(
        first("branch_score").alias("branch_score"),
        sort_array(collect_list(struct("depth", "message")))["message"].alias("route"),
    )
    depth = array_position("route", col("message")) - 1
    return turns.join(routes, "tree").withColumn("depth", depth).where("depth >= 0")


def _format_turns(turns: DataFrame) -> DataFrame:
    """One row for each branch of the placed `turns`."""
    header = turn_header(col("role"))
    body = escape(col("text"))
    so_far = (
        Window.partitionBy("tree", "branch")
        .orderBy("depth", "role", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    end = F.sum(length(header) + col("length") + len(TURN_END)).over(so_far)
    measured = turns.withColumn("length", length(body).cast("long")).withColumn(
        "end", end
    )
    piece = struct("end", concat(header, body, lit(TURN_END)).alias("piece"))
    span = struct((col("end") - len(TURN_END) - col("length")).alias("start"), "length")
    is_trained = col("role") == "assistant"
    branches = measured.groupBy("tree", "branch").agg(
        first("branch_score").alias("branch_score"),
        array_join(sort_array(collect_list(piece))["piece"], "").alias("formatted"),
        sort_array(collect_list(when(is_trained, span))).alias("loss_spans"),
    )
    return branches.select(
        "tree.tree_id", "branch", "branch_score", "formatted", "loss_spans"
    )


def format_branches(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """One row for each branch of `choose_branches`, with its turns in the chat template.

    `messages` has (tree_id, message_id, role, text), and the result (tree_id, branch, branch_score,
    formatted, loss_spans). The spans (start, length), in code points from 0, cover the text of each
    ``assistant`` turn and nothing else. A null role or text is empty. Rows that share both ids are
    all turns, in order of role and text. A branch ends as one value, which must fit in a task.
    """
    keys = struct("tree_id").alias("tree"), struct("message_id").alias("message")
    paths = paths.select(*keys, "branch", "branch_score", "depth")
    turns = messages.select(
        *keys,
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    sizes = messages.groupBy("tree_id").count()
    large_trees = materialize(
        sizes.where(col("count") > _SMALL_TREE_ROWS).select(keys[0])
    )
    small, large = (
        [skew_join(side, large_trees, "tree", how) for side in (turns, paths)]
        for how in ("left_anti", "left_semi")
    )
    by_tree = _partition_turns_by_tree(*small)
    by_message = skew_join(*large, ["tree", "message"])
    return _format_turns(by_tree).unionByName(_format_turns(by_message))


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the best branches of (tree_id, message_id, parent_id, score, role, text) rows.

    See `choose_branches` and `format_branches`. Other columns are ignored.
    """
    return format_branches(select_top_branches(messages, branches), messages)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, formatted, loss_spans).

    A conversation is a tree in which each turn replies to the one before. Turn numbers may have
    gaps; a null one comes last. Rows with the same number are all kept, in order of role and text.
    Rows without a `conv_id` form one conversation. Other columns are ignored.
    """
    messages = conversations.selectExpr(
        "conv_id AS tree_id", "turn AS message_id", "role", "text"
    )
    in_order = Window.partitionBy("tree_id").orderBy(asc_nulls_last("message_id"))
    links = (
        messages.select("tree_id", "message_id")
        .distinct()
        .withColumns({"parent_id": lag("message_id").over(in_order), "score": lit(0.0)})
    )
    formatted = format_branches(select_top_branches(links), messages)
    return formatted.select(col("tree_id").alias("conv_id"), "formatted", "loss_spans")
