"""Near-duplicate detection by an exact Jaccard join of shingle sets with adaptive prefix filtering.

Identical texts are collapsed into one node. A join on minimal prefixes finds the pairs that share a
shingle early enough in both sets to still reach the required overlap. Each node also has an extended
prefix, whose length is chosen by estimated cost. A pair is verified only if the overlap of its
extended prefixes reaches the smaller of the two nodes' required match counts.

A large group of near duplicates would still generate a quadratic number of pairs. To avoid this,
nodes are scheduled as pivots over several passes, starting with a few per shingle and growing
geometrically. A pair is evaluated when its earlier node is a pivot, unless the two are already
connected. Every node is eventually scheduled, so no edge that would change a group is missed.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sha2,
    size,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from stocktake.llm.columns import text_or_empty, unique_column_name
from stocktake.llm.shingle_sets import build_shingle_sets
from stocktake.operators.components import contract_to_stars
from stocktake.operators.joins import skew_join
from stocktake.workspace import Scratch, materialize

_FIRST_PIVOTS = 4
_PIVOT_GROWTH = 32
_PIVOTS_PER_ROW = 64


def _text_hash() -> Column:
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def _build_prefix_nodes(sets: DataFrame) -> DataFrame:
    """Return the nodes that could have a match, with their minimal `prefix` and pivot order `turn`.

    `turn` is uniform in [0, `crowd`), so about t of the nodes containing a given shingle have a
    `turn` below t.
    """
    uniform = pmod(xxhash64("text_key", lit("turn")), lit(1 << 40)) / (1 << 40)
    return sets.where(col("prefix") > 0).select(
        "node",
        "size",
        (uniform * col("crowd")).alias("turn"),
        size("shared").alias("n_shared"),
        expr("slice(shared, 1, int(prefix - matches + 1)) AS prefix"),
    )


def _select_representatives(nodes: DataFrame) -> DataFrame:
    """Select nodes that rank first by shared-shingle ratio for every shingle in their prefix.

    Edited copies are more similar to such a text than to each other, making it the best first pivot.
    """
    score = expr(
        "struct(n_shared / size AS typicality, node, size(prefix) AS shingles) AS claim"
    )
    scores = nodes.select(score, explode("prefix").alias("shingle"))
    top_nodes = (
        scores.groupBy("shingle").agg(F.max("claim").alias("claim")).select("claim.*")
    )
    top_counts = top_nodes.groupBy("node", "shingles").count()
    return top_counts.where("count = shingles").selectExpr("node", "0D AS first_turn")


def _build_prefix_index(
    nodes: DataFrame, representatives: DataFrame, share: Fraction
) -> DataFrame:
    """Build an inverted index with one row per node and prefix shingle.

    Each node starts as its own `component`. `room` is the size of the largest set that could match
    the node if this were their first shared shingle.
    """
    nodes = nodes.join(representatives, "node", "left").withColumn(
        "turn", least("turn", "first_turn")
    )
    entries = nodes.select("*", posexplode("prefix").alias("place", "shingle"))
    numer, denom = (share / (1 + share)).as_integer_ratio()
    max_match_size = f"(n_shared - place) * {denom}L div {numer} - size AS room"
    return entries.selectExpr(
        "shingle", "turn", "node", "size", max_match_size, "node AS component"
    )


def _generate_candidate_pairs(
    entries: DataFrame, pivot_cutoff: float, share: Fraction
) -> DataFrame:
    """Generate pairs of nodes in different components that can reach the required `overlap`.

    Only nodes with a `turn` below `pivot_cutoff` are used as pivots.
    """
    # Group pivots by component so the join can skip same-component pivots in one comparison.
    pivots = (
        entries.where(col("turn") < pivot_cutoff)
        .groupBy("shingle", "component", floor(col("turn") / _PIVOTS_PER_ROW))
        .agg(
            collect_list(struct("turn", "node", "size", "room")).alias("pivots"),
            F.min("size").alias("least_size"),
            F.max("room").alias("most_room"),
        )
        .selectExpr(
            "shingle",
            "component AS pivot_component",
            "pivots",
            "least_size",
            "most_room",
        )
    )
    join_filter = expr(
        "component != pivot_component AND least_size <= room AND size <= most_room"
    )
    pivot_filter = (
        "(p.turn, p.node) < (turn, node) AND p.size <= room AND size <= p.room"
    )
    numer, denom = (share / (1 + share)).as_integer_ratio()
    min_overlap = (
        f"({numer} * (size + pivot.size) + {denom - 1}) div {denom} AS overlap"
    )
    return (
        skew_join(entries, pivots, "shingle", where=join_filter)
        .withColumn("pivot", expr(f"explode(filter(pivots, p -> {pivot_filter}))"))
        .selectExpr(
            "node", "component", "pivot.node AS pivot", "pivot_component", min_overlap
        )
        .distinct()
    )


def _filter_pairs(
    pairs: DataFrame, sets: DataFrame, fields: str, condition: str
) -> DataFrame:
    """Filter pairs by a SQL condition on `a` (pivot) and `b` (node), structs of the sets' `fields`."""
    lookup = sets.where(col("prefix") > 0).selectExpr("node", f"struct({fields})")
    with_pivot = skew_join(pairs, lookup.toDF("pivot", "a"), "pivot")
    return (
        skew_join(with_pivot, lookup.toDF("node", "b"), "node")
        .where(condition)
        .drop("a", "b")
    )


def _candidates(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Keep pairs whose extended prefixes share enough shingles, without shuffling the full sets."""
    fields = (
        "matches, size(shared) AS n_shared, slice(shared, 1, int(prefix)) AS prefix"
    )
    min_matches = "least(a.matches, b.matches)"
    prefixes = (
        f"slice({side}.prefix, 1, int({side}.n_shared - overlap + {min_matches}))"
        for side in "ab"
    )
    prefix_filter = f"size(array_intersect({', '.join(prefixes)})) >= {min_matches}"
    return _filter_pairs(pairs, sets, fields, prefix_filter)


def _links(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """Return component edges (high, low) for the candidates that have the required overlap."""
    overlap_filter = "size(array_intersect(a.shared, b.shared)) >= overlap"
    return _filter_pairs(candidates, sets, "shared", overlap_filter).select(
        greatest("component", "pivot_component").alias("high"),
        least("component", "pivot_component").alias("low"),
    )


def _relabel_components(rows: DataFrame, stars: DataFrame) -> DataFrame:
    component_map = stars.select(col("high").alias("component"), "low")
    joined = skew_join(rows, component_map, "component", "left")
    return joined.withColumn("component", coalesce("low", "component")).drop("low")


def _filter_unresolved_entries(entries: DataFrame) -> DataFrame:
    """Keep entries that pass the size filter and whose shingle spans multiple components.

    Adds `strays`, the number of the shingle's entries outside its largest component.
    """
    # The smaller node of a matching pair always satisfies size <= room.
    by_component = entries.groupBy("shingle", "component").agg(
        count("*").alias("holders"),
        F.min(when(col("size") <= col("room"), col("size"))).alias("least_size"),
        F.max("room").alias("most_room"),
    )
    shingle_stats = by_component.groupBy("shingle").agg(
        (F.sum("holders") - F.max("holders")).alias("strays"),
        F.min("least_size").alias("least_size"),
        F.max("most_room").alias("most_room"),
    )
    size_filter = expr("least_size <= room AND size <= most_room")
    joined = skew_join(
        entries, shingle_stats.where("strays > 0"), "shingle", where=size_filter
    )
    return joined.drop("least_size", "most_room")


def _find_components(sets: DataFrame, share: Fraction, scratch: Scratch) -> DataFrame:
    """Return each `text_key` with its `size` and connected `component` at threshold `share`."""
    nodes = sets.select("text_key", "size", col("node").alias("component"))
    prefixes = _build_prefix_nodes(sets)
    entries = _build_prefix_index(
        prefixes, scratch.save(_select_representatives(prefixes)), share
    )
    pivot_cutoff = _FIRST_PIVOTS
    while True:
        candidates, candidate_stats = scratch.save_measured(
            _candidates(_generate_candidate_pairs(entries, pivot_cutoff, share), sets),
            rows=count("*"),
        )
        entries = entries.where(col("turn") >= pivot_cutoff)
        if candidate_stats["rows"]:
            stars = scratch.adopt(
                contract_to_stars(scratch.save(_links(candidates, sets)))
            )
            nodes = _relabel_components(nodes, stars)
            entries = _relabel_components(entries, stars)
        if pivot_cutoff == math.inf:
            return nodes
        entries, entry_stats = scratch.save_measured(
            _filter_unresolved_entries(entries),
            turn=F.min("turn"),
            strays=avg("strays"),
        )
        if entry_stats["turn"] is None:
            return nodes
        # Every unresolved pair has a node outside its shingle's largest component. When there are
        # few such nodes, processing all remaining pivots at once is cheaper than an extra pass.
        is_last_pass = entry_stats["strays"] <= _FIRST_PIVOTS * _PIVOT_GROWTH
        pivot_cutoff = (
            math.inf
            if is_last_pass
            else max(pivot_cutoff * _PIVOT_GROWTH, entry_stats["turn"] + 1)
        )
        entries = entries.drop("strays")


def _assign_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return each row's `doc_id`, `text_key` and `size`, plus its group's `first` id and key."""
    min_similarity = Fraction(str(threshold)).limit_denominator(10**6)
    if not 0 < min_similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    texts = docs.select(
        col("doc_id").cast("long"),
        _text_hash().alias("text_key"),
        text_or_empty().alias("text"),
    )
    with Scratch() as scratch:
        doc_keys, totals = scratch.save_measured(
            texts.select("doc_id", "text_key", octet_length("text").alias("bytes")),
            bytes=F.sum(col("bytes") + length("text_key")),
        )
        sets = build_shingle_sets(
            texts.drop("doc_id"),
            totals["bytes"] or 0,
            shingle_words,
            min_similarity,
            block_bytes,
        )
        sets = scratch.save(sets.withColumn("node", monotonically_increasing_id()))
        members = skew_join(
            doc_keys.drop("bytes"),
            _find_components(sets, min_similarity, scratch),
            "text_key",
        )
        members = scratch.save(members)

        sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
        canonical_docs = members.groupBy("component").agg(
            F.min(sort_key).alias("first")
        )
        canonical_key = when(col("size") > 0, col("first")).otherwise(sort_key)
        grouped = skew_join(members, canonical_docs, "component").withColumn(
            "first", canonical_key
        )
        return materialize(grouped.drop("component"))


def find_near_duplicate_groups(docs: DataFrame, **options: float) -> DataFrame:
    """Return one (doc_id, n_shingles, component_id) row for each row of `docs` (doc_id, text).

    Text is split on ASCII whitespace, with A-Z lowercased. Its shingle set contains the distinct
    runs of `shingle_words` (default 5) words; a shorter text forms a single shingle. Two texts are
    connected if their sets have a Jaccard similarity of at least `threshold` (default 0.75), and
    `component_id` is the smallest id in the connected component. Shingles are compared by 64-bit
    hash, and each task processes about `block_bytes` of text at a time.

    Null or blank text has an empty set and matches nothing, not even identical text. Rows with the
    same id are treated as separate documents. Rows with a null id are matched normally, and a group
    containing only such rows has a null `component_id`. Other columns are ignored.
    """
    return _assign_duplicate_groups(docs, **options).select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicate_groups` group, unchanged.

    Ties are broken by text hash. If several rows have the same id and text, only one is kept.
    """

    def build_row_key(doc_id: Column, text_key: Column) -> Column:
        return concat_ws(":", doc_id.cast("long"), F.hex(text_key))

    key_col = unique_column_name(docs, "row_key")
    canonical_docs = _assign_duplicate_groups(docs, **options).select("first.*")
    canonical_keys = canonical_docs.select(
        build_row_key(col("doc_id"), col("text_key")).alias(key_col)
    ).distinct()
    keyed_docs = docs.withColumn(
        key_col, build_row_key(col("doc_id"), _text_hash())
    ).dropDuplicates([key_col])
    return keyed_docs.join(canonical_keys, key_col).drop(key_col)
