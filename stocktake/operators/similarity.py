"""Set similarity self-join using MinHash LSH (Broder 1997; Indyk and Motwani 1998)."""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    bool_and,
    call_function,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from stocktake.operators.joins import skew_join
from stocktake.operators.numbering import add_group_row_numbers
from stocktake.workspace import Scratch, materialize

# Approximate number of rows per shard when grouping an owner's members.
_SHARD = 100_000

# Buckets with more sets than this are considered for splitting before pairs are generated.
_CROWD = 32

# Owners of identical sets are paired in tiles of about _TILE x _TILE owners.
_TILE = 512

# Number of 64-bit words in a set's parity bitmap, used to prune pairs without reading members.
_PARITY_WORDS = 4

# Columns holding the 128-bit hash that identifies a member.
_MEMBER_COLUMNS = ["hash", "check"]


def _meets_threshold(part: Column, whole: Column, threshold: Fraction) -> Column:
    return part * threshold.denominator >= whole * threshold.numerator


def _distinct_members(
    rows: DataFrame, owner: str, member: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Hash and deduplicate each owner's members, colocating them for partial aggregation."""
    hashed = rows.select(
        col(owner).alias("owner"),
        *(
            xxhash64(lit(seed), *member).alias(name)
            for seed, name in enumerate(_MEMBER_COLUMNS)
        ),
    )
    shard_counts = hashed.groupBy("owner").agg(
        ceil(count("*") / _SHARD).alias("shards")
    )
    return (
        hashed.join(
            scratch.save(shard_counts.where(col("shards") > 1)), "owner", "left"
        )
        .select("owner", pmod("hash", "shards").alias("shard"), *_MEMBER_COLUMNS)
        .groupBy("owner", "shard")
        .agg(collect_set(struct(*_MEMBER_COLUMNS)).alias("members"))
        .select("owner", inline("members"))
    )


def _lsh_buckets(members: DataFrame, bands: int, band_width: int) -> DataFrame:
    """Return one row per `set` and band, with the band's MinHash values hashed into `bucket`."""
    minhashes = (F.min(xxhash64("seed", lit(i))) for i in range(band_width))
    return (
        members.withColumn("band", explode(sequence(lit(1), lit(bands))))
        .withColumn("seed", xxhash64("hash", "band"))
        .groupBy("set", "band")
        .agg(xxhash64(*minhashes).alias("bucket"))
        .drop("band")
    )


def _ceil_fraction(size: Column, share: Fraction) -> Column:
    """Return ceil(size * share) using integer arithmetic."""
    scaled = size * share.numerator + (share.denominator - 1)
    return call_function("div", scaled, lit(share.denominator))


def _remaining_skips(share: Fraction) -> Column:
    """Return how many more members a set can skip and still match the fraction `share` of them."""
    skipped = col("position") - col("matched")
    return col("size") - _ceil_fraction(col("size"), share) - skipped


def _can_match_larger_set(threshold: Fraction) -> Column:
    return _remaining_skips(2 * threshold / (1 + threshold)) >= 0


def _bucket_stats(
    entries: DataFrame, threshold: Fraction, *group_cols: str
) -> DataFrame:
    """Compute each bucket's set count, number of pairs to compare, and whether to try a split."""
    set_count = count("*")
    pair_count = (set_count - 1) * count_if(_can_match_larger_set(threshold)).cast(
        "double"
    )
    needs_matches = bool_and(col("matched") < _ceil_fraction(col("size"), threshold))
    should_split = (
        (set_count > _CROWD)
        & needs_matches
        & (F.sum(_remaining_skips(threshold) + 1) < pair_count)
    )
    return entries.groupBy(*group_cols, "bucket").agg(
        set_count.alias("occupants"),
        pair_count.alias("pairs"),
        should_split.alias("crowded"),
    )


def _rank_members_by_rarity(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Number each set's members in a shared global order: ascending frequency within `sets`."""
    set_members = skew_join(members, sets.select("set").distinct(), "set")
    frequencies = set_members.groupBy(_MEMBER_COLUMNS).agg(count("*").alias("holders"))
    ranked = add_group_row_numbers(
        skew_join(set_members, frequencies, _MEMBER_COLUMNS),
        ["set"],
        ["holders", *_MEMBER_COLUMNS],
    )
    return ranked.select("set", "position", "hash")


def _split_buckets(
    oversized: DataFrame,
    ranked_members: DataFrame,
    threshold: Fraction,
    scratch: Scratch,
) -> DataFrame:
    """Split buckets on the next member their sets share, without losing any similar pair.

    This is prefix filtering (Chaudhuri et al. 2006): similar sets differ in few members, so their
    next shared member is among the next few of each. Rare members come first because they fall
    outside the common subset that makes a bucket oversized. A bucket is left unsplit unless its
    sub-buckets are cheaper to process, which they are not if all its sets really are similar.
    """
    position = col("position")
    next_positions = explode(
        sequence(position + 1, position + 1 + _remaining_skips(threshold))
    )
    child_entries = scratch.save(
        skew_join(
            oversized.withColumn("position", next_positions),
            ranked_members,
            ["set", "position"],
        )
        .withColumnsRenamed({"bucket": "parent", "pairs": "parent_pairs"})
        .withColumns(
            {"bucket": xxhash64("parent", "hash"), "matched": col("matched") + 1}
        )
        .drop("hash", "occupants", "crowded")
    )
    child_stats = scratch.save(
        _bucket_stats(child_entries, threshold, "parent", "parent_pairs")
    )
    parents_to_split = (
        child_stats.groupBy("parent", "parent_pairs")
        .agg(F.sum(col("pairs") + col("occupants")).alias("cost"))
        .where("cost < parent_pairs")
        .select("parent")
    )
    unsplit = skew_join(
        oversized, parents_to_split.toDF("bucket"), "bucket", "left_anti"
    )
    child_buckets = skew_join(
        child_stats.where("pairs > 0"), parents_to_split, "parent", "left_semi"
    )
    split = skew_join(
        child_entries, child_buckets.drop("parent", "parent_pairs"), "bucket"
    )
    return unsplit.withColumn("crowded", lit(False)).unionByName(
        split.select(unsplit.columns)
    )


def _suffix_columns(rows: DataFrame, suffix: str, *shared: str) -> DataFrame:
    return rows.toDF(
        *(name if name in shared else f"{name}_{suffix}" for name in rows.columns)
    )


def _split_oversized_buckets(
    bucketed_sets: DataFrame, members: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Split oversized buckets while that lowers the cost; return entries of buckets with pairs.

    `matched` counts the members an entry has matched with its bucket, and `position` is the
    position of the last match within the entry's set.
    """
    zero = lit(0).cast("long")
    entries = bucketed_sets.withColumns({"position": zero, "matched": zero})
    entries = skew_join(
        entries, _bucket_stats(entries, threshold).where("pairs > 0"), "bucket"
    )
    finalized, ranked_members = [], None
    while True:
        entries, metrics = scratch.save_measured(entries, crowded=count_if("crowded"))
        finalized.append(
            entries.where("NOT crowded").drop("occupants", "pairs", "crowded")
        )
        if not metrics["crowded"]:
            return reduce(DataFrame.unionByName, finalized)
        if ranked_members is None:
            ranked_members = scratch.save(
                _rank_members_by_rarity(entries.where("crowded"), members)
            )
        entries = _split_buckets(
            entries.where("crowded"), ranked_members, threshold, scratch
        )


def _candidates(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs within each bucket that pass the size, position and parity filters.

    Each member flips one bit of its set's `parity`, so the Hamming distance between two parities
    is a lower bound on the size of the sets' symmetric difference.
    """
    smaller = _suffix_columns(
        entries.where(_can_match_larger_set(threshold)), "a", "bucket"
    )
    total_size = col("size_a") + col("size_b")
    min_overlap = _ceil_fraction(total_size, threshold / (1 + threshold))
    hamming_terms = (
        f"bit_count(parity_a[{word}] ^ parity_b[{word}])"
        for word in range(_PARITY_WORDS)
    )
    is_candidate = (
        expr("size_a < size_b OR size_a = size_b AND set_a < set_b")
        & (
            expr("matched_a + least(size_a - position_a, size_b - position_b)")
            >= min_overlap
        )
        & (expr(" + ".join(hamming_terms)) <= total_size - 2 * min_overlap)
    )
    pairs = skew_join(
        smaller, _suffix_columns(entries, "b", "bucket"), "bucket", where=is_candidate
    )
    output_cols = (
        f"{name}_{side}" for side in "ab" for name in ("set", "size", "tiles")
    )
    return pairs.select(*output_cols).distinct()


def _verified(
    candidates: DataFrame, members: DataFrame, threshold: Fraction, any_huge: bool
) -> DataFrame:
    """Compute each candidate pair's exact overlap and keep the pairs that meet `threshold`.

    Regular sets are intersected as arrays; pairs with a huge set use a join on their members.
    """
    regular_pairs = candidates.where(~_has_huge_set())
    set_ids = regular_pairs.select(
        explode(array("set_a", "set_b")).alias("set")
    ).distinct()
    member_arrays = (
        skew_join(members, set_ids, "set", "left_semi")
        .groupBy("set")
        .agg(
            collect_list(concat_ws(" ", *map(F.hex, _MEMBER_COLUMNS))).alias("members")
        )
    )
    joined = skew_join(
        skew_join(regular_pairs, _suffix_columns(member_arrays, "a"), "set_a"),
        _suffix_columns(member_arrays, "b"),
        "set_b",
    )
    intersection_size = F.size(array_intersect("members_a", "members_b")).cast("long")
    overlaps = joined.select(*candidates.columns, intersection_size.alias("shared"))
    if any_huge:
        huge_pairs = candidates.where(_has_huge_set())
        left_members = skew_join(
            huge_pairs, _suffix_columns(members, "a", *_MEMBER_COLUMNS), "set_a"
        )
        shared_members = skew_join(
            left_members,
            _suffix_columns(members, "b", *_MEMBER_COLUMNS),
            ["set_b", *_MEMBER_COLUMNS],
        )
        overlaps = overlaps.union(shared_members.groupBy(*candidates.columns).count())
    union_size = col("size_a") + col("size_b") - col("shared")
    return overlaps.where(
        _meets_threshold(col("shared"), union_size, threshold)
    ).withColumn("similarity", col("shared") / union_size)


def _has_huge_set() -> Column:
    return greatest("size_a", "size_b") > _SHARD


def _group_identical_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Compute each owner's `size` and `parity`, and give identical sets one canonical `set` ID."""
    bit_mask = expr("shiftleft(1L, int(hash & 63))")
    word_index = pmod("check", lit(_PARITY_WORDS))
    parity = (
        bit_xor(when(word_index == i, bit_mask).otherwise(0))
        for i in range(_PARITY_WORDS)
    )
    summaries = members.groupBy("owner").agg(
        count("*").alias("size"),
        array(*parity).alias("parity"),
        struct(*map(bit_xor, _MEMBER_COLUMNS)).alias("fingerprint"),
    )
    summaries = summaries.where(col("size") >= min_size)
    canonical_sets = summaries.groupBy("fingerprint").agg(
        F.min("owner").alias("set"), ceil(count("*") / _TILE).alias("tiles")
    )
    return skew_join(summaries, canonical_sets, "fingerprint").drop("fingerprint")


def _expand_to_owner_pairs(
    set_pairs: DataFrame, owners: DataFrame, num_partitions: int
) -> DataFrame:
    """Expand set pairs into owner pairs, spreading large expansions across `num_partitions`."""
    pairs = set_pairs
    for side in "ab":
        tiles = sequence(lit(0).cast("long"), col(f"tiles_{side}") - 1)
        pairs = pairs.withColumn(f"tile_{side}", explode(tiles))
        # Repartition explicitly: AQE would size partitions by the small input, not the large output.
        join_keys = [f"set_{side}", f"tile_{side}"]
        left, right = (
            df.repartition(num_partitions, *join_keys)
            for df in (pairs, _suffix_columns(owners, side))
        )
        pairs = left.join(right, join_keys)
    is_unique_pair = (col("set_a") != col("set_b")) | (col("owner_a") < col("owner_b"))
    return pairs.where(is_unique_pair).select(
        least("owner_a", "owner_b").alias("owner_a"),
        greatest("owner_a", "owner_b").alias("owner_b"),
        "shared",
        "similarity",
    )


def find_similar_sets(
    rows: DataFrame,
    owner: str,
    member: Sequence[str],
    threshold: Fraction,
    min_size: int = 1,
    bands: int = 24,
    band_width: int = 6,
) -> DataFrame:
    """Return pairs `owner_a` < `owner_b` whose sets have a Jaccard `similarity` >= `threshold`.

    `shared` and `similarity` are exact, and identical sets are always found. A pair of similarity s
    is missed with probability (1 - s^band_width)^bands: 0.07 percent at 0.8 with the defaults.

    To limit skew, huge sets are sharded, and owners with identical sets are searched and verified
    as one `set`, identified by the smallest owner. Buckets that are still oversized are split.
    """
    with Scratch() as scratch:
        members = scratch.save(_distinct_members(rows, owner, member, scratch))
        owners, owner_metrics = scratch.save_measured(
            _group_identical_sets(members, min_size), tiled=count_if(col("tiles") > 1)
        )
        sets = owners.where(col("owner") == col("set")).drop("owner")

        members = members.withColumnRenamed("owner", "set")
        bucketed_sets = _lsh_buckets(members, bands, band_width).join(sets, "set")
        candidates, candidate_metrics = scratch.save_measured(
            _candidates(
                _split_oversized_buckets(bucketed_sets, members, threshold, scratch),
                threshold,
            ),
            huge=count_if(_has_huge_set()),
        )
        similar_pairs = _verified(
            candidates, members, threshold, candidate_metrics["huge"] > 0
        )
        identical_pairs = sets.select(
            *(
                col(name).alias(f"{name}_{side}")
                for side in "ab"
                for name in ("set", "tiles")
            ),
            col("size").alias("shared"),
            lit(1.0).alias("similarity"),
        )
        set_pairs = materialize(
            identical_pairs.unionByName(similar_pairs.select(identical_pairs.columns))
        )
        tile = pmod(xxhash64("owner"), "tiles").alias("tile")
        tiled_owners = materialize(owners.select("owner", "set", tile))
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        owner_metrics["tiled"] // _TILE,
    )
    return _expand_to_owner_pairs(set_pairs, tiled_owners, num_partitions)
