"""Approximate nearest-neighbour search by inner product, using multiprobe cross-polytope LSH.

Vectors and queries are shuffled by hash table cell and ranked exactly within each cell, then each
query's top results are merged. Oversized cells are split into tiles of bounded size. The number of
probes is tuned by measuring recall against exact results for a sample of the queries.

Each pass searches only a few tables, so only that many copies of the vectors are on disk at once.
A query's k-th best score so far is carried into the next pass to prune lower-scoring candidates.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    xxhash64,
)

from stocktake.llm.arrays import flat_lists, list_array, run_start_mask
from stocktake.llm.columns import chunked_udf
from stocktake.llm.cross_polytope import CrossPolytopeLSH
from stocktake.operators.joins import skew_join
from stocktake.workspace import Scratch, materialize

_BUCKET_ROWS = 256
_TILE_ROWS = 2048
_QUERY_BATCH_SIZE = 256
_MAX_PROBES = 128
_HASH_CHUNK_SIZE = 1 << 17

_CANDIDATE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one (vec_id, embedding) row for each id that has a finite, non-zero vector."""
    is_float32 = dict(vectors.select("embedding").dtypes)["embedding"] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        vectors.select(col("vec_id").cast("long"), embedding)
        .where(
            col("vec_id").isNotNull()
            & is_finite
            & exists("embedding", lambda x: x != 0)
        )
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    values, offsets = flat_lists(embeddings)
    matrix = np.zeros((len(embeddings), dimension))
    matrix[np.arange(dimension) < np.diff(offsets)[:, None]] = values
    return matrix


def _top_k_in_tile(
    queries: pa.Table, rows: pa.Table, dimension: int, k: int
) -> pa.Table:
    """Return each query's top `k` rows in one tile, excluding those clearly below its `floor`.

    Rounding in the matrix product depends on the tile, so the product only selects candidates.
    Their final scores are summed in component order, which makes them independent of the tiling.
    """
    vec_ids = rows["vec_id"].to_numpy()
    vec_matrix = _to_matrix(rows["embedding"], dimension).T.copy()
    results = [_CANDIDATE_SCHEMA.empty_table()]
    for batch in queries.to_batches(_QUERY_BATCH_SIZE) if len(rows) else []:
        query_ids = batch["vec_id"].to_numpy()
        query_matrix = _to_matrix(batch["embedding"], dimension)
        not_self = query_ids[:, None] != vec_ids
        approx_scores = np.where(not_self, query_matrix @ vec_matrix, -np.inf)
        kth = max(len(vec_ids) - k, 0)
        tolerance = (
            1e-15 * dimension * (np.abs(query_matrix) @ np.abs(vec_matrix).max(axis=1))
        )
        score_floor = batch["floor"].fill_null(-math.inf).to_numpy()
        cutoff = (
            np.maximum(np.partition(approx_scores, kth, axis=1)[:, kth], score_floor)
            - tolerance
        )
        query_idx, row_idx = np.nonzero(not_self & ~(approx_scores < cutoff[:, None]))

        scores = np.zeros(len(query_idx))
        for query_component, vec_component in zip(query_matrix.T, vec_matrix):
            scores += query_component[query_idx] * vec_component[row_idx]
        order = np.lexsort((vec_ids[row_idx], -scores, query_idx))
        positions = np.arange(len(query_idx))
        top = order[
            positions - np.maximum.accumulate(positions * run_start_mask(query_idx)) < k
        ]
        results.append(
            pa.table(
                [query_ids[query_idx[top]], vec_ids[row_idx[top]], scores[top]],
                _CANDIDATE_SCHEMA,
            )
        )
    return pa.concat_tables(results)


def _candidates(
    queries: DataFrame, rows: DataFrame, dimension: int, k: int
) -> DataFrame:
    """Return each query's top `k` candidates from every tile of rows in the same `cell`.

    Both inputs carry their cell's tile counts in `query_tiles` and `row_tiles`; null means one.
    """

    def group_by_tile(
        df: DataFrame, tile_col: str, other_tile_col: str, *extra_cols: str
    ) -> GroupedData:
        n_tiles, n_other_tiles = (
            greatest(f"{name}s", lit(1)) for name in (tile_col, other_tile_col)
        )
        return (
            df.withColumn(tile_col, pmod(xxhash64("vec_id"), n_tiles))
            .withColumn(
                other_tile_col,
                explode(sequence(lit(0).cast("long"), n_other_tiles - 1)),
            )
            .select(
                "cell", "query_tile", "row_tile", "vec_id", "embedding", *extra_cols
            )
            .groupBy("cell", "query_tile", "row_tile")
        )

    def rank_tile(tile_queries: pa.Table, tile_rows: pa.Table) -> pa.Table:
        return _top_k_in_tile(tile_queries, tile_rows, dimension, k)

    return (
        group_by_tile(queries, "query_tile", "row_tile", "floor")
        .cogroup(group_by_tile(rows, "row_tile", "query_tile"))
        .applyInArrow(rank_tile, "query_id long, vec_id long, score double")
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Rank and deduplicate the candidates, keeping the top `k` for each query."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        candidates.withColumn("rank", dense_rank().over(rank_window))
        .where(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
        .distinct()
    )


def _with_default_score_floor(queries: DataFrame) -> DataFrame:
    return queries.withColumn("floor", lit(-math.inf))


def _find_oversized_cells(queries: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the cells that are too large for one tile, with the tile count for each side."""
    query_cells = queries.selectExpr("explode(cells) AS cell", "1 AS asks")
    all_cells = query_cells.union(rows.selectExpr("explode(cells)", "0"))
    tile_counts = all_cells.groupBy("cell").agg(
        ceil(F.sum("asks") / _TILE_ROWS).alias("query_tiles"),
        ceil(F.sum(1 - col("asks")) / _TILE_ROWS).alias("row_tiles"),
    )
    return tile_counts.where("query_tiles > 1 OR row_tiles > 1")


def _rank_within_cells(
    queries: DataFrame,
    rows: DataFrame,
    index: CrossPolytopeLSH,
    k: int,
    tables_per_pass: int,
    scratch: Scratch,
) -> DataFrame:
    """Return each query's top `k` among the rows that share one of its `cells`."""
    oversized_cells = scratch.save(_find_oversized_cells(queries, rows))

    def explode_cells(df: DataFrame, first_table: int) -> DataFrame:
        in_pass = shiftright("cell", index.bits).between(
            first_table, first_table + tables_per_pass - 1
        )
        exploded = df.withColumn("cell", explode("cells")).drop("cells").where(in_pass)
        return skew_join(exploded, oversized_cells, "cell", "left")

    def search(pass_queries: DataFrame, first_table: int) -> DataFrame:
        inputs = explode_cells(pass_queries, first_table), explode_cells(
            rows, first_table
        )
        return _candidates(*inputs, index.dimension, k)

    top_k = scratch.save(_rank_top_k(search(_with_default_score_floor(queries), 0), k))
    for first_table in range(tables_per_pass, index.tables, tables_per_pass):
        score_floors = top_k.where(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        candidates = search(queries.join(score_floors, "vec_id", "left"), first_table)
        top_k = scratch.save(_rank_top_k(candidates.unionByName(top_k.drop("rank")), k))
    return top_k


def _rank_brute_force(
    queries: DataFrame, rows: DataFrame, dimension: int, k: int
) -> DataFrame:
    cell_cols = {
        "cell": lit(0),
        "query_tiles": lit(math.ceil(queries.count() / _TILE_ROWS)),
        "row_tiles": lit(math.ceil(rows.count() / _TILE_ROWS)),
    }
    queries = _with_default_score_floor(queries).withColumns(cell_cols)
    rows = rows.withColumns(cell_cols)
    return _rank_top_k(_candidates(queries, rows, dimension, k), k)


def _materialize_inputs(
    queries: DataFrame, vectors: DataFrame, k: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame, int, int]:
    """Return the valid queries and vectors, their maximum dimension, and the vector count."""
    if k < 1:
        raise ValueError("at least one neighbour must be asked for")
    metrics = {"rows": count("*"), "length": F.max(size("embedding"))}
    queries, query_stats = scratch.save_measured(
        _filter_valid_vectors(queries), **metrics
    )
    rows, vector_stats = scratch.save_measured(
        _filter_valid_vectors(vectors), **metrics
    )
    return (
        queries,
        rows,
        max(query_stats["length"] or 1, vector_stats["length"] or 1),
        vector_stats["rows"],
    )


def tune_probes(
    tables: CrossPolytopeLSH,
    queries: np.ndarray,
    query_idx: np.ndarray,
    neighbours: np.ndarray,
    recall: float,
) -> tuple[CrossPolytopeLSH, int]:
    """Return the tables with the most hash bits, and the fewest probes, that reach `recall`.

    Row i of `neighbours` is a true neighbour of query `query_idx[i]`. Tables with few enough buckets
    are probed exhaustively, so the search always terminates.
    """
    while len(neighbours):
        hits = (
            tables.probes(queries, _MAX_PROBES)[query_idx]
            == tables.cells(neighbours)[:, :, None]
        )
        meets_recall = (
            np.logical_or.accumulate(hits.any(axis=1), axis=1).mean(axis=0) >= recall
        )
        if meets_recall.any():
            return tables, int(meets_recall.argmax()) + 1
        tables = tables._replace(bits=tables.bits - 1)
    return tables, 1


def _calibrate_tables(
    tables: CrossPolytopeLSH, sample: DataFrame, rows: DataFrame, k: int, recall: float
) -> tuple[CrossPolytopeLSH, int]:
    ground_truth = _rank_brute_force(sample, rows, tables.dimension, k)
    neighbours = (
        rows.join(broadcast(ground_truth), "vec_id")
        .select("query_id", "embedding")
        .toArrow()
    )
    queries = sample.toArrow().sort_by("vec_id")
    return tune_probes(
        tables,
        _to_matrix(queries["embedding"], tables.dimension),
        np.searchsorted(
            queries["vec_id"].to_numpy(), neighbours["query_id"].to_numpy()
        ),
        _to_matrix(neighbours["embedding"], tables.dimension),
        recall,
    )


def _hash_to_cells(tables: CrossPolytopeLSH, n_probes: int | None = None) -> Column:
    """Return the cells a vector is indexed in or, if `n_probes` is given, the cells to probe."""

    def hash_vectors(embeddings: pa.Array) -> pa.Array:
        vectors = _to_matrix(embeddings, tables.dimension)
        cells = (
            tables.cells(vectors)
            if n_probes is None
            else tables.probes(vectors, n_probes)
        )
        return list_array(cells.ravel(), np.arange(len(vectors) + 1) * cells[0].size)

    return chunked_udf(hash_vectors, "array<long>", _HASH_CHUNK_SIZE)("embedding")


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    tables: int = 8,
    recall: float = 0.96,
    sample_queries: int = 256,
    seed: int = 0,
    tables_per_pass: int = 2,
) -> DataFrame:
    """Return the approximate top `k` vectors by inner product for each query.

    Both inputs have columns (vec_id, embedding); the result has (query_id, rank, vec_id, score).
    Scores are exact, ties go to the smaller id, and a query never matches its own id. Every vector
    is indexed in each of `tables` hash tables. Probing is tuned to reach `recall` on up to
    `sample_queries` queries, sampled by hash. A query whose cells contain fewer than `k` vectors
    falls back to exact search. Raising `tables_per_pass` uses fewer jobs and more disk, and does
    not affect the result.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero, or contain a
    null or non-finite value. Rows are deduplicated by id, keeping the lexicographically greatest
    vector. Short vectors are zero-padded. Other columns are ignored.
    """
    if not 0 < recall <= 1:
        raise ValueError("the recall must be above 0 and at most 1")
    if min(tables, tables_per_pass) < 1:
        raise ValueError("the index and each pass need at least one table")
    with Scratch() as scratch:
        queries, rows, dimension, n_vectors = _materialize_inputs(
            queries, vectors, k, scratch
        )
        bits = max(
            (n_vectors // _BUCKET_ROWS).bit_length() - 1,
            (2 * dimension - 1).bit_length(),
        )
        sample = scratch.save(queries.orderBy(xxhash64("vec_id")).limit(sample_queries))
        initial_index = CrossPolytopeLSH(dimension, tables, bits, seed)
        index, n_probes = _calibrate_tables(initial_index, sample, rows, k, recall)

        hashed_queries = scratch.save(
            queries.withColumn("cells", _hash_to_cells(index, n_probes))
        )
        hashed_rows = scratch.save(rows.withColumn("cells", _hash_to_cells(index)))
        top_k = _rank_within_cells(
            hashed_queries, hashed_rows, index, k, tables_per_pass, scratch
        )

        complete_ids = top_k.where(col("rank") == k).select("query_id")
        fallback_queries = scratch.save(
            queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if not fallback_queries.isEmpty():
            exact_top_k = _rank_brute_force(fallback_queries, rows, dimension, k)
            top_k = top_k.join(complete_ids, "query_id", "left_semi").unionByName(
                exact_top_k
            )
        return materialize(top_k).orderBy("query_id", "rank")


def exact_neighbours(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Like `nearest_neighbours`, but compare each query with every vector by tiled brute force."""
    with Scratch() as scratch:
        queries, rows, dimension, _ = _materialize_inputs(queries, vectors, k, scratch)
        top_k = materialize(_rank_brute_force(queries, rows, dimension, k))
    return top_k.orderBy("query_id", "rank")


def measure_recall(found: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of `ground_truth` neighbours in `found`, or 1 if `ground_truth` is empty."""
    pairs = found.select("query_id", "vec_id", lit(1).alias("found"))
    joined = ground_truth.join(pairs, ["query_id", "vec_id"], "left")
    hits, total = joined.agg(count("found"), count("*")).first()
    return hits / total if total else 1.0
