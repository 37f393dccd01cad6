"""Multinomial logistic regression on binary features, for models too large for the driver.

Rows are packed once into cached blocks, and the weights are sharded by feature. On each pass, a
block receives the weights of the features it contains and returns per-feature residual sums.
"""

import math
import sys
from array import array
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from stocktake.operators.lbfgs import minimized
from stocktake.workspace import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRIES_PER_BLOCK = 16_000_000

# Reserved feature IDs. Every row has _INTERCEPT. No row has _UNSEEN, so its weights stay 0.
_INTERCEPT, _UNSEEN = -1, 2**31


class _Block(NamedTuple):
    # Each row's label or key, and its number of non-zero entries.
    tags: np.ndarray
    sizes: np.ndarray
    # Each entry's index into the block's feature IDs, which are grouped by shard.
    places: np.ndarray
    features: list[np.ndarray]


class _FeatureShard(NamedTuple):
    """Feature metadata for one shard, whose weights apply to centred, unit-variance features."""

    ids: np.ndarray
    means: np.ndarray
    scales: np.ndarray
    places_by_block: dict[int, np.ndarray]


def _sort_by_sender(messages: Iterable[tuple]) -> Iterator[tuple]:
    """Sort ``(sender, *fields)`` tuples by sender for deterministic sums, and unzip the fields."""
    return zip(
        *(fields for _, *fields in sorted(messages, key=lambda message: message[0]))
    )


def _pack_block(
    shards: int, number: int, rows: Iterable
) -> Iterator[tuple[int, _Block]]:
    tags = array("q")
    sizes = array("i")
    entries = array("i")
    for tag, features in rows:
        tags.append(tag)
        sizes.append(len(features) + 1)
        entries.fromlist([_INTERCEPT, *features])
    if tags:
        ids = np.unique(entries)
        shard_order = np.argsort(ids % shards, kind="stable")
        indices = np.argsort(shard_order).astype(np.int32)[
            np.searchsorted(ids, entries)
        ]
        shard_ends = np.cumsum(np.bincount(ids % shards, minlength=shards))
        features = np.split(ids[shard_order], shard_ends[:-1])
        yield number, _Block(np.array(tags), np.array(sizes), indices, features)


@contextmanager
def _cache_blocks(rows: DataFrame, tag: str, shards: int) -> Iterator[RDD]:
    """Pack rows into cached blocks keyed by ID: one per core, or more to limit the block size."""
    num_entries = rows.agg(F.sum(size("features") + 1)).first()[0] or 0
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, math.ceil(num_entries / _ENTRIES_PER_BLOCK))
    repartitioned = rows.repartition(num_blocks, "key").sortWithinPartitions("key")
    pairs = repartitioned.select(col(tag).cast("long"), "features").rdd
    blocks = pairs.mapPartitionsWithIndex(partial(_pack_block, shards)).partitionBy(
        num_blocks
    )
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist().cleanShuffleDependencies()


def _sum_by_shard(block: _Block, values: np.ndarray) -> list[np.ndarray]:
    """Sum each vector in `values` (one value per row) by feature, and split the sums by shard."""
    indices = block.places.astype(np.intp)
    sums = np.array(
        [np.bincount(indices, np.repeat(vector, block.sizes)) for vector in values]
    )
    return np.split(sums, np.cumsum([len(ids) for ids in block.features])[:-1], axis=1)


def _emit_feature_counts(numbered: tuple[int, _Block]) -> Iterator[tuple]:
    """Emit a block's feature IDs and their row counts, keyed by shard ID."""
    block_id, block = numbered
    for shard_id, (counts,) in enumerate(
        _sum_by_shard(block, np.ones((1, len(block.tags))))
    ):
        yield shard_id, (block_id, block.features[shard_id], counts)


def _feature_indices_by_block(
    ids: np.ndarray, announced: Iterable[tuple]
) -> dict[int, np.ndarray]:
    indices = {}
    for block_id, requested_ids, _ in announced:
        positions = np.searchsorted(ids, requested_ids)
        indices[block_id] = np.where(
            ids[positions] == requested_ids, positions, len(ids) - 1
        ).astype(np.int32)
    return indices


def _init_shard(
    label_counts: np.ndarray, announced: Iterable[tuple]
) -> tuple[_FeatureShard, np.ndarray]:
    """Initialise a shard with weights that predict the smoothed class priors."""
    block_features, counts = _sort_by_sender(announced)
    ids, indices = np.unique(
        np.concatenate([*block_features, [_UNSEEN]]), return_inverse=True
    )
    num_rows = label_counts.sum()
    means = np.bincount(indices, np.concatenate([*counts, [0]])) / num_rows
    stddevs = np.sqrt(means * (1 - means) * num_rows / (num_rows - 1))
    scales = np.divide(1, stddevs, out=np.zeros(len(ids)), where=stddevs > 0)
    weights = np.zeros((len(label_counts), len(ids)))
    if ids[0] == _INTERCEPT:
        means[0], scales[0] = 0, 1
        weights[:, 0] = np.log1p(label_counts) - np.log1p(label_counts).mean()
    return (
        _FeatureShard(ids, means, scales, _feature_indices_by_block(ids, announced)),
        weights,
    )


def _update_shard_routing(groups: tuple) -> tuple[_FeatureShard, np.ndarray]:
    ((features, weights),), feature_counts = groups
    return (
        features._replace(
            places_by_block=_feature_indices_by_block(features.ids, feature_counts)
        ),
        weights,
    )


def _emit_block_weights(numbered: tuple) -> Iterator[tuple]:
    """Emit each block's weights on the original feature scale, with the mean-centring offset."""
    shard_id, (features, weights) = numbered
    raw_weights = weights * features.scales
    offset = -(raw_weights * features.means).sum(axis=1, keepdims=True)
    for block_id, indices in features.places_by_block.items():
        yield block_id, (shard_id, raw_weights[:, indices], offset)


def _score_block(numbered: tuple) -> tuple[int, _Block, np.ndarray]:
    """Return the block ID, the block, and the log probability of each label for each row."""
    block_id, ((block,), weight_messages) = numbered
    weights, offsets = _sort_by_sender(weight_messages)
    indices = block.places.astype(np.intp)
    row_starts = np.cumsum(block.sizes) - block.sizes
    margins = np.array(
        [
            np.add.reduceat(vector.take(indices), row_starts)
            for vector in np.hstack(weights)
        ]
    )
    margins += sum(offsets)
    margins -= margins.max(axis=0)
    return block_id, block, margins - np.log(np.exp(margins).sum(axis=0))


def _score_blocks(blocks: RDD, shards: RDD) -> RDD:
    """Score all blocks, co-partitioning the weights with them so only the weights are shuffled."""
    num_blocks = blocks.getNumPartitions()
    return blocks.cogroup(
        shards.flatMap(_emit_block_weights).partitionBy(num_blocks), num_blocks
    ).map(_score_block)


def _emit_gradients(scored: tuple[int, _Block, np.ndarray]) -> Iterator[tuple]:
    """Emit per-feature residual sums, total residuals and a share of the loss to each shard."""
    block_id, block, log_probs = scored
    label_indices = block.tags, np.arange(len(block.tags))
    residuals = np.exp(log_probs)
    residuals[label_indices] -= 1
    total = residuals.sum(axis=1, keepdims=True)
    loss = -log_probs[label_indices].sum()
    for shard_id, sums in enumerate(_sum_by_shard(block, residuals)):
        yield shard_id, (block_id, sums, total, loss / len(block.features))


def _assess(
    rows: int,
    penalty: float,
    features: _FeatureShard,
    weights: np.ndarray,
    replies: Iterable[tuple],
) -> tuple[float, np.ndarray]:
    sums, totals, losses = _sort_by_sender(replies)
    residual_sums = -sum(totals) * features.means
    for block_id, block_sums in zip(
        sorted(features.places_by_block), sums, strict=True
    ):
        residual_sums[:, features.places_by_block[block_id]] += block_sums
    penalised_weights = weights * features.scales * (features.ids != _INTERCEPT)
    loss = sum(losses) / rows + penalty / 2 * np.sum(penalised_weights**2)
    return loss, (residual_sums / rows + penalty * penalised_weights) * features.scales


def _emit_predictions(
    scored: tuple[int, _Block, np.ndarray],
) -> Iterator[tuple[int, int, float]]:
    _, block, log_probs = scored
    columns = block.tags, log_probs.argmax(axis=0), np.exp(log_probs.max(axis=0))
    return zip(*(column.tolist() for column in columns))


def predict_labels(
    training_rows: DataFrame,
    rows: DataFrame,
    *,
    penalty: float,
    steps: int,
    shards: int,
) -> DataFrame:
    """Fit on `training_rows` and return `key`, `prediction` and `probability` for all `rows`.

    Both inputs have a bigint `key` and `features`, an array of distinct non-negative ints.
    `training_rows` also has a `label`, with at least two classes numbered consecutively from 0.
    The model matches MLlib's multinomial `LogisticRegression` without standardization, with
    `penalty` as `regParam` and `steps` as `maxIter`.
    """
    spark = rows.sparkSession
    label_counts = np.array(
        [n for _, n in sorted(training_rows.groupBy("label").count().collect())]
    )
    loss_and_gradient = partial(_assess, label_counts.sum(), penalty)
    with _cache_blocks(training_rows, "label", shards) as training_blocks:
        initial_shards = (
            training_blocks.flatMap(_emit_feature_counts)
            .groupByKey(shards)
            .mapValues(partial(_init_shard, label_counts))
        )

        def compute_partial_gradients(weights: RDD) -> RDD:
            return _score_blocks(training_blocks, weights).flatMap(_emit_gradients)

        with (
            minimized(
                spark,
                initial_shards,
                compute_partial_gradients,
                loss_and_gradient,
                steps,
            ) as fitted_shards,
            _cache_blocks(rows, "key", shards) as scoring_blocks,
        ):
            scoring_shards = fitted_shards.cogroup(
                scoring_blocks.flatMap(_emit_feature_counts), shards
            ).mapValues(_update_shard_routing)
            predictions = _score_blocks(scoring_blocks, scoring_shards).flatMap(
                _emit_predictions
            )
            schema = "key bigint, prediction int, probability double"
            return materialize(
                spark.createDataFrame(predictions, schema, verifySchema=False)
            )
