"""Distributed L-BFGS for convex losses, with the weights sharded across executors.

Each search direction is a linear combination of the gradient and the recent steps and gradient
differences. Its coefficients depend only on their inner products, so no vectors are collected to
the driver. The line search and convergence criteria match MLlib's, to produce the same weights.
"""

import math
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import SparkSession

from stocktake.files import TempFolder, escape_glob
from stocktake.workspace import get_checkpoint_folder

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HISTORY_SIZE = 10
_LOSS_HISTORY_SIZE = 20
_TOLERANCE = 1e-6
_MAX_LINE_SEARCH_TRIALS = 10
_LEAST_DECREASE, _MOST_SLOPE = 1e-4, 0.9

# Iterations between shard checkpoints. This limits recomputation after an executor is lost.
_CHECKPOINT_INTERVAL = 5


class _ShardState(NamedTuple):
    context: Any
    weights: np.ndarray
    # The gradient, followed by each stored step and its gradient difference, newest first.
    basis: list[np.ndarray]
    loss: float = math.inf


class _Iterate(NamedTuple):
    shards: RDD
    loss: float
    products: np.ndarray


class _LineSearchTrial(NamedTuple):
    length: float
    loss: float
    slope: float


def _compute_step(shard: _ShardState, coeffs: np.ndarray) -> np.ndarray:
    terms = (coeff * vector for coeff, vector in zip(coeffs, shard.basis))
    return sum(terms, np.zeros_like(shard.weights))


def _gram_matrix(basis: list[np.ndarray]) -> np.ndarray:
    vectors = np.reshape(basis, (len(basis), -1))
    return np.einsum("ik,jk", vectors, vectors)


def _direction(products: np.ndarray) -> np.ndarray:
    """Compute the basis coefficients of the next search direction using the two-loop recursion."""
    coeffs = -np.eye(len(products))[0]
    alphas = {}
    for i in range(1, len(products), 2):
        alphas[i] = products[i] @ coeffs / products[i, i + 1]
        coeffs[i + 1] -= alphas[i]
    if alphas:
        coeffs *= products[1, 2] / products[2, 2]
    for i, alpha in reversed(alphas.items()):
        coeffs[i] += alpha - products[i + 1] @ coeffs / products[i, i + 1]
    return coeffs


def _interpolate_cubic(*endpoints: _LineSearchTrial) -> float:
    """Return the minimiser of the cubic interpolant, clamped to the middle 80% of the interval."""
    left, right = sorted(endpoints)
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = math.sqrt(max(d1**2 - left.slope * right.slope, 0))
    fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.length - width * min(0.9, max(0.1, fraction))


def _wolfe_line_search(
    evaluate_step: Callable[[float], _LineSearchTrial],
    start: _LineSearchTrial,
    length: float,
) -> bool:
    """Search for a step length; return whether the last trial met the strong Wolfe conditions."""
    low = start
    high = None
    trials_left = _MAX_LINE_SEARCH_TRIALS
    while trials_left:
        trial = evaluate_step(length)
        bracketed = high is not None
        sufficient_decrease = (
            trial.loss <= start.loss + _LEAST_DECREASE * length * start.slope
        )
        if not sufficient_decrease or trial.loss >= low.loss:
            high = trial
        elif abs(trial.slope) <= _MOST_SLOPE * abs(start.slope):
            return True
        else:
            if trial.slope * (high.length - low.length if bracketed else 1) >= 0:
                high = low
            low = trial
        trials_left = (
            trials_left - 1 if bracketed or high is None else _MAX_LINE_SEARCH_TRIALS
        )
        length = length * 1.5 if high is None else _interpolate_cubic(low, high)
    return False


def _unpersist_iterate(point: _Iterate | None) -> None:
    if point is not None:
        point.shards.cleanShuffleDependencies(blocking=True)
        point.shards.unpersist()


class _OptimizerState:
    """Tracks the current and trial iterates, releasing older ones as they are replaced."""

    def __init__(
        self, spark: SparkSession, start: RDD, consult: Callable, assess: Callable
    ):
        self._spark = spark
        self._consult = consult
        self._assess = assess
        self._count = start.getNumPartitions()
        self._folders: list[TempFolder] = []
        self._tried: _Iterate | None = None
        self.point = _Iterate(
            start.mapValues(lambda pair: _ShardState(*pair, [])), math.inf, np.eye(0)
        )

    def _try(self, coeffs: np.ndarray) -> _Iterate:
        """Evaluate the step with basis coefficients `coeffs`, in one pass over the data."""
        loss_and_gradient = self._assess

        def update_shard(groups):
            (shard,), partial_results = groups
            step = _compute_step(shard, coeffs)
            loss, gradient = loss_and_gradient(
                shard.context, shard.weights + step, partial_results
            )
            history = (
                [step, gradient - shard.basis[0], *shard.basis[1:]]
                if shard.basis
                else []
            )
            basis = [gradient, *history[: 2 * _HISTORY_SIZE]]
            return _ShardState(shard.context, shard.weights + step, basis, loss)

        _unpersist_iterate(self._tried)
        shards = self.point.shards
        trial_weights = shards.mapValues(
            lambda shard: (shard.context, shard.weights + _compute_step(shard, coeffs))
        )
        partial_results = self._consult(trial_weights).partitionBy(self._count)
        trial_shards = shards.cogroup(partial_results, self._count).mapValues(
            update_shard
        )
        self._tried = self.point._replace(
            shards=trial_shards.persist(StorageLevel.MEMORY_AND_DISK)
        )
        shard_stats = (
            trial_shards.values()
            .map(lambda shard: (shard.loss, _gram_matrix(shard.basis)))
            .collect()
        )
        self._tried = _Iterate(trial_shards, *map(sum, zip(*shard_stats)))
        return self._tried

    def _accept(self) -> None:
        _unpersist_iterate(self.point)
        self.point, self._tried = self._tried, None

    def _advance(self) -> bool:
        """Run one iteration. Return False if rounding errors prevent any further loss decrease."""
        products = self.point.products
        direction = _direction(products)
        start = _LineSearchTrial(0, self.point.loss, products[0] @ direction)

        def evaluate_step(length: float) -> _LineSearchTrial:
            trial_point = self._try(length * direction)
            return _LineSearchTrial(
                length, trial_point.loss, trial_point.products[0, 1] / length
            )

        initial_length = 1 if len(products) > 1 else 1 / math.sqrt(products[0, 0])
        step_found = start.slope < 0 and _wolfe_line_search(
            evaluate_step, start, initial_length
        )
        if step_found:
            self._accept()
        return step_found

    def _save(self) -> None:
        folder = TempFolder(self._spark, get_checkpoint_folder(self._spark), "weights")
        self._folders.append(folder)
        self.point.shards.saveAsPickleFile(folder.path)
        checkpointed = self._spark.sparkContext.pickleFile(
            escape_glob(folder.path), self._count
        )
        shards = checkpointed.partitionBy(self._count).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._tried = self.point._replace(shards=shards)
        self._accept()
        if len(self._folders) > 1:
            self._folders.pop(0).discard()

    def run(self, steps: int) -> None:
        initial_loss = self._try(np.zeros(0)).loss
        self.point, self._tried = self._tried, None
        losses = [math.inf]
        for iteration in range(steps):
            gradient_converged = math.sqrt(self.point.products[0, 0]) <= max(
                _TOLERANCE * self.point.loss, 1e-8
            )
            loss_converged = (
                max(losses[-_LOSS_HISTORY_SIZE:]) - self.point.loss
                <= _TOLERANCE * initial_loss
            )
            if gradient_converged or loss_converged:
                return
            if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
                self._save()
            if not self._advance():
                return
            losses.append(self.point.loss)

    def close(self) -> None:
        _unpersist_iterate(self._tried)
        _unpersist_iterate(self.point)
        for folder in self._folders:
            folder.discard()


@contextmanager
def minimized(
    spark: SparkSession,
    start: RDD,
    consult: Callable[[RDD], RDD],
    assess: Callable,
    steps: int,
) -> Iterator[RDD]:
    """Run up to `steps` iterations and yield the fitted shards, valid only in the `with` block.

    `start` contains ``(shard ID, (context, weights))``; the context is passed through unchanged.
    `consult` evaluates such shards against the data and returns partial results keyed by shard ID.
    `assess` computes a shard's loss and gradient from its context, weights and partial results.
    """
    optimizer = _OptimizerState(spark, start, consult, assess)
    try:
        optimizer.run(steps)
        yield optimizer.point.shards.mapValues(
            lambda shard: (shard.context, shard.weights)
        )
    finally:
        optimizer.close()
