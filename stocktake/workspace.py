"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage and survives executor loss. Unlike a checkpointed RDD, it
also has accurate size statistics, so iterative joins are not planned from compounded estimates.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from stocktake.files import TempFolder, escape_glob
from stocktake.session import session_options

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Once a table is written, its upstream shuffle files are never read again.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temp folder in local mode only."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stocktake-"))
    return sc.getCheckpointDir()


def resolve_work_folder(spark: SparkSession, work_dir: str | None, label: str) -> str:
    """Return `work_dir` if given, otherwise a new, empty folder under the checkpoint folder."""
    if work_dir is not None:
        return str(work_dir)
    return TempFolder(spark, get_checkpoint_folder(spark), label).create().path


def _write(rows: DataFrame) -> tuple[DataFrame, TempFolder]:
    spark = rows.sparkSession
    folder = TempFolder(spark, get_checkpoint_folder(spark), "intermediate")
    try:
        rows.write.parquet(folder.path)
    except Exception:
        folder.discard()
        raise
    return spark.read.schema(rows.schema).parquet(escape_glob(folder.path)), folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet once and return a DataFrame that multiple plans can reuse.

    Spark knows the table's size at planning time, so it can broadcast a small one without
    shuffling the other side of a join.
    """
    return _write(rows)[0]


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the `with` block exits."""
    saved_df, folder = _write(rows)
    try:
        yield saved_df
    finally:
        folder.discard()


class Scratch:
    """Context manager that tracks a computation's intermediate tables and deletes them on exit.

    Each write also cleans up its shuffle files, so only one step's shuffle is on disk at a time.
    """

    def __init__(self):
        self._folders: list[TempFolder] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        for folder in self._folders:
            folder.discard()

    def save(self, rows: DataFrame) -> DataFrame:
        with session_options(rows.sparkSession, _FREE_SHUFFLES):
            saved_df, folder = _write(rows)
        self._folders.append(folder)
        return saved_df

    def save_measured(
        self, rows: DataFrame, /, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Save `rows` and collect `aggregates` as observed metrics during the write."""
        observation = Observation()
        metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return self.save(rows.observe(observation, *metrics)), observation.get

    def adopt(self, step: "SavedStep") -> DataFrame:
        """Register an iteration's final step for cleanup on exit and return its rows."""
        self._folders.append(step.folder)
        return step.rows


@dataclass(frozen=True)
class SavedStep:
    """A materialized iteration step and the number of rows matching the `save_step` condition."""

    rows: DataFrame
    count: int
    folder: TempFolder


def save_step(
    rows: DataFrame, condition: Column, replaces: SavedStep | None = None
) -> SavedStep:
    """Write one step while counting rows that match `condition`, then delete the replaced step."""
    observation = Observation()
    saved_df, folder = _write(
        rows.observe(observation, count_if(condition).alias("count"))
    )
    if replaces is not None:
        replaces.folder.discard()
    return SavedStep(saved_df, observation.get["count"], folder)
