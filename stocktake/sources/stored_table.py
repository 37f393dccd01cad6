"""Parquet tables with incremental commits that are safe to retry after an interruption."""

import re
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from stocktake.files import Folder, join_path, escape_glob
from stocktake.operators.joins import skew_join

MergeFunction = Callable[[Sequence[DataFrame]], DataFrame]

_WHOLE, _CHANGE = "whole", "change"
_COMMIT_NAME_PATTERN = re.compile(rf"(\d{{8}})-({_WHOLE}|{_CHANGE})(?:-(.+))?")


class _Commit(NamedTuple):
    path: str
    number: int
    kind: str
    label: str | None


def merge_by_aggregate(aggregate: Callable[[DataFrame], DataFrame]) -> MergeFunction:
    """Return a merge function that unions all commits and re-aggregates (e.g. sum, min, max)."""
    return lambda commits: aggregate(reduce(DataFrame.unionByName, commits))


def upsert_by(*key_cols: str) -> MergeFunction:
    """Return a merge function that keeps each key's rows from the latest commit containing it."""

    def merge(commits: Sequence[DataFrame]) -> DataFrame:
        base, *deltas = (
            df.withColumn("_commit", lit(i)) for i, df in enumerate(commits)
        )
        changes = reduce(DataFrame.unionByName, deltas)
        latest_commits = changes.groupBy(*key_cols).agg(
            F.max("_commit").alias("_newest")
        )
        return (
            skew_join(
                base.unionByName(changes),
                latest_commits,
                key_cols,
                "left",
                null_safe=True,
            )
            .where(col("_commit") == coalesce("_newest", lit(0)))
            .drop("_commit", "_newest")
        )

    return merge


def read_commits(
    spark: SparkSession, paths: list[str], schema: StructType | None
) -> DataFrame:
    """Read the given commit folders in a single scan. `schema` is required if `paths` is empty."""
    if not paths:
        null_cols = [
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(1).select(null_cols).limit(0)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*map(escape_glob, paths))


class StoredTable:
    """A table stored as one subfolder per commit. Concurrent writers are not supported.

    A commit is renamed into place once complete, so an interrupted write leaves the table
    unchanged. An optional label, such as a batch ID, makes a write idempotent: it is skipped if
    the label is already committed.

    Without `merge`, added rows are simply appended. With it, each commit contains only the changed
    rows, which are merged on read, and the table is compacted once it exceeds `max_parts` live
    commits. Superseded commits stay on disk for readers that still use them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        merge: MergeFunction | None = None,
        max_parts: int = 12,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.merge = merge
        self.max_parts = max_parts

    def labels(self) -> list[str]:
        """Return the committed labels, oldest first."""
        return [commit.label for commit in self._commits() if commit.label]

    def read(self) -> DataFrame:
        """Read the current table state. Requires a declared schema if there are no commits yet."""
        return self._merged(self._live_commits())

    def live_paths(self) -> list[str]:
        """Return the paths of the commits that make up the current table state, oldest first."""
        return [commit.path for commit in self._live_commits()]

    def add(self, df: DataFrame, label: str | None = None) -> None:
        """Append `df`, or merge it in if the table has a merge function."""
        self._write(df, label, whole=False)
        if self.merge is not None and len(self._live_commits()) > self.max_parts:
            self.compact()

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with `df`."""
        self._write(df, label, whole=True)

    def commit(
        self, staged_folder: Folder, label: str | None = None, whole: bool = False
    ) -> None:
        """Rename a staged folder into place as a delta, or as a full overwrite if `whole`."""
        version = max((commit.number + 1 for commit in self._commits()), default=0)
        name = f"{version:08d}-{_WHOLE if whole else _CHANGE}"
        staged_folder.rename_to(
            self.folder.create().child(f"{name}-{label}" if label else name)
        )

    def compact(self) -> None:
        """Rewrite the live commits as a single commit to avoid merging on read."""
        if len(self._live_commits()) > 1:
            self.replace(self.read())

    def superseded(self) -> list[str]:
        """Return commit paths whose files can be expired. Keep the folders to preserve labels."""
        live_commits = set(self._live_commits())
        return [commit.path for commit in self._commits() if commit not in live_commits]

    def _commits(self) -> list[_Commit]:
        matches = filter(None, map(_COMMIT_NAME_PATTERN.fullmatch, self.folder.names()))
        return [
            _Commit(
                join_path(self.folder.path, match[0]), int(match[1]), match[2], match[3]
            )
            for match in matches
        ]

    def _live_commits(self) -> list[_Commit]:
        commits = self._commits()
        base_version = max(
            (commit.number for commit in commits if commit.kind == _WHOLE), default=0
        )
        return [commit for commit in commits if commit.number >= base_version]

    def _merged(self, commits: list[_Commit]) -> DataFrame:
        if not commits and self.schema is None:
            raise FileNotFoundError(f"no table is stored at '{self.folder.path}'")
        if self.merge is not None and len(commits) > 1:
            return self.merge([self._merged([commit]) for commit in commits])
        return read_commits(
            self.spark, [commit.path for commit in commits], self.schema
        )

    def _write(self, df: DataFrame, label: str | None, whole: bool) -> None:
        if label is None or label not in self.labels():
            with self.folder.staging() as staging:
                staged_folder = staging.child("commit")
                df.write.parquet(staged_folder.path)
                self.commit(staged_folder, label, whole)
