"""Tables partitioned by a key, such as date, so jobs read and rewrite only affected partitions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from stocktake.files import Folder, join_path
from stocktake.sources.stored_table import StoredTable, read_commits

_PARTITION_COLUMN = "stored_part"


class PartitionedTable:
    """A folder with one `StoredTable` for each value of `partition_expr`.

    Partition values must be valid folder names. Rows are written in one job and then committed
    one partition at a time, in order, so rerunning an interrupted job completes it. A partition
    with more than `max_commits` commits is compacted. `merge` is an aggregation applied on read;
    it must also be safe to apply to a single partition at any time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_expr: Column,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        max_commits: int = 12,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.part = coalesce(partition_expr.cast("string"), lit("none"))
        self.merge = merge
        self.max_commits = max_commits

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of `df`."""
        return [partition for (partition,) in df.select(self.part).distinct().collect()]

    def latest_labels(self) -> dict[str, str]:
        """Return the latest commit label for each partition that has one."""
        labels = {
            partition: self._table(partition).labels()
            for partition in self._stored_parts()
        }
        return {
            partition: history[-1] for partition, history in labels.items() if history
        }

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without opening files in any others."""
        existing = self._stored_parts()
        selected = (
            existing
            if partitions is None
            else sorted(set(partitions).intersection(existing))
        )
        paths = [
            path
            for partition in selected
            for path in self._table(partition).live_paths()
        ]
        df = read_commits(self.spark, paths, self.schema)
        return df if self.merge is None else self.merge(df)

    def add(self, df: DataFrame, label: str) -> None:
        """Append `df`, skipping partitions where `label` is already committed."""
        partitions_to_compact = []
        with self._drafted(df) as staged_folders:
            for partition, staged_folder in staged_folders.items():
                table = self._table(partition)
                if label not in table.labels():
                    table.commit(staged_folder, label)
                if len(table.live_paths()) > self.max_commits:
                    partitions_to_compact.append(partition)
        self.replace(
            self.read(partitions_to_compact), dict.fromkeys(partitions_to_compact)
        )

    def replace(self, df: DataFrame, labels: Mapping[str, str | None]) -> None:
        """Overwrite the partitions in `labels` with `df`, committing each under its own label."""
        if labels:
            with self._drafted(df, labels) as staged_folders:
                for partition in sorted(labels):
                    self._table(partition).commit(
                        staged_folders[partition], labels[partition], whole=True
                    )

    def _stored_parts(self) -> list[str]:
        return [name for name in self.folder.names() if not name.startswith("_")]

    def _table(self, partition: str) -> StoredTable:
        return StoredTable(self.spark, join_path(self.folder.path, partition))

    @contextmanager
    def _drafted(
        self, df: DataFrame, required_partitions: Iterable[str] = ()
    ) -> Iterator[dict]:
        with self.folder.staging() as staging:
            staged_root = staging.child("parts")
            rebalanced = df.withColumn(_PARTITION_COLUMN, self.part).hint(
                "rebalance", _PARTITION_COLUMN
            )
            rebalanced.write.partitionBy(_PARTITION_COLUMN).parquet(staged_root.path)
            for partition in required_partitions:
                staged_root.child(f"{_PARTITION_COLUMN}={partition}").create()
            names = (
                name
                for name in staged_root.names()
                if name.startswith(f"{_PARTITION_COLUMN}=")
            )
            yield {name.partition("=")[2]: staged_root.child(name) for name in names}
