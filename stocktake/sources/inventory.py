"""Access to the inventory tables in a data directory."""

import copy
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stocktake.files import Folder, join_path, escape_glob
from stocktake.session import run_concurrently
from stocktake.sources.csv_files import read_csv
from stocktake.sources.schemas import TABLE_SCHEMAS, SchemaError, validate_schema

FILE_FORMATS = ("parquet", "csv")


class Inventory:
    """The tables at ``<data_dir>/<table>.<file_format>``, each a file or a folder of files.

    Tables are loaded lazily with their declared schemas.
    """

    devices: DataFrame
    discoveries: DataFrame
    mountpoints: DataFrame
    device_resources: DataFrame
    ip_addresses: DataFrame
    dns_records: DataFrame
    cloud_instances: DataFrame
    purchases: DataFrame
    purchase_lines: DataFrame
    lookups: DataFrame
    device_snapshots: DataFrame
    export_records: DataFrame

    def __init__(
        self, spark: SparkSession, data_dir: str, file_format: str = "parquet"
    ):
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"file format must be one of {FILE_FORMATS}, not '{file_format}'"
            )
        self.spark = spark
        self.data_dir = str(data_dir)
        self.file_format = file_format

    def __getattr__(self, table: str) -> DataFrame:
        if table not in TABLE_SCHEMAS:
            raise AttributeError(table)
        schema = TABLE_SCHEMAS[table]
        if self.file_format == "csv":
            df = read_csv(self.spark, self.path(table), schema)
        else:
            df = self.spark.read.schema(schema).parquet(escape_glob(self.path(table)))
        setattr(self, table, df)
        return df

    def path(self, table: str) -> str:
        return join_path(self.data_dir, f"{table}.{self.file_format}")

    def stored_tables(self) -> list[str]:
        """Return the names of the declared tables that exist in the data directory."""
        existing_names = set(Folder(self.spark, self.data_dir).names())
        return [
            table
            for table in TABLE_SCHEMAS
            if f"{table}.{self.file_format}" in existing_names
        ]

    def with_tables(self, **tables: DataFrame) -> "Inventory":
        """Return a copy with the given tables overridden, for example by filtered DataFrames."""
        inventory_copy = copy.copy(self)
        vars(inventory_copy).update(tables)
        return inventory_copy

    def check(self, tables: Iterable[str]) -> None:
        """Raise `SchemaError` if any given table is missing from storage or has a schema mismatch.

        Spark reads columns missing from Parquet files as null, so jobs that publish results
        validate first. CSV has no type metadata; its header and values are validated on read.
        """
        run_concurrently(
            self.spark, *(partial(self._check_table, table) for table in tables)
        )

    def _check_table(self, table: str) -> None:
        path = self.path(table)
        if not Folder(self.spark, path).exists():
            raise SchemaError(f"table {table}: '{path}' does not exist")
        if self.file_format == "parquet":
            validate_schema(table, self.spark.read.parquet(escape_glob(path)).schema)
