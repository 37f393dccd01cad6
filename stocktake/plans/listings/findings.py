"""Common listing queries for scan findings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from stocktake.plans.relations import (
    CPU_PART_TYPE,
    select_lookup,
    filter_findings,
    look_up,
)
from stocktake.sources.inventory import Inventory


def findings_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total findings and findings with a null device key, by kind."""
    return (
        Inventory(spark, data_dir)
        .discoveries.groupBy("kind")
        .agg(
            count("*").alias("findings"),
            count_if(col("device_fk").isNull()).alias("without_device"),
        )
    )


def software_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct software name and version pairs exactly as the scanners report them."""
    software = filter_findings(Inventory(spark, data_dir).discoveries, "software")
    return software.select("name", "version").distinct()


def parts_with_cpu_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all discovered parts, with the model name populated only for CPUs."""
    tables = Inventory(spark, data_dir)
    parts = filter_findings(tables.discoveries, "device_part")
    cpu_lookups = tables.lookups.where(col("type_id") == CPU_PART_TYPE)
    enriched = look_up(
        parts, cpu_lookups, "partmodel", "partmodel_fk", cpu_model="name"
    )
    return enriched.select("device_fk", "partmodel_fk", "cpu_model")


def part_models_in_use(
    spark: SparkSession, data_dir: str, *, part_type: str = "1"
) -> DataFrame:
    """Count findings per model for one part type. The type ID may be passed as a string."""
    tables = Inventory(spark, data_dir)
    part_lookups = tables.lookups.where(col("type_id") == lit(part_type).cast("long"))
    return (
        filter_findings(tables.discoveries, "device_part")
        .groupBy("partmodel_fk")
        .agg(count("*").alias("findings"))
        .join(
            select_lookup(part_lookups, "partmodel", "partmodel_fk", model="name"),
            "partmodel_fk",
        )
    )
