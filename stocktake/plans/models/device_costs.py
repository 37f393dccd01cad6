"""Regression model for estimating the cost of physical devices without a purchase record."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, greatest, least, lit, ln

from stocktake.functions.hardware import finite_or_null, ram_mb, total_cores
from stocktake.operators.joins import skew_join
from stocktake.plans.models.splits import is_training, assign_split
from stocktake.plans.models.traits import hash_attributes, with_indicator_vector
from stocktake.plans.relations import look_up, select_purchase_links
from stocktake.sources.inventory import Inventory
from stocktake.workspace import materialize

_CATEGORICAL_COLUMNS = [
    "hardware_fk",
    "vendor_fk",
    "physicalsubtype",
    "virtual_host",
    "network_device",
]


def compute_known_costs(
    device_resources: DataFrame, purchase_lines: DataFrame
) -> DataFrame:
    """Allocate each positive line item cost evenly across its linked devices and sum per device."""
    line_key = "purchaselineitem_pk"
    links = select_purchase_links(device_resources).distinct()
    cost_shares = (
        links.groupBy(line_key)
        .agg(count("*").alias("sharers"))
        .join(purchase_lines.where(col("cost") > 0), line_key)
        .select(line_key, (col("cost").cast("double") / col("sharers")).alias("share"))
    )
    return (
        skew_join(links, cost_shares, line_key)
        .groupBy(col("device_fk").alias("device_pk"))
        .agg(
            F.sum(col("share").cast("decimal(38,18)"))
            .cast("double")
            .alias("known_cost")
        )
    )


def _numeric_features() -> dict[str, Column]:
    """Return log-transformed size features, each with an indicator for missing or invalid values."""
    sizes = {
        "cores": total_cores(),
        "sockets": col("total_cpus"),
        "speed": col("cpu_speed"),
        "ram": ram_mb(),
        "rack_units": col("size"),
    }
    features = {}
    for name, size in sizes.items():
        log_size = ln(finite_or_null(size.cast("double")))
        features[f"log_{name}"] = coalesce(log_size, lit(0.0))
        features[f"no_{name}"] = log_size.isNull().cast("double")
    return features


def _with_features(df: DataFrame, numeric_columns: list[str]) -> DataFrame:
    hashed = df.withColumn("slots", hash_attributes(*_CATEGORICAL_COLUMNS))
    assembler = VectorAssembler(
        inputCols=[*numeric_columns, "categories"], outputCol="features"
    )
    return assembler.transform(with_indicator_vector(hashed, "slots", "categories"))


def estimate_device_costs(
    devices: DataFrame, costs: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Estimate the cost of every physical device using ridge regression on the log of `costs`.

    Estimates are clamped to the training range to guard against outlier attribute values.
    """
    physical_devices = devices.where(col("type") == "physical").join(
        costs, "device_pk", "left"
    )
    numeric_features = _numeric_features()
    df = materialize(
        look_up(
            physical_devices,
            lookups,
            "hardware",
            "hardware_fk",
            size="size",
            vendor_fk="vendor_fk",
        )
        .withColumns(
            {"split": assign_split(col("known_cost").isNotNull()), **numeric_features}
        )
        .select(
            "device_pk", "split", "known_cost", *numeric_features, *_CATEGORICAL_COLUMNS
        )
    )
    train_count, min_cost, max_cost = (
        df.where(is_training())
        .agg(count("*"), F.min("known_cost"), F.max("known_cost"))
        .first()
    )
    if min_cost == max_cost:
        estimate = lit(min_cost).cast("double")
    else:
        df = _with_features(df, list(numeric_features)).withColumn(
            "label", ln("known_cost")
        )
        # With few features Spark solves in one pass; with many it uses L-BFGS on the same objective.
        regression = LinearRegression(
            solver="auto", regParam=1 / train_count, standardization=False
        )
        df = regression.fit(df.where(is_training())).transform(df)
        # Round to cents: nondeterministic task order adds floating-point noise to the weights.
        rounded_cost = F.round(least(exp("prediction"), lit(max_cost)), 2)
        estimate = greatest(rounded_cost, lit(min_cost))
    return df.select(
        "device_pk", "split", "known_cost", estimate.alias("estimated_cost")
    )


def device_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known and estimated cost of each physical device."""
    tables = Inventory(spark, data_dir)
    costs = compute_known_costs(tables.device_resources, tables.purchase_lines)
    return estimate_device_costs(tables.devices, costs, tables.lookups)
