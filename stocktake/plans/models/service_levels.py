"""Service level classification based on a device's software and services."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    monotonically_increasing_id,
)

from stocktake.operators.logistic import predict_labels
from stocktake.plans.models.splits import is_training, assign_split
from stocktake.plans.models.traits import (
    hash_attributes,
    get_training_slots,
    hash_feature,
    with_indicator_vector,
)
from stocktake.plans.relations import select_titled_findings
from stocktake.sources.inventory import Inventory
from stocktake.workspace import materialize

_ATTRIBUTES = (
    "type",
    "physicalsubtype",
    "virtualsubtype",
    "in_service",
    "os_name",
    "total_cpus",
)
_L2_PENALTY = 0.003
_MAX_ITERATIONS = 30

# MLlib collects one value per weight to the driver on every iteration, which limits model size.
WEIGHTS_PER_SHARD = 100_000


def _with_categorical_features(devices: DataFrame, discoveries: DataFrame) -> DataFrame:
    """Add a `traits` column of hashed software titles, service titles and device attributes."""
    titles = (
        select_titled_findings(discoveries, "software", "service")
        .groupBy(col("device_fk").alias("device_pk"))
        .agg(collect_set(hash_feature("kind", "title")).alias("titles"))
    )
    features = array_union(hash_attributes(*_ATTRIBUTES), coalesce("titles", array()))
    return devices.join(titles, "device_pk", "left").withColumn("traits", features)


def _predict_unsharded(
    features_df: DataFrame, indexer: StringIndexerModel
) -> DataFrame:
    df = with_indicator_vector(features_df, "traits", "features")
    model = LogisticRegression(
        family="multinomial",
        regParam=_L2_PENALTY,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    ).fit(indexer.transform(df.where(is_training())))
    # A binary model's summary references the SparkSession, which is not always serializable.
    model._java_obj.setSummary(df.sparkSession._jvm.scala.Option.empty())
    max_probability = array_max(vector_to_array(col("probability")))
    return model.transform(df).withColumn("probability", max_probability)


def _predict_sharded(
    features_df: DataFrame, indexer: StringIndexerModel, num_shards: int
) -> DataFrame:
    df = features_df.withColumnRenamed("traits", "features")
    train_df = indexer.transform(df.where(is_training()))
    predictions = predict_labels(
        train_df, df, penalty=_L2_PENALTY, steps=_MAX_ITERATIONS, shards=num_shards
    )
    # Both sides have a row for each device, so neither should be broadcast.
    return features_df.join(predictions.hint("merge"), "key")


def classify_service_levels(
    devices: DataFrame,
    discoveries: DataFrame,
    weights_per_shard: int = WEIGHTS_PER_SHARD,
) -> DataFrame:
    """Predict each device's service level and its probability using logistic regression.

    The model has one weight per feature and level. Above `weights_per_shard`, the weights are split
    into shards of about that size and kept on the executors. Sharding does not change the model.
    """
    columns = ["device_pk", "split", "service_level"]
    split_df = devices.withColumn("split", assign_split(col("service_level") != ""))
    indexer = StringIndexer(inputCol="service_level", outputCol="label").fit(
        split_df.where(is_training())
    )
    levels = list(indexer.labels)
    if len(levels) < 2:
        return split_df.select(columns).withColumns(
            {
                "predicted_level": lit(levels[0] if levels else None).cast("string"),
                "confidence": lit(1.0 if levels else None).cast("double"),
            }
        )

    keyed_df = _with_categorical_features(split_df, discoveries).withColumn(
        "key", monotonically_increasing_id()
    )
    features_df = materialize(keyed_df.select("key", *columns, "traits"))
    num_shards = math.ceil(
        get_training_slots(features_df, "traits").count()
        * len(levels)
        / weights_per_shard
    )
    if num_shards == 1:
        predictions = _predict_unsharded(features_df, indexer)
    else:
        predictions = _predict_sharded(features_df, indexer, num_shards)
    return predictions.select(
        *columns,
        get(lit(levels), col("prediction").cast("int")).alias("predicted_level"),
        # Round off floating-point noise from the nondeterministic summation order in training.
        F.round("probability", 4).alias("confidence"),
    )


def service_level_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a service level for every device, to fill missing labels and flag suspect ones."""
    tables = Inventory(spark, data_dir)
    return classify_service_levels(tables.devices, tables.discoveries)
