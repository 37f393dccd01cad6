"""Sparse multi-hot encoding of hashed categorical features, with no frequency cutoff."""

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod

from stocktake.plans.models.splits import is_training

# Size of the feature hashing space. Bounds both the model size and each device's feature set.
NUM_HASH_SLOTS = 2**20


def hash_feature(*columns: Column | str) -> Column:
    return pmod(F.hash(*columns), lit(NUM_HASH_SLOTS))


def hash_attributes(*column_names: str) -> Column:
    """Return an array with one hash slot per (column name, value) pair, including null values."""
    return array(*(hash_feature(lit(name), name) for name in column_names))


def get_training_slots(df: DataFrame, slots_col: str) -> DataFrame:
    """Return the distinct hash slots that occur in the training set."""
    return df.where(is_training()).select(explode(slots_col)).distinct()


def with_indicator_vector(df: DataFrame, slots_col: str, output_col: str) -> DataFrame:
    """Encode the hash slots in `slots_col` as a multi-hot vector in `output_col`.

    The vocabulary includes every slot seen in training, however rare. Unseen slots would keep a
    weight of 0, so omitting them saves about a million dimensions without changing the model.
    """
    training_slots = get_training_slots(df, slots_col).collect()
    vocabulary = [str(slot) for (slot,) in sorted(training_slots)]
    encoder = CountVectorizerModel.from_vocabulary(
        vocabulary, slots_col, output_col, binary=True
    )
    return encoder.transform(
        df.withColumn(slots_col, col(slots_col).cast("array<string>"))
    )
