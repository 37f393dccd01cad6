"""Assignment of devices to train, test and unlabelled splits."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Hold out one in this many labelled devices for model evaluation.
HOLDOUT_MODULUS = 5


def assign_split(is_labelled: Column) -> Column:
    """Assign ``train``, ``test`` or ``unlabelled``, using `device_pk` to keep the split stable."""
    split = when(col("device_pk") % HOLDOUT_MODULUS == 0, "test").otherwise("train")
    return when(is_labelled, split).otherwise("unlabelled")


def is_training() -> Column:
    """Return whether a row is in the training set. Requires a `split` column."""
    return col("split") == "train"
