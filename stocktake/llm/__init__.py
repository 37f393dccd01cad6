"""Prepare text corpora for language model training.

The operators take and return DataFrames; `queries` applies them to a folder of tables. Spark
partitions and shuffles the data, and tasks process their rows in bounded Arrow and NumPy batches.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
