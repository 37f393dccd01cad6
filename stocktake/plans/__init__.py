"""Batch queries over the inventory, grouped by subject area.

Each query has two functions: a DataFrame transformation, named with a verb, and a
``(spark, data_dir)`` entry point, named for its result, that runs it on the tables in a directory.
"""
