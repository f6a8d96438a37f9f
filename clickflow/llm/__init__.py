"""Preparing text corpora for language-model training.

Each module holds one operator that takes DataFrames, and beside it the job
``(spark, root) -> DataFrame`` that applies it to a whole table.  Nothing
outside this package imports it.
"""
