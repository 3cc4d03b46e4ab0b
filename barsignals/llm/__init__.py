"""Operators for preparing language-model training data.

Each module holds one operator: a general function over DataFrames, and a thin
query function of ``(spark, data_dir)`` that applies it to whole tables.
Nothing outside this package imports it.
"""
