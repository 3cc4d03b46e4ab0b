"""Read a landed table with its explicit schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barsignals import schemas


def table_path(data_dir: str, name: str) -> str:
    """Tables land as ``<data_dir>/<name>.parquet`` (a file or a folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Parquet scan with the table's declared schema; never inferred.

    Projections and filters applied later reach the scan (``ReadSchema`` and
    ``PushedFilters`` in the plan).
    """
    schema = schemas.LANDED[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
