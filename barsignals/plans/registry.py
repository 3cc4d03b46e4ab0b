"""Model registry queries: load order of versions and the next version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsignals.sources.tables import read_table

DEFAULT_MODEL = "signal_forest"
REGISTRY_COLUMNS = ["name", "version", "stage", "run_id", "started_at", "path"]


def rank_versions(registry: DataFrame, name: str = DEFAULT_MODEL) -> DataFrame:
    """A name's registered versions in load order, ranked from 1.

    Production first; then version descending as a number (10 above 9),
    unregistered runs (NULL version) last; then newest start; then run id.
    """
    order = [F.when(F.col("stage") == "Production", 0).otherwise(1),
             F.col("version").desc_nulls_last(), F.col("started_at").desc(),
             F.col("run_id").asc()]
    w = Window.partitionBy("name").orderBy(*order)
    return (registry.where(F.col("name") == name)
            .select(F.row_number().over(w).cast("int").alias("rank"), *REGISTRY_COLUMNS))


def next_version(registry: DataFrame, name: str = DEFAULT_MODEL) -> DataFrame:
    """One row: 1 + the greatest numeric version of the name (1 when none)."""
    return registry.where(F.col("name") == name).agg(
        (F.coalesce(F.max("version"), F.lit(0)) + 1).cast("int").alias("version"))


def resolve_model(spark: SparkSession, data_dir: str, name: str = DEFAULT_MODEL) -> DataFrame:
    """Load order of a model name's registered versions."""
    return rank_versions(read_table(spark, data_dir, "model_registry"), name).orderBy("rank")


# ------------------------------------------------------------------ reference statements
# DuckDB SQL stating what resolve_model returns; the tests compare.

RESOLVE_MODEL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY CASE WHEN stage = 'Production' THEN 0 ELSE 1 END,
                                        version DESC NULLS LAST, started_at DESC, run_id)
            AS INTEGER) AS rank,
       name, version, stage, run_id, started_at, path
FROM model_registry WHERE name = 'signal_forest'"""
