"""Forecasts of the next week's signal, and the quarterly retraining of the classifier."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.jobs.prediction import load_first
from barsignals.jobs.store import Store
from barsignals.jobs.training import register_model, run_retraining
from barsignals.operators import features as feat
from barsignals.operators import ml
from barsignals.plans.features import training_matrix
from barsignals.plans.registry import DEFAULT_MODEL
from barsignals.plans.weekly import weekly_rsi_signals
from barsignals.session import fresh_store_path
from barsignals.sources.tables import read_table

FORECAST_MODEL = "next_week_forest"
QUARTER_ENDS = ("2024-03-31", "2024-06-30", "2024-09-29", "2024-12-29")


def next_week_forecast(spark: SparkSession, data_dir: str, split="2024-01-01",
                       params: ml.ForestParams = ml.ForestParams()) -> DataFrame:
    """The signal each ticker will have next week, for every week from ``split`` on.

    The forest learns from weeks whose following week ended before ``split``.
    The newest week of a ticker has no ``next_signal`` yet: its row is the open
    forecast.  The model is saved and registered, and scores as loaded.
    """
    store = Store(spark, fresh_store_path(spark, "forecast"))
    rows = feat.following_signals(weekly_rsi_signals(spark, data_dir)).checkpoint(eager=True)
    start = F.lit(str(split)).cast("date")
    known = rows.where(F.col("next_week") < start).withColumn("label", ml.label_of("next_signal"))
    register_model(store, ml.fit_forest(known, params), FORECAST_MODEL)
    model, _ = load_first(store.read("model_registry"), FORECAST_MODEL)
    scored = ml.score(model, rows.where(F.col("week_start") >= start))
    return scored.select("ticker", "week_start", "signal", "next_signal", F.col("predicted_signal").alias("predicted_next"),
                         *[f"prob_{name}" for name in ml.CLASS_NAMES])


def model_retraining_job(spark: SparkSession, data_dir: str, run_dates: Sequence[str | dt.date] = QUARTER_ENDS,
                         name: str = DEFAULT_MODEL, params: ml.ForestParams = ml.ForestParams()) -> DataFrame:
    """Quarterly retraining: each new model against the one in use, promoted unless it is worse."""
    store = Store(spark, fresh_store_path(spark, "retraining"))
    store.append("model_registry", read_table(spark, data_dir, "model_registry"))
    return run_retraining(store, training_matrix(spark, data_dir), run_dates, name, params)
