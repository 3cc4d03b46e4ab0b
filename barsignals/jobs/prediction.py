"""Prediction job: resolve a loadable model, score the newest weeks, append predictions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions import timestamp_ntz
from barsignals.jobs.store import Store
from barsignals.operators import ml
from barsignals.plans.registry import DEFAULT_MODEL, rank_versions


class NoModelError(RuntimeError):
    """No registered version of the model could be loaded."""


def load_first(registry: DataFrame, name: str = DEFAULT_MODEL):
    """The first loadable version in load order, with its registry row.

    The candidates of one name are a handful of registry rows; each path is
    tried in rank order and a path that does not load is skipped.
    """
    for row in rank_versions(registry, name).orderBy("rank").collect():
        try:
            return PipelineModel.load(row["path"]), row
        except Exception:
            continue
    raise NoModelError(f"no loadable version of model {name!r}")


def prediction_rows(scored: DataFrame, name: str, version: str, now) -> DataFrame:
    """Scored rows as prediction records with JSON feature and probability payloads.

    The feature payload holds the stored (rounded) RSI, not the normalised one.
    """
    feats = F.to_json(F.struct(F.col("rsi").cast("double").alias("rsi"), "volume_ratio",
                               "price_vs_ma10", "volatility", "rsi_momentum"))
    probs = F.to_json(F.struct(*[F.col(f"prob_{c}").alias(c) for c in ml.CLASS_NAMES]))
    return scored.select(
        "ticker", F.col("week_start").cast("timestamp_ntz").alias("prediction_date"),
        feats.alias("features"), F.col("predicted_signal").alias("prediction"),
        probs.alias("probabilities"), F.lit(name).alias("model_name"),
        F.lit(version).alias("model_version"),
        timestamp_ntz(now).alias("created_at"))


def run_prediction(store: Store, features: DataFrame, registry: DataFrame,
                   name: str = DEFAULT_MODEL, now=None,
                   score: Callable[[PipelineModel, DataFrame], DataFrame] = ml.score) -> DataFrame:
    """Score feature rows with the resolved model and append the predictions.

    A model with features of its own takes weekly RSI rows instead, with
    ``custom_features.score_weeks`` as ``score``.

    Fails, writing nothing, when no model loads or no row scores.
    """
    now = now or dt.datetime.now().replace(microsecond=0)
    model, row = load_first(registry, name)
    version = str(row["version"]) if row["version"] is not None else row["run_id"]
    rows = prediction_rows(score(model, features), name, version, now).checkpoint(eager=True)
    if rows.isEmpty():
        raise NoModelError("no feature row to score")
    store.append("model_predictions", rows)
    return rows
