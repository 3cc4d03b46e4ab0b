"""Features that users define themselves, saved inside the model that was trained on them.

A definition is an SQL expression over weekly RSI rows; it may use window
functions over the ticker's other weeks.  The definitions form the first stage
of the saved pipeline, so that a reloaded model computes them for new rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsignals.operators import ml
from barsignals.operators.features import finalize_features, raw_features
from barsignals.schemas import FEATURE_COLUMNS

# The week's price range as a share of its close.
RANGE_PCT = {"range_pct": "CASE WHEN close = 0 THEN 0D ELSE CAST(high - low AS DOUBLE) / CAST(close AS DOUBLE) END"}


def feature_definitions(extra: Mapping[str, str]) -> SQLTransformer:
    """A pipeline stage that adds the named expressions to weekly RSI rows."""
    taken = set(extra) & {*FEATURE_COLUMNS, "ticker", "week_start", "signal", "label", "split"}
    if taken:
        raise ValueError(f"feature names already in use: {sorted(taken)}")
    columns = "".join(f", {sql} AS `{name}`" for name, sql in extra.items())
    return SQLTransformer(statement=f"SELECT *{columns} FROM __THIS__")


def featured_weeks(weekly_rsi: DataFrame, definitions: SQLTransformer) -> DataFrame:
    """Weekly RSI rows with the standard and the defined features; a defined feature that is null counts as 0."""
    rows = definitions.transform(weekly_rsi)
    names = [c for c in rows.columns if c not in weekly_rsi.columns]
    doubles = {name: F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in names}
    return finalize_features(raw_features(rows)).withColumns(doubles)


def fit_defined(train: DataFrame, definitions: SQLTransformer, names: list[str],
                params: ml.ForestParams = ml.ForestParams()) -> PipelineModel:
    """The forest on the standard features followed by ``names``, with their definitions as its first stage."""
    fitted = ml.fit_forest(train, params, [*FEATURE_COLUMNS, *names])
    return PipelineModel([definitions, *fitted.stages])


def score_weeks(model: PipelineModel, weekly_rsi: DataFrame, weeks: int = 1) -> DataFrame:
    """Each ticker's newest weeks scored by a model that holds its own feature definitions."""
    newest = Window.partitionBy("ticker").orderBy(F.col("week_start").desc())
    rows = (featured_weeks(weekly_rsi, model.stages[0]).withColumn("_n", F.row_number().over(newest))
            .where(F.col("_n") <= weeks).drop("_n"))
    return ml.score(PipelineModel(model.stages[1:]), rows)
