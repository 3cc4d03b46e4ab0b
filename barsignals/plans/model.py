"""Model queries: split, weights, the fitted forest and its evaluation."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsignals.operators import ml
from barsignals.plans import reference_sql
from barsignals.plans.features import _RAW_FEATURES, latest_features, signal_features, training_matrix
from barsignals.session import checkpoint_dir


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per signal with their share, most frequent first."""
    rows = signal_features(spark, data_dir)
    per = rows.groupBy("signal").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())  # of one row per class
    return (per.select("signal", "rows", (F.col("rows") / total).cast("double").alias("share"))
            .orderBy(F.col("rows").desc(), F.col("signal").asc()))


def split_rows(spark: SparkSession, data_dir: str, seed: int = ml.SEED) -> DataFrame:
    """The training matrix with its split and fold assignment, checkpointed.

    The split feeds several fits and evaluations, so it is materialised once
    in the session's checkpoint folder instead of being recomputed from the
    landed tables for every pass.
    """
    checkpoint_dir(spark)
    return ml.stratified_split(training_matrix(spark, data_dir), seed=seed).checkpoint()


def stratified_split(spark: SparkSession, data_dir: str, seed: int = ml.SEED) -> DataFrame:
    """Seeded 80/20 split keeping class shares, exact test counts per class."""
    return ml.stratified_split(training_matrix(spark, data_dir), seed=seed).select(
        "ticker", "week_start", "label", "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights over the training rows of the split."""
    rows = stratified_split(spark, data_dir)
    return ml.class_weights(rows.where(F.col("split") == "train"))


def fitted(spark: SparkSession, data_dir: str,
           params: ml.ForestParams = ml.ForestParams()) -> tuple[PipelineModel, DataFrame]:
    """The forest fitted on the training rows, and the split rows it came from."""
    rows = split_rows(spark, data_dir, params.seed)
    return ml.fit_forest(rows.where(F.col("split") == "train"), params), rows


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest and describe it: one row per tree with its size."""
    model, _ = fitted(spark, data_dir)
    forest = model.stages[-1]
    trees = [(i, t.depth, t.numNodes, float(w))
             for i, (t, w) in enumerate(zip(forest.trees, forest.treeWeights))]
    return spark.createDataFrame(trees, "tree int, depth int, nodes int, weight double")


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted accuracy on the training rows and on the held-out rows."""
    model, rows = fitted(spark, data_dir)
    return ml.accuracy(ml.score(model, rows), by="split").select("split", "rows", "accuracy")


def cross_validate(spark: SparkSession, data_dir: str, folds: int = ml.FOLDS) -> DataFrame:
    """Stratified k-fold accuracy on the training rows, with mean and
    population deviation in fold 0."""
    rows = split_rows(spark, data_dir).where(F.col("split") == "train")
    return ml.cross_validate(rows, folds).orderBy("fold")


def _test_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    model, rows = fitted(spark, data_dir)
    scored = ml.score(model, rows.where(F.col("split") == "test"))
    return scored.select("label", "predicted_label").checkpoint()  # the reports read it several times


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support on the test rows."""
    return ml.classification_report(_test_scored(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual by predicted counts on the test rows, zero cells included."""
    return ml.confusion_counts(_test_scored(spark, data_dir)).select("actual", "predicted", "count")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each feature, ranked largest first."""
    model, _ = fitted(spark, data_dir)
    rows = ml.feature_importance(model)
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    data = [(name, float(v), i + 1) for i, (name, v) in enumerate(ranked)]
    return spark.createDataFrame(data, "feature string, importance double, rank int")


def predict_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every ticker's newest feature week with the fitted forest."""
    model, _ = fitted(spark, data_dir)
    scored = ml.score(model, latest_features(spark, data_dir))
    return scored.select("ticker", "week_start", "actual_signal", "predicted_signal",
                         "prob_BUY", "prob_NEUTRAL", "prob_SELL", "confidence")


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly retraining as it would have gone: fit on all earlier weeks, score the year that follows."""
    return ml.walk_forward(training_matrix(spark, data_dir))


__all__ = ["class_distribution", "walk_forward_evaluation", "stratified_split", "class_weights",
           "train_forest", "holdout_accuracy", "cross_validate", "classification_report",
           "confusion_matrix", "feature_importance", "predict_signals"]


# ------------------------------------------------------------------ reference statements
# DuckDB SQL stating what the query above returns; the tests compare.

CLASS_DISTRIBUTION_SQL = reference_sql.statement("rsi", """
SELECT signal, count(*) AS rows, count(*) / (SELECT count(*) FROM feats) AS share
FROM feats GROUP BY signal""", extra_ctes=_RAW_FEATURES)
