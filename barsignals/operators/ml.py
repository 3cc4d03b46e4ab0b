"""Signal classifier: labels, exact stratified split, class weights, forest,
scoring and evaluation, all as distributed DataFrame / MLlib steps.

Only fitted models and small per-class tables ever reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.functions import BUY, NEUTRAL, SELL
from barsignals.schemas import FEATURE_COLUMNS
from barsignals.session import checkpoint_dir

# Fixed class ids, whatever the class frequencies.
LABELS = {BUY: 0.0, NEUTRAL: 1.0, SELL: 2.0}
CLASS_NAMES = [BUY, NEUTRAL, SELL]
SEED = 42
TEST_SHARE = 0.2
FOLDS = 5
# Rows per hash bucket targeted by the split's ranking windows.
ROWS_PER_BUCKET = 1_000_000


@dataclass(frozen=True)
class ForestParams:
    """Forest hyper-parameters: 100 trees, depth 10, 5 rows per leaf, 2 of the
    5 features tried per split, seed 42.  256 bins let splits land close to
    the RSI thresholds.  Training rows are dealt to ``partitions`` tasks, a fixed
    number, since the forest depends on it."""
    num_trees: int = 100
    max_depth: int = 10
    min_instances_per_node: int = 5
    feature_subset: str = "2"
    max_bins: int = 256
    partitions: int = 32
    seed: int = SEED


def label_of(signal: Column | str) -> Column:
    """BUY -> 0, NEUTRAL -> 1, SELL -> 2 as double."""
    m = F.create_map(*[x for k, v in LABELS.items() for x in (F.lit(k), F.lit(v))])
    return m[F.col(signal) if isinstance(signal, str) else signal]


def signal_of(label: Column | str) -> Column:
    """Inverse of :func:`label_of`."""
    m = F.create_map(*[x for k, v in LABELS.items() for x in (F.lit(v), F.lit(k))])
    return m[F.col(label) if isinstance(label, str) else label]


# ------------------------------------------------------------------ split


def split_quotas(counts: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Per class: rows n_c and exact test rows t_c.

    T = ceil(test_share * n) test rows in all; each class gets
    floor(n_c * T / n) and the leftovers go one each to the classes with the
    largest fractional parts (ties: larger n_c, then smaller label).  The
    input has one row per class, so the unpartitioned windows here see a
    handful of rows.
    """
    total = Window.partitionBy()
    n = F.sum("n_c").over(total)
    dec = "decimal(38,0)"
    t_all = F.ceil(n.cast("decimal(38,10)") * F.lit(test_share).cast("decimal(38,10)")).cast(dec)
    with_t = counts.withColumn("n", n.cast(dec)).withColumn("t_all", t_all)
    scaled = F.col("n_c").cast(dec) * F.col("t_all")
    with_base = (with_t.withColumn("base", F.floor(scaled / F.col("n")).cast("long"))
                 .withColumn("remainder", F.pmod(scaled, F.col("n")).cast(dec)))
    order = Window.partitionBy().orderBy(F.col("remainder").desc(), F.col("n_c").desc(),
                                         F.col("label").asc())
    leftover = F.col("t_all").cast("long") - F.sum("base").over(total)
    return (with_base.withColumn("_r", F.row_number().over(order))
            .withColumn("t_c", F.col("base") + F.when(F.col("_r") <= leftover, 1).otherwise(0))
            .select("label", "n_c", F.col("t_c").cast("long").alias("t_c")))


def _class_ranks(rows: DataFrame, seed: int, buckets: int) -> DataFrame:
    """A seeded pseudo-random rank of each row within its class (1-based).

    A bucket is the leading bits of a row's hash; each (class, bucket) window
    ranks its rows by hash, and the bucket's offset comes from a count table, so
    no window ever holds a whole class.  Ranks are plain hash order whatever the
    number of buckets (a power of two), so they depend only on the seed and the
    row keys.
    """
    h = F.xxhash64(F.lit(seed), F.col("ticker"), F.col("week_start"))
    keyed = rows.withColumn("_h", h).withColumn("_b", F.shiftright("_h", 64 - (buckets - 1).bit_length()))
    per_bucket = keyed.groupBy("label", "_b").agg(F.count(F.lit(1)).alias("_nb"))
    offsets = per_bucket.withColumn(
        "_off", F.coalesce(F.sum("_nb").over(
            Window.partitionBy("label").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
    local = F.row_number().over(Window.partitionBy("label", "_b")
                                .orderBy("_h", "ticker", "week_start"))
    return (keyed.withColumn("_local", local)
            .join(offsets.select("label", "_b", "_off"), ["label", "_b"])
            .withColumn("class_rank", F.col("_off") + F.col("_local"))
            .drop("_h", "_b", "_local", "_off"))


def stratified_split(matrix: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE,
                     folds: int = FOLDS) -> DataFrame:
    """Assign each row ``split`` ('train' / 'test') and a CV ``fold`` (train rows).

    Test rows per class are exact (see :func:`split_quotas`).  Train rows of a
    class are dealt round-robin in rank order into ``folds`` folds, so fold
    counts of a class differ by at most one.  A class with a single row is an
    error, as a stratified split cannot place it.
    """
    # The split reads its input three times (class counts, bucket counts,
    # ranking), so the input is materialised once in the checkpoint folder.
    checkpoint_dir(matrix.sparkSession)
    matrix = matrix.checkpoint(eager=True)
    counts = matrix.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    quotas = split_quotas(counts, test_share)
    small = quotas.collect()  # one row per class
    singles = [r["label"] for r in small if r["n_c"] < 2]
    if singles:
        raise ValueError(f"class(es) {singles} have a single row; cannot stratify")
    n = sum(r["n_c"] for r in small)
    buckets = 1 << max(4, math.ceil(n / ROWS_PER_BUCKET).bit_length())
    ranked = _class_ranks(matrix, seed, buckets)
    q = F.broadcast(quotas.select("label", "t_c"))
    train_rank = F.col("class_rank") - F.col("t_c")
    return (ranked.join(q, "label")
            .withColumn("split", F.when(F.col("class_rank") <= F.col("t_c"), F.lit("test"))
                        .otherwise(F.lit("train")))
            .withColumn("fold", F.when(train_rank > 0,
                                       (F.pmod(train_rank - 1, F.lit(folds)) + 1).cast("int")))
            .drop("class_rank", "t_c"))


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights m / (k * n_class) over the rows given (one row per class)."""
    per = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_class"))
    total = Window.partitionBy()
    m = F.sum("n_class").over(total)
    k = F.count(F.lit(1)).over(total)
    return per.select("label", signal_of("label").alias("signal"), "n_class",
                      (m / (k * F.col("n_class"))).cast("double").alias("weight"))


def with_weights(train: DataFrame) -> DataFrame:
    """Each training row weighted by its class weight (a join to a per-class
    table of at most three rows)."""
    return train.join(F.broadcast(class_weights(train).select("label", "weight")), "label")


# ------------------------------------------------------------------ forest


def _assembled(df: DataFrame) -> DataFrame:
    """Feature columns from the array column, when given a training matrix."""
    if "features" in df.columns and all(c not in df.columns for c in FEATURE_COLUMNS):
        df = df.select("*", *[F.col("features")[i].alias(c) for i, c in enumerate(FEATURE_COLUMNS)])
        df = df.drop("features")
    return df


def fit_forest(train: DataFrame, params: ForestParams = ForestParams(),
               features: Sequence[str] = FEATURE_COLUMNS) -> PipelineModel:
    """Fit the weighted random forest on labelled rows with the named feature columns.

    Rows are weighted by class, hash-partitioned by ticker and sorted, so the
    same seed and rows give the same forest whatever their incoming order.
    """
    rows = with_weights(_assembled(train))
    rows = (rows.repartition(params.partitions, "ticker").sortWithinPartitions("ticker", "week_start")
            .select("ticker", "week_start", "label", "weight", *features))
    assembler = VectorAssembler(inputCols=list(features), outputCol="feature_vector")
    forest = RandomForestClassifier(
        featuresCol="feature_vector", labelCol="label", weightCol="weight",
        numTrees=params.num_trees, maxDepth=params.max_depth,
        minInstancesPerNode=params.min_instances_per_node,
        featureSubsetStrategy=params.feature_subset, maxBins=params.max_bins,
        seed=params.seed, probabilityCol="probability", predictionCol="prediction")
    return Pipeline(stages=[assembler, forest]).fit(rows)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predicted label, per-class probabilities and confidence.

    The probability vector has one entry per class id seen in training, so a
    class absent from training (an id beyond its end) scores 0.
    """
    scored = model.transform(_assembled(rows))
    probs = vector_to_array("probability")
    cols = {f"prob_{name}": F.coalesce(F.try_element_at(probs, F.lit(int(LABELS[name]) + 1)),
                                       F.lit(0.0))
            for name in CLASS_NAMES}
    out = scored.withColumns(cols).drop("feature_vector", "rawPrediction", "probability")
    conf = F.greatest(*[F.col(c) for c in cols])
    return (out.withColumn("confidence", conf)
            .withColumn("predicted_label", F.col("prediction").cast("double"))
            .withColumn("predicted_signal", signal_of("predicted_label"))
            .drop("prediction"))


def accuracy(scored: DataFrame, by: str | None = None) -> DataFrame:
    """Unweighted share of rows whose predicted label equals the label."""
    right = (F.col("predicted_label") == F.col("label")).cast("double")
    aggs = [F.count(F.lit(1)).alias("rows"), F.avg(right).alias("accuracy")]
    return scored.groupBy(by).agg(*aggs) if by else scored.agg(*aggs)


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Actual by predicted counts over the observed classes, zero cells included.

    Observed classes are the union of labels and predictions; the grid of
    class pairs (at most 3 x 3) is left-joined to the counts.
    """
    observed = (scored.select(F.col("label").alias("c"))
                .union(scored.select(F.col("predicted_label").alias("c")))
                .agg(F.collect_set("c").alias("classes")))
    grid = (observed.select(F.explode("classes").alias("label"), "classes")
            .select("label", F.explode("classes").alias("predicted_label")))
    counts = scored.groupBy("label", "predicted_label").agg(F.count(F.lit(1)).alias("count"))
    return (grid.join(counts, ["label", "predicted_label"], "left")
            .select(signal_of("label").alias("actual"),
                    signal_of("predicted_label").alias("predicted"),
                    F.coalesce("count", F.lit(0).cast("long")).alias("count"),
                    "label", "predicted_label"))


def classification_report(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per observed class, then macro and
    weighted averages; any 0/0 is 0."""
    cm = confusion_counts(scored)
    per = cm.groupBy("label").agg(
        F.sum(F.when(F.col("label") == F.col("predicted_label"), F.col("count"))).alias("tp"),
        F.sum("count").alias("support"))
    predicted = cm.groupBy(F.col("predicted_label").alias("label")).agg(
        F.sum("count").alias("pred_n"))
    joined = per.join(predicted, "label")

    def safe(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    classes = joined.select(
        signal_of("label").alias("class"), "label",
        safe(F.col("tp"), F.col("pred_n")).alias("precision"),
        safe(F.col("tp"), F.col("support")).alias("recall"),
        F.col("support").cast("long").alias("support"))
    classes = classes.withColumn(
        "f1", safe(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    n = classes.agg(F.sum("support")).scalar()
    macro = classes.agg(F.lit("macro avg").alias("class"),
                        F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
                        F.avg("f1").alias("f1"), F.sum("support").alias("support"))
    weighted = classes.agg(
        F.lit("weighted avg").alias("class"),
        (F.sum(F.col("precision") * F.col("support")) / n).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / n).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / n).alias("f1"),
        F.sum("support").alias("support"))
    cols = ["class", "precision", "recall", "f1", "support"]
    return (classes.orderBy("label").select(*cols)
            .unionByName(macro.select(*cols)).unionByName(weighted.select(*cols)))


def feature_importance(model: PipelineModel) -> list[tuple[str, float]]:
    """Impurity importances of the model's features (normalised to sum to 1), in vector order."""
    assembler, forest = model.stages[-2:]
    return list(zip(assembler.getInputCols(), forest.featureImportances.toArray().tolist()))


def walk_forward(matrix: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """One row per calendar year that has earlier rows: the forest fitted on those, scored on the year.

    Class weights come from the fitted rows alone.  Only row counts per year
    and class reach the driver.  Where the earlier rows have a single class,
    no forest can be fitted and that class is the prediction.
    """
    spark = matrix.sparkSession
    checkpoint_dir(spark)
    rows = _assembled(matrix).withColumn("year", F.year("week_start")).checkpoint(eager=True)
    counts: dict[int, dict[float, int]] = {}
    for r in rows.groupBy("year", "label").count().collect():
        counts.setdefault(r["year"], {})[r["label"]] = r["count"]
    results, seen = [], {}
    for year in sorted(counts):
        test = sum(counts[year].values())
        if seen:
            common = min(seen, key=lambda label: (-seen[label], label))
            majority = counts[year].get(common, 0) / test
            accurate = majority
            if len(seen) > 1:
                model = fit_forest(rows.where(F.col("year") < year), params)
                accurate = accuracy(score(model, rows.where(F.col("year") == year))).first()["accuracy"]
            results.append((year, sum(seen.values()), test, accurate, majority))
        seen = {label: seen.get(label, 0) + counts[year].get(label, 0) for label in {*seen, *counts[year]}}
    return spark.createDataFrame(results, "year int, train_rows bigint, test_rows bigint, accuracy double, "
                                          "majority_accuracy double")


def cross_validate(train_rows: DataFrame, folds: int = FOLDS,
                   params: ForestParams = ForestParams()) -> DataFrame:
    """Per-fold accuracy of forests refitted on the other folds, plus fold 0
    holding all rows, the mean accuracy and its population deviation.

    ``train_rows`` carries the ``fold`` column of :func:`stratified_split`;
    each refit recomputes the class weights on its own rows.
    """
    per_fold = None
    for k in range(1, folds + 1):
        model = fit_forest(train_rows.where(F.col("fold") != k), params)
        acc = (accuracy(score(model, train_rows.where(F.col("fold") == k)))
               .select(F.lit(k).alias("fold"), "rows", "accuracy"))
        per_fold = acc if per_fold is None else per_fold.unionByName(acc)
    per_fold = per_fold.checkpoint(eager=True)
    summary = per_fold.agg(F.lit(0).alias("fold"), F.sum("rows").alias("rows"),
                           F.avg("accuracy").alias("accuracy"),
                           F.stddev_pop("accuracy").alias("accuracy_std"))
    return (per_fold.withColumn("accuracy_std", F.lit(None).cast("double"))
            .unionByName(summary))
