"""Split, weights, evaluation on fixed predictions, registry order, forest laws."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from barsignals.jobs import prediction as prediction_job
from barsignals.jobs.store import Store
from barsignals.operators import ml
from barsignals.plans import model, registry
from barsignals.session import fresh_store_path
from conftest import frame


def labelled(spark, counts):
    """Rows with labels 0, 1, 2 in the given counts and distinct keys."""
    rows = []
    start = dt.date(2020, 1, 5)
    for label, n in enumerate(counts):
        for i in range(n):
            rows.append((f"T{label}{i % 7}", start + dt.timedelta(weeks=i), float(label),
                         [0.1 * label, 1.0, 1.0, 0.02, 0.0]))
    return spark.createDataFrame(rows, "ticker string, week_start date, label double, "
                                       "features array<double>")


def test_split_counts_are_exact_and_stable(spark):
    df = labelled(spark, [10, 80, 10])
    out = frame(ml.stratified_split(df))
    test = out[out["split"] == "test"].groupby("label").size().to_dict()
    assert test == {0.0: 2, 1.0: 16, 2.0: 2}
    again = frame(ml.stratified_split(df.repartition(5).orderBy(F.rand(1))))
    key = ["ticker", "week_start"]
    a = out.sort_values(key).reset_index(drop=True)[key + ["split", "fold"]]
    b = again.sort_values(key).reset_index(drop=True)[key + ["split", "fold"]]
    assert a.equals(b)
    train = out[out["split"] == "train"]
    per = train.groupby(["label", "fold"]).size().unstack()
    assert (per.max(axis=1) - per.min(axis=1) <= 1).all()
    assert train["fold"].between(1, 5).all() and out[out["split"] == "test"]["fold"].isna().all()


@pytest.mark.parametrize("counts,expected", [([3, 3, 4], {0.0: 1, 1.0: 0, 2.0: 1}),
                                             ([1000, 1, 1], None)])
def test_split_quotas_largest_remainder(spark, counts, expected):
    df = spark.createDataFrame([(float(i), n) for i, n in enumerate(counts)], "label double, n_c long")
    got = {r["label"]: r["t_c"] for r in ml.split_quotas(df).collect()}
    assert sum(got.values()) == -(-sum(counts) * 2 // 10)
    if expected:
        # T = 2: fractional parts 0.6, 0.6, 0.8 -> the 0.8 class, then the larger n_c
        # among the tied 0.6 ones (equal, so the smaller label).
        assert got == expected


def test_single_row_class_fails(spark):
    with pytest.raises(ValueError):
        ml.stratified_split(labelled(spark, [1, 5, 5]))


def test_balanced_weights(spark):
    df = labelled(spark, [8, 64, 8])
    w = {r["signal"]: r["weight"] for r in ml.class_weights(df).collect()}
    assert w["BUY"] == pytest.approx(10 / 3) and w["NEUTRAL"] == pytest.approx(5 / 12)
    assert w["SELL"] == pytest.approx(10 / 3)


def scored_rows(spark, pairs):
    return spark.createDataFrame([(float(a), float(p)) for a, p in pairs],
                                 "label double, predicted_label double")


def test_confusion_and_report_on_fixed_predictions(spark):
    # 1 is never predicted; 2 is predicted but never actual.
    pairs = [(0, 0), (0, 0), (0, 2), (1, 0), (1, 2)]
    cm = frame(ml.confusion_counts(scored_rows(spark, pairs)))
    assert len(cm) == 9 and cm["count"].sum() == 5
    cell = {(r.actual, r.predicted): r.count for r in cm.itertuples()}
    assert cell[("BUY", "BUY")] == 2 and cell[("NEUTRAL", "NEUTRAL")] == 0
    assert sum(v for (a, p), v in cell.items() if p == "NEUTRAL") == 0
    rep = frame(ml.classification_report(scored_rows(spark, pairs))).set_index("class")
    assert rep.loc["BUY", "precision"] == pytest.approx(2 / 3)
    assert rep.loc["BUY", "recall"] == pytest.approx(2 / 3)
    assert rep.loc["NEUTRAL", "precision"] == 0.0 and rep.loc["SELL", "f1"] == 0.0
    assert rep.loc["SELL", "support"] == 0 and rep.loc["macro avg", "support"] == 5
    assert rep.loc["weighted avg", "recall"] == pytest.approx((3 * 2 / 3 + 2 * 0) / 5)


def test_registry_order_is_numeric(spark):
    rows = [("m", 2, "Archived", "a", dt.datetime(2024, 1, 1), "p2"),
            ("m", 9, None, "b", dt.datetime(2024, 1, 2), "p9"),
            ("m", 10, None, "c", dt.datetime(2024, 1, 3), "p10"),
            ("m", None, None, "d", dt.datetime(2024, 1, 4), "pn"),
            ("other", 99, "Production", "e", dt.datetime(2024, 1, 5), "po")]
    reg = spark.createDataFrame(rows, "name string, version int, stage string, run_id string, "
                                      "started_at timestamp_ntz, path string")
    order = [r["version"] for r in registry.rank_versions(reg, "m").orderBy("rank").collect()]
    assert order == [10, 9, 2, None]
    prod = reg.withColumn("stage", F.when(F.col("version") == 2, "Production").otherwise(F.col("stage")))
    assert registry.rank_versions(prod, "m").orderBy("rank").first()["version"] == 2
    assert registry.next_version(reg, "m").first()["version"] == 11
    assert registry.next_version(reg, "nobody").first()["version"] == 1


def test_forest_laws_on_small_tables(spark, small_dir):
    fitted, rows = model.fitted(spark, small_dir)
    acc = {r["split"]: r["accuracy"]
           for r in ml.accuracy(ml.score(fitted, rows), by="split").collect()}
    assert acc["test"] >= 0.9 and acc["train"] >= 0.9
    imp = ml.feature_importance(fitted)
    assert sum(v for _, v in imp) == pytest.approx(1.0, abs=1e-9)
    assert max(imp, key=lambda x: x[1])[0] == "rsi_normalized"
    scored = frame(ml.score(fitted, rows.where("split = 'test'")))
    total = scored[["prob_BUY", "prob_NEUTRAL", "prob_SELL"]].sum(axis=1)
    assert ((total - 1).abs() < 1e-9).all()
    assert (scored["confidence"] == scored[["prob_BUY", "prob_NEUTRAL", "prob_SELL"]].max(axis=1)).all()

    # A saved and reloaded model scores the same.
    store = Store(spark, fresh_store_path(spark, f"model-{uuid.uuid4().hex[:6]}"))
    path = f"{store.models_path()}/m/1"
    fitted.write().overwrite().save(path)
    reg = spark.createDataFrame([("m", 1, None, "r", dt.datetime(2024, 1, 1), path),
                                 ("m", 2, None, "s", dt.datetime(2024, 1, 2), "/nowhere/at/all")],
                                "name string, version int, stage string, run_id string, "
                                "started_at timestamp_ntz, path string")
    loaded, row = prediction_job.load_first(reg, "m")
    assert row["version"] == 1
    again = frame(ml.score(loaded, rows.where("split = 'test'")))
    assert again["prob_BUY"].round(12).tolist() == scored["prob_BUY"].round(12).tolist()
