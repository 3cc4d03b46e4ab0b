"""RSI settings, features of the user's own, and retraining year by year."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from barsignals.operators import custom_features as custom
from barsignals.operators import ml
from barsignals.operators import weekly as wk
from barsignals.plans import reports, runs, weekly
from barsignals.schemas import FEATURE_COLUMNS
from barsignals.sources.payloads import parse_json_payloads
from conftest import frame

QUICK = ml.ForestParams(num_trees=5, max_depth=4, feature_subset="all")


def test_sweep_agrees_with_one_run_per_setting(spark, small_dir):
    got = frame(weekly.rsi_parameter_sweep(spark, small_dir)).set_index(["period", "buy_below", "sell_above"])
    assert len(got) == 12 and got[["buy", "neutral", "sell"]].sum(axis=1).nunique() == 1
    for setting in [(14, 37.0, 77.0), (7, 30.0, 70.0)]:
        rsi = frame(weekly.weekly_rsi_signals(spark, small_dir, settings=wk.RsiSettings(*setting)))
        assert rsi["signal"].value_counts().reindex(["BUY", "NEUTRAL", "SELL"]).tolist() == got.loc[setting, ["buy", "neutral", "sell"]].tolist()
    after = frame(reports.signal_forward_returns(spark, small_dir)).set_index("signal")["mean_next_return_pct"]
    assert got.loc[(14, 37.0, 77.0), "buy_next_return_pct"] == pytest.approx(after["BUY"])
    assert got.loc[(14, 37.0, 77.0), "sell_next_return_pct"] == pytest.approx(after["SELL"])


def test_settings_must_make_sense():
    with pytest.raises(ValueError):
        wk.RsiSettings(buy_below=80)


def test_own_features_are_compared_and_saved(spark, small_dir):
    got = frame(runs.custom_feature_training(spark, small_dir))
    assert got.groupby("feature_set")["importance"].sum().tolist() == pytest.approx([1, 1])
    extended = got[got["feature_set"] == "extended"].sort_values("position")
    assert extended["feature"].tolist() == [*FEATURE_COLUMNS, "range_pct"]
    assert extended["importance"].iloc[-1] > 0
    assert (got.sort_values("importance").groupby("feature_set")["feature"].last() == "rsi_normalized").all()
    assert (got["test_accuracy"] >= 0.9).all()


def test_a_reloaded_model_computes_its_own_features(spark, small_dir, tmp_path):
    rsi = weekly.weekly_rsi_signals(spark, small_dir).checkpoint()
    extra = {"rise": "close - lag(close) OVER (PARTITION BY ticker ORDER BY week_start)"}
    definitions = custom.feature_definitions(extra)
    weeks = custom.featured_weeks(rsi, definitions).withColumn("label", ml.label_of("signal")).checkpoint()
    model = custom.fit_defined(weeks, definitions, ["rise"], QUICK)
    model.write().save(str(tmp_path / "model"))
    scored = custom.score_weeks(PipelineModel.load(str(tmp_path / "model")), rsi)
    direct = ml.score(PipelineModel(model.stages[1:]), weeks).join(
        weeks.groupBy("ticker").agg(F.max("week_start").alias("week_start")), ["ticker", "week_start"])
    columns = ["ticker", "week_start", "rise", "predicted_signal", "confidence"]
    assert sorted(scored.select(columns).collect()) == sorted(direct.select(columns).collect())
    with pytest.raises(ValueError):
        custom.feature_definitions({"volatility": "1"})


def test_later_years_never_change_an_earlier_fit(spark):
    rows = [(f"T{i % 9}", dt.date(year, 1, 7) + dt.timedelta(weeks=i // 9), [i % 50 / 50, 1.0, 1.0, 0.1, 0.0], float(i % 50 > 25))
            for year in (2020, 2021, 2022) for i in range(200)]
    rows += [("OLD", dt.date(2018, 1, 7), [0.1, 1.0, 1.0, 0.1, 0.0], 0.0)]
    schema = "ticker string, week_start date, features array<double>, label double"
    whole = [tuple(r) for r in ml.walk_forward(spark.createDataFrame(rows, schema), QUICK).collect()]
    assert [r[:3] for r in whole] == [(2020, 1, 200), (2021, 201, 200), (2022, 401, 200)]
    assert whole[0][3] == whole[0][4] == 104 / 200     # one class seen so far
    assert all(r[3] >= 0.9 for r in whole[1:])
    turned = [(t, w, f, 1 - label if w.year == 2022 else label) for t, w, f, label in rows]
    again = [tuple(r) for r in ml.walk_forward(spark.createDataFrame(turned, schema), QUICK).collect()]
    assert again[:2] == whole[:2] and again[2][3] <= 0.1


def test_a_body_with_a_repeated_key_keeps_its_rows(spark):
    # Made-up responses: a key given twice, and one that breaks off.
    bodies = ['[{"ticker":"aa","ticker":"bb","date":"2024-01-02T00:00","open":1,"volume":"x"},{}]', '[{"ticker":"aa"}', '[],"size":9']
    rows = spark.createDataFrame([(i, 1, None, "json", dt.datetime(2024, 1, 3), b) for i, b in enumerate(bodies)],
                                 "payload_id long, batch_id long, ticker string, format string, fetched_at timestamp_ntz, body string")
    got = [(r.payload_id, r.element_no, r.ticker, r.open, r.volume) for r in parse_json_payloads(rows).collect()]
    assert got == [(0, 0, "BB", 1.0, None), (0, 1, None, None, None)]
