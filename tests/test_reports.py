"""Approximate reports within their error bounds; prediction-log payload parsing."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from barsignals import schemas
from barsignals.plans import prediction_log, reports, weekly
from conftest import frame


def test_weekly_quantiles_within_rank_tolerance(spark, small_dir):
    q = frame(reports.rsi_quantiles_weekly(spark, small_dir))
    rsi = frame(weekly.weekly_rsi_signals(spark, small_dir).select(
        "week_start", F.col("rsi").cast("double").alias("rsi")))
    for r in q.itertuples():
        vals = sorted(rsi[rsi.week_start == r.week_start].rsi)
        assert len(vals) == r.n
        for share, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(share * r.n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * r.n)


def test_distinct_ticker_counts_within_tolerance(spark, small_dir):
    approx = frame(reports.daily_ticker_count_approx(spark, small_dir))
    exact = frame(weekly.daily_up_to(spark, small_dir).groupBy("date")
                  .agg(F.count_distinct("ticker").alias("n")))
    m = approx.merge(exact, on="date", how="outer")
    assert m["tickers_approx"].notna().all() and m["n"].notna().all()
    for a, e in zip(m["tickers_approx"], m["n"]):
        assert abs(a - e) <= (1 if e < 20 else round(0.05 * e))


def test_prediction_payloads_are_typed_and_flagged(spark):
    ts = dt.datetime(2024, 1, 7)
    # Made-up log rows: current keys, legacy keys, a cut-off text, a missing feature.
    rows = [
        ("AAA", ts, '{"rsi": 40.5, "volume_ratio": 1.1, "price_vs_ma10": 1.0, "volatility": 0.02,'
                    ' "rsi_momentum": -3.0}', "NEUTRAL",
         '{"BUY": 0.2, "NEUTRAL": 0.7, "SELL": 0.1}', "RandomForest", "1.0", ts),
        ("AAA", ts, '{"rsi": 40.5, "volume_ratio": 1.1, "price_vs_ma10": 1.0, "volatility": 0.02,'
                    ' "rsi_momentum": -3.0}', "hold",
         '{"buy": 0.2, "sell": 0.1, "hold": 0.7}', "RandomForest", "7", None),
        ("BBB", ts, '{"rsi": 12.0, "volume_ratio": 1.1', "BUY",
         '{"BUY": 0.9, "NEUTRAL": 0.1}', "RandomForest", "7", ts),
        ("CCC", ts, '{"rsi": 90.0, "volume_ratio": 1.1, "price_vs_ma10": 1.0, "volatility": 0.02}',
         "SELL", '{"BUY": 0.0, "NEUTRAL": 0.1, "SELL": 0.9}', "RandomForest", "7", ts),
    ]
    log = spark.createDataFrame(rows, schemas.PREDICTION_LOG)
    out = frame(prediction_log.parse_prediction_rows(log))
    assert out["prediction"].tolist() == ["NEUTRAL", "NEUTRAL", "BUY", "SELL"]
    assert out["payload_ok"].tolist() == [True, True, False, False]
    assert out["legacy_keys"].tolist() == [False, True, False, False]
    assert out["prob_neutral"].tolist()[:2] == [0.7, 0.7]
    assert math.isnan(out["rsi"].iloc[2]) or out["rsi"].iloc[2] is None
    assert out["prob_sell"].isna().iloc[2]
    assert out["rsi_momentum"].isna().iloc[3] and out["rsi"].iloc[3] == 90.0


def test_feature_skew_against_brute_force(spark, small_dir):
    from barsignals.plans.features import signal_features
    got = frame(prediction_log.feature_skew_check(spark, small_dir)).set_index("feature")
    logged = frame(prediction_log.parse_prediction_payloads(spark, small_dir)).drop_duplicates()
    logged["week_start"] = logged["prediction_date"].dt.date
    feats = frame(signal_features(spark, small_dir))
    joined = logged.merge(feats, on=["ticker", "week_start"], suffixes=("", "_f"))
    recomputed = {"rsi": joined["rsi_normalized"] * 100}
    for name in ["volume_ratio", "price_vs_ma10", "volatility", "rsi_momentum"]:
        recomputed[name] = joined[f"{name}_f"]
    for name, rec in recomputed.items():
        both = joined[name].notna() & rec.notna()
        diff = (joined[name] - rec).abs()[both]
        assert got.loc[name, "n"] == both.sum()
        if both.sum():
            assert math.isclose(got.loc[name, "mean_abs_diff"], diff.mean(), rel_tol=1e-9, abs_tol=1e-12)
            share = (diff > 0.01 * rec[both].abs()).mean()
            assert math.isclose(got.loc[name, "share_off"], share, rel_tol=1e-9)


def test_bullish_divergence_against_brute_force(spark, small_dir):
    got = frame(reports.rsi_divergence_weekly(spark, small_dir, weeks=5, bullish=True))
    rsi = frame(weekly.weekly_rsi_signals(spark, small_dir)).sort_values(["ticker", "week_start"])
    want = []
    for _, g in rsi.groupby("ticker"):
        closes, rsis, weeks_ = g["close"].tolist(), g["rsi"].tolist(), g["week_start"].tolist()
        for i in range(4, len(g)):
            if closes[i] < min(closes[i - 4:i]) and rsis[i] >= min(rsis[i - 4:i]):
                want.append((g["ticker"].iloc[0], weeks_[i]))
    assert sorted(zip(got["ticker"], got["week_start"])) == sorted(want)
