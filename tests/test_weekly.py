"""Weekly resampling and RSI against hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsignals.functions import classify_rsi, week_ending_sunday
from barsignals.operators import weekly as wk
from barsignals.plans.weekly import lookback_daily
from conftest import daily_frame, frame


def test_week_label_is_the_sunday(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2024, 12, 29),),
                                (dt.date(2025, 1, 5),), (dt.date(2024, 1, 2),)], "d date")
    got = [r[0] for r in df.select(week_ending_sunday("d")).collect()]
    assert got == [dt.date(2025, 1, 5), dt.date(2024, 12, 29), dt.date(2025, 1, 5),
                   dt.date(2024, 1, 7)]


def test_signal_bounds_are_strict(spark):
    vals = [36.996, 37.0, 77.0, 77.004, None, float("nan"), 0.0, 100.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(classify_rsi("x")).collect()]
    assert got == ["BUY", "NEUTRAL", "NEUTRAL", "SELL", "NEUTRAL", "NEUTRAL", "BUY", "SELL"]


def test_resample_and_rsi_golden_week(spark):
    rows = [
        ("AAA", "2024-01-02", 10.00, 11.00, 9.50, 10.50, 100),
        ("AAA", "2024-01-05", 10.50, 12.00, 10.25, 11.75, 200),
        ("AAA", "2024-01-07", 11.75, 11.80, 9.00, 11.00, 50),
        ("AAA", "2024-01-08", 11.00, 11.50, 10.75, 11.25, 300),
        ("AAA", "2024-01-22", 11.25, 11.30, 10.00, 10.10, 400),
    ]
    # Row order must not matter.
    daily = daily_frame(spark, list(reversed(rows))).repartition(3)
    got = frame(wk.weekly_rsi(daily)).sort_values("week_start").reset_index(drop=True)
    assert [d.isoformat() for d in got["week_start"]] == ["2024-01-07", "2024-01-14", "2024-01-28"]
    assert (got["week_start"] == got["week_end"]).all()
    assert got["open"].tolist() == [10.00, 11.00, 11.25]
    assert got["high"].tolist() == [12.00, 11.50, 11.30]
    assert got["low"].tolist() == [9.00, 10.75, 10.00]
    assert got["close"].tolist() == [11.00, 11.25, 10.10]
    assert got["volume"].tolist() == [350, 300, 400]
    assert got["rsi"].tolist() == [0.00, 100.00, 16.80]
    assert got["signal"].tolist() == ["BUY", "SELL", "BUY"]


GOLDEN_CLOSES = [100, 102, 101, 104, 103, 99, 94, 96, 97, 105, 110, 108]
GOLDEN_VOLUMES = [1000, 1200, 800, 1000, 1500, 2000, 2500, 1000, 900, 1800, 1600, 1100]
GOLDEN_AVG_GAIN = [0, 0.142857, 0.132653, 0.337464, 0.313359, 0.290976, 0.270192, 0.393750,
                   0.437053, 0.977264, 1.264602, 1.174274]
GOLDEN_AVG_LOSS = [0, 0, 0.071429, 0.066327, 0.133017, 0.409231, 0.737143, 0.684490, 0.635597,
                   0.590198, 0.548041, 0.651752]
GOLDEN_RSI = [0.00, 100.00, 65.00, 83.57, 70.20, 41.56, 26.82, 36.52, 40.75, 62.35, 69.77, 64.31]
GOLDEN_SIGNAL = ["BUY", "SELL", "NEUTRAL", "SELL", "NEUTRAL", "NEUTRAL", "BUY", "BUY", "NEUTRAL",
                 "NEUTRAL", "NEUTRAL", "NEUTRAL"]


def golden_daily(spark, ticker="GLD"):
    start = dt.date(2024, 1, 1)  # a Monday
    rows = [(ticker, (start + dt.timedelta(weeks=i)).isoformat(), c, c, c, c, v)
            for i, (c, v) in enumerate(zip(GOLDEN_CLOSES, GOLDEN_VOLUMES))]
    return daily_frame(spark, rows)


def test_rsi_recursion_golden_series(spark):
    state = frame(wk.weekly_rsi_state(golden_daily(spark))).sort_values("week_start")
    assert state["avg_gain"].round(6).tolist() == pytest.approx(GOLDEN_AVG_GAIN, abs=1e-6)
    assert state["avg_loss"].round(6).tolist() == pytest.approx(GOLDEN_AVG_LOSS, abs=1e-6)
    assert state["delta"].isna().tolist()[0]
    assert state["gain"].iloc[0] == 0 and state["loss"].iloc[0] == 0
    out = frame(wk.weekly_rsi(golden_daily(spark))).sort_values("week_start")
    assert out["rsi"].tolist() == GOLDEN_RSI
    assert out["signal"].tolist() == GOLDEN_SIGNAL


def test_flat_and_falling_series_stay_at_zero(spark):
    rows = []
    for i in range(6):
        d = (dt.date(2024, 1, 1) + dt.timedelta(weeks=i)).isoformat()
        rows.append(("FLAT", d, 5, 5, 5, 5, 10))
        rows.append(("DOWN", d, 50 - i, 50 - i, 50 - i, 50 - i, 10))
    out = frame(wk.weekly_rsi(daily_frame(spark, rows)))
    assert (out["rsi"] == 0).all()
    assert (out["signal"] == "BUY").all()


def test_rsi_stays_in_range_and_ignores_partitioning(spark, small_dir):
    from barsignals.plans import weekly
    a = frame(weekly.weekly_rsi_signals(spark, small_dir))
    assert a["rsi"].between(0, 100).all()
    daily = weekly.daily_up_to(spark, small_dir).repartition(7, "date").sortWithinPartitions(F.rand(3))
    b = frame(wk.weekly_rsi(daily))
    keys = ["ticker", "week_start"]
    pd_a = a.sort_values(keys).reset_index(drop=True)
    pd_b = b.sort_values(keys).reset_index(drop=True)
    assert pd_a.equals(pd_b)


def test_gap_counts_as_one_step(spark):
    rows = [("GAP", "2024-01-01", 10, 10, 10, 10, 1), ("GAP", "2024-03-04", 12, 12, 12, 12, 1)]
    out = frame(wk.weekly_rsi(daily_frame(spark, rows))).sort_values("week_start")
    assert len(out) == 2
    assert out["rsi"].tolist() == [0.0, 100.0]


def test_lookback_window_and_fallback(spark):
    as_of = dt.date(2024, 12, 29)
    rows = [("AAA", (as_of - dt.timedelta(days=181)).isoformat(), 1, 1, 1, 1, 1),
            ("AAA", (as_of - dt.timedelta(days=180)).isoformat(), 1, 1, 1, 1, 1),
            ("AAA", as_of.isoformat(), 1, 1, 1, 1, 1),
            ("BBB", "2020-01-06", 1, 1, 1, 1, 1)]
    kept = frame(lookback_daily(daily_frame(spark, rows), as_of))
    assert sorted(kept["date"].map(str)) == [(as_of - dt.timedelta(days=180)).isoformat(),
                                            as_of.isoformat()]
    old = [("AAA", "2020-01-06", 1, 1, 1, 1, 1), ("BBB", "2020-01-07", 1, 1, 1, 1, 1)]
    everything = frame(lookback_daily(daily_frame(spark, old), as_of))
    assert len(everything) == 2
