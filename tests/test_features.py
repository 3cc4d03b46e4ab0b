"""Rolling features against the hand-worked twelve-week series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from barsignals.operators import features as feat
from barsignals.operators import weekly as wk
from barsignals.plans import weekly
from conftest import daily_frame, frame
from test_weekly import golden_daily

# Expected values before the first-row filter and the defaults.
VOLUME_RATIO = [None, 1.2, 0.727273, 1.0, 1.5, 1.777778, 1.886792, 0.571429, 0.514286, 1.125,
                1.032258, 0.830189]
PRICE_VS_MA10 = [None, 1.02, 1.0, 1.029703, 1.012285, 0.970588, 0.926108, 0.955903, 0.971214,
                 1.054688, 1.098901, 1.068249]
VOLATILITY = [None, None, 0.014002, 0.009901, 0.016785, 0.012595, 0.021792, 0.045461, 0.039957,
              0.021572, 0.049290, 0.065523]
MOMENTUM = [None, 100.00, -35.00, 18.57, -13.37, -28.64, -14.74, 9.70, 4.23, 21.60, 7.42, -5.46]
RETURN_PCT = [None, 2.0, -0.980392, 2.970297, -0.961538, -3.883495, -5.050505, 2.127660, 1.041667,
              8.247423, 4.761905, -1.818182]


def _close(got, want):
    got = [None if (g is None or (isinstance(g, float) and np.isnan(g))) else round(g, 6)
           for g in got]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        if w is None:
            assert g is None
        else:
            assert g == pytest.approx(w, abs=1.5e-6)


def test_raw_features_golden(spark):
    rsi = wk.weekly_rsi(golden_daily(spark))
    raw = frame(feat.raw_features(rsi)).sort_values("week_start")
    _close(raw["volume_ratio"].tolist(), VOLUME_RATIO)
    _close(raw["price_vs_ma10"].tolist(), PRICE_VS_MA10)
    _close(raw["volatility"].tolist(), VOLATILITY)
    _close(raw["rsi_momentum"].tolist(), MOMENTUM)


def test_final_features_drop_first_row_and_fill(spark):
    rsi = wk.weekly_rsi(golden_daily(spark))
    out = frame(feat.signal_features(rsi)).sort_values("week_start")
    assert len(out) == 11
    assert out["volatility"].iloc[0] == 0.02
    assert out["rsi_normalized"].iloc[0] == pytest.approx(1.0)
    assert list(out.columns) == ["ticker", "week_start", "rsi_normalized", "volume_ratio",
                                 "price_vs_ma10", "volatility", "rsi_momentum", "signal"]


def test_zero_volume_history_drops_the_row(spark):
    rows = []
    for i, (c, v) in enumerate([(10, 0), (11, 0), (12, 0), (13, 0), (14, 5), (15, 7)]):
        d = (dt.date(2024, 1, 1) + dt.timedelta(weeks=i)).isoformat()
        rows.append(("ZV", d, c, c, c, c, v))
    out = frame(feat.signal_features(wk.weekly_rsi(daily_frame(spark, rows))))
    # Rows 2-5 follow only zero volumes (mean 0) and row 1 has no history.
    assert sorted(out["week_start"].map(str)) == ["2024-02-11"]


def test_later_weeks_never_change_earlier_features(spark):
    full = golden_daily(spark)
    cut = full.where("date < '2024-02-26'")
    a = frame(feat.signal_features(wk.weekly_rsi(full)))
    b = frame(feat.signal_features(wk.weekly_rsi(cut)))
    merged = b.merge(a, on=["ticker", "week_start"], suffixes=("_cut", "_full"))
    assert len(merged) == len(b)
    for c in ["volume_ratio", "price_vs_ma10", "volatility", "rsi_momentum", "rsi_normalized"]:
        assert np.allclose(merged[f"{c}_cut"], merged[f"{c}_full"])


def test_weekly_returns_golden(spark, monkeypatch):
    rsi = wk.weekly_rsi(golden_daily(spark))
    monkeypatch.setattr(weekly, "weekly_rsi_signals", lambda *_: rsi)
    perf = frame(weekly.weekly_performance(spark, "unused"))
    _close(perf.sort_values("week_start")["week_return_pct"].tolist(), RETURN_PCT)


def test_small_returns_on_large_prices_keep_their_digits(spark, monkeypatch):
    rows = spark.sql("""SELECT 'A' AS ticker, date'2024-01-07' + 7 * id AS week_start, CAST(50D AS decimal(5,2)) AS rsi,
                        'NEUTRAL' AS signal, CAST(if(id = 0, 3000000.01, 3000000.02) AS decimal(10,2)) AS close
                        FROM (SELECT CAST(id AS int) AS id FROM range(2))""")
    monkeypatch.setattr(weekly, "weekly_rsi_signals", lambda *_: rows)
    got = [r.week_return_pct for r in weekly.weekly_performance(spark, "unused").orderBy("week_start").collect()]
    assert got == [None, (3000000.02 - 3000000.01) / 3000000.01 * 100]


def test_latest_features_keep_full_history_windows(spark):
    rsi = wk.weekly_rsi(golden_daily(spark))
    latest = frame(feat.latest_features(rsi, weeks=2)).sort_values("week_start")
    assert [str(d) for d in latest["week_start"]] == ["2024-03-17", "2024-03-24"]
    assert latest["volume_ratio"].round(6).tolist() == pytest.approx([1.032258, 0.830189], abs=1e-6)
    assert latest["actual_signal"].tolist() == ["NEUTRAL", "NEUTRAL"]
