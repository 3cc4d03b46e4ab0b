"""Forecasts and retraining: what each model may see, and which one stays in use."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from barsignals.operators import ml
from barsignals.plans import forecasting, weekly
from barsignals.plans.features import training_matrix
from conftest import frame

QUICK = ml.ForestParams(num_trees=8, max_depth=6, partitions=4)


def test_forecast_covers_every_later_week(spark, small_dir):
    got = frame(forecasting.next_week_forecast(spark, small_dir, params=QUICK))
    start = dt.date(2024, 1, 1)
    matrix = frame(training_matrix(spark, small_dir).select("ticker", "week_start"))
    assert set(zip(got["ticker"], got["week_start"])) == set(matrix[matrix["week_start"] >= start].itertuples(index=False, name=None))
    rsi = frame(weekly.weekly_rsi_signals(spark, small_dir)).sort_values(["ticker", "week_start"])
    rsi["following"] = rsi.groupby("ticker")["signal"].shift(-1)
    following = {(t, w): s for t, w, s in zip(rsi["ticker"], rsi["week_start"], rsi["following"]) if isinstance(s, str)}
    assert [following.get(k) for k in zip(got["ticker"], got["week_start"])] == [s if isinstance(s, str) else None for s in got["next_signal"]]
    chances = got[["prob_BUY", "prob_NEUTRAL", "prob_SELL"]]
    assert chances.sum(axis=1).to_numpy() == pytest.approx(1) and chances.min().min() >= 0
    assert (chances.max(axis=1) == [row[f"prob_{row['predicted_next']}"] for _, row in got.iterrows()]).all()
