"""Indicators and trades against plain loops over each ticker's weeks."""

from __future__ import annotations

import statistics

import pandas as pd
import pytest

from barsignals.plans import trading, weekly
from conftest import assert_same, data_dir, frame


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    d = data_dir(request.param)
    return d, frame(weekly.weekly_rsi_signals(spark, d)).sort_values(["ticker", "week_start"])


def smoothed(values: list[float], span: int) -> list[float]:
    out = values[:1]
    for value in values[1:]:
        out.append((1 - 2 / (span + 1)) * out[-1] + 2 / (span + 1) * value)
    return out


def test_indicators(spark, case):
    d, rsi = case
    want = []
    for ticker, weeks in rsi.groupby("ticker"):
        closes = weeks["close"].tolist()
        macd = [a - b for a, b in zip(smoothed(closes, 12), smoothed(closes, 26))]
        for i, (week, close, line, signal) in enumerate(zip(weeks["week_start"], closes, macd, smoothed(macd, 9))):
            last = closes[i - 19:i + 1] if i >= 19 else None
            mid, reach = (statistics.fmean(last), 2 * statistics.pstdev(last)) if last else (None, 0)
            bands = (mid, mid + reach, mid - reach) if last else (None, None, None)
            want.append((ticker, week, close, line, signal, line - signal, *bands))
    got = frame(trading.technical_indicators_weekly(spark, d))
    assert_same(got, pd.DataFrame(want, columns=got.columns), ["ticker", "week_start"], rtol=1e-7, atol=1e-6)


def test_trades(spark, case):
    d, rsi = case
    want = []
    for ticker, weeks in rsi.groupby("ticker"):
        rows, opened, number = list(weeks[["week_start", "close", "signal"]].itertuples(index=False)), None, 0
        for i, row in enumerate(rows):
            if row.signal == "BUY" and opened is None:
                opened, number = i, number + 1
            last = i == len(rows) - 1
            if opened is not None and (last or row.signal == "SELL"):
                entry, sold = rows[opened], row.signal == "SELL"
                want.append((ticker, number, entry.week_start, entry.close, row.week_start if sold else None, row.close if sold else None,
                             i - opened, (row.close - entry.close) / entry.close * 100 if entry.close else None))
                opened = None
    got = frame(trading.signal_backtest(spark, d))
    assert_same(got, pd.DataFrame(want, columns=got.columns), ["ticker", "trade_no"])


def test_paper_account(spark, case):
    d, _ = case
    weeks = frame(weekly.weekly_performance(spark, d)).sort_values("week_start")
    held, value, market, best, want = set(), 5000.0, 5000.0, 5000.0, []
    for week, rows in weeks.groupby("week_start"):
        returns = rows.set_index("ticker")["week_return_pct"].dropna().astype(float)
        own = returns[returns.index.isin(held)]
        percent = own.mean() if len(own) else 0.0
        value *= 1 + percent / 100
        market *= 1 + (returns.mean() if len(returns) else 0.0) / 100
        best = max(best, value)
        want.append((week, len(own), percent, value, (value / best - 1) * 100, market))
        held |= set(rows["ticker"][rows["signal"] == "BUY"])
        held -= set(rows["ticker"][rows["signal"] == "SELL"])
    got = frame(trading.paper_trading_account(spark, d, capital=5000.0))
    assert_same(got, pd.DataFrame(want, columns=got.columns), ["week_start"])
    assert got["value"][got["week_start"].idxmin()] == 5000.0
