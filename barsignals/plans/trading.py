"""Screening indicators and back-tests over the weekly RSI."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsignals.operators import indicators
from barsignals.operators.weekly import DEFAULT_RSI, RsiSettings
from barsignals.plans.weekly import weekly_performance, weekly_rsi_signals


def technical_indicators_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly MACD and Bollinger Bands per ticker, for screening and as model features."""
    return indicators.technical_indicators(weekly_rsi_signals(spark, data_dir))


def signal_backtest(spark: SparkSession, data_dir: str, settings: RsiSettings = DEFAULT_RSI) -> DataFrame:
    """Every trade that following the weekly signals would have made, with its return."""
    return indicators.trades(weekly_rsi_signals(spark, data_dir, settings=settings))


def paper_trading_account(spark: SparkSession, data_dir: str, capital: float = 100_000.0) -> DataFrame:
    """One paper account that follows all weekly signals, next to the whole market."""
    return indicators.paper_account(weekly_performance(spark, data_dir), capital)
