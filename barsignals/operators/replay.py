"""Past weekly runs with a lookback window, replayed side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions import classify_rsi, week_ending_sunday
from barsignals.operators import weekly as wk


def closes_by_week(daily: DataFrame) -> DataFrame:
    """Per ticker and week, its daily closes in date order (seven at most)."""
    return (daily.groupBy("ticker", week_ending_sunday("date").alias("week_start"))
            .agg(F.sort_array(F.collect_list(F.struct("date", "close"))).alias("bars")))


def run_windows(weeks: DataFrame, run_dates: DataFrame, lookback_days: int) -> DataFrame:
    """Per ``run_date``: the first and last date the run reads, and its latest week.

    A run reads ``[run_date - lookback_days, run_date]``, or everything if no
    ticker has a bar there.  Both sides have at most one row per calendar day.
    """
    days = weeks.select(F.explode("bars.date").alias("date")).distinct()
    start = F.date_sub("run_date", lookback_days)
    found = (run_dates.join(F.broadcast(days), F.col("date").between(start, F.col("run_date")), "left")
             .groupBy("run_date").agg(F.max("date").alias("latest")))
    every = days.agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
    empty = F.col("latest").isNull()
    return found.join(F.broadcast(every)).select(
        "run_date", F.when(empty, F.col("first_day")).otherwise(start).alias("first"),
        F.when(empty, F.col("last_day")).otherwise(F.col("run_date")).alias("last"),
        week_ending_sunday(F.coalesce("latest", "last_day")).alias("latest_week"))


def replayed_signals(weeks: DataFrame, runs: DataFrame, wanted: DataFrame,
                     settings: wk.RsiSettings = wk.DEFAULT_RSI) -> DataFrame:
    """Close, RSI and signal of each wanted (ticker, run_date) in that run's latest week.

    Weeks and runs meet in a range join on the ticker.  What a run saw of one
    ticker, its window's weekly closes, is then a short array, and the RSI
    starts afresh at its first entry.  Tickers without a bar in the latest
    week are left out.
    """
    windows = wanted.join(F.broadcast(runs), "run_date")
    in_window = F.col("week_start").between(week_ending_sunday("first"), week_ending_sunday("last"))
    seen = F.filter("bars", lambda bar: bar["date"].between(F.col("first"), F.col("last")))
    close = F.try_element_at(seen, F.lit(-1))["close"]
    steps = (windows.join(weeks, "ticker").where(in_window)
             .select("ticker", "run_date", "latest_week", "week_start", close.alias("close"))
             .where(F.col("close").isNotNull()))
    series = (steps.groupBy("ticker", "run_date", "latest_week")
              .agg(F.sort_array(F.collect_list(F.struct("week_start", "close"))).alias("weeks"))
              .where(F.element_at("weeks", -1)["week_start"] == F.col("latest_week")))
    state = series.select("ticker", "run_date", F.element_at("weeks", -1)["close"].alias("close"),
                          wk.averages_of(F.col("weeks.close"), settings.period).alias("s"))
    raw = wk.rsi_from_averages("s.gain", "s.loss")
    return state.select("ticker", "run_date", "close", wk.stored_rsi(raw).alias("rsi"),
                        classify_rsi(raw, settings.buy_below, settings.sell_above).alias("signal"))
