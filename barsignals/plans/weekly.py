"""Weekly queries: resampled bars, RSI with signals, and views over them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsignals.functions import BUY, SELL, normalize_ticker, week_ending_sunday
from barsignals.operators import weekly as wk
from barsignals.plans import reference_sql
from barsignals.plans.ingest import DAILY_COLUMNS, DEFAULT_AS_OF, DEFAULT_START, accepted_bars, clean_daily_bars
from barsignals.session import checkpoint_dir


def by_ticker() -> Window:
    """Each ticker's rows in week order; frames count rows."""
    return Window.partitionBy("ticker").orderBy("week_start")


def _next_day(day) -> str:
    return (dt.date.fromisoformat(str(day)) + dt.timedelta(days=1)).isoformat()


def daily_up_to(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """D, or D restricted to dates up to and including ``as_of``."""
    if as_of is None:
        return clean_daily_bars(spark, data_dir).select(*DAILY_COLUMNS)
    end = min(dt.date.fromisoformat(_next_day(as_of)), dt.date.fromisoformat(DEFAULT_AS_OF))
    return clean_daily_bars(spark, data_dir, as_of=end).select(*DAILY_COLUMNS)


# Reference statement (DuckDB) of the flagship query.
WEEKLY_RSI_SIGNALS_SQL = reference_sql.statement("rsi", "SELECT * FROM rsi_signals")


def resample_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday-to-Sunday OHLCV bars per ticker, labelled by the Sunday."""
    return wk.resample_weekly(daily_up_to(spark, data_dir))


def weekly_rsi_signals(spark: SparkSession, data_dir: str, as_of=None,
                       settings: wk.RsiSettings = wk.DEFAULT_RSI) -> DataFrame:
    """Flagship: weekly bars with the smoothed RSI (14 weeks by default) and its signal.

    Full history per ticker; with ``as_of`` only bars dated up to it count.
    """
    return wk.weekly_rsi(daily_up_to(spark, data_dir, as_of), settings)


def rsi_gain_loss_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recursion state behind each weekly RSI value."""
    state = wk.weekly_rsi_state(daily_up_to(spark, data_dir))
    return state.select("ticker", "week_start", "delta", "gain", "loss",
                        "avg_gain", "avg_loss", "rsi_raw")


def lookback_daily(daily: DataFrame, as_of, lookback_days: int = 180) -> DataFrame:
    """Daily rows in ``[as_of - lookback_days, as_of]``, or all rows when no
    ticker has a row in that window (a whole-table fallback)."""
    end = F.lit(str(as_of)).cast("date")
    checkpoint_dir(daily.sparkSession)
    # Materialised once: the emptiness test and the roll-up both read it.
    window = daily.where((F.col("date") >= F.date_sub(end, lookback_days))
                         & (F.col("date") <= end)).checkpoint(eager=True)
    return daily if window.isEmpty() else window


def weekly_rsi_lookback_run(spark: SparkSession, data_dir: str, as_of="2024-12-29",
                            lookback_days: int = 180,
                            settings: wk.RsiSettings = wk.DEFAULT_RSI) -> DataFrame:
    """A weekly run with a lookback window: RSI restarted on the window.

    The averages start afresh at each ticker's first kept week, so that week
    has RSI 0 and BUY.
    """
    daily = clean_daily_bars(spark, data_dir).select(*DAILY_COLUMNS)
    return wk.weekly_rsi(lookback_daily(daily, as_of, lookback_days), settings)


def weekly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week closing return next to RSI and signal."""
    rsi = weekly_rsi_signals(spark, data_dir)
    prev = F.lag("close").over(by_ticker())
    close, before = F.col("close").cast("double"), F.col("prev_close").cast("double")
    return (rsi.select("ticker", "week_start", "close", "rsi", "signal", prev.alias("prev_close"))
            .withColumn("week_return_pct",
                        F.when(before != 0, (close - before) / before * 100)))


def rsi_parameter_sweep(spark: SparkSession, data_dir: str, periods: Sequence[int] = (7, 14, 21),
                        buy_limits: Sequence[float] = (30, 37), sell_limits: Sequence[float] = (70, 77)) -> DataFrame:
    """Signals per RSI setting, and the mean return of the week after a BUY or SELL.

    All periods are smoothed side by side in one scan; the settings then
    share its rows, which are counted map-side.
    """
    weeks = wk.resample_weekly(daily_up_to(spark, data_dir).repartition("ticker"))
    now, then = F.col("close").cast("double"), F.lead("close").over(by_ticker()).cast("double")
    weeks = weeks.withColumn("next_return", F.when(now != 0, (then - now) / now * 100))
    averages = wk.averages_by_period(weeks, periods, ["next_return"])
    settings = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(p).alias("period"), F.lit(float(b)).alias("buy_below"),
                                  F.lit(float(s)).alias("sell_above"))
                         for i, p in enumerate(periods) for b in buy_limits for s in sell_limits])
    rows = averages.select("*", F.explode(settings).alias("s"))
    raw = wk.rsi_from_averages(F.get("avg_gains", F.col("s.i")), F.get("avg_losses", F.col("s.i")))
    buy, sell = raw < F.col("s.buy_below"), raw > F.col("s.sell_above")
    return (rows.select("s.period", "s.buy_below", "s.sell_above", "next_return", buy.alias("is_buy"),
                        (sell & ~buy).alias("is_sell"))
            .groupBy("period", "buy_below", "sell_above")
            .agg(F.count_if("is_buy").alias("buy"), F.count_if(~F.col("is_buy") & ~F.col("is_sell")).alias("neutral"),
                 F.count_if("is_sell").alias("sell"),
                 F.avg(F.when(F.col("is_buy"), F.col("next_return"))).alias("buy_next_return_pct"),
                 F.avg(F.when(F.col("is_sell"), F.col("next_return"))).alias("sell_next_return_pct")))


def latest_week_signals(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """BUY and SELL tickers of the globally latest week.

    The latest week is that of the greatest date among accepted bars, which
    needs no deduplication; tickers without a bar that week yield nothing.
    """
    daily = daily_up_to(spark, data_dir, as_of)
    end = min(_next_day(as_of), DEFAULT_AS_OF) if as_of else DEFAULT_AS_OF
    latest = (accepted_bars(spark, data_dir, DEFAULT_START, end)
              .agg(week_ending_sunday(F.max("date")).alias("week_start")))
    rsi = wk.weekly_rsi(daily)
    return (rsi.join(F.broadcast(latest), "week_start", "left_semi")
            .where(F.col("signal").isin(BUY, SELL))
            .select("ticker", "week_start", "rsi", "close", "signal"))


def rsi_history(spark: SparkSession, data_dir: str, ticker: str = "^QMX") -> DataFrame:
    """One ticker's weekly RSI and signal, newest first.

    The ticker filter is applied to the daily rows before the weekly roll-up;
    RSI is per ticker, so no other series is computed.
    """
    daily = daily_up_to(spark, data_dir).where(F.col("ticker") == normalize_ticker(F.lit(ticker)))
    return (wk.weekly_rsi(daily).select("ticker", "week_end", "rsi", "signal")
            .orderBy(F.col("week_end").desc()))


def recent_bars(spark: SparkSession, data_dir: str, ticker: str = "^QMX", n: int = 10) -> DataFrame:
    """The n newest daily bars of one ticker (a top-k: ``TakeOrderedAndProject``)."""
    daily = daily_up_to(spark, data_dir).where(F.col("ticker") == normalize_ticker(F.lit(ticker)))
    return daily.orderBy(F.col("date").desc()).limit(n)


__all__ = [
    "DEFAULT_START", "daily_up_to", "resample_weekly", "weekly_rsi_signals",
    "rsi_gain_loss_averages", "weekly_rsi_lookback_run", "weekly_performance",
    "latest_week_signals", "rsi_history", "recent_bars",
]


# ------------------------------------------------------------------ reference statements
# DuckDB SQL stating what the queries above return; the tests compare.

RESAMPLE_WEEKLY_SQL = reference_sql.statement(
    "rsi", "SELECT ticker, week_start, week_start AS week_end, open, high, low, close, volume "
           "FROM weekly")
RSI_GAIN_LOSS_AVERAGES_SQL = reference_sql.statement(
    "rsi", "SELECT ticker, week_start, delta, gain, loss, avg_gain, avg_loss, rsi_raw FROM rsi")
WEEKLY_PERFORMANCE_SQL = reference_sql.statement("rsi", """
SELECT ticker, week_start, close, rsi, signal, prev_close,
       CASE WHEN prev_close <> 0
            THEN (CAST(close AS DOUBLE) - CAST(prev_close AS DOUBLE)) / CAST(prev_close AS DOUBLE) * 100 END
         AS week_return_pct
FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY week_start) AS prev_close
      FROM rsi_signals)""")
LATEST_WEEK_SIGNALS_SQL = reference_sql.statement("rsi", """
SELECT ticker, week_start, rsi, close, signal FROM rsi_signals
WHERE week_start = (SELECT max(week_start) FROM rsi_signals) AND signal IN ('BUY', 'SELL')""")
WEEKLY_RSI_LOOKBACK_RUN_SQL = reference_sql.statement(
    "rsi", "SELECT * FROM rsi_signals",
    daily_in="""SELECT * FROM d WHERE date BETWEEN DATE '2024-12-29' - 180 AND DATE '2024-12-29'
                UNION ALL
                SELECT * FROM d WHERE NOT EXISTS (
                  SELECT 1 FROM d WHERE date BETWEEN DATE '2024-12-29' - 180 AND DATE '2024-12-29')""")
RSI_HISTORY_SQL = reference_sql.statement(
    "rsi", "SELECT ticker, week_end, rsi, signal FROM rsi_signals WHERE ticker = '^QMX'")
RECENT_BARS_SQL = reference_sql.statement(
    "daily", "SELECT * FROM d WHERE ticker = '^QMX' ORDER BY date DESC LIMIT 10")
