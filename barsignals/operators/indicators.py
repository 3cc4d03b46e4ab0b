"""Indicators and trades derived from each ticker's weekly RSI rows."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsignals.functions import BUY, NEUTRAL, SELL

MACD_SPANS = (12, 26, 9)
BAND_WEEKS = 20
BAND_WIDTH = 2.0


def technical_indicators(weekly: DataFrame) -> DataFrame:
    """MACD (12, 26, 9) and Bollinger Bands (20 weeks, 2 deviations) per ticker and week.

    The averages of the MACD start at a ticker's first close; the bands are
    null until 20 weeks are there.  A gap counts as one step.  A ticker's weeks,
    which the calendar bounds, are smoothed together.
    """
    fast, slow, signal = MACD_SPANS

    def macd(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("week_start")
        line = (weeks["x"].ewm(span=fast, adjust=False).mean() - weeks["x"].ewm(span=slow, adjust=False).mean())
        smoothed = line.ewm(span=signal, adjust=False).mean()
        return weeks.assign(macd=line, macd_signal=smoothed, macd_hist=line - smoothed)

    last_weeks = Window.partitionBy("ticker").orderBy("week_start").rowsBetween(1 - BAND_WEEKS, 0)
    x = F.col("close").cast("double")
    full = F.count(x).over(last_weeks) == BAND_WEEKS
    rows = weekly.select("ticker", "week_start", "close", x.alias("x"), F.when(full, F.avg(x).over(last_weeks)).alias("bb_mid"),
                         F.when(full, F.stddev_pop(x).over(last_weeks) * BAND_WIDTH).alias("reach"))
    found = rows.groupBy("ticker").applyInPandas(
        macd, "ticker string, week_start date, close decimal(10,2), x double, bb_mid double, reach double, "
              "macd double, macd_signal double, macd_hist double")
    return found.select("ticker", "week_start", "close", "macd", "macd_signal", "macd_hist", "bb_mid",
                        (F.col("bb_mid") + F.col("reach")).alias("bb_upper"), (F.col("bb_mid") - F.col("reach")).alias("bb_lower"))


def trades(weekly_rsi: DataFrame) -> DataFrame:
    """One row per trade: bought at the close of a BUY week, sold at that of the next SELL week.

    Without NEUTRAL weeks, a trade opens at each BUY that does not follow a BUY
    and closes at each SELL that follows a BUY, so windows find both.  A
    ticker's last trade may be open; it is valued at the last close.
    """
    ticker = Window.partitionBy("ticker")
    in_time = ticker.orderBy("week_start")
    rows = weekly_rsi.select("ticker", "week_start", "close", "signal", F.row_number().over(in_time).alias("n"),
                             F.count(F.lit(1)).over(ticker).alias("last_n"),
                             F.max_by("close", "week_start").over(ticker).alias("last_close"))
    signals = rows.where(F.col("signal") != NEUTRAL).withColumn("before", F.lag("signal").over(in_time))
    turns = signals.where(((F.col("signal") == BUY) & F.coalesce(F.col("before") != BUY, F.lit(True)))
                          | ((F.col("signal") == SELL) & (F.col("before") == BUY)))
    paired = turns.withColumns({f"exit_{c}": F.lead(c).over(in_time) for c in ("week_start", "close", "n")})
    entry, value = F.col("close").cast("double"), F.coalesce("exit_close", "last_close").cast("double")
    return paired.where(F.col("signal") == BUY).select(
        "ticker", F.row_number().over(in_time).alias("trade_no"), F.col("week_start").alias("entry_week"),
        F.col("close").alias("entry_price"), F.col("exit_week_start").alias("exit_week"), F.col("exit_close").alias("exit_price"),
        (F.coalesce("exit_n", "last_n") - F.col("n")).cast("int").alias("weeks_held"),
        F.when(entry != 0, (value - entry) / entry * 100).alias("return_pct"))


def paper_account(performance: DataFrame, capital: float = 100_000.0) -> DataFrame:
    """Value and drawdown, week by week, of one account that follows every signal.

    ``performance`` has ``ticker, week_start, signal, week_return_pct``.  A
    ticker is held in a week if the latest BUY or SELL before that week was a
    BUY.  The account is spread equally over the tickers held;
    ``market_value`` is an account that always holds all of them.
    """
    earlier = Window.partitionBy("ticker").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.last(F.when(F.col("signal") != NEUTRAL, F.col("signal")), ignorenulls=True).over(earlier)
    rows = performance.select("week_start", "week_return_pct", F.coalesce(latest == BUY, F.lit(False)).alias("held"))
    held = F.when(F.col("held"), F.col("week_return_pct"))
    weeks = rows.groupBy("week_start").agg(
        F.count(held).alias("positions"), F.coalesce(F.avg(held), F.lit(0.0)).alias("return_pct"),
        F.coalesce(F.avg("week_return_pct"), F.lit(0.0)).alias("market_pct"))
    so_far = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar week

    def value(percent: str):
        return F.lit(float(capital)) * F.product(1 + F.col(percent) / 100).over(so_far)

    valued = weeks.withColumns({"value": value("return_pct"), "market_value": value("market_pct")})
    highest = F.greatest(F.max("value").over(so_far), F.lit(float(capital)))
    return valued.select("week_start", "positions", "return_pct", "value",
                         ((F.col("value") / highest - 1) * 100).alias("drawdown_pct"), "market_value")
