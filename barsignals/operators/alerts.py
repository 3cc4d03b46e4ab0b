"""Alerts on the day a ticker's running week turns to BUY or SELL."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsignals.functions import BUY, SELL, classify_rsi, week_ending_sunday
from barsignals.operators.weekly import DEFAULT_RSI, RsiSettings, rsi_from_averages, stored_rsi


def signal_alerts(daily: DataFrame, weeks: DataFrame, settings: RsiSettings = DEFAULT_RSI) -> DataFrame:
    """One row per daily bar whose running signal is BUY or SELL and differs from that of the bar before.

    The running signal of a bar is the one its week would get if it ended
    there: one smoothing step on from the averages of the week before.
    ``weeks`` holds ``ticker, week_start, close, avg_gain, avg_loss`` for every
    week of the bars, and for the last week before them if there is one, whose
    signal the first bar is compared with.  A ticker's very first bar has
    nothing to differ from and never alerts.
    """
    before = F.lag(F.struct("close", "avg_gain", "avg_loss")).over(Window.partitionBy("ticker").orderBy("week_start"))
    rows = (daily.select("ticker", "date", week_ending_sunday("date").alias("week_start"), "close")
            .join(weeks.select("ticker", "week_start", before.alias("before")), ["ticker", "week_start"]))
    weight = 1.0 / settings.period
    change = F.coalesce(F.col("close").cast("double") - F.col("before.close").cast("double"), F.lit(0.0))

    def moved(average: str, part):
        return F.lit(1.0 - weight) * F.coalesce(f"before.{average}", F.lit(0.0)) + F.lit(weight) * F.greatest(part, F.lit(0.0))

    def signal_of(raw):
        return classify_rsi(raw, settings.buy_below, settings.sell_above)

    last_week = F.when(F.col("before").isNotNull(), signal_of(rsi_from_averages("before.avg_gain", "before.avg_loss")))
    running = (rows.withColumn("raw", rsi_from_averages(moved("avg_gain", change), moved("avg_loss", -change)))
               .withColumn("signal", signal_of("raw")))
    previous = F.coalesce(F.lag("signal").over(Window.partitionBy("ticker").orderBy("date")), last_week)
    return (running.withColumn("previous_signal", previous)
            .where(F.col("signal").isin(BUY, SELL) & (F.col("signal") != F.col("previous_signal")))
            .select("ticker", "date", "week_start", "close", stored_rsi("raw").alias("rsi"), "signal", "previous_signal"))
