"""Weekly OHLCV bars and the smoothed Relative Strength Index.

Daily bars are rolled up per ticker into Monday-to-Sunday weeks labelled by
their Sunday.  The RSI uses Wilder-style exponential smoothing of weekly
gains and losses, a recursion with no built-in window function, so it runs
as a per-partition scan over rows clustered by ticker and sorted by week: a
ticker's weekly series is bounded by the calendar (about 52 rows a year),
not by data volume, and never has to fit in memory as a group.  Prices cross into Python as exact integer cents, so no decimal is
re-encoded on the way.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignals.functions import classify_rsi, round_half_up, week_ending_sunday
from barsignals.functions.columns import OVERBOUGHT_ABOVE, OVERSOLD_BELOW
from barsignals.operators.smoothing import Smoother

RSI_PERIOD = 14
# avg_loss of exactly 0 is replaced by this before dividing, so a series that
# never falls has RSI 100 and a flat one 0.
ZERO_LOSS_GUARD = 1e-10


@dataclass(frozen=True)
class RsiSettings:
    """The smoothing period in weeks, and the bounds of BUY and SELL (both strict)."""
    period: int = RSI_PERIOD
    buy_below: float = OVERSOLD_BELOW
    sell_above: float = OVERBOUGHT_ABOVE

    def __post_init__(self):
        if self.period < 1 or self.buy_below > self.sell_above:
            raise ValueError(f"not a usable RSI setting: {self}")


DEFAULT_RSI = RsiSettings()

WEEKLY_COLUMNS = ["ticker", "week_start", "week_end", "open", "high", "low", "close", "volume"]
RSI_COLUMNS = WEEKLY_COLUMNS + ["rsi", "signal"]
_CENT_COLUMNS = ["open", "high", "low", "close"]

_RSI_SCHEMA = (
    "ticker string, week_start date, week_end date, open_c long, high_c long, "
    "low_c long, close_c long, volume long, delta double, gain double, loss double, "
    "avg_gain double, avg_loss double"
)


def resample_weekly(daily: DataFrame) -> DataFrame:
    """One row per (ticker, week) holding at least one daily bar.

    open of the earliest date, greatest high, least low, close of the latest
    date, summed volume.  Empty weeks get no row; gaps are not filled.
    ``min_by`` / ``max_by`` are declarative, so the aggregate combines
    map-side before its shuffle.
    """
    week = week_ending_sunday("date")
    return (daily.groupBy("ticker", week.alias("week_start"))
            .agg(F.min_by("open", "date").alias("open"),
                 F.max("high").alias("high"),
                 F.min("low").alias("low"),
                 F.max_by("close", "date").alias("close"),
                 F.sum("volume").alias("volume"))
            .select("ticker", "week_start", F.col("week_start").alias("week_end"),
                    "open", "high", "low", "close", "volume"))


def rsi_from_averages(gain: Column | str = "avg_gain", loss: Column | str = "avg_loss") -> Column:
    """``100 - 100 / (1 + gain / loss)``, with a tiny loss in place of exactly 0."""
    gain, loss = (F.col(c) if isinstance(c, str) else c for c in (gain, loss))
    return F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / F.when(loss == 0, F.lit(ZERO_LOSS_GUARD)).otherwise(loss))


def _smoothed_changes(period: int):
    """A scan over partitions sorted by (ticker, week_start)."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        smoother = Smoother([period])
        for pdf in batches:
            delta, change, averages = smoother.step(pdf["ticker"].to_numpy(object), pdf["x"].to_numpy(float))
            out = pdf.drop(columns=["x"])
            out["delta"] = delta
            out["gain"], out["loss"] = change[:, 0], change[:, 1]
            out["avg_gain"], out["avg_loss"] = averages[:, 0, 0], averages[:, 1, 0]
            yield out

    return scan


def averages_by_period(weekly: DataFrame, periods: Sequence[int], keep: Sequence[str] = ()) -> DataFrame:
    """Smoothed averages under several periods side by side, in one scan.

    Returns ``ticker, week_start``, the double columns in ``keep``, and the
    arrays ``avg_gains`` and ``avg_losses`` with one entry per period.
    """
    columns = ["ticker", "week_start", *keep]
    schema = ("ticker string, week_start date, " + "".join(f"{c} double, " for c in keep)
              + "avg_gains array<double>, avg_losses array<double>")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        smoother = Smoother(periods)
        for pdf in batches:
            _, _, averages = smoother.step(pdf["ticker"].to_numpy(object), pdf["x"].to_numpy(float))
            yield pdf[columns].assign(avg_gains=list(averages[:, 0]), avg_losses=list(averages[:, 1]))

    return (weekly.select(*columns, F.col("close").cast("double").alias("x"))
            .repartition("ticker").sortWithinPartitions("ticker", "week_start").mapInPandas(scan, schema))


def resumed_averages(closes: DataFrame, seeds: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """``(ticker, week_start, close, avg_gain, avg_loss)`` for weekly closes that continue stored series.

    ``seeds`` has at most one row per ticker: an earlier week with its close
    and its unrounded averages, from which the recursion goes on.  A ticker
    without one starts afresh.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        smoother = Smoother([period])
        for pdf in batches:
            known = pdf[["avg_gain", "avg_loss"]].to_numpy(float)
            _, _, averages = smoother.step(pdf["ticker"].to_numpy(object), pdf["close_c"].to_numpy(float) / 100, known)
            out = pdf.assign(avg_gain=averages[:, 0, 0], avg_loss=averages[:, 1, 0])
            yield out[np.isnan(known[:, 0])]

    cents = (F.col("close") * 100).cast("long").alias("close_c")
    unknown = F.lit(None).cast("double")
    rows = (closes.select("ticker", "week_start", cents, unknown.alias("avg_gain"), unknown.alias("avg_loss"))
            .unionByName(seeds.select("ticker", "week_start", cents, "avg_gain", "avg_loss")))
    # By a hash of the ticker: Spark drops an exchange by the ticker itself if the union seems to be
    # partitioned that way, and may still change the joins below, which would part seeds from their weeks.
    by_ticker = rows.repartition(F.xxhash64("ticker")).sortWithinPartitions("ticker", "week_start")
    scanned = by_ticker.mapInPandas(
        scan, "ticker string, week_start date, close_c long, avg_gain double, avg_loss double")
    return scanned.select("ticker", "week_start", from_cents("close_c").alias("close"), "avg_gain", "avg_loss")


def from_cents(c: str) -> Column:
    """Whole cents as ``decimal(10,2)``."""
    return (F.col(c).cast("decimal(12,0)") / F.lit(100)).cast("decimal(10,2)")


def averages_of(closes: Column, period: int = RSI_PERIOD) -> Column:
    """The smoothed averages after the last of a short array of closes, as ``struct<close, gain, loss>``."""
    weight = 1.0 / period
    start = F.struct(F.lit(None).cast("double").alias("close"), F.lit(0.0).alias("gain"), F.lit(0.0).alias("loss"))

    def step(state: Column, close: Column) -> Column:
        change = F.coalesce(close - state["close"], F.lit(0.0))
        return F.struct(close.alias("close"),
                        (F.lit(1.0 - weight) * state["gain"] + F.lit(weight) * F.greatest(change, F.lit(0.0))).alias("gain"),
                        (F.lit(1.0 - weight) * state["loss"] + F.lit(weight) * F.greatest(-change, F.lit(0.0))).alias("loss"))

    return F.aggregate(F.transform(closes, lambda c: c.cast("double")), start, step)


def rsi_state(weekly: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Weekly bars with delta, gain, loss, smoothed averages and raw RSI.

    Per ticker in week order (a gap counts as one step): delta is NULL on the
    first row, gain and loss start at 0, and with ``a = 1/period``
    ``G = (1 - a) * G_prev + a * gain`` (same for L) in double.
    ``rsi_raw = 100 - 100 / (1 + G / L')`` with ``L' = 1e-10`` when L is 0.

    The rows are clustered by ticker (no exchange when the input already is)
    and sorted by ticker and week inside each partition; one vectorised scan
    per partition then walks the series in order.
    """
    cents = [(F.col(c) * 100).cast("long").alias(f"{c}_c") for c in _CENT_COLUMNS]
    prepared = (weekly.select("ticker", "week_start", "week_end", *cents, "volume",
                              F.col("close").cast("double").alias("x"))
                .repartition("ticker")
                .sortWithinPartitions("ticker", "week_start"))
    scanned = prepared.mapInPandas(_smoothed_changes(period), _RSI_SCHEMA)
    prices = [from_cents(f"{c}_c").alias(c) for c in _CENT_COLUMNS]
    return scanned.select("ticker", "week_start", "week_end", *prices, "volume",
                          "delta", "gain", "loss", "avg_gain", "avg_loss",
                          rsi_from_averages().alias("rsi_raw"))


def stored_rsi(raw: Column | str) -> Column:
    """An unrounded RSI as it is stored: two places."""
    return round_half_up(raw, 2).cast("decimal(5,2)")


def with_signal(state: DataFrame, settings: RsiSettings = DEFAULT_RSI) -> DataFrame:
    """Classify on the unrounded RSI, then store it rounded to 2 places."""
    return state.select(*WEEKLY_COLUMNS, stored_rsi("rsi_raw").alias("rsi"),
                        classify_rsi("rsi_raw", settings.buy_below, settings.sell_above).alias("signal"))


def weekly_rsi(daily: DataFrame, settings: RsiSettings = DEFAULT_RSI) -> DataFrame:
    """Daily bars -> weekly bars with RSI and signal.

    The daily rows are hash-partitioned by ticker once; the weekly aggregate
    and the per-ticker scan then reuse that partitioning, so the plan has a
    single exchange.  A ticker's daily rows are one per date, so this
    partitioning cannot be skewed by re-fetches of a hot symbol.
    """
    return with_signal(rsi_state(resample_weekly(daily.repartition("ticker")), settings.period), settings)


def weekly_rsi_state(daily: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Like :func:`weekly_rsi` but keeping the recursion's state columns."""
    return rsi_state(resample_weekly(daily.repartition("ticker")), period)
