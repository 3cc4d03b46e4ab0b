"""Rolling weekly features shared by training and scoring.

All five features come from one window specification (each ticker in week
order), so Spark plans them as a single sort and window pass over data that
is already partitioned by ticker.  Frames count rows and exclude the current
row, so later weeks never change earlier features.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.schemas import FEATURE_COLUMNS

# Defaults filled after the first-row filter.
FEATURE_DEFAULTS = {"price_vs_ma10": 1.0, "volatility": 0.02, "rsi_momentum": 0.0}
VOLUME_FRAME = 4
PRICE_FRAME = 10
VOLATILITY_FRAME = 4


def _ratio(num: Column, den: Column) -> Column:
    """num / den, NULL for an empty frame or a zero divisor."""
    return F.when(den != 0, num / den)


def raw_features(weekly_rsi: DataFrame, extra: Mapping[str, Column] | None = None) -> DataFrame:
    """The five features before filtering and defaults, next to the weekly row.

    Rows with a NULL RSI are dropped first, so the frames skip them.
    ``extra`` adds further named feature expressions over the same rows.
    """
    w = Window.partitionBy("ticker").orderBy("week_start")
    vol = F.col("volume").cast("double")
    px = F.col("close").cast("double")
    rows = weekly_rsi.where(F.col("rsi").isNotNull())
    cols = [
        (F.col("rsi") / F.lit(100)).cast("double").alias("rsi_normalized"),
        _ratio(vol, F.avg(vol).over(w.rowsBetween(-VOLUME_FRAME, -1))).alias("volume_ratio"),
        _ratio(px, F.avg(px).over(w.rowsBetween(-PRICE_FRAME, -1))).alias("price_vs_ma10"),
        _ratio(F.stddev_samp(px).over(w.rowsBetween(-VOLATILITY_FRAME, -1)),
               F.avg(px).over(w.rowsBetween(-VOLATILITY_FRAME, -1))).alias("volatility"),
        (F.col("rsi") - F.lag("rsi").over(w)).cast("double").alias("rsi_momentum"),
    ]
    for name, expr in (extra or {}).items():
        cols.append(expr.alias(name))
    return rows.select("*", *cols)


def finalize_features(raw: DataFrame) -> DataFrame:
    """Drop rows without a volume ratio, then fill the documented defaults."""
    kept = raw.where(F.col("volume_ratio").isNotNull())
    return kept.fillna(FEATURE_DEFAULTS)


def signal_features(weekly_rsi: DataFrame, extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Features and signal label per (ticker, week_start)."""
    feats = finalize_features(raw_features(weekly_rsi, extra))
    names = FEATURE_COLUMNS + list((extra or {}).keys())
    return feats.select("ticker", "week_start", *names, "signal")


def following_signals(weekly_rsi: DataFrame) -> DataFrame:
    """Features and signal per week, with the ticker's next weekly row as ``next_week`` and ``next_signal``.

    A gap counts as one step.  Both are null in a ticker's newest week.
    """
    w = Window.partitionBy("ticker").orderBy("week_start")
    rows = weekly_rsi.withColumns({"next_week": F.lead("week_start").over(w), "next_signal": F.lead("signal").over(w)})
    return finalize_features(raw_features(rows)).select(
        "ticker", "week_start", *FEATURE_COLUMNS, "signal", "next_week", "next_signal")


def latest_features(weekly_rsi: DataFrame, weeks: int = 1) -> DataFrame:
    """Each ticker's newest ``weeks`` feature rows, with close, RSI and signal.

    The windows see the full history; the limit applies afterwards.
    """
    feats = finalize_features(raw_features(weekly_rsi))
    newest = Window.partitionBy("ticker").orderBy(F.col("week_start").desc())
    return (feats.withColumn("_n", F.row_number().over(newest))
            .where(F.col("_n") <= weeks)
            .select("ticker", "week_start", "close", "rsi", *FEATURE_COLUMNS,
                    F.col("signal").alias("actual_signal")))
