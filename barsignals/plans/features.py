"""Feature queries: rolling weekly features and the model's input matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.functions import normalize_ticker
from barsignals.operators import features as feat
from barsignals.operators import weekly as wk
from barsignals.operators.ml import label_of
from barsignals.plans import reference_sql, weekly
from barsignals.schemas import FEATURE_COLUMNS


def signal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rolling features and the signal label per ticker and week."""
    return feat.signal_features(weekly.weekly_rsi_signals(spark, data_dir))


def latest_features(spark: SparkSession, data_dir: str, tickers: list[str] | None = None,
                    weeks: int = 1) -> DataFrame:
    """Each selected ticker's newest feature weeks, ready for scoring."""
    daily = weekly.daily_up_to(spark, data_dir)
    if tickers:
        wanted = [t.strip().upper() for t in tickers]
        daily = daily.where(normalize_ticker("ticker").isin(*wanted))
    return feat.latest_features(wk.weekly_rsi(daily), weeks)


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors in a fixed order with numeric labels (BUY 0, NEUTRAL 1, SELL 2)."""
    rows = signal_features(spark, data_dir)
    return rows.select("ticker", "week_start",
                       F.array(*[F.col(c) for c in FEATURE_COLUMNS]).alias("features"),
                       label_of("signal").alias("label"), "signal")


# ------------------------------------------------------------------ reference statements
# DuckDB SQL stating what the queries above return; the tests compare.

_RAW_FEATURES = """
raw AS (
  SELECT ticker, week_start, close, rsi, signal,
         CAST(rsi / 100 AS DOUBLE) AS rsi_normalized,
         CASE WHEN avg(volume) OVER w4 <> 0 THEN volume / avg(volume) OVER w4 END AS volume_ratio,
         CASE WHEN avg(CAST(close AS DOUBLE)) OVER w10 <> 0
              THEN CAST(close AS DOUBLE) / avg(CAST(close AS DOUBLE)) OVER w10 END AS price_vs_ma10,
         CASE WHEN avg(CAST(close AS DOUBLE)) OVER w4 <> 0
              THEN stddev_samp(CAST(close AS DOUBLE)) OVER w4 / avg(CAST(close AS DOUBLE)) OVER w4
         END AS volatility,
         CAST(rsi - lag(rsi) OVER w AS DOUBLE) AS rsi_momentum
  FROM rsi_signals WHERE rsi IS NOT NULL
  WINDOW w AS (PARTITION BY ticker ORDER BY week_start),
         w4 AS (PARTITION BY ticker ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
         w10 AS (PARTITION BY ticker ORDER BY week_start ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
),
feats AS (
  SELECT ticker, week_start, close, rsi, signal, rsi_normalized, volume_ratio,
         coalesce(price_vs_ma10, 1.0) AS price_vs_ma10, coalesce(volatility, 0.02) AS volatility,
         coalesce(rsi_momentum, 0.0) AS rsi_momentum
  FROM raw WHERE volume_ratio IS NOT NULL
)"""
SIGNAL_FEATURES_SQL = reference_sql.statement("rsi", """
SELECT ticker, week_start, rsi_normalized, volume_ratio, price_vs_ma10, volatility, rsi_momentum,
       signal FROM feats""", extra_ctes=_RAW_FEATURES)
LATEST_FEATURES_SQL = reference_sql.statement("rsi", """
SELECT ticker, week_start, close, rsi, rsi_normalized, volume_ratio, price_vs_ma10, volatility,
       rsi_momentum, signal AS actual_signal
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY week_start DESC) AS r FROM feats)
WHERE r = 1""", extra_ctes=_RAW_FEATURES)
