"""Queries over the log of emitted trading signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.operators import replay
from barsignals.operators.latest import latest_per_key
from barsignals.operators.weekly import DEFAULT_RSI, RsiSettings
from barsignals.plans.ingest import clean_daily_bars
from barsignals.session import checkpoint_dir
from barsignals.sources.tables import read_table

SIGNAL_COLUMNS = ["ticker", "signal_date", "signal", "rsi", "price", "confidence",
                  "model_version", "created_at"]


def latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest logged signal per ticker.

    Ties on the date go to the later ``created_at`` (NULL earliest), then the
    greater signal text, rsi, price, confidence and model version (NULL
    lowest), so reruns resolve deterministically.  Picked with a ``max`` of a
    struct, which combines map-side before the shuffle.
    """
    log = read_table(spark, data_dir, "signal_log")
    order = ["signal_date", "created_at", "signal", "rsi", "price", "confidence", "model_version"]
    return latest_per_key(log, ["ticker"], order,
                          ["signal", "rsi", "price", "confidence", "signal_date"])


def dedupe_signal_log_rows(log: DataFrame) -> DataFrame:
    """One row per (ticker, signal_date, signal): the latest written, with copies counted."""
    keys = ["ticker", "signal_date", "signal"]
    order = ["created_at", "rsi", "price", "confidence", "model_version"]
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    payload = ["rsi", "price", "confidence", "model_version", "created_at"]
    fields += [F.col(c).alias(c) for c in payload]
    per = log.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_row"),
                                 F.count(F.lit(1)).alias("n_copies"))
    return per.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload], "n_copies")


def dedupe_signal_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun duplicates collapsed to one row per ticker, date and signal."""
    return dedupe_signal_log_rows(read_table(spark, data_dir, "signal_log"))


def signal_log_replay(spark: SparkSession, data_dir: str, lookback_days: int = 180,
                      settings: RsiSettings = DEFAULT_RSI) -> DataFrame:
    """Every logged signal next to what its own weekly run gives when replayed.

    Each run date had its own lookback window; all of them are replayed in one
    plan.  The weekly closes are written once, since the runs' windows and
    their RSI both need them.
    """
    log = read_table(spark, data_dir, "signal_log").withColumnRenamed("signal_date", "run_date")
    checkpoint_dir(spark)
    weeks = replay.closes_by_week(clean_daily_bars(spark, data_dir)).checkpoint()
    runs = replay.run_windows(weeks, log.select("run_date").distinct(), lookback_days)
    replayed = replay.replayed_signals(weeks, runs, log.select("ticker", "run_date").distinct(), settings)
    rows = (log.select("ticker", "run_date", "signal", "rsi", "price").alias("l")
            .join(F.broadcast(runs), "run_date").join(replayed.alias("r"), ["ticker", "run_date"], "left"))
    return rows.select(
        "ticker", F.col("run_date").alias("signal_date"), F.col("l.signal").alias("logged_signal"),
        F.col("l.rsi").alias("logged_rsi"), F.col("l.price").alias("logged_price"),
        F.col("latest_week").alias("week_start"), F.col("r.close").alias("replay_close"),
        F.col("r.rsi").alias("replay_rsi"), F.col("r.signal").alias("replay_signal"),
        F.coalesce(F.col("r.signal") == F.col("l.signal"), F.lit(False)).alias("agrees"))


# ------------------------------------------------------------------ reference statements
# DuckDB SQL stating what the queries above return; the tests compare.

LATEST_SIGNALS_SQL = """
SELECT ticker, signal, rsi, price, confidence, signal_date FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ticker
    ORDER BY signal_date DESC, created_at DESC NULLS LAST, signal DESC, rsi DESC, price DESC,
             confidence DESC NULLS LAST, model_version DESC NULLS LAST) AS r
  FROM signal_log) WHERE r = 1"""
DEDUPE_SIGNAL_LOG_SQL = """
SELECT ticker, signal_date, signal, rsi, price, confidence, model_version, created_at, n_copies
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ticker, signal_date, signal
    ORDER BY created_at DESC NULLS LAST, rsi DESC, price DESC, confidence DESC NULLS LAST,
             model_version DESC NULLS LAST) AS r,
    count(*) OVER (PARTITION BY ticker, signal_date, signal) AS n_copies
  FROM signal_log) WHERE r = 1"""
