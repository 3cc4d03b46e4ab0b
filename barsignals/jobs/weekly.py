"""Weekly RSI job: recompute weekly bars and RSI, upsert rsi_weekly, emit signals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions import BUY, SELL, timestamp_ntz
from barsignals.jobs.store import Store
from barsignals.operators import weekly as wk
from barsignals.operators.latest import latest_per_key

WEEKLY_KEYS = ["ticker", "week_start"]
# Confidence stamped on rule-based signals, which carry no model version.
RULE_CONFIDENCE = "0.8"
VALUE_COLUMNS = ["week_end", "open", "high", "low", "close", "volume", "rsi", "signal"]


class EmptyInputError(RuntimeError):
    """A weekly run with no daily input rows."""


def signals_for_run(rsi: DataFrame, run_date, now,
                    already_logged: DataFrame | None = None) -> DataFrame:
    """BUY / SELL rows of the globally latest week, stamped with the run date.

    The latest week is the greatest ``week_start`` of ``rsi`` (a global max,
    one row out).  A ticker already holding a signal for this run date in
    ``already_logged`` is left out, so reruns add nothing.  ``rsi`` is read
    twice, so callers pass a materialised frame.
    """
    latest = rsi.agg(F.max("week_start").alias("week_start"))
    run = F.lit(str(run_date)).cast("date")
    rows = (rsi.join(F.broadcast(latest), "week_start", "left_semi")
            .where(F.col("signal").isin(BUY, SELL))
            .select("ticker", run.alias("signal_date"), "signal", "rsi",
                    F.col("close").alias("price"),
                    F.lit(RULE_CONFIDENCE).cast("decimal(5,4)").alias("confidence"),
                    F.lit(None).cast("string").alias("model_version"),
                    timestamp_ntz(now).alias("created_at")))
    if already_logged is not None:
        logged = already_logged.where(F.col("signal_date") == run).select("ticker", "signal_date")
        rows = rows.join(logged, ["ticker", "signal_date"], "left_anti")
    return rows


def run_weekly(store: Store, daily: DataFrame, as_of="2024-12-29", now=None,
               signal_log: DataFrame | None = None,
               settings: wk.RsiSettings = wk.DEFAULT_RSI) -> DataFrame:
    """Recompute weekly bars, RSI and signals from daily bars up to ``as_of``.

    Upserts ``rsi_weekly`` (stored keys keep ``created_at``; ``updated_at``
    moves to ``now``; a NULL RSI overwrites) and appends the latest week's
    BUY / SELL signals not yet logged for this run date, in ``signal_log``
    or in the store.  Fails when there is no input row.  Returns the table.
    """
    now = now or dt.datetime.combine(dt.date.fromisoformat(str(as_of)), dt.time(20, 0))
    cut = dt.date.fromisoformat(str(as_of))
    daily = daily.where(F.col("date") <= F.lit(cut.isoformat()).cast("date"))
    rsi = wk.weekly_rsi(daily, settings).checkpoint(eager=True)
    if rsi.isEmpty():
        raise EmptyInputError(f"no daily bars up to {as_of}")
    store.upsert_keep_created("rsi_weekly", rsi, WEEKLY_KEYS, now)
    logged = store.read("trading_signals").select("ticker", "signal_date")
    if signal_log is not None:
        logged = logged.unionByName(signal_log.select("ticker", "signal_date"))
    store.append("trading_signals", signals_for_run(rsi, as_of, now, logged))
    return store.read("rsi_weekly")


def refresh_weekly(store: Store, previous_daily: DataFrame, daily: DataFrame, now,
                   settings: wk.RsiSettings = wk.DEFAULT_RSI) -> DataFrame:
    """Bring ``rsi_weekly`` up to date after new or corrected daily bars.

    A ticker is touched when any of its (ticker, date) rows is new or
    differs from the previous input.  Only touched tickers are recomputed,
    over their whole history (a correction changes every later RSI), and only
    rows whose values changed are rewritten, with ``updated_at = now``.  Stored
    weeks of those tickers that no longer have a bar are deleted.
    """
    cols = ["ticker", "date", "open", "high", "low", "close", "volume"]
    cur = daily.select(*cols).checkpoint(eager=True)
    # Rows that both inputs hold equally often cancel out.
    signed = cur.withColumn("_n", F.lit(1)).unionByName(previous_daily.select(*cols, F.lit(-1).alias("_n")))
    changed = (signed.groupBy(*cols).agg(F.sum("_n").alias("_n")).where("_n != 0")
               .select("ticker").distinct().checkpoint(eager=True))
    touched = cur.join(changed, "ticker", "left_semi")
    rsi = wk.weekly_rsi(touched, settings).checkpoint(eager=True)
    emptied = (store.read("rsi_weekly").join(changed, "ticker", "left_semi").select(*WEEKLY_KEYS)
               .join(rsi, WEEKLY_KEYS, "left_anti").checkpoint(eager=True))
    store.upsert_keep_created("rsi_weekly", rsi, WEEKLY_KEYS, now,
                              only_changed=True, compare=VALUE_COLUMNS, delete=emptied)
    return store.read("rsi_weekly")


def upsert_weekly(store: Store, batch: DataFrame, now) -> DataFrame:
    """Merge a weekly computation into ``rsi_weekly`` and return the table.

    Keys in the batch take all its values, a NULL RSI included, with
    ``updated_at = now``; stored keys keep ``created_at``; keys only in the
    store keep their values and both timestamps.
    """
    store.upsert_keep_created("rsi_weekly", batch.select(*WEEKLY_KEYS, *VALUE_COLUMNS),
                              WEEKLY_KEYS, now)
    return store.read("rsi_weekly")


def refresh_rsi_state(store: Store, closes: DataFrame, tickers: DataFrame | None = None,
                      period: int = wk.RSI_PERIOD) -> DataFrame:
    """Bring the stored RSI averages up to date with the weekly closes given.

    ``closes`` has every current week (``ticker, week_start, close``) of all
    tickers, or of those in ``tickers`` only; others stay as they are.  A
    ticker is recomputed from its first week whose close is new, gone or
    different, resuming from the stored averages of the week before.  Returns
    the table with ``refreshed``, true for the weeks that this call computed.
    """
    stored = store.read("rsi_state")
    if tickers is not None:
        stored = stored.join(tickers, "ticker", "left_semi")
    closes = closes.select(*WEEKLY_KEYS, "close").checkpoint(eager=True)
    now = closes.withColumnRenamed("close", "_now").withColumn("_there", F.lit(True))
    before = stored.select(*WEEKLY_KEYS, "close").withColumn("_stored", F.lit(True))
    same = F.col("_there") & F.col("_stored") & F.col("close").eqNullSafe(F.col("_now"))
    first = (before.join(now, WEEKLY_KEYS, "full_outer").where(~F.coalesce(same, F.lit(False)))
             .groupBy("ticker").agg(F.min("week_start").alias("first_change")).checkpoint(eager=True))
    is_later = F.col("week_start") >= F.col("first_change")
    seeds = latest_per_key(stored.join(first, "ticker").where(~is_later), ["ticker"], ["week_start"],
                           ["week_start", "close", "avg_gain", "avg_loss"])
    later = closes.join(first, "ticker").where(is_later)
    renewed = wk.resumed_averages(later, seeds, period).checkpoint(eager=True)
    gone = (stored.join(first, "ticker").where(is_later).select(*WEEKLY_KEYS)
            .join(closes, WEEKLY_KEYS, "left_anti").checkpoint(eager=True))
    store.upsert_last_write_wins("rsi_state", renewed, WEEKLY_KEYS, delete=gone)
    return (store.read("rsi_state").join(first, "ticker", "left")
            .withColumn("refreshed", F.coalesce(is_later, F.lit(False))).drop("first_change"))
