"""Ingest jobs: validate landed bars, quarantine rejects, upsert market_data, log the run."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.functions import timestamp_ntz
from barsignals.jobs.store import Store
from barsignals.operators import candidates as cand
from barsignals.operators.latest import latest_per_key
from barsignals.plans import ingest
from barsignals.sources.tables import read_table

PIPELINE_NAME = "fetch_market_data"
DAILY_KEYS = ["ticker", "date"]


class IngestError(RuntimeError):
    """An ingest run that accepted no row."""


def quarantine_rows(validated: DataFrame, now) -> DataFrame:
    """Rejected candidates with their reason and landed values."""
    rejected = validated.where(~F.col("accepted"))
    return rejected.select(
        "source", "ticker", "date", "batch_id", "fetched_at", "reason",
        *[F.col(f"raw_{c}").alias(c) for c in cand.VALUE_COLUMNS],
        timestamp_ntz(now).alias("quarantined_at"))


def run_log_row(spark: SparkSession, run_date, status: str, records: int,
                error: str | None, seconds: int) -> DataFrame:
    """One audit row of an ingest run."""
    run_ts = dt.datetime.combine(dt.date.fromisoformat(str(run_date)), dt.time())
    created = dt.datetime.now()
    return spark.createDataFrame(
        [(PIPELINE_NAME, run_ts, status, records, error, seconds, created)],
        "pipeline_name string, run_date timestamp_ntz, status string, records_processed int, "
        "error_message string, execution_time_seconds int, created_at timestamp_ntz")


@contextmanager
def failures_logged(store: Store, run_date) -> Iterator[float]:
    """Give the start time; any error appends a FAILED row with its text and goes on."""
    started = time.monotonic()
    try:
        yield started
    except Exception as error:
        store.append("pipeline_runs", run_log_row(store.spark, run_date, "FAILED", 0, str(error)[:2000],
                                                  int(time.monotonic() - started)))
        raise


def _ingest(store: Store, validated: DataFrame, batch_rows: DataFrame, run_date, now,
            started: float) -> DataFrame:
    """Quarantine, upsert and log; returns the rows written.

    A table's first rows are written once, straight to the table.  A merge
    needs its batch several times, so it is checkpointed first.
    """
    spark = store.spark
    store.append("quarantine", quarantine_rows(validated, now))
    is_first = store.read("market_data").isEmpty()
    if is_first:
        store.create("market_data", batch_rows)
        written = store.read("market_data")
    else:
        written = batch_rows.checkpoint(eager=True)
    n = written.count()
    if n == 0:
        raise IngestError(f"no accepted bar for run {run_date}")
    if not is_first:
        store.upsert_last_write_wins("market_data", written, DAILY_KEYS)
    store.append("pipeline_runs", run_log_row(spark, run_date, "SUCCESS", n, None,
                                              int(time.monotonic() - started)))
    return written


def run_full_ingest(store: Store, data_dir: str, start=ingest.DEFAULT_START,
                    as_of=ingest.DEFAULT_AS_OF, now=None) -> DataFrame:
    """Every landed feed row and payload into market_data (a backfill run).

    Returns the rows written, one per (ticker, date): D with ``created_at``
    set to the write time.
    """
    spark = store.spark
    now = now or dt.datetime.now().replace(microsecond=0)
    # Every rejected candidate is quarantined, whatever its date (a missing
    # date is itself a rejection); D keeps accepted bars dated in [start, as_of).
    with failures_logged(store, as_of) as started:
        validated = ingest.validated_bars(spark, data_dir, keep_raw=True)
        accepted = ingest.accepted_bars(spark, data_dir, start, as_of)
        latest = ingest.latest_accepted(accepted)
        rows = latest.select(*ingest.DAILY_COLUMNS, timestamp_ntz(now).alias("created_at"))
        return _ingest(store, validated, rows, as_of, now, started)


def daily_batches(spark: SparkSession, data_dir: str, run_date) -> DataFrame:
    """Batch ids of the daily fetch runs of one run date."""
    return (read_table(spark, data_dir, "fetch_batches")
            .where((F.col("mode") == "daily") & (F.col("run_date") == F.lit(str(run_date)).cast("date")))
            .select("batch_id"))


def run_daily_ingest(store: Store, data_dir: str, run_date="2024-06-04", now=None) -> DataFrame:
    """One scheduled ingest: the run date's daily batches, dates in [R-7, R).

    Rows are validated and quarantined, each key keeps its latest accepted
    bar, and the result overwrites stored keys with ``created_at = now``
    (default: the run date at 22:00).  A run date without a daily batch or an
    accepted row logs a failure and raises :class:`IngestError`.
    """
    spark = store.spark
    run = dt.date.fromisoformat(str(run_date))
    now = now or dt.datetime.combine(run, dt.time(22, 0))
    with failures_logged(store, run) as started:
        batches = daily_batches(spark, data_dir, run)
        window_start = run - dt.timedelta(days=7)
        validated = ingest.validated_bars(spark, data_dir, window_start, run, keep_raw=True, batches=batches)
        rows = ingest.latest_accepted(validated.where("accepted")).select(
            *ingest.DAILY_COLUMNS, timestamp_ntz(now).alias("created_at"))
        return _ingest(store, validated, rows, run, now, started)


def replay_landed_runs(store: Store, data_dir: str) -> DataFrame:
    """Apply every fetch run in landing order as a last-write-wins upsert.

    Applying runs one after another leaves, for each (ticker, date), the row
    of the last run that touched it, picked within that run by latest
    ``fetched_at`` (then close, then volume), stamped with that run's
    ``landed_at``.  That final state is computed in one aggregate instead of
    one merge per run, then merged into the store once; rows of batches
    unknown to ``fetch_batches`` are ignored.  Re-applying the same runs
    leaves the table unchanged.
    """
    spark = store.spark
    runs = read_table(spark, data_dir, "fetch_batches").select("batch_id", "landed_at")
    accepted = ingest.validated_bars(store.spark, data_dir).where("accepted").join(runs, "batch_id")
    final = latest_per_key(accepted, DAILY_KEYS,
                           ["landed_at", "batch_id", "fetched_at", "close", "volume"],
                           ["open", "high", "low", "close", "volume", "landed_at"])
    rows = final.select(*DAILY_KEYS, "open", "high", "low", "close", "volume",
                        F.col("landed_at").alias("created_at"))
    frozen = rows.checkpoint(eager=True)
    store.upsert_last_write_wins("market_data", frozen, DAILY_KEYS)
    return store.read("market_data")
