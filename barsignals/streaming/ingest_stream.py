"""Streaming ingest: landed feed rows and payloads upserted per micro-batch.

Both landing tables are read as file streams with explicit schemas, turned
into candidate bars and unioned into one stream.  Each micro-batch is
validated (rejects go to quarantine) and merged into three small state
tables and ``market_data``:

* ``stream_primary``  - best accepted feed/JSON row per (ticker, date);
* ``stream_csv``      - accepted CSV fallback rows per (ticker, date, batch);
* ``stream_feed_keys`` - (batch_id, ticker) pairs seen in the feed.

A CSV line counts only while no feed row of its batch and ticker has been
seen, so a feed row arriving later retracts it.  ``market_data`` is rebuilt
for the keys a micro-batch touches from the best primary row and the CSV rows
still eligible.  Every merge is a ``max`` over an ordering, so replaying a
micro-batch after a failure yields the same tables (Spark's checkpoint gives
at-least-once delivery to ``foreachBatch``); the final table is the batch
ingest's, whatever the micro-batch sizes or restarts.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals import schemas
from barsignals.functions import timestamp_ntz
from barsignals.jobs.ingest import quarantine_rows
from barsignals.jobs.store import Store
from barsignals.operators import candidates as cand
from barsignals.operators.latest import latest_per_key
from barsignals.plans.ingest import DAILY_COLUMNS, DEFAULT_AS_OF, DEFAULT_START, LATEST_ORDER
from barsignals.sources.feed import normalize_feed
from barsignals.sources.payloads import parse_csv_payloads, parse_json_payloads

# Landed files of each table in one micro-batch, so that a backlog is worked off in bounded steps.
MAX_FILES = 1000
DAILY_KEYS = ["ticker", "date"]
STATE_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume", "fetched_at", "batch_id"]


def file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over a landing folder, a glob, or one file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if any(ch in path for ch in "*?[") or not path.endswith(".parquet"):
        return reader.parquet(path)
    parent, leaf = os.path.split(path.rstrip("/"))
    return reader.option("basePath", parent).parquet(os.path.join(parent, leaf[:-1] + "[" + leaf[-1] + "]"))


def candidate_stream(spark: SparkSession, feed_path: str, payloads_path: str,
                     max_files: int | None = None) -> DataFrame:
    """Feed rows and parsed payload rows as one stream of candidates.

    ``source`` tells feed rows from JSON and CSV rows, so a micro-batch can
    record the (batch_id, ticker) pairs of the feed that the CSV fallback
    rule looks at.
    """
    feed = normalize_feed(file_stream(spark, feed_path, schemas.BAR_FEED, max_files))
    payloads = file_stream(spark, payloads_path, schemas.VENDOR_PAYLOADS, max_files)
    cols = cand.CANDIDATE_COLUMNS[1:]
    feed_c = feed.select(F.lit("feed").alias("source"), *cols)
    json_c = parse_json_payloads(payloads).select(
        F.lit("json").alias("source"), *[c for c in cols if c != "adj_close"],
        F.lit(None).cast("double").alias("adj_close"))
    csv_c = parse_csv_payloads(payloads).select(F.lit("csv").alias("source"), *cols)
    return feed_c.unionByName(json_c).unionByName(csv_c)


class StreamingIngest:
    """The per-micro-batch merge into a :class:`Store`."""

    def __init__(self, store: Store, start=DEFAULT_START, as_of=DEFAULT_AS_OF):
        self.store = store
        self.start = F.lit(str(start)).cast("date")
        self.end = F.lit(str(as_of)).cast("date")

    def _merge_best(self, table: str, new: DataFrame, keys: list[str], payload: list[str]) -> None:
        """Keep, per key, the better of the stored and the new row."""
        stored = self.store.read_touched(table, new).join(new.select(*keys), keys, "left_semi")
        best = latest_per_key(stored.unionByName(new), keys, LATEST_ORDER, payload)
        self.store.upsert_last_write_wins(table, best.checkpoint(eager=True), keys)

    def _of_batches(self, table: str, rows: DataFrame) -> DataFrame:
        """Stored rows whose batch lies in the range of the given rows' batches.

        The range is a literal, so the scan skips the files of all other
        batches by their statistics, and what it reads does not grow with history.
        """
        low, high = rows.agg(F.min("batch_id"), F.max("batch_id")).first()
        return self.store.read(table).where(F.col("batch_id").between(F.lit(low), F.lit(high)))

    def process(self, candidates: DataFrame, epoch_id: int) -> DataFrame:
        """Merge one micro-batch; returns the (ticker, date) keys rebuilt."""
        store = self.store
        now = dt.datetime.now().replace(microsecond=0)
        checked = cand.validate_bars(candidates, keep_raw=True).checkpoint(eager=True)
        accepted = checked.where(F.col("accepted") & (F.col("date") >= self.start)
                                 & (F.col("date") < self.end))
        csv_keys = DAILY_KEYS + ["batch_id"]
        primary_new = latest_per_key(accepted.where(F.col("source") != "csv"), DAILY_KEYS,
                                     LATEST_ORDER, STATE_COLUMNS[2:])
        csv_new = latest_per_key(accepted.where(F.col("source") == "csv"), csv_keys,
                                 LATEST_ORDER, STATE_COLUMNS[2:-1])
        self._merge_best("stream_primary", primary_new, DAILY_KEYS, STATE_COLUMNS[2:])
        self._merge_best("stream_csv", csv_new, csv_keys, STATE_COLUMNS[2:-1])

        pairs = ["batch_id", "ticker"]
        new_pairs = (checked.where((F.col("source") == "feed") & F.col("ticker").isNotNull())
                     .select(*pairs).distinct().checkpoint(eager=True))
        fresh_pairs = new_pairs.join(self._of_batches("stream_feed_keys", new_pairs), pairs,
                                     "left_anti").checkpoint(eager=True)

        # Rebuild every key this batch delivered, plus keys of CSV rows that a
        # newly seen feed pair has just made ineligible, whatever their dates.
        retracted = (self._of_batches("stream_csv", fresh_pairs).join(fresh_pairs, pairs, "left_semi")
                     .select(*DAILY_KEYS))
        touched = (accepted.select(*DAILY_KEYS).unionByName(retracted).distinct()
                   .checkpoint(eager=True))
        csv = (store.read_touched("stream_csv", touched).join(touched, DAILY_KEYS, "left_semi")
               .checkpoint(eager=True))
        eligible_csv = (csv.join(self._of_batches("stream_feed_keys", csv), pairs, "left_anti")
                        .join(fresh_pairs, pairs, "left_anti"))
        primary = store.read_touched("stream_primary", touched).join(touched, DAILY_KEYS, "left_semi")
        best = latest_per_key(primary.unionByName(eligible_csv), DAILY_KEYS, LATEST_ORDER,
                              STATE_COLUMNS[2:])
        rows = best.select(*DAILY_COLUMNS, timestamp_ntz(now).alias("created_at"))
        rows = rows.checkpoint(eager=True)
        removed = touched.join(rows.select(*DAILY_KEYS), DAILY_KEYS, "left_anti")
        store.upsert_last_write_wins("market_data", rows, DAILY_KEYS, delete=removed)
        self.after_merge(touched)
        # A CSV row that a feed row has replaced is no reject, as in the batch ingest.
        known_pairs = self._of_batches("stream_feed_keys", checked).unionByName(fresh_pairs)
        dropped = known_pairs.withColumn("source", F.lit("csv"))
        rejects = checked.join(dropped, ["source", "batch_id", "ticker"], "left_anti")
        store.write_epoch("quarantine", quarantine_rows(rejects, now), epoch_id)
        # Pairs come last: until then a replay finds the same ones new and repeats all the work above.
        store.append("stream_feed_keys", fresh_pairs)
        return touched

    def after_merge(self, touched: DataFrame) -> None:
        """Bring tables that derive from market_data up to date for the keys rebuilt."""


def run_ingest_stream(store: Store, feed_path: str, payloads_path: str,
                      checkpoint_location: str | None = None, max_files: int | None = MAX_FILES,
                      start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Process everything landed so far (``availableNow``) and stop.

    Progress is kept in ``checkpoint_location`` (default: inside the store),
    so a later call resumes with the files landed since.  Returns the
    ``market_data`` table.
    """
    spark = store.spark
    ingest = StreamingIngest(store, start, as_of)
    location = checkpoint_location or os.path.join(store.root, "_stream_checkpoints", "ingest")
    query = (candidate_stream(spark, feed_path, payloads_path, max_files).writeStream
             .foreachBatch(ingest.process)
             .option("checkpointLocation", location)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return store.read("market_data")
