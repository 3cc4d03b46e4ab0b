"""Streaming ingest and weekly roll-up equal the batch results across restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from barsignals.jobs.store import Store
from barsignals.operators import weekly as wk
from barsignals.plans import ingest
from barsignals.sources.tables import read_table
from barsignals.streaming.ingest_stream import StreamingIngest, run_ingest_stream
from barsignals.streaming.weekly_rollup import run_weekly_rollup_stream
from conftest import frame


def land_in_slices(spark, small_dir, landing, table, slices, upto):
    """Land the rows of ``table`` in fetch-time slice ``upto`` (1-based) as new files."""
    df = read_table(spark, small_dir, table)
    micros = F.unix_micros(F.col("fetched_at").cast("timestamp"))
    bounds = df.select(F.percentile_approx(
        micros, [i / slices for i in range(1, slices)])).first()[0] if slices > 1 else []
    edges = [None] + list(bounds) + [None]
    for i in range(upto - 1, upto):
        part = df
        if edges[i] is not None:
            part = part.where(micros > edges[i])
        if edges[i + 1] is not None:
            part = part.where(micros <= edges[i + 1])
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, table, f"slice{i}"))


def test_stream_with_restarts_equals_batch_ingest(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(scratch, "landing")
    store = Store(spark, os.path.join(scratch, "store"))
    feed = os.path.join(landing, "bar_feed", "*")
    pay = os.path.join(landing, "vendor_payloads", "*")
    ckpt = os.path.join(scratch, "ckpt")
    # Land the data in three steps, restarting the stream from its checkpoint each time;
    # payloads land before the feed rows of the same period to exercise CSV retraction.
    for upto in (1, 2, 3):
        land_in_slices(spark, small_dir, landing, "vendor_payloads", 3, upto)
        run_ingest_stream(store, feed, pay, ckpt, max_files=1)
        land_in_slices(spark, small_dir, landing, "bar_feed", 3, upto)
        run_ingest_stream(store, feed, pay, ckpt, max_files=1)
    got = frame(store.read("market_data").drop("created_at"))
    want = frame(ingest.clean_daily_bars(spark, small_dir).drop("created_at"))
    keys = ["ticker", "date"]
    assert got.sort_values(keys).reset_index(drop=True).equals(want.sort_values(keys).reset_index(drop=True))


def test_weekly_rollup_stream_equals_batch_resample(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="rollup-")
    landing = os.path.join(scratch, "landing")
    store = Store(spark, os.path.join(scratch, "store"))
    ckpt = os.path.join(scratch, "ckpt")
    for upto in (1, 2):
        land_in_slices(spark, small_dir, landing, "bar_feed", 2, upto)
        land_in_slices(spark, small_dir, landing, "vendor_payloads", 2, upto)
        got = run_weekly_rollup_stream(store, os.path.join(landing, "bar_feed", "*"),
                                       os.path.join(landing, "vendor_payloads", "*"), ckpt)
    want = frame(wk.resample_weekly(ingest.clean_daily_bars(spark, small_dir)))
    keys = ["ticker", "week_start"]
    got = frame(got)
    assert got.sort_values(keys).reset_index(drop=True).equals(want.sort_values(keys).reset_index(drop=True))


def test_replayed_micro_batch_changes_nothing(spark, small_dir):
    from barsignals.plans.ingest import candidate_bars
    scratch = tempfile.mkdtemp(prefix="replay-")
    store = Store(spark, os.path.join(scratch, "store"))
    merge = StreamingIngest(store)
    batch = candidate_bars(spark, small_dir).where(F.col("date") < F.lit("2021-01-01").cast("date"))
    merge.process(batch, 0)
    first = frame(store.read("market_data").drop("created_at"))
    # Delivery is at-least-once: the same micro-batch may arrive again after a failure.
    merge.process(batch, 0)
    second = frame(store.read("market_data").drop("created_at"))
    keys = ["ticker", "date"]
    assert first.sort_values(keys).reset_index(drop=True).equals(second.sort_values(keys).reset_index(drop=True))
    assert not second.duplicated(keys).any()


def test_lookups_of_stored_batches_reach_the_scan(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="lookup-"))
    pairs = spark.createDataFrame([(b, "AB") for b in range(20)], "batch_id long, ticker string")
    store.append("stream_feed_keys", pairs)
    found = StreamingIngest(store)._of_batches("stream_feed_keys", pairs.where(F.col("batch_id").between(7, 9)))
    assert sorted(r.batch_id for r in found.collect()) == [7, 8, 9]
    plan = found._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(batch_id,7)" in plan and "LessThanOrEqual(batch_id,9)" in plan
    assert StreamingIngest(store)._of_batches("stream_feed_keys", pairs.limit(0)).isEmpty()
