"""Interrupted and repeated runs, deleting merges, and texts that only look like JSON."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from barsignals.functions import json_value
from barsignals.jobs.ingest import run_full_ingest
from barsignals.jobs.store import Store
from barsignals.operators import ml
from barsignals.operators.candidates import CANDIDATE_COLUMNS
from barsignals.plans.ingest import candidate_bars
from barsignals.streaming.weekly_rollup import StreamingWeeklyRollup

# Made-up JSON texts, some broken on purpose.
JSON_TEXTS = {"\n [1]": True, "[1] x": False, "[NaN]": False, "[]": True, "{}": False, "[1": False, "": False,
              '[{"a": null}] ': True}


def new_store(spark) -> Store:
    return Store(spark, os.path.join(tempfile.mkdtemp(prefix="recovery-"), "store"))


def candidates(spark, small_dir, *bars):
    """Made-up candidate bars from (source, batch, date, close)."""
    schema = candidate_bars(spark, small_dir).schema
    rows = []
    for source, batch, date, close in bars:
        given = dict(source=source, ticker="AAA", date=dt.date.fromisoformat(date), open=close, high=close, low=close,
                     close=close, adj_close=close, volume=10.0, batch_id=batch, fetched_at=dt.datetime(2024, 1, 1, batch))
        rows.append(tuple(given.get(f.name) for f in schema.fields))
    return spark.createDataFrame(rows, schema).select(*CANDIDATE_COLUMNS)


def state(store):
    return [sorted(map(tuple, store.read(t).select(*c).collect()), key=repr) for t, c in (
        ("market_data", ["ticker", "date", "close"]), ("weekly_bars", ["ticker", "week_start", "close"]),
        ("quarantine", ["ticker", "date", "batch_id", "reason"]))]


def test_a_stop_before_any_write_loses_and_doubles_nothing(spark, small_dir, monkeypatch):
    first = candidates(spark, small_dir, ("csv", 1, "2023-12-28", 5.0), ("csv", 2, "2024-01-03", 6.0))
    # The feed row of batch 1 retracts that batch's CSV bar of another date; one row is rejected.
    second = candidates(spark, small_dir, ("feed", 1, "2024-01-02", 7.0), ("feed", 3, "2024-01-04", float("nan")))
    whole = new_store(spark)
    for epoch, batch in enumerate((first, second)):
        StreamingWeeklyRollup(whole).process(batch, epoch)
    want = state(whole)
    assert [r[1].isoformat() for r in want[0]] == ["2024-01-02", "2024-01-03"]

    def stopped(*_, **__):
        raise RuntimeError("stopped")

    for write, table in (("upsert_last_write_wins", "market_data"), ("upsert_last_write_wins", "weekly_bars"),
                         ("write_epoch", "quarantine"), ("append", "stream_feed_keys")):
        store = new_store(spark)
        StreamingWeeklyRollup(store).process(first, 0)
        real = getattr(Store, write)
        with monkeypatch.context() as patch:
            patch.setattr(Store, write, lambda self, t, *a, **k: stopped() if t == table else real(self, t, *a, **k))
            with pytest.raises(RuntimeError):
                StreamingWeeklyRollup(store).process(second, 1)
        StreamingWeeklyRollup(store).process(second, 1)
        assert state(store) == want, table


def test_texts_that_only_look_like_json(spark):
    rows = spark.createDataFrame([(t,) for t in JSON_TEXTS], "t string").select("t", json_value(F.col("t"), "string", "[").isNotNull().alias("ok"))
    assert {r.t: r.ok for r in rows.collect()} == JSON_TEXTS


def test_ranks_do_not_depend_on_the_number_of_buckets(spark):
    rows = spark.range(500).select(F.col("id").cast("string").alias("ticker"), F.lit("2024-01-07").cast("date").alias("week_start"),
                                   (F.col("id") % 3).cast("double").alias("label"))
    ranks = [{(r.ticker, r.class_rank) for r in ml._class_ranks(rows, 42, n).collect()} for n in (16, 64)]
    assert ranks[0] == ranks[1]


def test_a_broken_run_is_logged(spark):
    store = new_store(spark)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_full_ingest(store, "/nowhere")
    logged = store.read("pipeline_runs").collect()
    assert [r.status for r in logged] == ["FAILED"] and "PATH_NOT_FOUND" in logged[0].error_message
