"""Weekly OHLCV bars kept current from the landed feed read as a stream.

Each micro-batch runs the streaming ingest merge, then rebuilds the weekly
bars of the (ticker, week) pairs whose daily rows it touched, from the stored
daily table, and upserts them.  Late rows (a repair fetch years after its
date) are never dropped: there is no watermark, because a revision may
arrive at any time, and state lives in the store rather than in the
streaming engine, so it is not bounded by a retention horizon.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions import week_ending_sunday
from barsignals.jobs.store import Store
from barsignals.operators.weekly import resample_weekly
from barsignals.plans.ingest import DEFAULT_AS_OF, DEFAULT_START
from barsignals.streaming.ingest_stream import MAX_FILES, StreamingIngest, candidate_stream

WEEK_KEYS = ["ticker", "week_start"]


class StreamingWeeklyRollup(StreamingIngest):
    """Streaming ingest that also maintains ``weekly_bars``."""

    def after_merge(self, touched: DataFrame) -> None:
        weeks = touched.select("ticker", week_ending_sunday("date").alias("week_start")).distinct()
        # A week can straddle New Year, so both its Monday and its Sunday
        # name the year partitions to read.
        span = weeks.select(F.col("week_start").alias("date")).unionByName(
            weeks.select(F.date_sub("week_start", 6).alias("date")))
        daily = (self.store.read_touched("market_data", span)
                 .withColumn("week_start", week_ending_sunday("date"))
                 .join(weeks, WEEK_KEYS, "left_semi").drop("week_start"))
        rebuilt = resample_weekly(daily).checkpoint(eager=True)
        emptied = weeks.join(rebuilt.select(*WEEK_KEYS), WEEK_KEYS, "left_anti")
        self.store.upsert_last_write_wins("weekly_bars", rebuilt, WEEK_KEYS, delete=emptied)


def run_weekly_rollup_stream(store: Store, feed_path: str, payloads_path: str,
                             checkpoint_location: str | None = None,
                             max_files: int | None = MAX_FILES, start=DEFAULT_START,
                             as_of=DEFAULT_AS_OF) -> DataFrame:
    """Process everything landed so far and stop; returns ``weekly_bars``.

    A later call with the same checkpoint resumes with newly landed files.
    """
    spark = store.spark
    rollup = StreamingWeeklyRollup(store, start, as_of)
    location = checkpoint_location or os.path.join(store.root, "_stream_checkpoints", "weekly")
    query = (candidate_stream(spark, feed_path, payloads_path, max_files).writeStream
             .foreachBatch(rollup.process)
             .option("checkpointLocation", location)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return store.read("weekly_bars")


__all__ = ["run_weekly_rollup_stream", "StreamingWeeklyRollup"]
