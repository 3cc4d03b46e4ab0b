"""Signal alerts kept current from the landed feed read as a stream.

Each micro-batch runs the streaming ingest merge.  A ticker it touched is then
recomputed from the first touched week on: the averages of the week before
come from the stored state, so a day's new bars cost only their own week,
and a corrected bar costs the weeks that depend on it.  Alerts that no longer
hold are withdrawn.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions import week_ending_sunday
from barsignals.jobs.store import Store
from barsignals.operators.alerts import signal_alerts
from barsignals.operators.latest import latest_per_key
from barsignals.operators.weekly import DEFAULT_RSI, RsiSettings, resample_weekly, resumed_averages
from barsignals.plans.ingest import DEFAULT_AS_OF, DEFAULT_START
from barsignals.streaming.ingest_stream import DAILY_KEYS, MAX_FILES, StreamingIngest, candidate_stream

WEEK_KEYS = ["ticker", "week_start"]
STATE_COLUMNS = ["week_start", "close", "avg_gain", "avg_loss"]


class StreamingSignalAlerts(StreamingIngest):
    """Streaming ingest that also maintains ``rsi_state`` and ``signal_alerts``."""

    def __init__(self, store: Store, start=DEFAULT_START, as_of=DEFAULT_AS_OF, settings: RsiSettings = DEFAULT_RSI):
        super().__init__(store, start, as_of)
        self.settings = settings

    def after_merge(self, touched: DataFrame) -> None:
        """Renew state and alerts from each ticker's first touched week on.

        Everything renewed follows from ``market_data`` and from weeks before
        the touched ones, so a replayed micro-batch gives the same tables.
        """
        store = self.store
        first = (touched.groupBy("ticker").agg(week_ending_sunday(F.min("date")).alias("first_week"))
                 .checkpoint(eager=True))
        earliest = first.agg(F.min("first_week")).first()[0]
        if earliest is None:
            return
        is_later = F.col("week_start") >= F.col("first_week")
        # Years before the earliest touched week are not read.
        monday = F.date_sub(F.lit(earliest), 6)
        daily = (store.read("market_data", keep_partition=True)
                 .where((F.col("year") >= F.year(monday)) & (F.col("date") >= monday)).drop("year")
                 .withColumn("week_start", week_ending_sunday("date"))
                 .join(first, "ticker").where(is_later).drop("week_start", "first_week").checkpoint(eager=True))
        state = store.read("rsi_state").join(first, "ticker")
        seeds = latest_per_key(state.where(~is_later), ["ticker"], ["week_start"], STATE_COLUMNS).checkpoint(eager=True)
        renewed = resumed_averages(resample_weekly(daily), seeds, self.settings.period).checkpoint(eager=True)
        alerts = signal_alerts(daily, renewed.unionByName(seeds), self.settings).checkpoint(eager=True)
        gone = state.where(is_later).select(*WEEK_KEYS).join(renewed, WEEK_KEYS, "left_anti").checkpoint(eager=True)
        withdrawn = (store.read("signal_alerts").join(first, "ticker").where(is_later).select(*DAILY_KEYS)
                     .join(alerts, DAILY_KEYS, "left_anti").checkpoint(eager=True))
        store.upsert_last_write_wins("rsi_state", renewed, WEEK_KEYS, delete=gone)
        store.upsert_last_write_wins("signal_alerts", alerts, DAILY_KEYS, delete=withdrawn)


def run_signal_alert_stream(store: Store, feed_path: str, payloads_path: str,
                            checkpoint_location: str | None = None, max_files: int | None = MAX_FILES,
                            start=DEFAULT_START, as_of=DEFAULT_AS_OF, settings: RsiSettings = DEFAULT_RSI) -> DataFrame:
    """Process everything landed so far and stop; returns ``signal_alerts``.

    A later call with the same checkpoint resumes with newly landed files.
    """
    alerts = StreamingSignalAlerts(store, start, as_of, settings)
    location = checkpoint_location or os.path.join(store.root, "_stream_checkpoints", "alerts")
    query = (candidate_stream(store.spark, feed_path, payloads_path, max_files).writeStream
             .foreachBatch(alerts.process)
             .option("checkpointLocation", location)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return store.read("signal_alerts")


__all__ = ["run_signal_alert_stream", "StreamingSignalAlerts"]
