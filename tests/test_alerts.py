"""Signal alerts, streamed with restarts, against a plain loop over every day."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from barsignals.jobs.store import Store
from barsignals.operators import weekly as wk
from barsignals.plans import ingest
from barsignals.streaming.signal_alerts import StreamingSignalAlerts, run_signal_alert_stream
from conftest import daily_frame, frame
from test_streaming import land_in_slices


def alerts_by_loop(daily) -> set[tuple]:
    """Each day's signal as if the ticker's history ended there."""
    found = set()
    for ticker, days in daily.sort_values("date").groupby("ticker"):
        week, last, gain, loss, previous = None, None, 0.0, 0.0, None
        state = (None, 0.0, 0.0)  # close and averages at the end of the week before
        for date, close in zip(days["date"], days["close"]):
            sunday = date + dt.timedelta(days=6 - date.weekday())
            if sunday != week:
                state, week = (last, gain, loss), sunday
            change = 0.0 if state[0] is None else close - state[0]
            gain, loss = (13 * state[1] + max(change, 0)) / 14, (13 * state[2] + max(-change, 0)) / 14
            rsi = 100 - 100 / (1 + gain / (loss or 1e-10))
            signal = "BUY" if rsi < 37 else "SELL" if rsi > 77 else "NEUTRAL"
            if previous and signal not in ("NEUTRAL", previous):
                found.add((ticker, date, sunday, close, signal, previous))
            last, previous = close, signal
    return found


def rows_of(alerts) -> set[tuple]:
    return set(frame(alerts).drop(columns="rsi").itertuples(index=False, name=None))


def test_alerts_of_a_restarted_stream(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="alerts-")
    landing, store = os.path.join(scratch, "landing"), Store(spark, os.path.join(scratch, "store"))
    for upto in (1, 2):
        land_in_slices(spark, small_dir, landing, "vendor_payloads", 2, upto)
        land_in_slices(spark, small_dir, landing, "bar_feed", 2, upto)
        got = run_signal_alert_stream(store, os.path.join(landing, "bar_feed", "*"),
                                      os.path.join(landing, "vendor_payloads", "*"), os.path.join(scratch, "ckpt"))
    daily = ingest.clean_daily_bars(spark, small_dir)
    want = alerts_by_loop(frame(daily))
    assert rows_of(got) == want and want
    # On the last bar of a week, RSI and signal are the week's own.
    last = daily.groupBy("ticker", F.date_sub(F.next_day("date", "Mon"), 1).alias("week_start")).agg(F.max("date").alias("date"))
    both = got.join(last, ["ticker", "week_start", "date"]).join(
        wk.weekly_rsi(daily).select("ticker", "week_start", F.col("rsi").alias("r"), F.col("signal").alias("s")),
        ["ticker", "week_start"])
    assert both.count() and both.where((F.col("r") != F.col("rsi")) | (F.col("s") != F.col("signal"))).isEmpty()


def test_a_corrected_bar_adds_and_withdraws_alerts(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="alerts-"))
    stream = StreamingSignalAlerts(store)
    first = dt.date(2023, 12, 4)
    days = [(first + dt.timedelta(days=i)).isoformat() for i in range(40)]
    closes = [100 + (i % 9) * (-1) ** i for i in range(40)]

    def land(changed: dict[int, int]) -> None:
        rows = [("AB", days[i], c, c, c, c, 10) for i, c in changed.items()]
        bars = daily_frame(spark, rows).withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
        store.upsert_last_write_wins("market_data", bars, ["ticker", "date"])
        stream.after_merge(bars.select("ticker", "date"))
        assert rows_of(store.read("signal_alerts")) == alerts_by_loop(frame(store.read("market_data")))

    land(dict(enumerate(closes)))
    before = rows_of(store.read("signal_alerts"))
    land({20: 190})  # a correction, in the middle of the history
    assert before - rows_of(store.read("signal_alerts"))
    land({20: closes[20]})
    assert rows_of(store.read("signal_alerts")) == before
