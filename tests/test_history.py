"""Past states of the data, and runs replayed over them, against plain versions that redo every run."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barsignals.jobs.weekly import refresh_rsi_state
from barsignals.operators import weekly as wk
from barsignals.operators.history import bar_changes, bar_versions, published_and_final
from barsignals.plans import history, ingest, runs, signal_log, weekly
from conftest import assert_same, daily_frame, data_dir, frame
from test_jobs import new_store

VALUES = ["open", "high", "low", "close", "volume"]
SUNDAY_RUN = dt.time(20, 0)


def sunday(day: dt.date) -> dt.date:
    return day + dt.timedelta(days=6 - day.weekday())


def plain_rsi(closes: list[float], period: int = 14) -> float:
    gain = loss = 0.0
    for before, close in zip(closes, closes[1:]):
        gain = (1 - 1 / period) * gain + 1 / period * max(close - before, 0)
        loss = (1 - 1 / period) * loss + 1 / period * max(before - close, 0)
    return 100 - 100 / (1 + gain / (loss or 1e-10))


def plain_signal(rsi: float) -> str:
    return "BUY" if rsi < 37 else "SELL" if rsi > 77 else "NEUTRAL"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_gives_the_table_of_any_moment(spark, scale):
    d = data_dir(scale)
    versions = history.market_data_history(spark, d).cache()
    moments = [r[0] for r in versions.select("valid_to").dropna().distinct().orderBy(F.rand(3)).limit(2).collect()]
    for moment in [*moments, dt.datetime(2024, 3, 4, 12)]:
        now = F.lit(moment).cast("timestamp_ntz")
        then = versions.where((F.col("valid_from") < now) & (F.col("valid_to").isNull() | (F.col("valid_to") >= now)))
        want = ingest.clean_daily_bars(spark, d, fetched_before=moment).select("ticker", "date", *VALUES)
        assert_same(frame(then.select("ticker", "date", *VALUES)), frame(want), ["ticker", "date"])
    newest = frame(versions.where("valid_to is null").select("ticker", "date", *VALUES))
    assert_same(newest, frame(weekly.daily_up_to(spark, d)), ["ticker", "date"])


def changes_frame(spark, rows):
    """Accepted rows from (date, close, fetched_at, withdrawn_at)."""
    data = [("AAA", dt.date.fromisoformat(day), i, dt.datetime.fromisoformat(at), gone and dt.datetime.fromisoformat(gone), c)
            for i, (day, c, at, gone) in enumerate(rows)]
    df = spark.createDataFrame(data, "ticker string, date date, batch_id long, fetched_at timestamp_ntz, "
                                     "withdrawn_at timestamp_ntz, close int")
    price = F.col("close").cast("decimal(10,2)")
    return df.select("ticker", "date", "batch_id", "fetched_at", "withdrawn_at",
                     *[price.alias(c) for c in VALUES[:4]], F.lit(5).cast("long").alias("volume"))


def test_versions_of_one_bar(spark):
    rows = changes_frame(spark, [
        ("2024-01-02", 10, "2024-01-03 01:00", None),
        ("2024-01-02", 10, "2024-01-03 02:00", None),                # the same values again: no new version
        ("2024-01-02", 11, "2024-01-03 03:00", "2024-01-03 05:00"),  # a fallback that is replaced: 10 returns
        ("2024-01-02", 12, "2024-01-03 04:00", "2024-01-03 04:30"),
        ("2024-01-04", 7, "2024-01-05 01:00", "2024-01-05 02:00"),   # nothing stands after this one
        ("2024-01-04", 7, "2024-01-05 09:00", None),
    ])
    got = [(r.date.day, r.version, int(r.close), r.valid_from.strftime("%H:%M"), r.valid_to and r.valid_to.strftime("%H:%M"))
           for r in bar_versions(bar_changes(rows)).orderBy("date", "version").collect()]
    assert got == [(2, 1, 10, "01:00", "03:00"), (2, 2, 11, "03:00", "04:00"), (2, 3, 12, "04:00", "04:30"),
                   (2, 4, 11, "04:30", "05:00"), (2, 5, 10, "05:00", None),
                   (4, 1, 7, "01:00", "02:00"), (4, 2, 7, "09:00", None)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_published_signals_equal_a_replay_of_every_sunday(spark, scale):
    d = data_dir(scale)
    got = frame(history.published_signal_restatements(spark, d))
    bars = history.market_data_history(spark, d).select("ticker", "date", "close", "valid_from", "valid_to").toPandas()
    bars["close"] = bars["close"].astype(float)
    bars["week"] = bars["date"].map(sunday)
    final = frame(weekly.weekly_rsi_signals(spark, d)).set_index(["ticker", "week_start"])
    want = []
    for run in sorted(set(bars["week"])):
        at = pd.Timestamp(dt.datetime.combine(run, SUNDAY_RUN))
        known = bars[(bars["date"] <= run) & (bars["valid_from"] < at) & ~(bars["valid_to"] < at)]
        closes = known.sort_values("date").groupby(["ticker", "week"])["close"].last()
        for ticker in [t for t, week in closes.index if week == run]:
            rsi = plain_rsi(closes[ticker].tolist())
            now = final.loc[(ticker, run)] if (ticker, run) in final.index else {"close": None, "rsi": None, "signal": None}
            want.append((ticker, run, closes[ticker, run], rsi, plain_signal(rsi), now["close"], now["rsi"], now["signal"],
                         plain_signal(rsi) != now["signal"]))
    assert_same(got, pd.DataFrame(want, columns=got.columns), ["ticker", "week_start"], atol=0.0051)
    assert got["changed"].any()


def test_a_later_landing_changes_only_later_runs(spark):
    weeks = [(f"2024-01-{day:02}", 10 + day % 4, f"2024-01-{day:02} 22:00", None) for day in range(2, 31, 7)]
    repair = ("2024-01-09", 99, "2024-01-21 20:00", None)   # lands exactly at a run, which must not see it
    before, after = (frame(published_and_final(bar_changes(changes_frame(spark, rows)))).set_index("week_start")
                     for rows in (weeks, [*weeks, repair]))
    same = (before["published_rsi"] == after["published_rsi"]).to_dict()
    assert {day.day: ok for day, ok in same.items() if day.month == 1} == {7: True, 14: True, 21: True, 28: False}
    assert after["final_close"].tolist()[1] == 99


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replayed_log_equals_one_run_per_date(spark, scale):
    d = data_dir(scale)
    got = frame(signal_log.signal_log_replay(spark, d))
    log = frame(signal_log.read_table(spark, d, "signal_log"))
    assert len(got) == len(log)
    daily = frame(weekly.daily_up_to(spark, d))
    want = {}
    for run in set(log["signal_date"]):
        window = daily[(daily["date"] >= run - dt.timedelta(days=180)) & (daily["date"] <= run)]
        window = daily if window.empty else window
        latest = sunday(window["date"].max())
        series = defaultdict(dict)
        for ticker, day, close in window.sort_values("date")[["ticker", "date", "close"]].itertuples(index=False):
            series[ticker][sunday(day)] = close
        for ticker, closes in series.items():
            if latest in closes:
                want[ticker, run] = (latest, closes[latest], plain_rsi(list(closes.values())))
        want[None, run] = (latest, None, None)
    for r in got.itertuples():
        week, close, rsi = want.get((r.ticker, r.signal_date), want[None, r.signal_date])
        assert r.week_start == week
        if close is None:
            assert pd.isna(r.replay_close) and r.replay_signal is None and not r.agrees
        else:
            assert (r.replay_close, r.replay_signal) == (close, plain_signal(rsi)) and abs(r.replay_rsi - rsi) < 0.0051
            assert r.agrees == (r.replay_signal == r.logged_signal)
    assert got["agrees"].any()


def test_replay_falls_back_to_all_bars(spark):
    from barsignals.operators import replay
    weeks = replay.closes_by_week(daily_frame(spark, [("AAA", "2024-01-02", 1, 1, 1, 10, 1), ("AAA", "2024-01-09", 1, 1, 1, 9, 1)]))
    dates = spark.createDataFrame([(dt.date(2019, 5, 1),), (dt.date(2024, 1, 5),)], "run_date date")
    runs_ = replay.run_windows(weeks, dates, 180)
    wanted = dates.crossJoin(spark.createDataFrame([("AAA",), ("BBB",)], "ticker string"))
    got = {(r.ticker, r.run_date.year): (float(r.close), float(r.rsi)) for r in replay.replayed_signals(weeks, runs_, wanted).collect()}
    assert got == {("AAA", 2019): (9.0, 0.0), ("AAA", 2024): (10.0, 0.0)}


@pytest.mark.parametrize("cutoff", ["2019-01-01 00:00:00", "2024-03-15 12:00:00"])
def test_refreshed_state_equals_a_full_run(spark, small_dir, cutoff):
    got = frame(runs.rsi_state_refresh(spark, small_dir, cutoff))
    want = frame(wk.weekly_rsi_state(weekly.daily_up_to(spark, small_dir)).select("ticker", "week_start", "close", "avg_gain", "avg_loss"))
    signals = frame(weekly.weekly_rsi_signals(spark, small_dir).select("ticker", "week_start", "rsi", "signal"))
    assert_same(got.drop(columns="refreshed"), want.merge(signals, on=["ticker", "week_start"]), ["ticker", "week_start"], 0, 0)
    flags = got.sort_values("week_start").groupby("ticker")["refreshed"]
    assert flags.apply(lambda f: f.is_monotonic_increasing).all()


def test_refresh_resumes_from_the_stored_week_before(spark):
    store = new_store(spark)
    closes = [("AAA", f"2024-01-{day:02}", 1, 1, 1, 10 + day % 5, 1) for day in range(2, 31, 7)]
    refresh_rsi_state(store, wk.resample_weekly(daily_frame(spark, closes + [("BBB", "2024-01-02", 1, 1, 1, 3, 1)])))
    # A stored average is altered on purpose: the weeks after it must build on it, those before must not be touched.
    marked = store.read("rsi_state").where("ticker = 'AAA' and week_start = '2024-01-14'").withColumn("avg_gain", F.lit(50.0)).checkpoint()
    store.upsert_last_write_wins("rsi_state", marked, ["ticker", "week_start"])
    closes[2] = ("AAA", "2024-01-16", 1, 1, 1, 30, 1)
    del closes[4]
    got = frame(refresh_rsi_state(store, wk.resample_weekly(daily_frame(spark, closes)),
                                  spark.createDataFrame([("AAA",)], "ticker string"))).sort_values(["ticker", "week_start"])
    assert got["refreshed"].tolist() == [False, False, True, True, False]
    assert got["ticker"].tolist() == ["AAA"] * 4 + ["BBB"]
    assert got["avg_gain"].tolist()[1:3] == [50.0, pytest.approx(50 * 13 / 14 + (30 - closes[1][5]) / 14)]
