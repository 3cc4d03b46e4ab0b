"""Store merges and the scheduled jobs: idempotent reruns, timestamps, logs."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from barsignals.jobs import ingest as ingest_job
from barsignals.jobs import weekly as weekly_job
from barsignals.jobs.store import Store
from barsignals.operators import weekly as wk
from barsignals.plans import ingest, runs, weekly
from barsignals.session import fresh_store_path
from conftest import daily_frame, frame

T0 = dt.datetime(2024, 1, 7, 20, 0)
T1 = dt.datetime(2024, 1, 14, 20, 0)


def new_store(spark) -> Store:
    return Store(spark, fresh_store_path(spark, f"test-{uuid.uuid4().hex[:6]}"))


def with_created(df, ts):
    return df.withColumn("created_at", F.lit(ts).cast("timestamp_ntz"))


def test_daily_upsert_last_write_wins(spark):
    store = new_store(spark)
    first = daily_frame(spark, [("AAA", "2023-12-29", 1, 1, 1, 1, 1),
                                ("AAA", "2024-01-02", 2, 2, 2, 2, 2)])
    store.upsert_last_write_wins("market_data", with_created(first, T0), ["ticker", "date"])
    second = daily_frame(spark, [("AAA", "2024-01-02", 2, 2, 2, 2, 2),
                                 ("BBB", "2024-01-03", 3, 3, 3, 3, 3)])
    store.upsert_last_write_wins("market_data", with_created(second, T1), ["ticker", "date"])
    out = frame(store.read("market_data")).sort_values(["ticker", "date"])
    assert out["ticker"].tolist() == ["AAA", "AAA", "BBB"]
    # An equal overwrite still resets created_at; the untouched 2023 row keeps its own.
    assert out["created_at"].tolist() == [T0, T1, T1]


def test_weekly_upsert_keeps_created_and_lets_null_overwrite(spark):
    store = new_store(spark)
    base = wk.weekly_rsi(daily_frame(spark, [("AAA", "2024-01-02", 1, 1, 1, 1, 1),
                                             ("AAA", "2024-01-09", 2, 2, 2, 2, 1)]))
    store.upsert_keep_created("rsi_weekly", base, ["ticker", "week_start"], T0)
    batch = (base.where("week_start = '2024-01-14'")
             .withColumn("rsi", F.lit(None).cast("decimal(5,2)")))
    store.upsert_keep_created("rsi_weekly", batch, ["ticker", "week_start"], T1)
    out = frame(store.read("rsi_weekly")).sort_values("week_start")
    assert out["created_at"].tolist() == [T0, T0]
    assert out["updated_at"].tolist() == [T0, T1]
    assert out["rsi"].isna().tolist() == [False, True]


def test_daily_ingest_run_is_repeatable_and_logged(spark, small_dir):
    store = new_store(spark)
    a = frame(ingest_job.run_daily_ingest(store, small_dir, "2024-06-04"))
    assert len(a) > 0
    assert (a["created_at"] == dt.datetime(2024, 6, 4, 22, 0)).all()
    assert a["date"].map(str).between("2024-05-28", "2024-06-03").all()
    before = frame(store.read("market_data")).sort_values(["ticker", "date"]).reset_index(drop=True)
    b = frame(ingest_job.run_daily_ingest(store, small_dir, "2024-06-04"))
    after = frame(store.read("market_data")).sort_values(["ticker", "date"]).reset_index(drop=True)
    assert before.equals(after)
    assert len(a) == len(b)
    log = frame(store.read("pipeline_runs"))
    assert log["status"].tolist() == ["SUCCESS", "SUCCESS"]
    assert (log["records_processed"] == len(a)).all()


def test_failed_ingest_logs_failure(spark, small_dir):
    store = new_store(spark)
    with pytest.raises(ingest_job.IngestError):
        ingest_job.run_daily_ingest(store, small_dir, "1999-01-04")
    log = frame(store.read("pipeline_runs"))
    assert log["status"].tolist() == ["FAILED"]
    assert log["records_processed"].tolist() == [0]
    assert log["error_message"].iloc[0]


def test_daily_ingest_rows_match_window_of_clean_candidates(spark, small_dir):
    got = frame(runs.daily_ingest_run(spark, small_dir)).drop(columns=["created_at"])
    batches = ingest_job.daily_batches(spark, small_dir, "2024-06-04")
    acc = (ingest.accepted_bars(spark, small_dir, "2024-05-28", "2024-06-04")
           .join(batches, "batch_id", "left_semi"))
    want = frame(ingest.latest_accepted(acc).select(*ingest.DAILY_COLUMNS))
    key = ["ticker", "date"]
    assert got.sort_values(key).reset_index(drop=True).equals(
        want.sort_values(key).reset_index(drop=True))


def test_replay_of_runs_equals_one_merge_per_run(spark, small_dir):
    table = frame(runs.upsert_market_data(spark, small_dir))
    # Brute force: apply each run's accepted rows in landing order, one at a time.
    acc = frame(ingest.accepted_bars(spark, small_dir))
    batches = frame(ingest.read_table(spark, small_dir, "fetch_batches"))
    store = {}
    for _, run in batches.sort_values(["landed_at", "batch_id"]).iterrows():
        rows = acc[acc["batch_id"] == run["batch_id"]]
        rows = rows.sort_values(["fetched_at", "close", "volume"])
        best = rows.groupby(["ticker", "date"]).tail(1)
        for _, r in best.iterrows():
            store[(r["ticker"], r["date"])] = (r["open"], r["close"], r["volume"], run["landed_at"])
    assert len(table) == len(store)
    for _, r in table.iterrows():
        assert store[(r["ticker"], r["date"])] == (r["open"], r["close"], r["volume"], r["created_at"])


def test_weekly_job_rerun_changes_nothing_and_adds_no_signal(spark, small_dir):
    store = new_store(spark)
    daily = weekly.daily_up_to(spark, small_dir)
    log = spark.createDataFrame([], "ticker string, signal_date date")
    as_of = "2000-12-31"
    first = frame(weekly_job.run_weekly(store, daily.union(
        daily_frame(spark, [("OLD", "2000-12-20", 5, 5, 5, 5, 5)])), as_of, T0, log))
    n_signals = store.read("trading_signals").count()
    second = frame(weekly_job.run_weekly(store, daily.union(
        daily_frame(spark, [("OLD", "2000-12-20", 5, 5, 5, 5, 5)])), as_of, T1, log))
    assert store.read("trading_signals").count() == n_signals == 1
    assert first.drop(columns=["updated_at"]).equals(second.drop(columns=["updated_at"]))
    assert (second["updated_at"] == T1).all() and (second["created_at"] == T0).all()


def test_weekly_job_fails_without_input(spark):
    store = new_store(spark)
    empty = daily_frame(spark, [])
    with pytest.raises(weekly_job.EmptyInputError):
        weekly_job.run_weekly(store, empty, "2024-12-29", T0)


def test_incremental_refresh_equals_full_recompute(spark, small_dir):
    table = frame(runs.incremental_weekly_refresh(spark, small_dir, now=T1))
    full = frame(weekly.weekly_rsi_signals(spark, small_dir))
    keys = ["ticker", "week_start"]
    a = table.drop(columns=["created_at", "updated_at"]).sort_values(keys).reset_index(drop=True)
    b = full.sort_values(keys).reset_index(drop=True)
    assert a.equals(b)
    cutoff = dt.datetime(2024, 10, 1)
    assert set(table["updated_at"]) <= {cutoff, T1}
    assert (table["created_at"] <= table["updated_at"]).all()


def test_one_scan_gives_the_daily_bars_of_both_moments(spark, small_dir):
    cutoff = "2024-06-01 00:00:00"
    both = ingest.daily_bars_then_and_now(spark, small_dir, cutoff)
    for state, before in [("before", cutoff), ("now", None)]:
        want = ingest.clean_daily_bars(spark, small_dir, fetched_before=before).select(*ingest.DAILY_COLUMNS)
        got = both.where(f"{state} is not null").select("ticker", "date", f"{state}.*")
        assert sorted(got.collect()) == sorted(want.collect())


def test_export_round_trip_is_exact(spark, small_dir):
    back = frame(runs.export_bars_json(spark, small_dir))
    d = frame(ingest.clean_daily_bars(spark, small_dir).select(*ingest.DAILY_COLUMNS))
    keys = ["ticker", "date"]
    assert back.sort_values(keys).reset_index(drop=True).equals(d.sort_values(keys).reset_index(drop=True))


def test_store_is_under_configured_root(spark):
    root = spark.conf.get("spark.barsignals.store")
    assert fresh_store_path(spark, "x").startswith(root)
    assert os.path.isabs(root)


def test_full_ingest_writes_d_quarantine_and_log(spark, small_dir):
    store = new_store(spark)
    from barsignals.jobs.ingest import run_full_ingest
    written = frame(run_full_ingest(store, small_dir))
    table = frame(store.read("market_data")).drop(columns=["created_at"])
    d = frame(ingest.clean_daily_bars(spark, small_dir).select(*ingest.DAILY_COLUMNS))
    keys = ["ticker", "date"]
    assert table.sort_values(keys).reset_index(drop=True).equals(d.sort_values(keys).reset_index(drop=True))
    assert len(written) == len(d)
    quarantine = frame(store.read("quarantine"))
    rejected = ingest.validated_bars(spark, small_dir).where("NOT accepted")
    assert len(quarantine) == rejected.count() and quarantine["reason"].notna().all()
    log = frame(store.read("pipeline_runs"))
    assert log["status"].tolist() == ["SUCCESS"] and log["records_processed"].tolist() == [len(d)]


def test_training_job_records_metrics_and_registers(spark, small_dir):
    metrics = frame(runs.training_job(spark, small_dir))
    assert metrics["run_id"].nunique() == 1
    kinds = metrics.groupby("kind")["key"].apply(set).to_dict()
    assert {"n_estimators", "max_depth", "min_samples_leaf", "train_rows", "test_rows"} <= kinds["param"]
    assert {"train_accuracy", "test_accuracy", "cv_mean", "cv_std"} <= kinds["metric"]
    assert len(kinds["importance"]) == 5
    value = dict(zip(metrics["key"], metrics["value"]))
    assert value["test_accuracy"] >= 0.9 and 0 <= value["cv_mean"] <= 1
    imp = metrics[metrics["kind"] == "importance"]
    assert abs(imp["value"].sum() - 1) < 1e-9
    assert imp.sort_values("value")["key"].iloc[-1] == "rsi_normalized"


def test_prediction_job_scores_every_ticker_with_json_payloads(spark, small_dir):
    import json
    out = frame(runs.prediction_job(spark, small_dir, now=T1))
    latest = frame(weekly.weekly_rsi_signals(spark, small_dir).groupBy("ticker").agg(
        F.max("week_start").alias("w")))
    assert sorted(out["ticker"]) == sorted(latest["ticker"])
    for r in out.itertuples():
        probs = json.loads(r.probabilities)
        assert set(probs) == {"BUY", "NEUTRAL", "SELL"}
        assert abs(sum(probs.values()) - 1) < 1e-9
        assert r.prediction == max(probs, key=probs.get)
        feats = json.loads(r.features)
        assert set(feats) == {"rsi", "volume_ratio", "price_vs_ma10", "volatility", "rsi_momentum"}
        assert 0 <= feats["rsi"] <= 100
    assert (out["model_name"] == "signal_forest").all()
    assert (out["model_version"] == "12").all()
    assert (out["created_at"] == T1).all()


def test_next_model_version_saves_a_loadable_model(spark, small_dir):
    from pyspark.ml import PipelineModel
    row = runs.next_model_version(spark, small_dir).first()
    # The landed registry's highest numeric version of this name is 11.
    assert row["name"] == "signal_forest" and row["version"] == 12 and row["stage"] is None
    assert row["run_id"] and row["path"].endswith(row["run_id"])
    assert PipelineModel.load(row["path"]).stages[-1].getNumTrees == 100
