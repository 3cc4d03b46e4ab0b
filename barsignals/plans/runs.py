"""Job queries: each runs a scheduled job against a fresh store and returns
what the job wrote or the table after it.

The store folder is new for every call (below the session's store root), so
a call never sees tables left by an earlier one.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals import schemas
from barsignals.functions import classify_rsi
from barsignals.jobs import ingest as ingest_job
from barsignals.jobs import prediction as prediction_job_mod
from barsignals.jobs import training as training_job_mod
from barsignals.jobs import weekly as weekly_job
from barsignals.jobs.store import Store
from barsignals.operators import custom_features as custom
from barsignals.operators import features as feat
from barsignals.operators import weekly as wk
from barsignals.operators.ml import accuracy, feature_importance, fit_forest, label_of, score, stratified_split
from barsignals.plans import ingest, signal_log, weekly
from barsignals.plans.features import training_matrix
from barsignals.plans.model import fitted
from barsignals.plans.reference_sql import statement
from barsignals.plans.registry import DEFAULT_MODEL
from barsignals.schemas import FEATURE_COLUMNS
from barsignals.session import fresh_store_path
from barsignals.sources.tables import read_table, table_path
from barsignals.streaming.ingest_stream import run_ingest_stream
from barsignals.streaming.signal_alerts import run_signal_alert_stream
from barsignals.streaming.weekly_rollup import run_weekly_rollup_stream

LAST_BAR_DAY = "2024-12-31"


def _store(spark: SparkSession, label: str) -> Store:
    return Store(spark, fresh_store_path(spark, label))


def ingest_market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full ingest of every landed row and payload into market_data."""
    store = _store(spark, "ingest")
    ingest_job.run_full_ingest(store, data_dir)
    return store.read("market_data")


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated candidates; rejected rows are written to the quarantine table."""
    store = _store(spark, "validate")
    checked = ingest.validated_bars(spark, data_dir, keep_raw=True)
    store.append("quarantine", ingest_job.quarantine_rows(checked, dt.datetime.now()))
    return checked.select(
        "source", "ticker", "date", "batch_id", "fetched_at", "accepted", "reason",
        "open", "high", "low", "close", "volume")


def daily_ingest_run(spark: SparkSession, data_dir: str, run_date="2024-06-04",
                     now=None) -> DataFrame:
    """One scheduled daily ingest; returns the rows it wrote."""
    store = _store(spark, "daily-ingest")
    return ingest_job.run_daily_ingest(store, data_dir, run_date, now)


def ingest_run_log(spark: SparkSession, data_dir: str, run_date="2024-06-04") -> DataFrame:
    """The audit row a daily ingest run appends, successful or not."""
    store = _store(spark, "ingest-log")
    try:
        ingest_job.run_daily_ingest(store, data_dir, run_date)
    except ingest_job.IngestError:
        pass
    return store.read("pipeline_runs")


def upsert_market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """market_data after applying every landed fetch run in landing order."""
    return ingest_job.replay_landed_runs(_store(spark, "upsert-daily"), data_dir)


def export_bars_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write D as JSON records and read the folder back with an explicit schema.

    Prices travel as decimal text, so they come back exact to the cent.
    """
    path = os.path.join(fresh_store_path(spark, "export"), "bars_json")
    daily = ingest.clean_daily_bars(spark, data_dir).select(*ingest.DAILY_COLUMNS)
    daily.write.option("dateFormat", "yyyy-MM-dd").json(path)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                       for f in schemas.MARKET_DATA.fields if f.name != "created_at")
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(path)


def dedupe_signal_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated signal log, written as a table and read back."""
    store = _store(spark, "signals-dedup")
    store.overwrite("signal_log_deduped", signal_log.dedupe_signal_log(spark, data_dir))
    return spark.read.parquet(store.path("signal_log_deduped"))


def weekly_rsi_job(spark: SparkSession, data_dir: str, as_of="2024-12-29", now=None,
                   settings: wk.RsiSettings = wk.DEFAULT_RSI) -> DataFrame:
    """The weekly job over D up to ``as_of``: rsi_weekly after the run."""
    store = _store(spark, "weekly")
    daily = weekly.daily_up_to(spark, data_dir)
    return weekly_job.run_weekly(store, daily, as_of, now,
                                 signal_log=read_table(spark, data_dir, "signal_log"), settings=settings)


def emit_trading_signals(spark: SparkSession, data_dir: str, run_date="2024-12-29",
                         now=None) -> DataFrame:
    """Signals a weekly run appends for ``run_date``, skipping ones already logged."""
    store = _store(spark, "signals")
    now = now or dt.datetime.combine(dt.date.fromisoformat(str(run_date)), dt.time(20, 0))
    rsi = wk.weekly_rsi(weekly.daily_up_to(spark, data_dir, run_date)).checkpoint(eager=True)
    rows = weekly_job.signals_for_run(rsi, run_date, now,
                                      read_table(spark, data_dir, "signal_log")).checkpoint(eager=True)
    store.append("trading_signals", rows)
    return rows


def incremental_weekly_refresh(spark: SparkSession, data_dir: str,
                               cutoff="2024-10-01 00:00:00", now=None) -> DataFrame:
    """rsi_weekly built from rows landed before ``cutoff``, then refreshed
    with everything landed since; only touched tickers are recomputed."""
    store = _store(spark, "weekly-refresh")
    now = now or dt.datetime.now().replace(microsecond=0)
    bars = ingest.daily_bars_then_and_now(spark, data_dir, cutoff).checkpoint(eager=True)
    before, full = (bars.where(F.col(state).isNotNull()).select("ticker", "date", f"{state}.*") for state in ("before", "now"))
    weekly_job.run_weekly(store, before, LAST_BAR_DAY, now=cutoff)
    return weekly_job.refresh_weekly(store, before, full, now)


def rsi_state_refresh(spark: SparkSession, data_dir: str, cutoff="2024-10-01 00:00:00",
                      settings: wk.RsiSettings = wk.DEFAULT_RSI) -> DataFrame:
    """Stored RSI averages from rows landed before ``cutoff``, refreshed with all that landed since.

    Only tickers with new rows are looked at, and each is recomputed only from
    its first changed week on.
    """
    store = _store(spark, "rsi-state")
    before = ingest.clean_daily_bars(spark, data_dir, fetched_before=cutoff)
    weekly_job.refresh_rsi_state(store, wk.resample_weekly(before), period=settings.period)
    tickers = ingest.tickers_landed_since(spark, data_dir, cutoff).checkpoint(eager=True)
    accepted = ingest.accepted_bars(spark, data_dir, ingest.DEFAULT_START, ingest.DEFAULT_AS_OF)
    touched = ingest.latest_accepted(accepted.join(tickers, "ticker", "left_semi"))
    state = weekly_job.refresh_rsi_state(store, wk.resample_weekly(touched), tickers, settings.period)
    raw = wk.rsi_from_averages()
    return state.select("ticker", "week_start", "close", "avg_gain", "avg_loss", wk.stored_rsi(raw).alias("rsi"),
                        classify_rsi(raw, settings.buy_below, settings.sell_above).alias("signal"), "refreshed")


def training_job(spark: SparkSession, data_dir: str, name: str = DEFAULT_MODEL) -> DataFrame:
    """Train, evaluate, store metrics and register a new model version."""
    store = _store(spark, "training")
    return training_job_mod.run_training(store, training_matrix(spark, data_dir), name,
                                         read_table(spark, data_dir, "model_registry"))


def prediction_job(spark: SparkSession, data_dir: str, name: str = DEFAULT_MODEL,
                   weeks: int = 1, now=None) -> DataFrame:
    """Train and register a model, then score every ticker's newest week with
    the first loadable version in load order and append the predictions."""
    store = _store(spark, "prediction")
    landed = read_table(spark, data_dir, "model_registry")
    training_job_mod.register_model(store, fitted(spark, data_dir)[0], name, landed)
    registry = training_job_mod.registry_view(store, landed)
    rows = feat.latest_features(weekly.weekly_rsi_signals(spark, data_dir), weeks)
    return prediction_job_mod.run_prediction(store, rows, registry, name, now)



def incremental_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed feed and payloads into market_data, per micro-batch."""
    store = _store(spark, "ingest-stream")
    return run_ingest_stream(store, table_path(data_dir, "bar_feed"),
                             table_path(data_dir, "vendor_payloads"))


def streaming_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly bars kept current from the landed feed read as a stream."""
    store = _store(spark, "weekly-stream")
    return run_weekly_rollup_stream(store, table_path(data_dir, "bar_feed"),
                                    table_path(data_dir, "vendor_payloads"))


def signal_alert_stream(spark: SparkSession, data_dir: str, settings: wk.RsiSettings = wk.DEFAULT_RSI) -> DataFrame:
    """Alerts on the day a ticker's running week turns to BUY or SELL, from the landed feed read as a stream."""
    store = _store(spark, "alert-stream")
    return run_signal_alert_stream(store, table_path(data_dir, "bar_feed"), table_path(data_dir, "vendor_payloads"),
                                   settings=settings)


def custom_feature_training(spark: SparkSession, data_dir: str, extra: Mapping[str, str] = custom.RANGE_PCT,
                            name: str = "weekly-signal-extended", now=None) -> DataFrame:
    """The classifier with and without user-defined features: importances and test accuracy.

    The extended model is registered with its definitions inside.  It is then
    loaded again, scores the test rows, and predicts every ticker's newest week
    from plain weekly rows.
    """
    store = _store(spark, "custom-features")
    rsi = weekly.weekly_rsi_signals(spark, data_dir).checkpoint(eager=True)
    definitions = custom.feature_definitions(extra)
    weeks = custom.featured_weeks(rsi, definitions).withColumn("label", label_of("signal"))
    rows = stratified_split(weeks.select("ticker", "week_start", "label", *FEATURE_COLUMNS, *extra)).checkpoint(eager=True)
    train, test = (rows.where(F.col("split") == part) for part in ("train", "test"))
    training_job_mod.register_model(store, custom.fit_defined(train, definitions, list(extra)), name)
    prediction_job_mod.run_prediction(store, rsi, store.read("model_registry"), name, now, custom.score_weeks)
    extended, _ = prediction_job_mod.load_first(store.read("model_registry"), name)
    result = []
    for feature_set, model in [("standard", fit_forest(train)), ("extended", PipelineModel(extended.stages[1:]))]:
        right = accuracy(score(model, test)).first()["accuracy"]
        result += [(feature_set, i, feature, float(value), right)
                   for i, (feature, value) in enumerate(feature_importance(model), 1)]
    return spark.createDataFrame(result, "feature_set string, position int, feature string, importance double, "
                                         "test_accuracy double")


def next_model_version(spark: SparkSession, data_dir: str, name: str = DEFAULT_MODEL) -> DataFrame:
    """Fit the forest and register it as the next numeric version of ``name``.

    The model is saved at a new path in a fresh store and its registry row
    appended; the row is returned.
    """
    store = _store(spark, "register")
    model, _ = fitted(spark, data_dir)
    row = training_job_mod.register_model(store, model, name,
                                          read_table(spark, data_dir, "model_registry"))
    return row.select("name", "version", "stage", "run_id", "path")


# ------------------------------------------------------------------ reference statements
# DuckDB SQL stating what the deterministic job queries above return; the
# tests compare.

DAILY_INGEST_RUN_SQL = statement("candidates", """
SELECT ticker, date, open, high, low, close, volume,
       TIMESTAMP '2024-06-04 22:00:00' AS created_at
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date
                                   ORDER BY fetched_at DESC, batch_id DESC, close DESC,
                                            volume DESC) AS r
      FROM validated
      WHERE accepted AND date >= DATE '2024-05-28' AND date < DATE '2024-06-04'
        AND batch_id IN (SELECT batch_id FROM fetch_batches
                         WHERE mode = 'daily' AND run_date = DATE '2024-06-04'))
WHERE r = 1""")
UPSERT_MARKET_DATA_SQL = statement("candidates", """
SELECT ticker, date, open, high, low, close, volume, landed_at AS created_at
FROM (SELECT v.*, b.landed_at,
             row_number() OVER (PARTITION BY v.ticker, v.date
                                ORDER BY b.landed_at DESC, v.batch_id DESC, v.fetched_at DESC,
                                         v.close DESC, v.volume DESC) AS r
      FROM validated v JOIN fetch_batches b USING (batch_id) WHERE v.accepted)
WHERE r = 1""")
EXPORT_BARS_JSON_SQL = statement("daily", "SELECT * FROM d")
WEEKLY_RSI_JOB_SQL = statement("rsi", """
SELECT *, TIMESTAMP '2024-12-29 20:00:00' AS created_at,
       TIMESTAMP '2024-12-29 20:00:00' AS updated_at
FROM rsi_signals""", daily_in="SELECT * FROM d WHERE date <= DATE '2024-12-29'")
EMIT_TRADING_SIGNALS_SQL = statement("rsi", """
SELECT ticker, DATE '2024-12-29' AS signal_date, signal, rsi, close AS price,
       CAST(0.8 AS DECIMAL(5,4)) AS confidence, CAST(NULL AS VARCHAR) AS model_version,
       TIMESTAMP '2024-12-29 20:00:00' AS created_at
FROM rsi_signals
WHERE week_start = (SELECT max(week_start) FROM rsi_signals) AND signal IN ('BUY', 'SELL')
  AND ticker NOT IN (SELECT ticker FROM signal_log WHERE signal_date = DATE '2024-12-29')""",
    daily_in="SELECT * FROM d WHERE date <= DATE '2024-12-29'")
STREAMING_WEEKLY_ROLLUP_SQL = statement(
    "rsi", "SELECT ticker, week_start, week_start AS week_end, open, high, low, close, volume "
           "FROM weekly")
