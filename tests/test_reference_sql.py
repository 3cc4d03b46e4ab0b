"""Every deterministic query against its DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd
import pytest

from barsignals.plans import (features, ingest, model, prediction_log, registry, reports, runs,
                              signal_log, weekly)
from conftest import data_dir, duck

CASES = [
    (ingest.load_bar_feed, ingest.LOAD_BAR_FEED_SQL),
    (ingest.csv_payload_rows, ingest.PARSE_CSV_PAYLOADS_SQL),
    (ingest.json_payload_rows, ingest.PARSE_JSON_PAYLOADS_SQL),
    (ingest.union_bar_sources, ingest.UNION_BAR_SOURCES_SQL),
    (runs.validate_bars, ingest.VALIDATE_BARS_SQL),
    (ingest.quarantine_summary, ingest.QUARANTINE_SUMMARY_SQL),
    (ingest.ingest_window_rows, ingest.INGEST_WINDOW_ROWS_SQL),
    (ingest.tracked_universe_bars, ingest.TRACKED_UNIVERSE_BARS_SQL),
    (runs.daily_ingest_run, runs.DAILY_INGEST_RUN_SQL),
    (runs.upsert_market_data, runs.UPSERT_MARKET_DATA_SQL),
    (runs.export_bars_json, runs.EXPORT_BARS_JSON_SQL),
    (runs.weekly_rsi_job, runs.WEEKLY_RSI_JOB_SQL),
    (runs.emit_trading_signals, runs.EMIT_TRADING_SIGNALS_SQL),
    (runs.streaming_weekly_rollup, runs.STREAMING_WEEKLY_ROLLUP_SQL),
    (weekly.resample_weekly, weekly.RESAMPLE_WEEKLY_SQL),
    (weekly.weekly_rsi_signals, weekly.WEEKLY_RSI_SIGNALS_SQL),
    (weekly.weekly_rsi_lookback_run, weekly.WEEKLY_RSI_LOOKBACK_RUN_SQL),
    (weekly.rsi_gain_loss_averages, weekly.RSI_GAIN_LOSS_AVERAGES_SQL),
    (weekly.weekly_performance, weekly.WEEKLY_PERFORMANCE_SQL),
    (weekly.latest_week_signals, weekly.LATEST_WEEK_SIGNALS_SQL),
    (weekly.rsi_history, weekly.RSI_HISTORY_SQL),
    (weekly.recent_bars, weekly.RECENT_BARS_SQL),
    (reports.dataset_summary, reports.DATASET_SUMMARY_SQL),
    (reports.rows_per_ticker, reports.ROWS_PER_TICKER_SQL),
    (reports.table_row_counts, reports.TABLE_ROW_COUNTS_SQL),
    (reports.ticker_coverage, reports.TICKER_COVERAGE_SQL),
    (reports.weekly_gaps, reports.WEEKLY_GAPS_SQL),
    (reports.late_revisions, reports.LATE_REVISIONS_SQL),
    (reports.late_arrivals, reports.LATE_ARRIVALS_SQL),
    (reports.batch_completeness, reports.BATCH_COMPLETENESS_SQL),
    (reports.unknown_tickers, reports.UNKNOWN_TICKERS_SQL),
    (reports.backfill_plan, reports.BACKFILL_PLAN_SQL),
    (reports.bars_outside_listing, reports.BARS_OUTSIDE_LISTING_SQL),
    (reports.market_breadth_weekly, reports.MARKET_BREADTH_WEEKLY_SQL),
    (reports.oversold_top_k_weekly, reports.OVERSOLD_TOP_K_WEEKLY_SQL),
    (reports.volume_leaders_weekly, reports.VOLUME_LEADERS_WEEKLY_SQL),
    (reports.signal_forward_returns, reports.SIGNAL_FORWARD_RETURNS_SQL),
    (reports.signal_transitions, reports.SIGNAL_TRANSITIONS_SQL),
    (reports.sector_breadth_weekly, reports.SECTOR_BREADTH_WEEKLY_SQL),
    (reports.signal_log_consistency, reports.SIGNAL_LOG_CONSISTENCY_SQL),
    (reports.rsi_divergence_weekly, reports.RSI_DIVERGENCE_WEEKLY_SQL),
    (signal_log.latest_signals, signal_log.LATEST_SIGNALS_SQL),
    (runs.dedupe_signal_log, signal_log.DEDUPE_SIGNAL_LOG_SQL),
    (prediction_log.recent_predictions, prediction_log.RECENT_PREDICTIONS_SQL),
    (prediction_log.parse_prediction_payloads, prediction_log.PARSE_PREDICTION_PAYLOADS_SQL),
    (prediction_log.prediction_hit_rate, prediction_log.PREDICTION_HIT_RATE_SQL),
    (features.signal_features, features.SIGNAL_FEATURES_SQL),
    (features.latest_features, features.LATEST_FEATURES_SQL),
    (model.class_distribution, model.CLASS_DISTRIBUTION_SQL),
    (registry.resolve_model, registry.RESOLVE_MODEL_SQL),
]


def _norm(v):
    if v is pd.NA or v is pd.NaT or v is None:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.time() == dt.time():
        return v.date()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _same(x, y) -> bool:
    if x == y:
        return True
    if isinstance(x, (int, float)) and isinstance(y, (int, float)):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return False


@pytest.mark.parametrize("query,sql", CASES, ids=[f"{q.__module__.split('.')[-1]}.{q.__name__}"
                                                  for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_matches_reference(spark, query, sql, scale):
    d = data_dir(scale)
    got = query(spark, d).toPandas()
    want = duck(d, sql)[list(got.columns)]
    a = sorted((tuple(map(_norm, r)) for r in got.itertuples(index=False)), key=repr)
    b = sorted((tuple(map(_norm, r)) for r in want.itertuples(index=False)), key=repr)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all(_same(p, q) for p, q in zip(x, y)), (x, y)
