"""Physical plans: pushdown, pruning, shared partitioning, no row-at-a-time Python."""

from __future__ import annotations

from barsignals.jobs.ingest import daily_batches
from barsignals.plans import ingest, reports, weekly


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_date_bounds_reach_the_feed_scan(spark, small_dir):
    plan = plan_of(ingest.clean_daily_bars(spark, small_dir, as_of="2024-01-01"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "bar_feed" in line]
    assert any("PushedFilters" in s and "bar_ts" in s and "LessThan" in s for s in scans), scans


def test_projection_prunes_columns(spark, small_dir):
    plan = plan_of(reports.daily_ticker_count_approx(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "bar_feed" in line]
    # adj_close is never needed once candidates are validated.
    assert scans and all("adj_close" not in s.split("ReadSchema")[-1] for s in scans), scans


def test_weekly_rsi_shuffles_daily_rows_once_by_ticker(spark, small_dir):
    df = weekly.weekly_rsi_signals(spark, small_dir)
    assert "MapInPandas" in optimized_of(df)
    executed = plan_of(df)
    # Above the dedupe of daily rows there is one exchange: hash partitioning by ticker.
    after_dedupe = executed.split("SortAggregate")[0]
    exchanges = [line for line in after_dedupe.splitlines() if "Exchange" in line]
    assert len(exchanges) == 1 and "hashpartitioning(ticker" in exchanges[0], after_dedupe


def test_no_row_at_a_time_python(spark, small_dir):
    for df in (weekly.weekly_rsi_signals(spark, small_dir), reports.late_revisions(spark, small_dir),
               reports.batch_completeness(spark, small_dir)):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    plan = plan_of(reports.oversold_top_k_weekly(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_every_feed_scan_of_a_daily_run_is_bounded(spark, small_dir):
    batches = daily_batches(spark, small_dir, "2024-06-04")
    plan = plan_of(ingest.validated_bars(spark, small_dir, "2024-05-28", "2024-06-04", batches=batches))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "bar_feed" in line]
    assert len(scans) == 2 and all("batch_id" in s.split("DataFilters")[1].split("Format")[0] for s in scans), scans
