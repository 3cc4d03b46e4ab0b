"""Monitoring and screening reports over the clean daily and weekly tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsignals.functions import BUY, NEUTRAL, SELL, week_ending_sunday
from barsignals.operators.candidates import VALUE_COLUMNS
from barsignals.operators.latest import earliest_per_key
from barsignals.operators.topk import top_k_per_group
from barsignals.plans import ingest, weekly
from barsignals.plans.reference_sql import statement
from barsignals.plans.signal_log import dedupe_signal_log_rows
from barsignals.session import checkpoint_dir
from barsignals.sources.tables import read_table

# Percentile sketch accuracy: relative rank error of 1/10000.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def _daily(spark, data_dir) -> DataFrame:
    return weekly.daily_up_to(spark, data_dir)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, tickers and date range of D, and rows and tickers of the weekly table.

    D is counted per (ticker, week), then per ticker, then in all, so no
    distinct count has to expand its rows.
    """
    weeks = (_daily(spark, data_dir).repartition("ticker").groupBy("ticker", week_ending_sunday("date").alias("week"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("date").alias("first"), F.max("date").alias("last")))
    tickers = weeks.groupBy("ticker").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("weeks"),
                                          F.min("first").alias("first"), F.max("last").alias("last"))
    return tickers.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("daily_rows"), F.count(F.lit(1)).alias("daily_tickers"),
        F.min("first").alias("first_date"), F.max("last").alias("last_date"),
        F.coalesce(F.sum("weeks"), F.lit(0)).alias("weekly_rows"), F.count(F.lit(1)).alias("weekly_tickers"))


def rows_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars and weekly bars per ticker, in one aggregate over D."""
    return (_daily(spark, data_dir).groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("daily_rows"),
                 F.count_distinct(week_ending_sunday("date")).alias("weekly_rows")))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the daily, weekly and prediction tables in one row.

    Daily and weekly counts are one aggregate over D; the prediction count is
    a scalar subquery over the prediction log.
    """
    preds = read_table(spark, data_dir, "prediction_log").agg(F.count(F.lit(1)))
    return _daily(spark, data_dir).agg(
        F.count(F.lit(1)).alias("market_rows"),
        F.count_distinct("ticker", week_ending_sunday("date")).alias("rsi_rows"),
    ).select("market_rows", "rsi_rows", preds.scalar().alias("prediction_rows"))


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker of D: span, bar and week counts, and instrument-master status."""
    per = (_daily(spark, data_dir).groupBy("ticker")
           .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                F.count(F.lit(1)).alias("daily_rows"),
                F.count_distinct(week_ending_sunday("date")).alias("weeks")))
    master = read_table(spark, data_dir, "instruments").select(
        "ticker", F.lit(True).alias("known"), "tracked")
    return (per.join(master, "ticker", "left")
            .select("ticker", "first_date", "last_date", "daily_rows", "weeks",
                    F.coalesce("known", F.lit(False)).alias("known"), "tracked"))


def weekly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty weeks strictly inside each ticker's weekly history.

    Consecutive weekly rows more than 7 days apart bracket a run of empty
    weeks; the run is expanded with ``sequence`` and each week carries the
    run length.
    """
    weeks = weekly.resample_weekly(spark, data_dir).select("ticker", "week_start")
    nxt = F.lead("week_start").over(Window.partitionBy("ticker").orderBy("week_start"))
    runs = (weeks.withColumn("next_week", nxt)
            .where(F.datediff("next_week", "week_start") > 7)
            .select("ticker",
                    (F.datediff("next_week", "week_start") / 7 - 1).cast("int").alias("gap_weeks"),
                    F.sequence(F.date_add("week_start", 7), F.date_sub("next_week", 7),
                               F.expr("INTERVAL 7 DAYS")).alias("weeks")))
    return runs.select("ticker", F.explode("weeks").alias("week_start"), "gap_weeks")


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing daily bars of tracked instruments, as date windows to request from the vendor.

    Trading days are the weekdays on which any ticker has a clean bar.  They
    are numbered, so missing days in a row differ from their own count by a
    constant, whatever weekends and holidays lie between.
    """
    checkpoint_dir(spark)
    bars = (ingest.accepted_bars(spark, data_dir, ingest.DEFAULT_START, ingest.DEFAULT_AS_OF)
            .select("ticker", "date").distinct().checkpoint())
    days = (bars.select("date").distinct().where(F.weekday("date") < 5)  # one row per calendar day
            .select("date", F.row_number().over(Window.orderBy("date")).alias("day_no")))
    tracked = read_table(spark, data_dir, "instruments").where(F.col("tracked"))
    listed = (F.col("date") >= F.col("listed_on")) & (F.col("delisted_on").isNull() | (F.col("date") <= F.col("delisted_on")))
    missing = (tracked.select("ticker", "listed_on", "delisted_on").join(F.broadcast(days), listed)
               .join(bars, ["ticker", "date"], "left_anti"))
    run = F.col("day_no") - F.row_number().over(Window.partitionBy("ticker").orderBy("day_no"))
    return (missing.withColumn("run", run).groupBy("ticker", "run")
            .agg(F.min("date").alias("window_start"), F.date_add(F.max("date"), 1).alias("window_end"),
                 F.count(F.lit(1)).cast("int").alias("missing_days")).drop("run"))


def late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars whose accepted values changed across fetches.

    One aggregate per (ticker, date): distinct value tuples, the earliest and
    the latest row by (fetched_at, batch_id, close, volume).
    """
    acc = ingest.accepted_bars(spark, data_dir)
    order = [F.col(c) for c in ingest.LATEST_ORDER]
    payload = ["close", "volume", "fetched_at"]
    per = (acc.groupBy("ticker", "date")
           .agg(F.count_distinct(*[F.col(c) for c in VALUE_COLUMNS]).alias("versions"),
                F.min(F.struct(*order, *[F.col(c).alias(f"p_{c}") for c in payload])).alias("first"),
                F.max(F.struct(*order, *[F.col(c).alias(f"p_{c}") for c in payload])).alias("last")))
    return (per.where(F.col("versions") > 1)
            .select("ticker", "date", "versions",
                    F.col("first.p_close").alias("first_close"),
                    F.col("last.p_close").alias("final_close"),
                    F.col("first.p_volume").alias("first_volume"),
                    F.col("last.p_volume").alias("final_volume"),
                    F.datediff(F.to_date("last.p_fetched_at"), "date").alias("lag_days")))


def late_arrivals(spark: SparkSession, data_dir: str, overlap_days: int = 7) -> DataFrame:
    """Bars first accepted more than ``overlap_days`` after their date."""
    acc = ingest.accepted_bars(spark, data_dir)
    first = earliest_per_key(acc, ["ticker", "date"], ["fetched_at", "batch_id"],
                             ["fetched_at", "batch_id"])
    late = (first.withColumn("delay_days", F.datediff(F.to_date("fetched_at"), "date"))
            .where(F.col("delay_days") > overlap_days))
    batches = read_table(spark, data_dir, "fetch_batches").select(
        "batch_id", F.col("mode").alias("first_mode"))
    return (late.join(batches, "batch_id", "left")
            .select("ticker", "date", F.col("fetched_at").alias("first_fetched_at"),
                    F.col("batch_id").alias("first_batch_id"), "first_mode", "delay_days"))


def batch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch batch: requested, landed, accepted and quarantined.

    Every input is first reduced to one row per batch id, so the joins that
    assemble the report are between batch-level tables.
    """
    batches = read_table(spark, data_dir, "fetch_batches").select(
        "batch_id", "mode", "run_date", "tickers_requested")
    feed = read_table(spark, data_dir, "bar_feed").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("feed_rows"))
    parsed = (ingest.csv_payload_rows(spark, data_dir).select("batch_id")
              .unionByName(ingest.json_payload_rows(spark, data_dir).select("batch_id"))
              .groupBy("batch_id").agg(F.count(F.lit(1)).alias("payload_rows")))
    checked = (ingest.validated_bars(spark, data_dir).groupBy("batch_id")
               .agg(F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
                    F.count(F.when(~F.col("accepted"), 1)).alias("rejected"),
                    F.count_distinct(F.when(F.col("accepted"), F.col("ticker")))
                    .alias("tickers_delivered")))
    ids = (batches.select("batch_id")
           .unionByName(read_table(spark, data_dir, "bar_feed").select("batch_id"))
           .unionByName(read_table(spark, data_dir, "vendor_payloads").select("batch_id"))
           .where(F.col("batch_id").isNotNull()).distinct())
    out = (ids.join(batches, "batch_id", "left").join(feed, "batch_id", "left")
           .join(parsed, "batch_id", "left").join(checked, "batch_id", "left"))
    zero = F.lit(0).cast("long")
    return out.select(
        "batch_id", "mode", "run_date", "tickers_requested",
        F.coalesce("feed_rows", zero).alias("feed_rows"),
        F.coalesce("payload_rows", zero).alias("payload_rows"),
        F.coalesce("accepted", zero).alias("accepted"),
        F.coalesce("rejected", zero).alias("rejected"),
        F.coalesce("tickers_delivered", zero).alias("tickers_delivered"),
        ((F.coalesce("feed_rows", zero) + F.coalesce("payload_rows", zero)) == 0).alias("empty"))


def unknown_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols fed but unknown to the instrument master, and instruments never fed."""
    fed = (ingest.candidate_bars(spark, data_dir).where(F.col("ticker").isNotNull())
           .groupBy("ticker").agg(F.count(F.lit(1)).alias("candidate_rows")))
    master = read_table(spark, data_dir, "instruments").select(
        "ticker", "tracked", F.lit(True).alias("_known"))
    joined = fed.join(master, "ticker", "full_outer")
    return (joined.where(F.col("candidate_rows").isNull() | F.col("_known").isNull())
            .select("ticker",
                    F.when(F.col("_known").isNull(), F.lit("fed_only"))
                    .otherwise(F.lit("master_only")).alias("side"),
                    F.coalesce("candidate_rows", F.lit(0).cast("long")).alias("candidate_rows"),
                    F.when(F.col("_known").isNotNull(), F.col("tracked")).alias("tracked")))


def bars_outside_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars dated before listing or after delisting of their instrument."""
    master = read_table(spark, data_dir, "instruments").select("ticker", "listed_on", "delisted_on")
    joined = _daily(spark, data_dir).select("ticker", "date").join(master, "ticker")
    issue = (F.when(F.col("date") < F.col("listed_on"), F.lit("before_listing"))
             .when(F.col("delisted_on").isNotNull() & (F.col("date") > F.col("delisted_on")),
                   F.lit("after_delisting")))
    return (joined.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("ticker", "date", "listed_on", "delisted_on", "issue"))


def market_breadth_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week: tickers oversold, overbought and neutral, with shares."""
    rsi = weekly.weekly_rsi_signals(spark, data_dir)
    per = rsi.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.count(F.when(F.col("signal") == BUY, 1)).alias("buy"),
        F.count(F.when(F.col("signal") == NEUTRAL, 1)).alias("neutral"),
        F.count(F.when(F.col("signal") == SELL, 1)).alias("sell"))
    return per.select("week_start", "tickers", "buy", "neutral", "sell",
                      (F.col("buy") / F.col("tickers")).alias("buy_share"),
                      (F.col("sell") / F.col("tickers")).alias("sell_share"))


def oversold_top_k_weekly(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per week, the k tickers with the lowest stored RSI (ties by ticker)."""
    rsi = weekly.weekly_rsi_signals(spark, data_dir)
    top = top_k_per_group(rsi, ["week_start"], [F.col("rsi").asc(), F.col("ticker").asc()], k)
    return top.select("week_start", "rank", "ticker", "rsi", "signal", "close")


def volume_leaders_weekly(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per week, the k tickers with the largest weekly volume and their share.

    Week totals come from a separate aggregate (one row per week, bounded by
    the calendar) joined to the k leaders, so the top-k window stays a pure
    ranking that Spark can pre-limit before its shuffle.
    """
    checkpoint_dir(spark)
    rsi = weekly.weekly_rsi_signals(spark, data_dir).select("ticker", "week_start", "volume", "signal").checkpoint()
    top = top_k_per_group(rsi, ["week_start"], [F.col("volume").desc(), F.col("ticker").asc()], k)
    totals = rsi.groupBy("week_start").agg(F.sum("volume").alias("total"))
    return (top.join(totals, "week_start")
            .select("week_start", "rank", "ticker", "volume",
                    F.when(F.col("total") != 0, F.col("volume") / F.col("total")).alias("share"),
                    "signal"))


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's return after each signal: count, mean and share positive."""
    perf = weekly.weekly_performance(spark, data_dir)
    nxt = F.lead("week_return_pct").over(weekly.by_ticker())
    rows = perf.withColumn("next_return", nxt).where(F.col("next_return").isNotNull())
    return rows.groupBy("signal").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("next_return").alias("mean_next_return_pct"),
        F.avg((F.col("next_return") > 0).cast("double")).alias("up_share"))


def signal_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks whose signal differs from the ticker's previous weekly row."""
    rsi = weekly.weekly_rsi_signals(spark, data_dir)
    w = weekly.by_ticker()
    rows = rsi.select("ticker", "week_start", "signal", "rsi",
                      F.lag("week_start").over(w).alias("prev_week_start"),
                      F.lag("signal").over(w).alias("prev_signal"))
    return (rows.where(F.col("prev_signal").isNotNull() & (F.col("signal") != F.col("prev_signal")))
            .select("ticker", "week_start", "prev_week_start", "prev_signal", "signal", "rsi"))


def rsi_quantiles_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th RSI percentiles across tickers per week.

    ``percentile_approx`` keeps a mergeable quantile sketch per week, built
    map-side, so a week with millions of tickers is never sorted in one task.
    """
    rsi = weekly.weekly_rsi_signals(spark, data_dir)
    q = F.percentile_approx(F.col("rsi").cast("double"), [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    per = rsi.groupBy("week_start").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select("week_start", "n", F.col("q")[0].alias("p10"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def daily_ticker_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct tickers per date with a HyperLogLog++ sketch."""
    return (_daily(spark, data_dir).groupBy("date")
            .agg(F.approx_count_distinct("ticker", DISTINCT_RSD).alias("tickers_approx")))


__all__ = [
    "dataset_summary", "rows_per_ticker", "table_row_counts", "ticker_coverage",
    "weekly_gaps", "late_revisions", "late_arrivals", "batch_completeness",
    "unknown_tickers", "bars_outside_listing", "market_breadth_weekly",
    "oversold_top_k_weekly", "volume_leaders_weekly", "signal_forward_returns",
    "signal_transitions", "rsi_quantiles_weekly", "daily_ticker_count_approx",
    "sector_breadth_weekly", "signal_log_consistency", "rsi_divergence_weekly",
]


def sector_breadth_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week and instrument sector: tickers oversold, overbought and neutral.

    Tickers unknown to the instrument master, or without a sector, fall in a
    NULL sector.  The weekly rows meet the master in one join on ticker.
    """
    rsi = weekly.weekly_rsi_signals(spark, data_dir).select("ticker", "week_start", "signal")
    master = read_table(spark, data_dir, "instruments").select("ticker", "sector")
    per = rsi.join(master, "ticker", "left").groupBy("week_start", "sector").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.count(F.when(F.col("signal") == BUY, 1)).alias("buy"),
        F.count(F.when(F.col("signal") == NEUTRAL, 1)).alias("neutral"),
        F.count(F.when(F.col("signal") == SELL, 1)).alias("sell"))
    return per.select("week_start", "sector", "tickers", "buy", "neutral", "sell",
                      (F.col("buy") / F.col("tickers")).alias("buy_share"),
                      (F.col("sell") / F.col("tickers")).alias("sell_share"))


def signal_log_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How logged signals agree with the signal recomputed from clean bars.

    Each distinct logged (ticker, signal_date, signal) is matched to the
    ticker's weekly row whose week ends on the signal date.  Per logged
    signal: logged rows, matched rows, rows whose recomputed signal agrees,
    the agreeing share and the mean absolute RSI difference.  Earlier runs
    restarted the RSI on a 180-day window, so disagreement measures how much
    that restart moved the signals.
    """
    logged = dedupe_signal_log_rows(read_table(spark, data_dir, "signal_log")).select(
        "ticker", F.col("signal_date").alias("week_start"), F.col("signal").alias("logged"),
        F.col("rsi").alias("logged_rsi"))
    rsi = weekly.weekly_rsi_signals(spark, data_dir).select("ticker", "week_start", "signal", "rsi")
    joined = logged.join(rsi, ["ticker", "week_start"], "left")
    matched = F.col("signal").isNotNull()
    return joined.groupBy(F.col("logged").alias("signal")).agg(
        F.count(F.lit(1)).alias("logged"),
        F.count(F.when(matched, 1)).alias("matched"),
        F.count(F.when(F.col("signal") == F.col("logged"), 1)).alias("agree"),
        F.try_divide(F.count(F.when(F.col("signal") == F.col("logged"), 1)),
                     F.count(F.when(matched, 1))).cast("double").alias("agree_share"),
        F.avg(F.abs(F.col("logged_rsi") - F.col("rsi")).cast("double")).alias("mean_abs_rsi_diff"))


def rsi_divergence_weekly(spark: SparkSession, data_dir: str, weeks: int = 13,
                          bullish: bool = False) -> DataFrame:
    """Weeks where the close makes a new ``weeks``-week extreme but the RSI does not.

    Bearish (default): the close is above every close of the previous
    ``weeks - 1`` weekly rows while the RSI is at or below the highest RSI
    among them.  Bullish: the close is below every previous close while the
    RSI is at or above the lowest previous RSI (the extreme columns then hold
    the prior lows).  Only rows with that many previous rows count.  One
    window pass over data already partitioned by ticker.
    """
    rsi = weekly.weekly_rsi_signals(spark, data_dir)
    prior = weekly.by_ticker().rowsBetween(-(weeks - 1), -1)
    extreme = F.min if bullish else F.max
    rows = rsi.select("ticker", "week_start", "close", "rsi", "signal",
                      extreme("close").over(prior).alias("prior_high_close"),
                      extreme("rsi").over(prior).alias("prior_high_rsi"),
                      F.count(F.lit(1)).over(prior).alias("_n"))
    if bullish:
        hit = (F.col("close") < F.col("prior_high_close")) & (F.col("rsi") >= F.col("prior_high_rsi"))
    else:
        hit = (F.col("close") > F.col("prior_high_close")) & (F.col("rsi") <= F.col("prior_high_rsi"))
    return (rows.where((F.col("_n") == weeks - 1) & hit)
            .select("ticker", "week_start", "close", "prior_high_close", "rsi", "prior_high_rsi",
                    "signal"))


def bullish_divergence_weekly(spark: SparkSession, data_dir: str, weeks: int = 13) -> DataFrame:
    """Weeks where the close makes a new ``weeks``-week low but the RSI does not."""
    return (rsi_divergence_weekly(spark, data_dir, weeks, bullish=True)
            .withColumnsRenamed({"prior_high_close": "prior_low_close", "prior_high_rsi": "prior_low_rsi"}))


# ------------------------------------------------------------------ reference statements
# DuckDB SQL stating what the reports above return; the tests compare.

DATASET_SUMMARY_SQL = statement("rsi", """
SELECT count(*) AS daily_rows, count(DISTINCT ticker) AS daily_tickers,
       min(date) AS first_date, max(date) AS last_date,
       (SELECT count(*) FROM weekly) AS weekly_rows,
       (SELECT count(DISTINCT ticker) FROM weekly) AS weekly_tickers
FROM d""")
ROWS_PER_TICKER_SQL = statement("rsi", """
SELECT a.ticker, a.daily_rows, b.weekly_rows
FROM (SELECT ticker, count(*) AS daily_rows FROM d GROUP BY 1) a
JOIN (SELECT ticker, count(*) AS weekly_rows FROM weekly GROUP BY 1) b USING (ticker)""")
TABLE_ROW_COUNTS_SQL = statement("rsi", """
SELECT (SELECT count(*) FROM d) AS market_rows, (SELECT count(*) FROM weekly) AS rsi_rows,
       (SELECT count(*) FROM prediction_log) AS prediction_rows""")
TICKER_COVERAGE_SQL = statement("rsi", """
SELECT a.ticker, a.first_date, a.last_date, a.daily_rows, b.weeks,
       i.ticker IS NOT NULL AS known, i.tracked
FROM (SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS daily_rows
      FROM d GROUP BY 1) a
JOIN (SELECT ticker, count(*) AS weeks FROM weekly GROUP BY 1) b USING (ticker)
LEFT JOIN instruments i ON i.ticker = a.ticker""")
WEEKLY_GAPS_SQL = statement("rsi", """
SELECT ticker, CAST(w AS DATE) AS week_start, gap_weeks FROM (
  SELECT ticker, unnest(generate_series(CAST(week_start + 7 AS TIMESTAMP),
                                        CAST(nxt - 7 AS TIMESTAMP), INTERVAL 7 DAY)) AS w,
         CAST((nxt - week_start) / 7 - 1 AS INTEGER) AS gap_weeks
  FROM (SELECT ticker, week_start,
               lead(week_start) OVER (PARTITION BY ticker ORDER BY week_start) AS nxt
        FROM weekly)
  WHERE nxt - week_start > 7)""")
LATE_REVISIONS_SQL = statement("candidates", """
SELECT v.ticker, v.date, v.versions, f.close AS first_close, l.close AS final_close,
       f.volume AS first_volume, l.volume AS final_volume,
       CAST(CAST(l.fetched_at AS DATE) - v.date AS INTEGER) AS lag_days
FROM (SELECT ticker, date, count(*) AS versions
      FROM (SELECT DISTINCT ticker, date, open, high, low, close, volume
            FROM validated WHERE accepted) GROUP BY 1, 2) v
JOIN (SELECT *, row_number() OVER (PARTITION BY ticker, date
                                   ORDER BY fetched_at, batch_id, close, volume) AS r
      FROM validated WHERE accepted) f ON f.ticker = v.ticker AND f.date = v.date AND f.r = 1
JOIN (SELECT *, row_number() OVER (PARTITION BY ticker, date
                                   ORDER BY fetched_at DESC, batch_id DESC, close DESC,
                                            volume DESC) AS r
      FROM validated WHERE accepted) l ON l.ticker = v.ticker AND l.date = v.date AND l.r = 1
WHERE v.versions > 1""")
LATE_ARRIVALS_SQL = statement("candidates", """
SELECT f.ticker, f.date, f.fetched_at AS first_fetched_at, f.batch_id AS first_batch_id,
       b.mode AS first_mode, CAST(CAST(f.fetched_at AS DATE) - f.date AS INTEGER) AS delay_days
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at, batch_id) AS r
      FROM validated WHERE accepted) f
LEFT JOIN fetch_batches b USING (batch_id)
WHERE f.r = 1 AND CAST(f.fetched_at AS DATE) - f.date > 7""")
BATCH_COMPLETENESS_SQL = statement("candidates", """
SELECT i.batch_id, b.mode, b.run_date, b.tickers_requested,
       coalesce(fr.n, 0) AS feed_rows, coalesce(pr.n, 0) AS payload_rows,
       coalesce(vr.acc, 0) AS accepted, coalesce(vr.rej, 0) AS rejected,
       coalesce(vr.td, 0) AS tickers_delivered,
       coalesce(fr.n, 0) + coalesce(pr.n, 0) = 0 AS empty
FROM (SELECT batch_id FROM fetch_batches UNION SELECT batch_id FROM bar_feed
      UNION SELECT batch_id FROM vendor_payloads) i
LEFT JOIN fetch_batches b USING (batch_id)
LEFT JOIN (SELECT batch_id, count(*) AS n FROM bar_feed GROUP BY 1) fr USING (batch_id)
LEFT JOIN (SELECT batch_id, count(*) AS n
           FROM (SELECT batch_id FROM csv UNION ALL SELECT batch_id FROM json) GROUP BY 1) pr
  USING (batch_id)
LEFT JOIN (SELECT batch_id, count(*) FILTER (WHERE accepted) AS acc,
                  count(*) FILTER (WHERE NOT accepted) AS rej,
                  count(DISTINCT ticker) FILTER (WHERE accepted) AS td
           FROM validated GROUP BY 1) vr USING (batch_id)
WHERE i.batch_id IS NOT NULL""")
UNKNOWN_TICKERS_SQL = statement("candidates", """
SELECT coalesce(f.ticker, i.ticker) AS ticker,
       CASE WHEN i.ticker IS NULL THEN 'fed_only' ELSE 'master_only' END AS side,
       coalesce(f.n, 0) AS candidate_rows, i.tracked
FROM (SELECT ticker, count(*) AS n FROM candidates WHERE ticker IS NOT NULL GROUP BY 1) f
FULL OUTER JOIN instruments i ON i.ticker = f.ticker
WHERE f.ticker IS NULL OR i.ticker IS NULL""")
BARS_OUTSIDE_LISTING_SQL = statement("daily", """
SELECT d.ticker, d.date, i.listed_on, i.delisted_on,
       CASE WHEN d.date < i.listed_on THEN 'before_listing' ELSE 'after_delisting' END AS issue
FROM d JOIN instruments i ON i.ticker = d.ticker
WHERE d.date < i.listed_on OR (i.delisted_on IS NOT NULL AND d.date > i.delisted_on)""")
MARKET_BREADTH_WEEKLY_SQL = statement("rsi", """
SELECT week_start, count(*) AS tickers,
       count(*) FILTER (WHERE signal = 'BUY') AS buy,
       count(*) FILTER (WHERE signal = 'NEUTRAL') AS neutral,
       count(*) FILTER (WHERE signal = 'SELL') AS sell,
       count(*) FILTER (WHERE signal = 'BUY') / count(*) AS buy_share,
       count(*) FILTER (WHERE signal = 'SELL') / count(*) AS sell_share
FROM rsi_signals GROUP BY week_start""")
OVERSOLD_TOP_K_WEEKLY_SQL = statement("rsi", """
SELECT week_start, CAST(r AS INTEGER) AS rank, ticker, rsi, signal, close FROM (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY rsi, ticker) AS r
  FROM rsi_signals) WHERE r <= 10""")
VOLUME_LEADERS_WEEKLY_SQL = statement("rsi", """
SELECT week_start, CAST(r AS INTEGER) AS rank, ticker, volume,
       CASE WHEN total <> 0 THEN volume / total END AS share, signal FROM (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY volume DESC, ticker) AS r,
         sum(volume) OVER (PARTITION BY week_start) AS total
  FROM rsi_signals) WHERE r <= 10""")
SIGNAL_FORWARD_RETURNS_SQL = statement("rsi", """
SELECT signal, count(*) AS n, avg(next_return) AS mean_next_return_pct,
       avg(CASE WHEN next_return > 0 THEN 1.0 ELSE 0.0 END) AS up_share
FROM (SELECT signal, lead(ret) OVER (PARTITION BY ticker ORDER BY week_start) AS next_return
      FROM (SELECT *, CASE WHEN prev_close <> 0
                           THEN CAST(close - prev_close AS DOUBLE) / CAST(prev_close AS DOUBLE) * 100
                      END AS ret
            FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY week_start) AS prev_close
                  FROM rsi_signals)))
WHERE next_return IS NOT NULL GROUP BY signal""")
SIGNAL_TRANSITIONS_SQL = statement("rsi", """
SELECT ticker, week_start, prev_week_start, prev_signal, signal, rsi FROM (
  SELECT *, lag(week_start) OVER w AS prev_week_start, lag(signal) OVER w AS prev_signal
  FROM rsi_signals WINDOW w AS (PARTITION BY ticker ORDER BY week_start))
WHERE prev_signal IS NOT NULL AND signal <> prev_signal""")
SECTOR_BREADTH_WEEKLY_SQL = statement("rsi", """
SELECT r.week_start, i.sector, count(*) AS tickers,
       count(*) FILTER (WHERE r.signal = 'BUY') AS buy,
       count(*) FILTER (WHERE r.signal = 'NEUTRAL') AS neutral,
       count(*) FILTER (WHERE r.signal = 'SELL') AS sell,
       count(*) FILTER (WHERE r.signal = 'BUY') / count(*) AS buy_share,
       count(*) FILTER (WHERE r.signal = 'SELL') / count(*) AS sell_share
FROM rsi_signals r LEFT JOIN instruments i USING (ticker)
GROUP BY r.week_start, i.sector""")
SIGNAL_LOG_CONSISTENCY_SQL = statement("rsi", """
SELECT l.signal, count(*) AS logged, count(r.signal) AS matched,
       count(*) FILTER (WHERE r.signal = l.signal) AS agree,
       CASE WHEN count(r.signal) > 0
            THEN count(*) FILTER (WHERE r.signal = l.signal) / count(r.signal) END AS agree_share,
       avg(CAST(abs(l.rsi - r.rsi) AS DOUBLE)) AS mean_abs_rsi_diff
FROM (SELECT DISTINCT ticker, signal_date, signal,
             first(rsi ORDER BY created_at DESC NULLS LAST, rsi DESC, price DESC,
                   confidence DESC NULLS LAST, model_version DESC NULLS LAST) AS rsi
      FROM signal_log GROUP BY ticker, signal_date, signal) l
LEFT JOIN rsi_signals r ON r.ticker = l.ticker AND r.week_start = l.signal_date
GROUP BY l.signal""")
RSI_DIVERGENCE_WEEKLY_SQL = statement("rsi", """
SELECT ticker, week_start, close, prior_high_close, rsi, prior_high_rsi, signal FROM (
  SELECT *, max(close) OVER w AS prior_high_close, max(rsi) OVER w AS prior_high_rsi,
         count(*) OVER w AS n
  FROM rsi_signals
  WINDOW w AS (PARTITION BY ticker ORDER BY week_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
WHERE n = 12 AND close > prior_high_close AND rsi <= prior_high_rsi""")
BACKFILL_PLAN_SQL = statement("daily", """
SELECT ticker, min(date) AS window_start, max(date) + 1 AS window_end, CAST(count(*) AS INTEGER) AS missing_days
FROM (SELECT *, day_no - row_number() OVER (PARTITION BY ticker ORDER BY day_no) AS run
      FROM (SELECT i.ticker, t.date, t.day_no
            FROM instruments i JOIN (SELECT date, row_number() OVER (ORDER BY date) AS day_no
                                     FROM (SELECT DISTINCT date FROM d WHERE isodow(date) < 6)) t
              ON t.date BETWEEN i.listed_on AND coalesce(i.delisted_on, DATE '9999-12-31')
            WHERE i.tracked AND NOT EXISTS (SELECT 1 FROM d WHERE d.ticker = i.ticker AND d.date = t.date)))
GROUP BY ticker, run""")
