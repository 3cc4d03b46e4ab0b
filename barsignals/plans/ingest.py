"""Ingest queries: landed sources -> candidate bars -> clean daily table D.

D (``clean_daily_bars``) is the base of every price query: one accepted bar
per (ticker, date), the one from the latest fetch.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.functions import normalize_ticker, timestamp_ntz
from barsignals.operators import candidates as cand
from barsignals.operators.latest import latest_per_key
from barsignals.plans.reference_sql import statement
from barsignals.sources.feed import normalize_feed
from barsignals.sources.payloads import parse_csv_payloads, parse_json_payloads
from barsignals.sources.tables import read_table

DEFAULT_START = "2020-01-01"
DEFAULT_AS_OF = "2025-01-01"
DAILY_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume"]
# Among accepted rows of one (ticker, date): the latest fetch wins, then the
# larger batch id, then the larger close, then the larger volume.
LATEST_ORDER = ["fetched_at", "batch_id", "close", "volume"]


def _ts(day) -> F.Column:
    return F.lit(str(day)).cast("date").cast("timestamp_ntz")


def feed_rows(spark: SparkSession, data_dir: str, start=None, end=None,
              fetched_before=None) -> DataFrame:
    """Normalized feed rows, optionally restricted to bar dates in [start, end).

    The bounds are stated on the raw ``bar_ts`` so that they reach the
    Parquet scan as pushed filters.  ``fetched_before`` keeps only rows that
    had landed before that time (the landing zone as it was then).
    """
    raw = _landed(read_table(spark, data_dir, "bar_feed"), fetched_before)
    if start is not None:
        raw = raw.where(F.col("bar_ts") >= _ts(start))
    if end is not None:
        raw = raw.where(F.col("bar_ts") < _ts(end))
    return normalize_feed(raw)


def _landed(df: DataFrame, fetched_before) -> DataFrame:
    if fetched_before is None:
        return df
    return df.where(F.col("fetched_at") < timestamp_ntz(fetched_before))


def payloads(spark: SparkSession, data_dir: str, fetched_before=None) -> DataFrame:
    return _landed(read_table(spark, data_dir, "vendor_payloads"), fetched_before)


def csv_payload_rows(spark: SparkSession, data_dir: str, fetched_before=None) -> DataFrame:
    """Data lines of the CSV fallback responses."""
    return parse_csv_payloads(payloads(spark, data_dir, fetched_before))


def json_payload_rows(spark: SparkSession, data_dir: str, fetched_before=None) -> DataFrame:
    """Records of the whole-batch JSON documents."""
    return parse_json_payloads(payloads(spark, data_dir, fetched_before))


def in_batches(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows of the given fetch batches.

    Ids grow with landing, so the range of the ids, found first, is pushed to
    the scan and skips all files that landed outside it.
    """
    first, last = (batches.agg(f("batch_id")).scalar() for f in (F.min, F.max))
    return (rows.where((F.col("batch_id") >= first) & (F.col("batch_id") <= last))
            .join(batches, "batch_id", "left_semi"))


def _sources(spark: SparkSession, data_dir: str, start=None, end=None, fetched_before=None,
             batches: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Feed rows, JSON records and CSV lines dated in [start, end), of all batches or the given ones.

    Last comes the feed of all dates that can replace a CSV line: that of the
    batches which have CSV responses.
    """
    feed = feed_rows(spark, data_dir, start, end, fetched_before)
    landed = payloads(spark, data_dir, fetched_before)
    if batches is not None:
        feed, landed = in_batches(feed, batches), in_batches(landed, batches)
    with_csv = landed.where(F.col("format") == "csv").select("batch_id").distinct()
    all_feed = normalize_feed(in_batches(_landed(read_table(spark, data_dir, "bar_feed"), fetched_before), with_csv))
    json_rows, csv_rows = parse_json_payloads(landed), parse_csv_payloads(landed)
    if start is not None:
        lo = F.lit(str(start)).cast("date")
        json_rows = json_rows.where(F.col("date") >= lo)
        csv_rows = csv_rows.where(F.col("date") >= lo)
    if end is not None:
        hi = F.lit(str(end)).cast("date")
        json_rows = json_rows.where(F.col("date") < hi)
        csv_rows = csv_rows.where(F.col("date") < hi)
    return feed, json_rows, csv_rows, all_feed


def candidate_bars(spark: SparkSession, data_dir: str, start=None, end=None,
                   fetched_before=None, batches: DataFrame | None = None) -> DataFrame:
    """Feed rows, JSON records and CSV fallback lines as one candidate set.

    With bounds, only bars dated in [start, end) are returned, and with
    ``batches`` only those of its batch ids; the CSV fallback rule still looks
    at every feed row of a batch that has CSV responses.
    """
    feed, json_rows, csv_rows, all_feed = _sources(spark, data_dir, start, end, fetched_before, batches)
    return cand.union_bar_sources(feed, json_rows, csv_rows, all_feed=all_feed)


def validated_bars(spark: SparkSession, data_dir: str, start=None, end=None,
                   keep_raw: bool = False, fetched_before=None, batches: DataFrame | None = None) -> DataFrame:
    """Candidates with their first failed check, typed values for accepted rows."""
    return cand.validate_bars(candidate_bars(spark, data_dir, start, end, fetched_before, batches),
                              keep_raw=keep_raw)


def accepted_bars(spark: SparkSession, data_dir: str, start=None, end=None,
                  fetched_before=None) -> DataFrame:
    return validated_bars(spark, data_dir, start, end, fetched_before=fetched_before).where("accepted")


def latest_accepted(accepted: DataFrame) -> DataFrame:
    """One row per (ticker, date): the accepted row that the latest fetch sent."""
    return latest_per_key(accepted, ["ticker", "date"], LATEST_ORDER,
                          ["open", "high", "low", "close", "volume", "fetched_at", "batch_id"])


def clean_daily_bars(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                     as_of=DEFAULT_AS_OF, now=None, fetched_before=None) -> DataFrame:
    """D: the clean daily bar table over dates in [start, as_of).

    Every feed row and payload is normalized and validated; rejected rows are
    left out; each (ticker, date) keeps its latest accepted bar.
    ``created_at`` is ``now`` (default: the current local time).  With
    ``fetched_before`` only rows landed before that time count.
    """
    created = timestamp_ntz(now) if now is not None else F.localtimestamp()
    latest = latest_accepted(accepted_bars(spark, data_dir, start, as_of, fetched_before))
    return latest.select(*DAILY_COLUMNS, created.alias("created_at"))


def tickers_landed_since(spark: SparkSession, data_dir: str, since) -> DataFrame:
    """Tickers with a feed row, JSON record or CSV line that landed at or after ``since``.

    Only their bars can have changed: a CSV line that loses its standing does
    so when feed rows of its own ticker land.
    """
    def late(table: str) -> DataFrame:
        return read_table(spark, data_dir, table).where(F.col("fetched_at") >= timestamp_ntz(since))

    landed = late("vendor_payloads")
    sources = [normalize_feed(late("bar_feed")), parse_json_payloads(landed), parse_csv_payloads(landed)]
    return reduce(DataFrame.union, [rows.select("ticker") for rows in sources]).distinct()


def accepted_over_time(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                       end=DEFAULT_AS_OF) -> DataFrame:
    """Accepted rows that counted at some time, with when they landed and when they were withdrawn."""
    candidates = cand.union_with_withdrawals(*_sources(spark, data_dir, start, end))
    return cand.validate_bars(candidates, also=["withdrawn_at"]).where("accepted")


def daily_bars_then_and_now(spark: SparkSession, data_dir: str, cutoff) -> DataFrame:
    """``(ticker, date, before, now)``: D as it was at ``cutoff`` and as it is, from one scan.

    Each is the day's bar as a struct of its values, null where D has none.
    """
    feed, json_rows, csv_rows, all_feed = _sources(spark, data_dir, DEFAULT_START, DEFAULT_AS_OF)
    # A feed row without a landing time replaces CSV lines too, but not as of any moment.
    all_feed = all_feed.withColumn("fetched_at", F.coalesce("fetched_at", timestamp_ntz("9999-12-31 00:00:00")))
    rows = cand.validate_bars(cand.union_with_withdrawals(feed, json_rows, csv_rows, all_feed),
                              also=["withdrawn_at"]).where("accepted")
    cut, stands = timestamp_ntz(cutoff), F.col("withdrawn_at").isNull()
    bar = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(LATEST_ORDER)], *DAILY_COLUMNS[2:])
    latest = rows.groupBy("ticker", "date").agg(
        F.max(F.when((F.col("fetched_at") < cut) & (stands | (F.col("withdrawn_at") >= cut)), bar)).alias("before"),
        F.max(F.when(stands, bar)).alias("now"))

    def values(of: str) -> F.Column:
        return F.when(F.col(of).isNotNull(), F.struct(*[F.col(f"{of}.{c}").alias(c) for c in DAILY_COLUMNS[2:]])).alias(of)

    return latest.select("ticker", "date", values("before"), values("now"))


# ------------------------------------------------------------------ queries


def load_bar_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed feed row with normalized ticker and bar date."""
    return feed_rows(spark, data_dir)


def union_bar_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows, JSON records and fallback CSV lines, unvalidated."""
    return candidate_bars(spark, data_dir)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected candidate bars per (batch, reason), with the batch's mode."""
    rejected = validated_bars(spark, data_dir).where(~F.col("accepted"))
    per = (rejected.groupBy("batch_id", "reason")
           .agg(F.count(F.lit(1)).alias("rejected"),
                F.count_distinct("ticker").alias("tickers"),
                F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    batches = read_table(spark, data_dir, "fetch_batches").select("batch_id", "mode", "run_date")
    return (per.join(batches, "batch_id", "left")
            .select("batch_id", "reason", "mode", "run_date", "rejected", "tickers",
                    "first_date", "last_date"))


def ingest_window_rows(spark: SparkSession, data_dir: str, run_date="2024-06-04",
                       backfill: bool = False, start=DEFAULT_START) -> DataFrame:
    """Validated candidates whose date lies in the ingest window of a run."""
    run = dt.date.fromisoformat(str(run_date))
    begin = dt.date.fromisoformat(str(start)) if backfill else run - dt.timedelta(days=7)
    rows = validated_bars(spark, data_dir, begin, run)
    return rows.where(cand.in_ingest_window(run, backfill, start))


def tracked_universe_bars(spark: SparkSession, data_dir: str, ticker: str | None = None) -> DataFrame:
    """D restricted to tracked instruments, or further to one ticker.

    The watch list is a ``left_semi`` join on the instrument master; AQE
    broadcasts it when it is small and shuffles otherwise.
    """
    daily = clean_daily_bars(spark, data_dir).select(*DAILY_COLUMNS)
    if ticker is not None:
        daily = daily.where(F.col("ticker") == normalize_ticker(F.lit(ticker)))
    tracked = (read_table(spark, data_dir, "instruments")
               .where(F.col("tracked")).select("ticker"))
    return daily.join(tracked, "ticker", "left_semi")


# ------------------------------------------------------------------ reference statements
# DuckDB SQL over the landed tables stating what the queries above return;
# the tests run both engines and compare.

LOAD_BAR_FEED_SQL = statement(
    "candidates", "SELECT ticker, raw_ticker, date, open, high, low, close, adj_close, volume, "
                  "batch_id, fetched_at FROM feed")
PARSE_CSV_PAYLOADS_SQL = statement("candidates", "SELECT * FROM csv")
PARSE_JSON_PAYLOADS_SQL = statement("candidates", "SELECT * FROM json")
UNION_BAR_SOURCES_SQL = statement("candidates", "SELECT * FROM candidates")
VALIDATE_BARS_SQL = statement("candidates", "SELECT * FROM validated")
QUARANTINE_SUMMARY_SQL = statement("candidates", """
SELECT v.batch_id, v.reason, b.mode, b.run_date, count(*) AS rejected,
       count(DISTINCT v.ticker) AS tickers, min(v.date) AS first_date, max(v.date) AS last_date
FROM validated v LEFT JOIN fetch_batches b USING (batch_id)
WHERE NOT v.accepted GROUP BY v.batch_id, v.reason, b.mode, b.run_date""")
INGEST_WINDOW_ROWS_SQL = statement("candidates", """
SELECT * FROM validated WHERE date >= DATE '2024-05-28' AND date < DATE '2024-06-04'""")
TRACKED_UNIVERSE_BARS_SQL = statement("daily", """
SELECT ticker, date, open, high, low, close, volume FROM d
WHERE ticker IN (SELECT ticker FROM instruments WHERE tracked)""")
