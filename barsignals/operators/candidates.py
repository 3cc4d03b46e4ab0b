"""Candidate bars: union of the landed sources, validation and windows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions import is_finite, is_missing, to_price, round_cents, truncate_volume

CANDIDATE_COLUMNS = ["source", "ticker", "date", "open", "high", "low", "close",
                     "adj_close", "volume", "batch_id", "fetched_at"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
VALUE_COLUMNS = PRICE_COLUMNS + ["volume"]
VALIDATED_COLUMNS = ["source", "ticker", "date", "batch_id", "fetched_at", "accepted",
                     "reason", "open", "high", "low", "close", "volume"]

# Largest storable price: decimal(10,2) holds absolute values below 1e8.
PRICE_LIMIT = 100_000_000.0
MAX_TICKER_LENGTH = 10


def union_bar_sources(feed: DataFrame, json_rows: DataFrame, csv_rows: DataFrame,
                      all_feed: DataFrame | None = None) -> DataFrame:
    """All feed rows, all JSON records, and CSV lines only as a fallback.

    A CSV line counts only when no feed row has the same batch and normalized
    ticker.  That rule is a left-anti join against the distinct
    ``(batch_id, ticker)`` pairs of the feed (``all_feed`` when ``feed`` is a
    date-bounded part of it): the pairs are aggregated map-side first, and
    AQE broadcasts them when they turn out small.
    """
    feed_keys = (feed if all_feed is None else all_feed).select("batch_id", "ticker").distinct()
    csv_fallback = csv_rows.join(feed_keys, ["batch_id", "ticker"], "left_anti")
    return (
        feed.select(F.lit("feed").alias("source"), *CANDIDATE_COLUMNS[1:])
        .unionByName(json_rows.select(F.lit("json").alias("source"),
                                      *[c for c in CANDIDATE_COLUMNS[1:] if c != "adj_close"],
                                      F.lit(None).cast("double").alias("adj_close")))
        .unionByName(csv_fallback.select(F.lit("csv").alias("source"), *CANDIDATE_COLUMNS[1:]))
    )


def union_with_withdrawals(feed: DataFrame, json_rows: DataFrame, csv_rows: DataFrame,
                           all_feed: DataFrame) -> DataFrame:
    """All candidates that ever counted, with ``withdrawn_at``: the moment one stopped counting.

    Only CSV lines have one, as the first feed row of their batch and ticker
    replaces them; a line that landed no earlier than that row never counted.
    """
    replaced = all_feed.groupBy("batch_id", "ticker").agg(F.min("fetched_at").alias("withdrawn_at"))
    lines = (csv_rows.join(replaced, ["batch_id", "ticker"], "left")
             .where(F.col("withdrawn_at").isNull() | (F.col("withdrawn_at") > F.col("fetched_at"))))
    columns = [c for c in CANDIDATE_COLUMNS if c not in ("source", "adj_close")]
    return (feed.select(F.lit("feed").alias("source"), *columns)
            .unionByName(json_rows.select(F.lit("json").alias("source"), *columns))
            .unionByName(lines.select(F.lit("csv").alias("source"), *columns, "withdrawn_at"), allowMissingColumns=True))


def rejection_reason(ticker="ticker", date="date") -> F.Column:
    """The first failed check, or NULL for an accepted row."""
    t = F.col(ticker)
    missing = None
    infinite = None
    too_large = None
    for c in VALUE_COLUMNS:
        m = is_missing(c)
        missing = m if missing is None else missing | m
        inf = ~is_finite(c)
        infinite = inf if infinite is None else infinite | inf
    for c in PRICE_COLUMNS:
        # Cheap bound first; only values near the limit are rounded.
        big = (F.when(F.abs(c) < F.lit(PRICE_LIMIT - 1.0), F.lit(False))
               .otherwise(F.abs(round_cents(c)) >= F.lit(PRICE_LIMIT)))
        too_large = big if too_large is None else too_large | big
    return (F.when(t.isNull() | (F.length(t) == 0) | (F.length(t) > MAX_TICKER_LENGTH),
                   F.lit("bad_ticker"))
            .when(F.col(date).isNull(), F.lit("missing_date"))
            .when(missing, F.lit("missing_value"))
            .when(infinite, F.lit("not_finite"))
            .when(too_large, F.lit("out_of_range")))


def validate_bars(candidates: DataFrame, keep_raw: bool = False, also: Sequence[str] = ()) -> DataFrame:
    """Coerce candidates to stored types and name the first failed check.

    Accepted rows carry prices rounded half away from zero to cents and
    volume truncated toward zero; rejected rows carry NULLs there (with
    ``keep_raw`` the landed doubles stay in ``raw_*`` columns for quarantine).
    Columns named in ``also`` are passed on.
    """
    v = candidates.withColumn("reason", rejection_reason())
    ok = F.col("reason").isNull()
    typed = [F.when(ok, to_price(c)).alias(c) for c in PRICE_COLUMNS]
    typed.append(F.when(ok, truncate_volume("volume")).alias("volume"))
    raw = [F.col(c).alias(f"raw_{c}") for c in VALUE_COLUMNS] if keep_raw else []
    return v.select("source", "ticker", "date", "batch_id", "fetched_at",
                    ok.alias("accepted"), "reason", *typed, *raw, *also)


def in_ingest_window(run_date: dt.date | str, backfill: bool = False,
                     start: dt.date | str = "2020-01-01", date: str = "date") -> F.Column:
    """``[run_date - 7 days, run_date)``, or ``[start, run_date)`` in backfill mode.

    The end is exclusive, so a bar dated on the run date is out; a NULL date
    is out.
    """
    end = F.lit(run_date).cast("date")
    begin = F.lit(start).cast("date") if backfill else F.date_sub(end, 7)
    d = F.col(date)
    return d.isNotNull() & (d >= begin) & (d < end)
