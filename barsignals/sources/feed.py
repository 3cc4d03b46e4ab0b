"""The landed vendor bar feed as one long table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.functions import calendar_date, normalize_ticker
from barsignals.sources.tables import read_table

FEED_COLUMNS = ["ticker", "raw_ticker", "date", "open", "high", "low", "close",
                "adj_close", "volume", "batch_id", "fetched_at"]


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Normalized ticker and bar date next to the landed values.

    Every landed row stays, repeats included; NaN, NULL and infinite prices
    are kept as landed.  ``raw_ticker`` keeps the landed text.
    """
    return feed.select(
        normalize_ticker("ticker").alias("ticker"),
        F.col("ticker").alias("raw_ticker"),
        calendar_date("bar_ts").alias("date"),
        "open", "high", "low", "close", "adj_close", "volume", "batch_id", "fetched_at",
    )


def load_bar_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``bar_feed`` with its explicit schema and normalize it."""
    return normalize_feed(read_table(spark, data_dir, "bar_feed"))
