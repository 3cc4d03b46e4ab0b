"""Queries over the daily bars' past states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsignals.operators import history
from barsignals.operators.weekly import DEFAULT_RSI, RsiSettings
from barsignals.plans.ingest import accepted_over_time


def market_data_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each daily bar with the time span in which it was valid.

    The rows valid at a moment are the clean daily bars as they stood then.
    """
    return history.bar_versions(history.bar_changes(accepted_over_time(spark, data_dir)))


def published_signal_restatements(spark: SparkSession, data_dir: str,
                                  settings: RsiSettings = DEFAULT_RSI) -> DataFrame:
    """The signal each Sunday run could publish, next to the one that today's data gives.

    Shows what late and revised bars changed.  All runs are replayed in one pass.
    """
    return history.published_and_final(history.bar_changes(accepted_over_time(spark, data_dir)), settings)
