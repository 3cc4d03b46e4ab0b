"""Daily bars as they stood at any past moment, and what a weekly run saw of them.

A bar's value changes when a later fetch lands, and when a CSV fallback row
loses its standing because the feed's own rows for its batch and ticker arrive.
Nearly every change is an arrival, which needs no look at other rows: the
latest fetch wins, so at the moment a row lands it is the bar.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsignals.functions import classify_rsi, week_ending_sunday
from barsignals.operators import weekly as wk
from barsignals.operators.candidates import VALUE_COLUMNS
from barsignals.operators.latest import latest_per_key

# Hours from a Sunday's weekly run to the end of that day.
RUN_TO_MIDNIGHT = 4


def bar_changes(accepted: DataFrame) -> DataFrame:
    """The bar of each (ticker, date) from every moment at which it may have changed.

    ``accepted`` holds validated rows with ``fetched_at`` and ``withdrawn_at``
    (null: never).  Returns ``ticker, date, at`` and the values in force from
    then on, nulls when no row stands any more.  A moment may come twice, with
    the same values.
    """
    tie_break = ["batch_id", "close", "volume"]
    arrivals = latest_per_key(accepted, ["ticker", "date", "fetched_at"], tie_break, VALUE_COLUMNS)
    withdrawals = (accepted.where(F.col("withdrawn_at").isNotNull())
                   .select("ticker", "date", F.col("withdrawn_at").alias("at")).distinct())
    left = accepted.select(F.col("ticker").alias("_t"), F.col("date").alias("_d"), "fetched_at",
                           "withdrawn_at", "batch_id", *VALUE_COLUMNS)
    standing = ((F.col("_t") == F.col("ticker")) & (F.col("_d") == F.col("date")) & (F.col("fetched_at") <= F.col("at"))
                & (F.col("withdrawn_at").isNull() | (F.col("withdrawn_at") > F.col("at"))))
    fallbacks = latest_per_key(withdrawals.join(left, standing, "left"), ["ticker", "date", "at"],
                               ["fetched_at", *tie_break], VALUE_COLUMNS)
    return arrivals.withColumnRenamed("fetched_at", "at").unionByName(fallbacks)


def bar_versions(changes: DataFrame) -> DataFrame:
    """One row per longest span of time in which a bar kept its values.

    Adds ``version`` (from 1 per bar), ``valid_from`` and ``valid_to``, the
    first moment after the span, null while it lasts.
    """
    in_time = Window.partitionBy("ticker", "date").orderBy("at")
    values = F.struct(*VALUE_COLUMNS)
    changed = (changes.withColumn("_before", F.lag(values).over(in_time))
               .where(~values.eqNullSafe(F.col("_before"))))
    spans = changed.withColumn("valid_to", F.lead("at").over(in_time)).where(F.col("close").isNotNull())
    return spans.select("ticker", "date", F.row_number().over(in_time).alias("version"), *VALUE_COLUMNS,
                        F.col("at").alias("valid_from"), "valid_to")


class _KnownWeeks:
    """One ticker's weekly closes with their smoothed averages, as known so far."""

    def __init__(self, period: int):
        self.weight, self.keep = 1.0 / period, 1.0 - 1.0 / period
        self.bars: dict[int, dict[int, int]] = {}
        self.weeks: list[int] = []
        self.rows: list[tuple[int, float, float]] = []

    def learn(self, bars: list[tuple[int, int, float]]) -> None:
        """Take changed bars ``(week, day, cents)``, NaN for a bar that is gone, and go on from the first changed week."""
        changed = set()
        for week, day, cents in bars:
            days = self.bars.setdefault(week, {})
            if cents == cents:
                days[day] = int(cents)
            else:
                days.pop(day, None)
            changed.add(week)
        closes = {week: self.bars[week][max(self.bars[week])] if self.bars[week] else None for week in changed}
        changed = {week for week, close in closes.items() if close != self.close(week)}
        if not changed:
            return
        at = bisect_left(self.weeks, min(changed))
        later = {week: row[0] for week, row in zip(self.weeks[at:], self.rows[at:])}
        later |= {week: closes[week] for week in changed}
        del self.weeks[at:], self.rows[at:]
        for week in sorted(week for week, close in later.items() if close is not None):
            gain = loss = 0.0
            if self.rows:
                before, gain, loss = self.rows[-1]
                change = later[week] / 100 - before / 100
                gain = self.keep * gain + self.weight * max(change, 0.0)
                loss = self.keep * loss + self.weight * max(-change, 0.0)
            self.weeks.append(week)
            self.rows.append((later[week], gain, loss))

    def row(self, week: int) -> tuple[int, float, float] | None:
        at = bisect_left(self.weeks, week)
        return self.rows[at] if at < len(self.weeks) and self.weeks[at] == week else None

    def close(self, week: int) -> int | None:
        row = self.row(week)
        return row and row[0]


_GONE = (np.nan, np.nan, np.nan)


def _published_and_final(period: int):
    """A scan over bar changes sorted by (ticker, run): what each run published, and what holds now."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ticker, run, known, bars, published = None, None, _KnownWeeks(period), [], []

        def end_run() -> None:
            known.learn(bars)
            bars.clear()
            row = known.row(run) if run is not None else None
            if row:
                published.append((ticker, run, *row))

        def end_ticker() -> list[tuple]:
            return [(*row, *(known.row(row[1]) or _GONE)) for row in published]

        for pdf in batches:
            done = []
            for t, r, week, day, cents in zip(pdf["ticker"], pdf["run"], pdf["week"], pdf["day"], pdf["cents"].astype(float)):
                if t != ticker or r != run:
                    end_run()
                    if t != ticker:
                        done += end_ticker()
                        ticker, known, published = t, _KnownWeeks(period), []
                    run = r
                bars.append((week, day, cents))
            yield pd.DataFrame(done, columns=_SCANNED)
        end_run()
        yield pd.DataFrame(end_ticker(), columns=_SCANNED)

    return scan


_SCANNED = ["ticker", "run", "published_cents", "published_gain", "published_loss", "final_cents", "final_gain", "final_loss"]


def published_and_final(changes: DataFrame, settings: wk.RsiSettings = wk.DEFAULT_RSI) -> DataFrame:
    """The close, RSI and signal each Sunday's run had for its own week, next to today's.

    A run on a Sunday at 20:00 knows what had landed before, and bars dated up
    to that Sunday.  Bar changes are first reduced to the last one before each
    run; then one scan per partition follows every ticker through its runs and
    recomputes only from the earliest week that changed.  It holds one ticker's
    weeks at a time, which the calendar bounds.
    """
    landed = week_ending_sunday(F.to_date(F.col("at") + F.make_dt_interval(hours=F.lit(RUN_TO_MIDNIGHT))))
    week = week_ending_sunday("date")
    seen = changes.select("ticker", "date", "at", "close", F.greatest(landed, week).alias("run"))
    steps = (latest_per_key(seen, ["ticker", "date", "run"], ["at"], ["close"])
             .select("ticker", F.unix_date("run").alias("run"), F.unix_date(week).alias("week"),
                     F.unix_date("date").alias("day"), (F.col("close") * 100).cast("double").alias("cents"))
             .repartition("ticker").sortWithinPartitions("ticker", "run"))
    rows = steps.mapInPandas(_published_and_final(settings.period),
                             "ticker string, run int, published_cents double, published_gain double, published_loss double, "
                             "final_cents double, final_gain double, final_loss double")

    def of(kind: str) -> list:
        raw = wk.rsi_from_averages(f"{kind}_gain", f"{kind}_loss")
        there = F.col(f"{kind}_cents").isNotNull()
        return [wk.from_cents(f"{kind}_cents").alias(f"{kind}_close"),
                F.when(there, wk.stored_rsi(raw)).alias(f"{kind}_rsi"),
                F.when(there, classify_rsi(raw, settings.buy_below, settings.sell_above)).alias(f"{kind}_signal")]

    out = rows.select("ticker", F.date_from_unix_date("run").alias("week_start"), *of("published"), *of("final"))
    return out.withColumn("changed", ~F.col("published_signal").eqNullSafe(F.col("final_signal")))
