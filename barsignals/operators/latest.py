"""Pick one row per key by an ordering, as an aggregate rather than a window.

``max(struct(order..., payload...))`` is a declarative aggregate, so Spark
combines rows map-side before the shuffle (a hot key that is re-fetched
dozens of times a day collapses early) and never sorts a whole partition.
``min`` gives the earliest row instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
          payload: Sequence[str], agg) -> DataFrame:
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)]
    fields += [F.col(c).alias(c) for c in payload]
    picked = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   payload: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key (NULL sorts lowest)."""
    return _pick(df, keys, order, payload, F.max)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                     payload: Sequence[str]) -> DataFrame:
    """The row with the least ``order`` tuple per key (NULL sorts lowest)."""
    return _pick(df, keys, order, payload, F.min)
