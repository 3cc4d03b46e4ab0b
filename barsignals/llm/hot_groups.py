"""Joining rows to their group's row when a single group may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """``rows`` with the columns of their group in ``groups``, joined on ``key``.

    Groups with more than a thousandth of the ``total`` rows are fewer than a
    thousand, so they are broadcast; of the others, none is large enough to
    burden a task.  Both inputs are read twice and should be written tables.
    """
    large = F.broadcast(groups.where(F.col(size) * PARTS > total))
    small = groups.where(F.col(size) * PARTS <= total)
    return (rows.join(large, key)
            .unionByName(rows.join(large.select(key), key, "left_anti").join(small, key)))
