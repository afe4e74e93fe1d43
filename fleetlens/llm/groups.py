"""Joins of rows with what is known about their groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group is large if it holds more than one part in so many of all rows; there are fewer of them than this.
LARGE_SHARE = 1_000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row for each ``key`` and its row count ``size``.

    Large groups are few by their definition, so they are broadcast and their
    rows stay where they are; each of the others fits in a task.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * LARGE_SHARE > total
    hot = F.broadcast(groups.where(large))
    rest = rows.join(hot.select(key), key, "left_anti").join(groups.where(~large), key)
    return rows.join(hot, key).unionByName(rest)
