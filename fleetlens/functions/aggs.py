"""Aggregates that order text the way the inventory tables compare it.

The source tables compare text ignoring case, so "the greatest value" of a
group is taken by lower-cased value first and by the exact value second.
Both are plain ``max``/``min`` over a struct, so they aggregate partially
on the map side and are safe on hot groups.  With a collation, its order comes
before that of the exact values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _keyed(col: Column | str, collation: str | None) -> Column:
    c = _c(col)
    key = F.collate(c, collation) if collation else F.lower(c)
    return F.when(c.isNotNull(), F.struct(key.alias("k"), c.alias("v")))


def ci_max(col: Column | str, collation: str | None = None) -> Column:
    """Greatest non-NULL value, by lower-cased value then by value."""
    return F.max(_keyed(col, collation)).getField("v")


def ci_min(col: Column | str, collation: str | None = None) -> Column:
    """Least non-NULL value, by lower-cased value then by value."""
    return F.min(_keyed(col, collation)).getField("v")


def ci_pick(*cols: Column | str) -> Column:
    """Struct of the given columns; ``max`` of it picks the latest row.

    Used as ``F.max(ci_pick(ts, id, value)).value`` to take the value of the
    row with the greatest ``(ts, id)`` without a window.
    """
    return F.struct(*[_c(c) for c in cols])
