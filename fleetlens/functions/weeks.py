"""ISO week expressions for the weekly check log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_yearweek(col: Column | str) -> Column:
    """ISO week-year * 100 + ISO week (weeks start on Monday)."""
    d = F.to_date(_c(col))
    return (F.extract(F.lit("YEAROFWEEK"), d) * 100 + F.weekofyear(d)).cast("int")


def week_name(yearweek: Column | str) -> Column:
    """Partition name of a week: 'p' and the six digits of the key."""
    return F.concat(F.lit("p"), F.lpad(_c(yearweek).cast("string"), 6, "0"))


def week_monday(col: Column | str) -> Column:
    """Date of the Monday that starts the ISO week of a date or timestamp."""
    d = F.to_date(_c(col))
    return F.date_sub(d, F.weekday(d))


def whole_seconds(col: Column | str) -> Column:
    """A timestamp without zone cut to whole seconds, type kept.

    ``date_trunc`` would pass through the session time zone; building the
    value from its fields keeps wall-clock time exact.
    """
    c = _c(col)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c)
    )
