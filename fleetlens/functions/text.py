"""String expressions.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as spreadsheet exports carry it: ASCII white space, every
# Unicode space separator (NBSP, ideographic space, ...) and the BOM.
WS_CLASS = r"[\s\p{Z}\x{FEFF}]"
_TRIM_RE = rf"\A{WS_CLASS}+|{WS_CLASS}+\z"

# An IPv4 address: four dot-separated groups of 1-3 ASCII digits, each
# 0-255, leading zeros allowed, nothing else in the cell.
_OCTET = r"(?:[0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])"
IPV4_RE = rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"

# Prefix of an IPv4-mapped IPv6 address, as socket libraries report callers.
V4_MAPPED_PREFIX = "::ffff:"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    Spark's own ``trim`` strips only the ASCII space.
    """
    return F.regexp_replace(_c(col), _TRIM_RE, "")


#: Compares text as the source database does: case, accents and trailing spaces make no difference.
ACCENT_INSENSITIVE = "UNICODE_CI_AI_RTRIM"


def ci_key(col: Column | str, collation: str | None = None) -> Column:
    """Comparison key that ignores case and trailing spaces, or what the ``collation`` ignores.

    Filters on collated text aren't pushed down to the files.
    """
    return F.collate(_c(col), collation) if collation else F.lower(F.rtrim(_c(col)))


def blank_to_null(col: Column | str) -> Column:
    """NULL for an empty string, the value otherwise."""
    c = _c(col)
    return F.when(c != "", c)


def port_int(col: Column | str) -> Column:
    """Port text to int: 1 to 9 ASCII digits, else NULL."""
    c = _c(col)
    return F.when(c.rlike(r"\A[0-9]{1,9}\z"), c.cast("int"))


def is_ipv4(col: Column | str) -> Column:
    """True when the text is exactly a dotted IPv4 address."""
    return F.coalesce(_c(col).rlike(IPV4_RE), F.lit(False))


def strip_v4_mapped(col: Column | str) -> Column:
    """Remove one leading ``::ffff:`` from an address."""
    c = _c(col)
    return F.when(c.startswith(V4_MAPPED_PREFIX), F.substring(c, len(V4_MAPPED_PREFIX) + 1, 1 << 30)).otherwise(c)
