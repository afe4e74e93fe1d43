"""Code dictionary lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def codes_by_group(requests: DataFrame, codes: DataFrame) -> DataFrame:
    """(requested_group, code, label) for each request matching group_code exactly.

    The match is case-sensitive and untrimmed; the use flag is ignored.  A
    refresh is a new read of the code table; a running stream passes the rows
    of a ``CachedTable``, which does so when the table has changed.
    """
    r = requests.select(F.col("group_code").alias("requested_group")).distinct()
    return r.join(codes, r["requested_group"] == codes["group_code"]).select("requested_group", "code", "label")
