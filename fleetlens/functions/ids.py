"""Dense, ordered ids without a single-task global window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the order key and sorted inside
each partition; ``monotonically_increasing_id`` then holds the partition
index in its upper bits and the position inside the partition in its lower
33 bits.  Each row is shifted by the row counts of the partitions before it.
The numbered rows are checkpointed before they are counted: range boundaries
come from a sample, so computing the rows twice could cut them differently.
The per-partition count table has one row per partition, so broadcasting it
is safe at any data size, and no shuffle is added beyond the range exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def dense_ids(
    df: DataFrame,
    order: Sequence[Column | str],
    id_col: str,
    start: Column | int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... in ascending ``order``.

    ``order`` should be unique; ties get distinct ids in an unspecified
    order.  ``start`` is a literal or a column that is constant over ``df``.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_mono", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mono", 33))
        .checkpoint()
    )
    offsets = (
        ranged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_before",
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_before")
    )
    start_col = F.lit(start) if isinstance(start, int) else start
    local = F.col("_mono").bitwiseAND(F.lit(_LOW_BITS))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (start_col + F.col("_before") + local).cast("long"))
        .drop("_mono", "_part", "_before")
    )
