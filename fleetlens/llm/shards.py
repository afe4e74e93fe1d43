"""Shards of nearly equal bytes by histogram sort.

Rows are ordered by a hash of their text, then by a hash of their id, so that
equal texts lie side by side. The splitters between shards are found by
counting: the exact bytes below many candidate boundaries are summed over all
partitions, and only the intervals around the wanted positions are probed
again, ever finer, until each splitter is close enough. Then every row knows
its shard, and the rows move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Probes of one interval: each round splits it in so many equal parts.
PROBE_BITS = 12
#: A splitter may be off by this share of a shard's bytes.
TOLERANCE = 0.001
#: It may be off by this share to leave a group of equal texts whole; a larger group is cut.
GROUP_TOLERANCE = 0.02
#: Rows that one task numbers at a time.
ROWS_PER_BLOCK = 100_000

_KEY_BITS = 128
#: The first bits of a key are the text's: rows that have them in common are copies.
_TEXT_BITS = 64


def _size(text: str) -> Column:
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + 1


def _signed(value: int) -> int:
    return value - (1 << 63)


def _below(high: Column, low: Column, key: int) -> Column:
    """Whether a row's 128-bit key is below ``key``; both halves are signed longs."""
    top, rest = _signed(key >> 64), _signed(key & ((1 << 64) - 1))
    return (high < F.lit(top)) | ((high == F.lit(top)) & (low < F.lit(rest)))


def _digits(high: Column, low: Column, done: int) -> Column:
    """The next ``PROBE_BITS`` bits of the key after the first ``done``; a round doesn't cross the halves."""
    half, used = (high, done) if done < 64 else (low, done - 64)
    width = min(PROBE_BITS, 64 - used)
    unsigned = half.bitwiseXOR(F.lit(-(1 << 63)))
    return F.shiftrightunsigned(unsigned, 64 - used - width).bitwiseAND(F.lit((1 << width) - 1))


def find_splitters(keys: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Boundaries of ``shards`` ranges of nearly equal ``size``.

    ``keys`` has the columns ``high``, ``low`` and ``size``. A range ends within
    ``tolerance`` of a shard's bytes of its ideal place, or at the nearest row
    where rows are larger than that. Where a group of equal texts lies across
    that place, the range ends before or after it if it may be off so far.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    allowed = tolerance * total / shards
    found: dict[int, int] = {}
    # Splitter -> the start of its interval and the bytes below that.
    open_ = {k: (0, 0) for k in range(1, shards)}
    done = 0
    while open_ and done < _KEY_BITS:
        width = min(PROBE_BITS, 64 - done % 64)
        starts = sorted({start for start, _ in open_.values()})
        span = 1 << (_KEY_BITS - done)
        if done:
            interval = F.coalesce(
                *(F.when(~_below(F.col("high"), F.col("low"), start) & (_below(F.col("high"), F.col("low"), start + span) if start + span < 1 << _KEY_BITS else F.lit(True)), F.lit(i)) for i, start in enumerate(starts))
            )
        else:
            interval = F.lit(0)
        counted = (
            keys.select(interval.alias("interval"), _digits(F.col("high"), F.col("low"), done).alias("bin"), "size")
            .where("interval is not null")
            .groupBy("interval", "bin")
            .agg(F.sum("size").alias("bytes"))
            .collect()
        )
        bins: dict[int, list[tuple[int, int]]] = {}
        for row in sorted(counted, key=lambda r: (r["interval"], r["bin"])):
            bins.setdefault(starts[row["interval"]], []).append((row["bin"], row["bytes"]))
        done += width
        step = 1 << (_KEY_BITS - done)
        for k, (start, before) in list(open_.items()):
            wanted = total * k / shards
            place, below = start, before
            for number, held in bins.get(start, []):
                place = start + number * step
                if below + held >= wanted:
                    break
                below += held
            else:
                held = 0
            above = below + held - wanted
            off = GROUP_TOLERANCE * total / shards if done == _TEXT_BITS else allowed
            if min(wanted - below, above) <= off or done == _KEY_BITS:
                found[k] = place if wanted - below <= above else place + step
                del open_[k]
            else:
                open_[k] = (place, below)
    return [found[k] for k in range(1, shards)]


def shard_documents(docs: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, a row's place in its shard from 0 without gaps.

    A row's size is its text's UTF-8 bytes plus 1; null texts have no bytes.
    Copies of a text share a shard unless they are too large a part of it;
    rows that are equal in id and text stay together. Shards may be empty when
    rows are few. Columns already called ``size``, ``shard`` or ``slot`` are
    replaced; all others move along.
    """
    high = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    low = F.xxhash64(F.lit("row"), F.col(doc_id).cast("string"))
    keys = docs.select(high.alias("high"), low.alias("low"), _size(text).alias("size")).checkpoint()
    splitters = find_splitters(keys, shards)
    whole = 1 << _KEY_BITS
    shard = sum((F.when(_below(high, low, key) if key < whole else F.lit(True), 0).otherwise(1) for key in splitters), F.lit(0))
    placed = docs.withColumns({"size": _size(text), "shard": shard.cast("int")})

    # The slot is the row's place in a block plus the rows of the shard's earlier blocks.
    blocks = max(1, keys.count() // (shards * ROWS_PER_BLOCK))
    blocks = max(blocks, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    block = F.pmod(low, F.lit(blocks)).cast("int")
    counts = (
        keys.select(sum((F.when(_below(F.col("high"), F.col("low"), key) if key < whole else F.lit(True), 0).otherwise(1) for key in splitters), F.lit(0)).alias("_shard"), F.pmod("low", F.lit(blocks)).cast("int").alias("_block"))
        .groupBy("_shard", "_block")
        .count()
        .withColumn("_before", F.sum("count").over(Window.partitionBy("_shard").orderBy("_block")) - F.col("count"))
        .select("_shard", "_block", "_before")
    )
    numbered = placed.withColumn("_block", block).withColumn(
        "_place", F.row_number().over(Window.partitionBy("shard", "_block").orderBy(F.col(doc_id), high)) - 1
    )
    return (
        numbered.join(counts, (F.col("shard") == F.col("_shard")) & (numbered["_block"] == counts["_block"]))
        .withColumn("slot", F.col("_before") + F.col("_place"))
        .drop("_shard", "_block", "_before", "_place")
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place all documents in eight shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    # The text itself need not move for this report.
    return shard_documents(docs.withColumn("text_crc32", crc)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
