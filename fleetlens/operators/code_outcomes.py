"""What became of every e-mailed verification code."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds for which the mail promises that a code works.
CODE_SECONDS = 600
#: Events of one address that a window sorts at a time.
BUCKET_EVENTS = 100_000


def code_outcomes(events: DataFrame, valid_seconds: int = CODE_SECONDS, bucket_events: int = BUCKET_EVENTS) -> DataFrame:
    """One row per issued code: (seq, email, issued_at, outcome, used_seq, failed_tries).

    A code's tries are the address's tries up to its next code. It is 'used'
    by the first right try in time, else 'replaced' if the next code came in
    time, 'open' if it may still be used at the table's latest moment, or
    'expired'.

    Events are numbered, so an address with very many of them is cut into
    buckets of numbers. Windows work within a bucket and take the codes
    issued before and after it from a summary of the buckets.
    """
    in_time = F.make_dt_interval(secs=F.lit(valid_seconds))
    issued = F.when(F.col("action") == "issue", F.struct("seq", "ts", "code"))
    cut = events.withColumn("_bucket", F.floor(F.col("seq") / bucket_events))
    across = Window.partitionBy("email").orderBy("_bucket")
    ends = cut.groupBy("email", "_bucket").agg(F.min(issued).alias("_first"), F.max(issued).alias("_last"))
    around = ends.select(
        "email",
        "_bucket",
        F.last("_last", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.first("_first", ignorenulls=True).over(across.rowsBetween(1, Window.unboundedFollowing)).alias("_after"),
    )
    by_seq = Window.partitionBy("email", "_bucket").orderBy("seq")
    placed = cut.join(around, ["email", "_bucket"]).withColumns(
        {
            "_own": F.coalesce(F.last(issued, ignorenulls=True).over(by_seq.rowsBetween(Window.unboundedPreceding, 0)), "_before"),
            "_next": F.coalesce(F.first(issued, ignorenulls=True).over(by_seq.rowsBetween(1, Window.unboundedFollowing)), "_after"),
        }
    )
    tries = placed.filter((F.col("action") == "verify") & F.col("_own").isNotNull()).select(
        F.col("_own.seq").alias("issue_seq"),
        F.col("seq").alias("try_seq"),
        ((F.col("code") == F.col("_own.code")) & (F.col("ts") <= F.col("_own.ts") + in_time)).alias("right"),
    )
    used = tries.filter("right").groupBy("issue_seq").agg(F.min("try_seq").alias("used_seq"))
    failed = (
        tries.join(used, "issue_seq", "left")
        .filter(F.col("used_seq").isNull() | (F.col("try_seq") < F.col("used_seq")))
        .groupBy("issue_seq")
        .agg(F.count("*").alias("failed_tries"))
    )
    latest = events.agg(F.max("ts")).scalar()
    last_moment = F.col("issued_at") + in_time
    codes = placed.filter(F.col("action") == "issue").select(
        "seq", "email", F.col("ts").alias("issued_at"), F.col("_next.ts").alias("_next_at"), F.col("seq").alias("issue_seq")
    )
    return codes.join(used, "issue_seq", "left").join(failed, "issue_seq", "left").select(
        "seq",
        "email",
        "issued_at",
        F.when(F.col("used_seq").isNotNull(), "used")
        .when(F.col("_next_at") <= last_moment, "replaced")
        .when(latest <= last_moment, "open")
        .otherwise("expired")
        .alias("outcome"),
        "used_seq",
        F.coalesce("failed_tries", F.lit(0).cast("long")).alias("failed_tries"),
    )
