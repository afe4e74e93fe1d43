"""Run openings, assigned ids continuously in arrival order.

Ids continue from the largest check_runs id at the stream's first start.
Every micro-batch stores the last id it gave, and the next one goes on from
there, so ids never repeat or skip, whatever the batch cuts or restarts, and
a replayed batch gets the same ids again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import ingest as ig
from fleetlens.sources.snapshots import read_written
from fleetlens.streaming.sinks import write_batch


def _last_id_path(out: str, batch_id: int) -> str:
    """Where a batch's last id is; that of the table at the first start counts as batch -1."""
    return f"{out}_last_ids/{batch_id}"


def open_runs_stream(
    spark: SparkSession,
    posts: DataFrame,
    runs: DataFrame,
    out_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Start the stream; ``runs`` is the check_runs table at the first start."""
    start_path = _last_id_path(out_path, -1)
    if read_written(spark, start_path) is None:
        runs.agg(F.coalesce(F.max("check_unit_id"), F.lit(0)).cast("long").alias("last_id")).write.parquet(start_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        last_id = spark.read.parquet(_last_id_path(out_path, batch_id - 1)).first()["last_id"]
        opened, rejected = ig.open_check_runs(batch, last_id + 1)
        write_batch(opened, out_path, batch_id)
        write_batch(rejected, quarantine_path, batch_id)
        last = spark.createDataFrame([(last_id + opened.count(),)], "last_id long")
        last.write.mode("overwrite").parquet(_last_id_path(out_path, batch_id))

    writer = posts.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_runs(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).select(*ig.RUN_COLUMNS)
