"""Posted TELNET and DB results, recorded continuously into the weekly log.

Results carry their arrival time, so nothing is late and no watermark is
needed.  They land partitioned by ISO week and micro-batch; a mark beside them
names each batch that is complete, and the weekly log takes those over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import ingest as ig
from fleetlens.sources.snapshots import read_written
from fleetlens.sources.tables import schema_of, table_rows
from fleetlens.streaming.sinks import write_batch


def _marks_path(log_path: str) -> str:
    return f"{log_path.rstrip('/')}_batches"


def record_stream(posts: DataFrame, log_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None):
    """Start the stream over ``posts`` (a streaming DataFrame of check_posts)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        screened = ig.screen_results(batch, "telnet").unionByName(ig.screen_results(batch, "db"))
        # Bodies are costly to parse, and both writes need them all.
        screened.persist()
        try:
            accepted, rejected = ig.accepted_and_rejected(screened)
            by_week = ig.with_yearweek(accepted).hint("rebalance", "yearweek")
            write_batch(by_week, log_path, batch_id, ("yearweek",))
            write_batch(rejected, quarantine_path, batch_id)
        finally:
            screened.unpersist()
        write_batch(batch.sparkSession.range(1), _marks_path(log_path), batch_id)

    writer = posts.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    cols = [*ig.RESULT_COLUMNS, "yearweek"]
    return spark.read.parquet(log_path).select(*cols)


def landed_results(spark: SparkSession, log_path: str) -> DataFrame:
    """Results of the complete batches as rows of the check log, with the name of their ``batch``.

    Empty as long as the stream hasn't finished a batch with results.
    """
    landed, marks = read_written(spark, log_path), read_written(spark, _marks_path(log_path))
    if landed is None or marks is None:
        return spark.createDataFrame([], schema_of("check_results").add("batch", "string"))
    complete = landed.join(marks.select("batch_id").distinct(), "batch_id", "left_semi")
    batch = F.concat(F.lit("stream-"), F.col("batch_id").cast("string")).alias("batch")
    return table_rows(complete, "check_results", batch)
