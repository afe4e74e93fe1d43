"""Takes landed check results over into the weekly log, each batch exactly once.

Streams and ingest runs land results in batches beside the log.  A take-over
first writes down, in the table ``<log>_loads``, which batches its load is made
of.  Then it writes the load, and last it marks the load as finished.  If it
stops anywhere in between, the next one writes the same load again from the
same batches, which replaces the half-written one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.retention import FIRST_LOAD, write_load

LOADS_SCHEMA = "load_id int, batch string, finished boolean"


def loads_table(table: str) -> str:
    """Name of the table that records which batches each load of ``table`` took over."""
    return f"{table}_loads"


def _record(spark: SparkSession, table: str, rows: DataFrame) -> None:
    rows.select("load_id", "batch", "finished").coalesce(1).write.insertInto(loads_table(table))


def _finish(spark: SparkSession, table: str, landed: DataFrame, load_id: int) -> None:
    own = spark.table(loads_table(table)).where((F.col("load_id") == load_id) & F.col("batch").isNotNull())
    write_load(spark, table, load_id, landed.join(own.select("batch"), "batch", "left_semi"))
    _record(spark, table, spark.createDataFrame([(load_id, None, True)], LOADS_SCHEMA))


def take_over(spark: SparkSession, table: str, landed: DataFrame) -> list[int]:
    """Add the rows of all batches that ``table`` doesn't have yet; returns the loads written.

    ``landed`` has the log's columns and ``batch``, a name that stays the
    same for as long as the batch exists; a batch is complete when it first
    appears.  One take-over runs at a time.  Only load numbers reach the driver.
    """
    spark.createDataFrame([], LOADS_SCHEMA).write.mode("ignore").saveAsTable(loads_table(table))
    loads = spark.table(loads_table(table))
    states = loads.groupBy("load_id").agg(F.bool_or("finished").alias("finished"))
    written = [row["load_id"] for row in states.where("not finished").orderBy("load_id").collect()]
    for load_id in written:
        _finish(spark, table, landed, load_id)

    new = landed.select("batch").distinct().join(loads.where("batch is not null"), "batch", "left_anti")
    last = spark.table(loads_table(table)).agg(F.max("load_id")).first()[0] or FIRST_LOAD
    planned = new.select(F.lit(last + 1).alias("load_id"), "batch", F.lit(False).alias("finished")).checkpoint()
    if not planned.isEmpty():
        _record(spark, table, planned)
        _finish(spark, table, landed, last + 1)
        written.append(last + 1)
    return written


def week_growth(log: DataFrame) -> DataFrame:
    """Per week: rows the log started with or had restored, rows taken over since, and all its rows."""
    first = F.col("load_id") == FIRST_LOAD
    return log.groupBy("yearweek").agg(
        F.count_if(first).alias("rows_before"), F.count_if(~first).alias("rows_taken"), F.count("*").alias("rows_after")
    )
