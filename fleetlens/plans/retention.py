"""Weekly check-log jobs on an existing log table: take-over, retention, archive and restore."""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import retention as rt
from fleetlens.operators.log_loads import take_over, week_growth
from fleetlens.session import run_dir
from fleetlens.sources.tables import read_table

LOG_COLUMNS = (
    "check_unit_id", "server_ip", "port", "db_name", "db_userid", "perm_select", "perm_insert",
    "perm_update", "perm_delete", "result_code", "error_code", "error_msg", "collapsed_time", "createdAt",
)


def bucket_by_week(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Lay ``check_results`` out by week as the new catalog table ``table``; every row with its week key, name and bound."""
    rt.create_weekly_log(spark, table, read_table(spark, tables_dir, "check_results"))
    return rt.bucket_by_week(spark.table(table).drop(*rt.PARTITIONS)).select(
        "check_unit_id", "server_ip", "port", "createdAt", "yearweek", "week_name", "bound"
    )


def compact_check_log(spark: SparkSession, table: str, landed: DataFrame) -> DataFrame:
    """Take landed results over into the log; per week its rows before, those taken over since, and after."""
    take_over(spark, table, landed)
    return week_growth(spark.table(table))


def expire_weeks(spark: SparkSession, table: str, as_of: datetime, keep_weeks: int = 1) -> DataFrame:
    return rt.expire_weeks(spark, table, as_of, keep_weeks)


def maintain_log(spark: SparkSession, table: str, as_of: datetime, keep_weeks: int = 1) -> DataFrame:
    """Statistics before clean-up, retention, and the name of next week's partition.

    If Spark fails to expire weeks, the message becomes every week's action
    and the job goes on.
    """
    stats = rt.week_stats(spark.table(table)).select("yearweek", "week_name", "row_count")
    stats = spark.createDataFrame(stats.collect(), "yearweek int, week_name string, row_count long")
    try:
        actions = rt.expire_weeks(spark, table, as_of, keep_weeks).select("yearweek", "action")
    except PySparkException as err:
        actions = stats.select("yearweek", F.lit(f"error: {err}").alias("action"))
    report = stats.join(actions, "yearweek", "left")
    nxt = rt.next_week(as_of)
    extra = spark.createDataFrame(
        [(nxt, f"p{nxt:06d}", 0, "next")], "yearweek int, week_name string, row_count long, action string"
    ).join(report.select("yearweek"), "yearweek", "left_anti")
    return report.unionByName(extra).orderBy("yearweek")


def archive_week(spark: SparkSession, table: str, yearweek: int) -> DataFrame:
    """Export one week to a new archive folder; the live log keeps its rows."""
    return rt.archive_week(spark, table, yearweek, f"{run_dir(spark, 'archive')}/p{int(yearweek):06d}")


def restore_week(spark: SparkSession, table: str, yearweek: int, archive_path: str) -> DataFrame:
    """Replace one week of the live log with its archive; returns the live log."""
    rt.restore_week(spark, table, yearweek, archive_path)
    return spark.table(table).select(*LOG_COLUMNS)


# What bucket_by_week returns, stated in SQL (ISO week-year and week).
BUCKET_BY_WEEK_SQL = """
SELECT check_unit_id, server_ip, port, createdAt,
       CAST(isoyear(createdAt) * 100 + week(createdAt) AS INTEGER) AS yearweek,
       'p' || CAST(isoyear(createdAt) * 100 + week(createdAt) AS VARCHAR) AS week_name,
       CAST(isoyear(createdAt) * 100 + week(createdAt) + 1 AS INTEGER) AS bound
FROM check_results
"""
