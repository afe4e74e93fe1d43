"""The weekly check log: layout, loads, statistics, retention, archive.

The log is one catalog table, partitioned by the load that brought the rows
in and by ``yearweek`` (ISO week-year * 100 + ISO week).  Within a week rows
are stored by run, so a reader that asks for a range of run ids skips the
other files.  A load only ever writes its own partitions: running it again
replaces what it wrote before and touches nothing else.  Retention drops the
partitions of whole weeks, and Spark removes their files.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.weeks import iso_yearweek, week_monday, week_name

#: The load that a log starts with; restored weeks belong to it as well.
FIRST_LOAD = 0
PARTITIONS = ("load_id", "yearweek")


def bucket_by_week(log: DataFrame) -> DataFrame:
    """Add yearweek, week_name ('p' + yearweek) and bound (yearweek + 1)."""
    return (
        log.withColumn("yearweek", iso_yearweek("createdAt"))
        .withColumn("week_name", week_name("yearweek"))
        .withColumn("bound", (F.col("yearweek") + 1).cast("int"))
    )


def write_load(spark: SparkSession, table: str, load_id: int, rows: DataFrame) -> None:
    """Make ``rows`` the whole content of one load; other loads stay as they are.

    Each task writes a range of runs of one week or of a few, so files are few
    and their run ids don't overlap.  The hash splits a run with very many rows.
    """
    columns = [c for c in spark.table(table).columns if c not in PARTITIONS]
    order = ["yearweek", "check_unit_id", F.xxhash64(*columns)]
    by_run = rows.select(*columns).withColumn("yearweek", iso_yearweek("createdAt"))
    by_run = by_run.repartitionByRange(*order).sortWithinPartitions("yearweek", "check_unit_id")
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (load_id={int(load_id)}, yearweek) SELECT * FROM {{rows}}", rows=by_run)


def create_weekly_log(spark: SparkSession, table: str, log: DataFrame) -> None:
    """Write the log as a new catalog table."""
    empty = log.limit(0).withColumns({"load_id": F.lit(FIRST_LOAD), "yearweek": F.lit(0)})
    empty.write.partitionBy(*PARTITIONS).saveAsTable(table)
    write_load(spark, table, FIRST_LOAD, log)


def week_stats(stored: DataFrame) -> DataFrame:
    """Per week: name, bound, rows, bytes of the files holding it, MB (2 decimals).

    ``stored`` is the log read from its weekly files; sizes come from each
    file's metadata, counted once per file.
    """
    per_file = stored.select("yearweek", F.col("_metadata.file_path").alias("_f"), F.col("_metadata.file_size").alias("_s")).groupBy(
        "yearweek", "_f"
    ).agg(F.count(F.lit(1)).alias("_n"), F.max("_s").alias("_s"))
    return (
        per_file.groupBy("yearweek")
        .agg(F.sum("_n").cast("long").alias("row_count"), F.sum("_s").cast("long").alias("bytes"))
        .select(
            F.col("yearweek").cast("int").alias("yearweek"),
            week_name("yearweek").alias("week_name"),
            (F.col("yearweek") + 1).cast("int").alias("bound"),
            "row_count",
            "bytes",
            F.round(F.col("bytes") / 1048576, 2).cast("double").alias("mb"),
        )
        .orderBy("yearweek")
    )


def iso_monday(d: date) -> date:
    return d - timedelta(days=d.weekday())


def yearweek_of(d: date) -> int:
    y, w, _ = d.isocalendar()
    return y * 100 + w


def retention_plan(weeks: DataFrame, as_of: datetime, keep_weeks: int = 1) -> DataFrame:
    """Per week present: action 'dropped' when it lies more than keep_weeks + 1
    real weeks before the week of ``as_of``, else 'kept'.

    ``weeks`` has yearweek, a sample ``createdAt`` of that week (any) and
    row_count.
    """
    this_monday = iso_monday(as_of.date())
    age = F.datediff(F.lit(this_monday), F.col("_monday")) / 7
    return weeks.withColumn("_monday", week_monday("createdAt")).select(
        "yearweek",
        F.when(age > keep_weeks + 1, "dropped").otherwise("kept").alias("action"),
        "row_count",
    )


def weeks_present(log: DataFrame) -> DataFrame:
    """(yearweek, createdAt of one row, row_count) per week of the log."""
    return log.groupBy("yearweek").agg(F.min("createdAt").alias("createdAt"), F.count(F.lit(1)).alias("row_count"))


def _loads_of_week(spark: SparkSession, table: str, yearweek: int) -> list[int]:
    """The loads that have rows of a week."""
    found = spark.sql(f"SHOW PARTITIONS {table} PARTITION (yearweek={int(yearweek)})").collect()
    return [int(row[0].split("/")[0].removeprefix("load_id=")) for row in found]


def _drop_week(spark: SparkSession, table: str, yearweek: int, keep_load: int | None = None) -> None:
    for load_id in _loads_of_week(spark, table, yearweek):
        if load_id != keep_load:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (load_id={load_id}, yearweek={int(yearweek)})")


def drop_weeks(spark: SparkSession, table: str, yearweeks: list[int]) -> None:
    """Remove whole weeks from the catalog table."""
    for yw in yearweeks:
        _drop_week(spark, table, yw)


def expire_weeks(spark: SparkSession, table: str, as_of: datetime, keep_weeks: int = 1) -> DataFrame:
    """Drop weeks older than the window from ``table``; report every week's action.

    Only the short list of dropped week keys reaches the driver.
    """
    report = retention_plan(weeks_present(spark.table(table)), as_of, keep_weeks)
    rows = report.collect()
    drop_weeks(spark, table, [r["yearweek"] for r in rows if r["action"] == "dropped"])
    return spark.createDataFrame(
        [(r["yearweek"], r["action"], r["row_count"]) for r in rows], "yearweek int, action string, row_count long"
    )


def next_week(as_of: datetime) -> int:
    """Key of the ISO week containing ``as_of`` + 7 days."""
    return yearweek_of((as_of + timedelta(days=7)).date())


def archive_week(spark: SparkSession, table: str, yearweek: int, path: str) -> DataFrame:
    """Write one week of ``table`` to ``path`` (a pruned scan); the table is unchanged."""
    week = spark.table(table).filter(F.col("yearweek") == int(yearweek)).drop(*PARTITIONS)
    week.write.mode("errorifexists").parquet(path)
    return spark.read.schema(week.schema).parquet(path)


def restore_week(spark: SparkSession, table: str, yearweek: int, path: str) -> None:
    """Replace week ``yearweek`` of ``table`` with the archive at ``path``; other weeks untouched.

    Archiving and restoring a week also brings the rows of its many small
    loads together in a few files.
    """
    columns = [c for c in spark.table(table).columns if c not in PARTITIONS]
    archived = spark.read.schema(spark.table(table).select(*columns).schema).parquet(path)
    by_run = archived.repartitionByRange("check_unit_id", F.xxhash64(*columns)).sortWithinPartitions("check_unit_id")
    spark.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION (load_id={FIRST_LOAD}, yearweek={int(yearweek)}) SELECT * FROM {{rows}}", rows=by_run
    )
    _drop_week(spark, table, yearweek, keep_load=FIRST_LOAD)
