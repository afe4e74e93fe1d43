"""Streaming jobs over folders of posted bodies and code events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.tables import schema_of
from fleetlens.streaming import check_results, code_verification, open_runs
from fleetlens.streaming.sinks import read_output


def _stream(spark: SparkSession, table: str, source_dir: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema_of(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def stream_check_results(
    spark: SparkSession, posts_dir: str, out_root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Run the result stream until the folder is drained; return the weekly log."""
    q = check_results.record_stream(
        _stream(spark, "check_posts", posts_dir, files_per_batch),
        f"{out_root}/check_log",
        f"{out_root}/rejected_posts",
        f"{out_root}/_checkpoints/check_results",
    )
    q.awaitTermination()
    return check_results.read_log(spark, f"{out_root}/check_log")


def stream_open_check_runs(
    spark: SparkSession, posts_dir: str, runs: DataFrame, out_root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Run the run-opening stream until the folder is drained; return opened runs."""
    q = open_runs.open_runs_stream(
        spark,
        _stream(spark, "check_posts", posts_dir, files_per_batch),
        runs,
        f"{out_root}/check_runs",
        f"{out_root}/rejected_runs",
        f"{out_root}/_checkpoints/open_runs",
    )
    q.awaitTermination()
    return open_runs.read_runs(spark, f"{out_root}/check_runs")


def verify_code_events(
    spark: SparkSession, events_dir: str, out_root: str, files_per_batch: int | None = None, valid_seconds: int | None = None
) -> DataFrame:
    """Run the verification stream until the folder is drained; return verdicts.

    Codes expire after ``valid_seconds``, or never.
    """
    q = code_verification.verify_stream(
        _stream(spark, "code_events", events_dir, files_per_batch),
        f"{out_root}/verdicts",
        f"{out_root}/_checkpoints/verify",
        valid_seconds=valid_seconds,
    )
    q.awaitTermination()
    return read_output(spark, f"{out_root}/verdicts").select("seq", "email", "code", "verified")
