"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlens.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    For rows with whole texts this takes a fraction of the disk of
    ``checkpoint()``, which doesn't compress. It likewise survives the loss of
    executors and cuts the plan.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
