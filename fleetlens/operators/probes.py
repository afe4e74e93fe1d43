"""Reachability reports from recorded TCP and database probe outcomes.

Live probing is outside Spark's job; probes are recorded elsewhere and these
operators report the latest outcome per target.  The latest probe per key
is a ``max`` over (probed_at, probe_id, ...), aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import trim_ws

DEFAULT_DB_PORT = 1433


def _latest(probes: DataFrame, keys: list) -> DataFrame:
    return probes.groupBy(*keys).agg(
        F.max(F.struct("probed_at", "probe_id", "probe_kind", "tcp_status", "db_connected", "version", "error")).alias("_p")
    )


def reachability_report(targets: DataFrame, probes: DataFrame) -> DataFrame:
    """Latest probe outcome per (server_ip, port) target, or 'unchecked'."""
    p = probes.select(
        trim_ws("host").alias("server_ip"),
        F.when((F.col("probe_kind") == "db") & F.col("port").isNull(), F.lit(DEFAULT_DB_PORT))
        .otherwise(F.col("port"))
        .alias("port"),
        "probed_at", "probe_id", "probe_kind", "tcp_status", "db_connected", "version", "error",
    )
    latest = _latest(p, ["server_ip", "port"])
    j = targets.select("server_ip", "port").join(latest, ["server_ip", "port"], "left")
    kind = F.col("_p.probe_kind")
    status = (
        F.when(F.col("_p").isNull(), "unchecked")
        .when(kind == "tcp", F.col("_p.tcp_status"))
        .when(F.coalesce(F.col("_p.db_connected"), F.lit(False)), "connected")
        .otherwise("error")
    )
    detail = (
        F.when(status == "connected", F.col("_p.version"))
        .when(status.isin("error", "timeout"), F.col("_p.error"))
    )
    return j.select("server_ip", "port", kind.alias("probe_kind"), status.alias("status"), detail.alias("detail"))


def server_status_report(hosts: DataFrame, probes: DataFrame) -> DataFrame:
    """Latest database-login outcome per host of a host list."""
    db = probes.filter(F.col("probe_kind") == "db").select(
        trim_ws("host").alias("host"), "probed_at", "probe_id", "probe_kind", "tcp_status", "db_connected", "version", "error"
    )
    latest = _latest(db, ["host"])
    j = hosts.select("host").distinct().join(latest, "host", "left")
    status = (
        F.when(F.col("_p").isNull(), "unchecked")
        .when(F.coalesce(F.col("_p.db_connected"), F.lit(False)), "connected")
        .otherwise("error")
    )
    return j.select(
        "host",
        status.alias("status"),
        F.when(status == "connected", F.col("_p.version")).alias("version"),
        F.when(status == "error", F.col("_p.error")).alias("error"),
    )
