"""Derived inventory tables: processes, servers, endpoints, database instances.

All inputs are staging rows (``stage_inventory`` less constraint violations).
Text is compared ignoring case and trailing spaces, and "the greatest value"
means greatest by lower-cased value, then by value, as the source database
collation does.  Operators with a ``collation`` can ignore more, such as
accents.  Every grouping is a hash aggregate with map-side partial aggregation;
the only fan-out is the documented many-to-many pairing of application databases
with database servers of the same group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.aggs import ci_max, ci_min
from fleetlens.functions.ids import dense_ids
from fleetlens.functions.text import ci_key, trim_ws

from fleetlens.sources.tables import typed_check_log

# A decimal number as text, optionally signed.
_DECIMAL_RE = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _is(col: str, value: str):
    return ci_key(col) == value.lower()


def _long_name(col: str = "db_name"):
    """Name longer than 3 bytes in UTF-8 once trimmed."""
    return F.octet_length(trim_ws(F.col(col))) > 3


def process_rollup(staging: DataFrame, collation: str | None = None) -> DataFrame:
    """Per env, company and process: greatest and least app database name, row count."""
    ap = staging.filter(_is("usage_type", "ap") & _long_name() & (ci_key("db_type") != "if"))
    keys = [ci_key(c, collation).alias(f"_k_{c}") for c in ("env_type", "corp_id", "proc_detail", "proc_id")]
    g = ap.groupBy(*keys).agg(
        ci_max("env_type", collation).alias("env_type"),
        ci_max("corp_id", collation).alias("corp_id"),
        ci_max("proc_detail", collation).alias("proc_name"),
        ci_max("proc_id", collation).alias("proc_type"),
        ci_max("db_name", collation).alias("db_instance_name"),
        ci_min("db_name", collation).alias("_least"),
        F.count(F.lit(1)).cast("int").alias("db_instance_cnt"),
    )
    return g.select(
        "env_type",
        "corp_id",
        "proc_name",
        "proc_type",
        "db_instance_name",
        F.when(ci_key("_least", collation) == ci_key("db_instance_name", collation), F.lit("")).otherwise(F.col("_least")).alias(
            "db_instance_name_etc"
        ),
        "db_instance_cnt",
    )


def derive_servers(staging: DataFrame, collation: str | None = None) -> DataFrame:
    """One row per exact server_ip; each descriptive column its own greatest value."""
    return staging.groupBy("server_ip").agg(
        ci_max("hostname", collation).alias("hostname"),
        ci_max("corp_id", collation).alias("corp_id"),
        ci_max("env_type", collation).alias("env_type"),
        ci_max("role_type", collation).alias("role_type"),
        F.lit("Y").alias("status_cd"),
    )


def derive_server_ports(staging: DataFrame, collation: str | None = None) -> DataFrame:
    """One row per (server_ip, port), ids 1.. in (server_ip as text, port) order."""
    g = (
        staging.filter(F.col("port").isNotNull())
        .groupBy("server_ip", "port")
        .agg(
            ci_max("proc_id", collation).alias("proc_id"),
            ci_max("proc_detail", collation).alias("proc_detail"),
            ci_max("usage_type", collation).alias("usage_type"),
            F.max("check_yn").alias("stat_check_target_yn"),
        )
    )
    return dense_ids(g, ["server_ip", "port"], "server_port_id").select(
        "server_port_id", "server_ip", "port", "proc_id", "proc_detail", "usage_type", "stat_check_target_yn"
    )


APP_DB_COLUMNS = ("corp_id", "group_id", "db_name", "db_type", "env_type", "proc_id", "proc_detail")
# An application finds its databases on the database servers of the same environment, company and group.
DB_GROUP = ("_e", "_c", "_g")


def db_group() -> list[Column]:
    """The columns ``DB_GROUP`` of a staging or application database row."""
    return [ci_key(c).alias(k) for c, k in zip(("env_type", "corp_id", "group_id"), DB_GROUP)]


def app_rows(staging: DataFrame) -> DataFrame:
    """AP rows that name an application database: positive numeric group, long enough name."""
    g = trim_ws(F.col("group_id"))
    return staging.filter(_is("usage_type", "ap") & g.rlike(_DECIMAL_RE) & (g.cast("double") > 0) & _long_name())


def app_databases(staging: DataFrame, collation: str | None = None) -> DataFrame:
    """Distinct application database entries of AP rows with a positive numeric group."""
    keys = [ci_key(c, collation).alias(f"_k_{c}") for c in APP_DB_COLUMNS]
    return app_rows(staging).groupBy(*keys).agg(*[ci_max(c, collation).alias(c) for c in APP_DB_COLUMNS]).select(*APP_DB_COLUMNS)


def db_endpoints(staging: DataFrame) -> DataFrame:
    """Endpoint of every non-DEV DB row, with the group of applications it serves."""
    return staging.filter(_is("usage_type", "db") & (ci_key("env_type") != "dev")).select(*db_group(), "server_ip", "port")


MATCH_COLUMNS = ("db_instance_name", "db_instance_type", "server_ip", "port", "proc_id", "proc_detail", "corp_id")


def match_app_databases(staging: DataFrame) -> DataFrame:
    """Pair every app database with every non-DEV DB row of its env, company and group."""
    app = app_databases(staging).select(
        *db_group(),
        F.col("db_name").alias("db_instance_name"),
        F.when(F.coalesce(F.col("db_type"), F.lit("")) == "", F.lit("MAIN"))
        .otherwise(F.col("db_type"))
        .alias("db_instance_type"),
        "proc_id",
        "proc_detail",
        "corp_id",
    )
    return app.join(db_endpoints(staging), list(DB_GROUP)).select(*MATCH_COLUMNS)


def resolve_port_ids(log: DataFrame, ports: DataFrame) -> DataFrame:
    """Endpoint id of every distinct (server_ip, port) of the check log; NULL when unknown."""
    ends = typed_check_log(log).select("server_ip", "port").distinct()
    return ends.join(ports.select("server_ip", "port", "server_port_id"), ["server_ip", "port"], "left")


def derive_db_instances(staging: DataFrame, ports: DataFrame) -> DataFrame:
    """Matched app databases plus every DEV DB row (as MAIN), tied to endpoint ids."""
    dev = staging.filter(_is("usage_type", "db") & (ci_key("env_type") == "dev")).select(
        F.col("db_name").alias("db_instance_name"),
        F.lit("MAIN").alias("db_instance_type"),
        "server_ip",
        "port",
        "proc_id",
        "proc_detail",
        "corp_id",
    )
    rows = match_app_databases(staging).unionByName(dev)
    linked = rows.join(ports.select("server_ip", "port", "server_port_id"), ["server_ip", "port"], "left")
    ided = dense_ids(linked, [*MATCH_COLUMNS], "db_instance_id")
    return ided.select(
        "db_instance_id",
        "db_instance_name",
        "db_instance_type",
        "server_port_id",
        "proc_id",
        "proc_detail",
        "corp_id",
        F.lit("Y").alias("status_cd"),
    )


def server_list(servers: DataFrame, ports: DataFrame) -> DataFrame:
    """Endpoints with their server's details, by server_ip as text, proc_id, usage_type."""
    s = servers.select("server_ip", "corp_id", "hostname", "env_type", "role_type", "status_cd")
    return (
        ports.join(s, "server_ip")
        .select(
            "server_port_id",
            "server_ip",
            "corp_id",
            "hostname",
            "env_type",
            "proc_id",
            "usage_type",
            "role_type",
            "status_cd",
            "port",
            "proc_detail",
            "stat_check_target_yn",
        )
        .orderBy("server_ip", "proc_id", "usage_type")
    )


def db_instance_list(instances: DataFrame, ports: DataFrame, servers: DataFrame) -> DataFrame:
    """Instances with endpoint, env and role; by server_ip, then the endpoint's proc_id."""
    p = ports.select("server_port_id", "server_ip", "port", F.col("proc_id").alias("_port_proc_id"))
    s = servers.select("server_ip", "env_type", "role_type")
    return (
        instances.filter(F.col("server_port_id").isNotNull())
        .join(p, "server_port_id")
        .join(s, "server_ip")
        .orderBy("server_ip", "_port_proc_id")
        .select(
            "db_instance_name",
            F.col("db_instance_type").alias("db_type"),
            "corp_id",
            "proc_id",
            "proc_detail",
            "server_ip",
            "port",
            "env_type",
            "role_type",
        )
    )


def endpoint_last_checked(ports: DataFrame, log: DataFrame) -> DataFrame:
    """Each endpoint's latest check time and result code from the check log.

    The latest row per endpoint is a ``max`` over (createdAt, check_unit_id,
    result_code), aggregated map-side, so a hot endpoint costs no more than
    a cold one.
    """
    latest = (
        typed_check_log(log)
        .groupBy("server_ip", "port")
        .agg(F.max(F.struct("createdAt", "check_unit_id", "result_code")).alias("_m"))
    )
    return ports.select("server_port_id", "server_ip", "port").join(latest, ["server_ip", "port"], "left").select(
        "server_port_id",
        "server_ip",
        "port",
        F.col("_m.createdAt").alias("last_checked_at"),
        F.col("_m.result_code").alias("last_result_code"),
    )


