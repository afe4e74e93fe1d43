"""What the check log tells about endpoints: failure rates, outages, causes and permissions.

An endpoint is a server address, taken as text, and a port number, which may
be NULL.  Posts that were retried repeat log rows, which changes no result.

Periods are found in two steps, as one server can hold a large part of the
log: changes of state within each endpoint and day first, then over the days
of an endpoint, of which one row each is left.  An endpoint that fails often
has as many changes as checks, so no window ever spans its whole log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.weeks import iso_yearweek, week_monday
from fleetlens.operators import inventory as inv
from fleetlens.sources.tables import typed_check_log

ENDPOINT = ("server_ip", "port")
ACCOUNT = (*ENDPOINT, "db_name", "db_userid")
PERMISSIONS = ("perm_select", "perm_insert", "perm_update", "perm_delete")
WEEK_SECONDS = 7 * 24 * 3600
NO_PORT = -1
#: Day of rows without a moment. They come before all others, as NULL would, but a join doesn't leave them out.
NO_DAY = "0001-01-01"


def _failed() -> Column:
    return ~F.col("result_code").eqNullSafe("1")


def failure_rates(log: DataFrame) -> DataFrame:
    """Per endpoint and week of a log with ``yearweek``: checks, failures, their share and the slowest check."""
    return (
        typed_check_log(log.drop("load_id").distinct())
        .groupBy(*ENDPOINT, "yearweek")
        .agg(
            F.count(F.lit(1)).alias("checks"),
            F.count_if(_failed()).alias("failed"),
            F.max("collapsed_time").alias("slowest_ms"),
        )
        .select(*ENDPOINT, "yearweek", "checks", "failed", (F.col("failed") / F.col("checks")).alias("failure_rate"), "slowest_ms")
    )


def failure_causes(log: DataFrame) -> DataFrame:
    """Failed checks per week, error code and message pattern, with what each cause affects.

    The pattern is the first line of the message with '#' for every number.
    ``is_new`` marks the first week in which the log has the cause.
    """
    first_line = F.regexp_extract(F.coalesce("error_msg", F.lit("")), r"\A[^\r\n]*", 0)
    cause = ("error_code", "cause")
    return (
        log.filter(_failed())
        .select(
            iso_yearweek("createdAt").alias("yearweek"),
            F.coalesce("error_code", F.lit("")).alias("error_code"),
            F.regexp_replace(first_line, "[0-9]+", "#").alias("cause"),
            "check_unit_id",
            F.struct(*ENDPOINT).alias("endpoint"),
            "createdAt",
        )
        .groupBy("yearweek", *cause)
        .agg(
            F.count_distinct("check_unit_id").alias("failed_runs"),
            F.count_distinct("endpoint").alias("endpoints"),
            F.min("createdAt").alias("first_seen"),
            F.max("createdAt").alias("last_seen"),
        )
        .withColumn("is_new", F.col("yearweek") == F.min("yearweek").over(Window.partitionBy(*cause)))
    )


def _periods(rows: DataFrame, keys: Sequence[str], flags: Sequence[str], *figures: Column, only: Column | None = None) -> DataFrame:
    """Longest periods in which a key's ``flags`` stay the same: ``state``, ``started_at``, ``ended_at`` and the figures of its rows.

    A flag holds at a moment when any row of the key has it then.  A period
    ends when the next one starts; the latest has no end.  ``only`` is a
    condition on ``state``: as each row finds the end of its period by itself,
    rows of other periods are left out before they are joined and grouped.

    Both sides of the join read the rows of ``stated``. Nothing that only one
    of them needs may be filtered below its windows, so that they share one exchange.
    """
    asked = F.lit(True) if only is None else only
    in_day = Window.partitionBy(*keys, "day").orderBy("createdAt")
    same_moment = in_day.rangeBetween(Window.currentRow, Window.currentRow)
    stated = (
        rows.withColumn("day", F.coalesce(F.to_date("createdAt"), F.lit(NO_DAY).cast("date")))
        .withColumn("state", F.struct(*[F.max(F.coalesce(f, F.lit(False))).over(same_moment).alias(f) for f in flags]))
        .withColumn("_change", F.when(F.col("state") != F.lag("state").over(in_day), F.col("createdAt")))
    )
    moment = F.struct("createdAt", "state")
    by_day = Window.partitionBy(*keys).orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*keys).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    overnight = F.when(~F.col("_morning").eqNullSafe(F.lag("_evening").over(by_day)), F.col("_opened"))
    days = (
        stated.groupBy(*keys, "day")
        .agg(
            F.min(moment).getField("createdAt").alias("_opened"),
            F.min(moment).getField("state").alias("_morning"),
            F.max(moment).getField("state").alias("_evening"),
            F.min("_change").alias("_first"),
            F.max("_change").alias("_last"),
            F.bool_or(asked).alias("_asked"),
        )
        .withColumn("_overnight", overnight)
        .withColumn("_before", F.coalesce("_overnight", F.last(F.coalesce("_last", "_overnight"), ignorenulls=True).over(earlier)))
        .withColumn("_later", F.last(F.coalesce("_overnight", "_first"), ignorenulls=True).over(later))
        .filter("_asked")
        .select(*keys, "day", "_before", "_later")
    )
    return (
        stated.withColumn("_since", F.max("_change").over(in_day))
        .withColumn("_until", F.expr("lead(_change) IGNORE NULLS").over(in_day))
        .filter(asked & F.col("createdAt").isNotNull())
        .join(days, [*keys, "day"])
        .withColumn("started_at", F.coalesce("_since", "_before"))
        # A period that goes on from a row without a moment has no start and ends on a later day.
        .withColumn("ended_at", F.coalesce(F.when(F.col("started_at").isNotNull(), F.col("_until")), "_later"))
        .groupBy(*keys, "started_at", "state")
        .agg(F.min("ended_at").alias("ended_at"), *figures)
    )


def _with_port_key(log: DataFrame) -> DataFrame:
    return typed_check_log(log).withColumn("port", F.coalesce("port", F.lit(NO_PORT)))


def _port() -> Column:
    return F.nullif(F.col("port"), F.lit(NO_PORT)).alias("port")


def endpoint_outages(log: DataFrame) -> DataFrame:
    """Every period in which an endpoint was down: no check at any moment of it succeeded.

    ``recovered_at`` is the next moment with a successful check, NULL when
    there is none; ``failed_runs`` counts the check runs that found it down.
    """
    rows = _with_port_key(log).select(*ENDPOINT, "createdAt", "check_unit_id", (~_failed()).alias("up"))
    figures = F.max("createdAt").alias("last_failed_at"), F.count_distinct("check_unit_id").alias("failed_runs")
    return _periods(rows, ENDPOINT, ["up"], *figures, only=~F.col("state.up")).select(
        "server_ip", _port(), "started_at", "last_failed_at", F.col("ended_at").alias("recovered_at"), "failed_runs"
    )


def _running_sum(steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``total``, the sum of ``step`` up to each row's moment ``at``, and ``next_at``: first over the days, then within each."""
    steps = steps.withColumn("day", F.to_date("at"))
    days = steps.groupBy(*keys, "day").agg(F.sum("step").alias("_sum"), F.min("at").alias("_first"))
    by_day, in_day = Window.partitionBy(*keys).orderBy("day"), Window.partitionBy(*keys, "day").orderBy("at")
    earlier = F.sum("_sum").over(by_day) - F.col("_sum")
    others = days.select(*keys, "day", earlier.alias("_earlier"), F.lead("_first").over(by_day).alias("_later"))
    inside = steps.withColumn("_inside", F.sum("step").over(in_day)).withColumn("_next", F.lead("at").over(in_day))
    return inside.join(others, [*keys, "day"]).select(
        *keys, "at", (F.col("_earlier") + F.col("_inside")).alias("total"), F.coalesce("_next", "_later").alias("next_at")
    )


def database_outages(log: DataFrame, staging: DataFrame) -> DataFrame:
    """Every period in which an application database had no working endpoint, standby servers considered.

    An endpoint counts as up outside its outages, also if it was never
    checked. ``endpoints`` is the number that serve the database, and
    ``restored_at`` is NULL while none has come back. All databases of one
    environment, company and group share their endpoints, so periods are found
    once for each such group: where as many endpoints are down as it has.
    """
    group = list(inv.DB_GROUP)
    databases = inv.app_databases(staging).select("*", *inv.db_group())
    ends = inv.db_endpoints(staging).withColumn("port", F.coalesce("port", F.lit(NO_PORT))).distinct()
    ends = ends.join(databases.select(*group).distinct(), group, "left_semi")
    sizes = ends.groupBy(*group).agg(F.count("*").alias("endpoints"))

    checks = _with_port_key(log).join(ends.select(*ENDPOINT).distinct(), list(ENDPOINT), "left_semi")
    outages = endpoint_outages(checks).withColumn("port", F.coalesce("port", F.lit(NO_PORT)))
    bounds = F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(1).alias("step")), F.struct(F.col("recovered_at").alias("at"), F.lit(-1).alias("step"))
    )
    steps = outages.join(ends, list(ENDPOINT)).select(*group, F.inline(bounds)).where("at IS NOT NULL")
    steps = steps.groupBy(*group, "at").agg(F.sum("step").alias("step"))
    # While all endpoints are down, the next step can only be that one comes back.
    periods = _running_sum(steps, group).join(sizes, group).where("total = endpoints")
    return databases.join(periods, group).select(*inv.APP_DB_COLUMNS, "endpoints", F.col("at").alias("lost_at"), F.col("next_at").alias("restored_at"))


def permission_history(log: DataFrame) -> DataFrame:
    """Periods in which a database account held the same four permissions.

    Only successful logins tell anything; a permission is held at a moment
    when any login then had it.  ``valid_to`` is the start of the account's
    next period, NULL for the latest.
    """
    logins = _with_port_key(log).filter(~_failed() & F.col("db_name").isNotNull() & F.col("db_userid").isNotNull())
    rows = logins.select(*ACCOUNT, "createdAt", *PERMISSIONS).distinct()
    return _periods(rows, ACCOUNT, PERMISSIONS).select(
        "server_ip", _port(), "db_name", "db_userid", F.col("started_at").alias("valid_from"), F.col("ended_at").alias("valid_to"), "state.*"
    )


def availability(log: DataFrame, outages: DataFrame, ports: DataFrame, servers: DataFrame) -> DataFrame:
    """Weekly availability of checked inventory endpoints: of all, per company and per environment of each.

    An outage without recovery lasts to the end of the log.  Weeks are those
    with log rows.  Groups enter every week with their number of endpoints
    and no down time, outages with their down time and no endpoint, so one
    rollup gives all three levels.
    """
    checked = typed_check_log(log).select(*ENDPOINT).distinct()
    endpoints = ports.select(*ENDPOINT).join(checked, list(ENDPOINT), "left_semi").join(
        servers.select("server_ip", "corp_id", "env_type"), "server_ip"
    )
    weeks = log.select(week_monday("createdAt").cast("timestamp_ntz").alias("week")).distinct()
    groups = endpoints.groupBy("corp_id", "env_type").agg(F.count(F.lit(1)).alias("endpoints")).select(
        F.explode(weeks.agg(F.collect_list("week")).scalar()).alias("week"),
        "corp_id",
        "env_type",
        "endpoints",
        F.lit(0.0).alias("down_seconds"),
    )
    ended = F.coalesce("recovered_at", log.agg(F.max("createdAt")).scalar())
    one_week = F.expr("INTERVAL 7 DAYS")
    down = (
        outages.filter("server_ip IS NOT NULL AND port IS NOT NULL")
        .withColumn("_end", ended)
        .withColumn("week", F.explode(F.sequence(week_monday("started_at"), week_monday("_end"), one_week).cast("array<timestamp_ntz>")))
        .withColumn("_from", F.greatest("started_at", "week"))
        .withColumn("_to", F.least(F.col("_end"), F.col("week") + one_week))
        .join(weeks, "week", "left_semi")
        .join(endpoints, list(ENDPOINT))
        .select(
            "week",
            "corp_id",
            "env_type",
            F.lit(0).cast("long").alias("endpoints"),
            (F.timestamp_diff("MICROSECOND", "_from", "_to") / 1e6).alias("down_seconds"),
        )
    )
    level = {0: "env", 1: "corp", 3: "all"}
    named = F.create_map(*[F.lit(x) for pair in level.items() for x in pair])
    return (
        groups.unionByName(down)
        .rollup("week", "corp_id", "env_type")
        .agg(F.grouping_id().cast("int").alias("_level"), F.sum("endpoints").alias("endpoints"), F.sum("down_seconds").alias("down_seconds"))
        .filter(F.col("_level").isin(*level))
        .select(
            iso_yearweek("week").alias("yearweek"),
            named[F.col("_level")].alias("level"),
            "corp_id",
            "env_type",
            "endpoints",
            "down_seconds",
            (1 - F.col("down_seconds") / (F.col("endpoints") * WEEK_SECONDS)).alias("availability"),
        )
    )


def response_times(log: DataFrame, ports: DataFrame, servers: DataFrame) -> DataFrame:
    """Weekly response times of successful checks of inventory endpoints: of all, per company and per environment of each.

    A percentile is the least time that so many of the group's checks don't
    exceed.  Checks with a database name are logins, the others TELNET.
    """
    endpoints = ports.select(*ENDPOINT).distinct().join(servers.select("server_ip", "corp_id", "env_type"), "server_ip")
    timed = log.drop("load_id").distinct().filter(~_failed() & F.col("collapsed_time").isNotNull())
    checks = typed_check_log(timed).join(endpoints, list(ENDPOINT)).select(
        iso_yearweek("createdAt").alias("yearweek"),
        F.when(F.col("db_name").isNull(), "TELNET").otherwise("DB_CONN").alias("check_method"),
        "corp_id",
        "env_type",
        "collapsed_time",
    )
    whole = ["yearweek", "check_method"]
    level = F.grouping_id().alias("_level")
    points = [F.expr(f"percentile_disc({p / 100}) WITHIN GROUP (ORDER BY collapsed_time)").cast("int").alias(f"p{p}_ms") for p in (50, 95, 99)]
    return (
        checks.groupingSets([whole, [*whole, "corp_id"], [*whole, "corp_id", "env_type"]], *whole, "corp_id", "env_type")
        .agg(level, F.count("*").alias("checks"), *points)
        .select(
            "yearweek",
            F.when(F.col("_level") == 3, "all").when(F.col("_level") == 1, "corp").otherwise("env").alias("level"),
            "corp_id",
            "env_type",
            "check_method",
            "checks",
            *[f"p{p}_ms" for p in (50, 95, 99)],
        )
    )
