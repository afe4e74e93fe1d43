"""Connectivity-check history: which runs a viewer sees and what they show.

A run is visible to a viewer when it was started from the caller's address
or from the viewer's registered PC address.  Reports join visible runs to
their results and to the inventory.  Joins go from the small side (runs)
to the large one (results) on ``check_unit_id``, so a hot PC address or a
hot server never concentrates the check log in one task; the inventory
dimensions are small and AQE broadcasts them after measuring them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import ci_key, strip_v4_mapped
from fleetlens.sources.tables import typed_check_log

TELNET = "TELNET"
DB_CONN = "DB_CONN"
RUN_COLUMNS = ("check_unit_id", "yyyymmdd", "hhmmss", "pc_ip", "check_method", "createdAt")


def _method_is(method: str) -> Column:
    return ci_key("check_method") == method.lower()


def viewer_addresses(members: DataFrame, userid: str, client_ip: str) -> DataFrame:
    """(ip) values a viewer's runs come from: the caller's and the registered one.

    The caller's address loses one leading ``::ffff:``; the member's stored
    address is used as stored.  Trailing spaces are ignored.
    """
    spark = members.sparkSession
    caller = spark.createDataFrame([(client_ip,)], "ip string").select(F.rtrim(strip_v4_mapped("ip")).alias("ip"))
    own = members.filter(ci_key("userid") == ci_key(F.lit(userid))).select(F.rtrim("user_pc_ip").alias("ip"))
    return caller.unionByName(own).filter(F.col("ip").isNotNull()).distinct()


def visible_runs(runs: DataFrame, members: DataFrame, userid: str, client_ip: str) -> DataFrame:
    """Runs started from the caller's address or the viewer's registered one; each once."""
    ips = viewer_addresses(members, userid, client_ip)
    return runs.join(ips, F.rtrim(runs["pc_ip"]) == ips["ip"], "left_semi")


def results_near(log: DataFrame, runs: DataFrame) -> DataFrame:
    """The part of the log from the least to the greatest id of ``runs``.

    Ids rise with time, so on a log stored by run a report over a day or one
    viewer reads only the files that can hold its results.  Two numbers reach
    the driver; as literals they become filters of the scan.
    """
    least, greatest = runs.agg(F.min("check_unit_id"), F.max("check_unit_id")).first()
    if least is None:
        return log.limit(0)
    return log.filter(F.col("check_unit_id").between(least, greatest))


def member_addresses(members: DataFrame) -> DataFrame:
    """(userid, viewer_ip): the stored address and the one without ``::ffff:``, no trailing spaces."""
    both = F.array_distinct(F.array(F.rtrim("user_pc_ip"), F.rtrim(strip_v4_mapped("user_pc_ip"))))
    return members.filter(F.col("user_pc_ip").isNotNull()).select("userid", F.explode(both).alias("viewer_ip"))


def for_every_viewer(runs: DataFrame, members: DataFrame, history: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``history`` of the runs that members may see, with a ``userid`` for each who sees a row.

    Runs meet their results and the inventory once; members join last, so
    that an address shared by many members doesn't multiply that work.
    """
    viewers = member_addresses(members)
    seen = runs.withColumn("viewer_ip", F.rtrim("pc_ip")).join(viewers, "viewer_ip", "left_semi")
    rows = history(seen)
    return rows.join(viewers, "viewer_ip").select("userid", *[c for c in rows.columns if c != "viewer_ip"])


TELNET_COLUMNS = (
    "check_unit_id",
    "yyyymmdd",
    "hhmmss",
    "server_ip",
    "port",
    "result_code",
    "error_code",
    "error_msg",
    "check_datetime",
    "hostname",
    "corp_id",
    "env_type",
    "role_type",
    "proc_id",
    "proc_detail",
    "usage_type",
)


def telnet_rows(runs: DataFrame, log: DataFrame, ports: DataFrame, servers: DataFrame) -> DataFrame:
    """TELNET results of the given runs with server and endpoint details.

    Results whose endpoint is not in the inventory drop out; extra run
    columns (such as a viewer's address) are carried along.
    """
    extra = [c for c in runs.columns if c not in RUN_COLUMNS]
    r = runs.filter(_method_is(TELNET)).select(*extra, "check_unit_id", "yyyymmdd", "hhmmss")
    res = typed_check_log(log).select(
        "check_unit_id", "server_ip", "port", "result_code", "error_code", "error_msg", "createdAt"
    )
    p = ports.select("server_ip", "port", "proc_id", "proc_detail", "usage_type")
    s = servers.select("server_ip", "hostname", "corp_id", "env_type", "role_type")
    return (
        r.join(res, "check_unit_id")
        .join(p, ["server_ip", "port"])
        .join(s, "server_ip")
        .withColumn("check_datetime", F.date_format("createdAt", "yyyy-MM-dd HH:mm:ss"))
        .select(*extra, *TELNET_COLUMNS)
    )


DB_COLUMNS = (
    "yyyymmdd",
    "hhmmss",
    "server_ip",
    "port",
    "result_code",
    "error_code",
    "error_msg",
    "db_name",
    "db_userid",
    "corp_id",
    "db_instance_type",
    "proc_id",
    "proc_detail",
    "env_type",
    "role_type",
    "db_type",
    "perm_select",
    "perm_insert",
    "perm_update",
    "perm_delete",
)


def db_rows(runs: DataFrame, log: DataFrame, instances: DataFrame, servers: DataFrame) -> DataFrame:
    """Distinct DB_CONN results of the given runs, matched to instances by name only.

    Repeats go before the inventory joins, so that no task holds their many
    wide rows: as everything joined is distinct, so are the rows it gives.
    """
    extra = [c for c in runs.columns if c not in RUN_COLUMNS]
    r = runs.filter(_method_is(DB_CONN)).select(*extra, "check_unit_id", "yyyymmdd", "hhmmss")
    res = typed_check_log(log).select(
        "check_unit_id",
        "server_ip",
        "port",
        "result_code",
        "error_code",
        "error_msg",
        "db_name",
        "db_userid",
        "perm_select",
        "perm_insert",
        "perm_update",
        "perm_delete",
    )
    i = instances.select(
        ci_key("db_instance_name").alias("_name"), "corp_id", "db_instance_type", "proc_id", "proc_detail"
    ).filter(F.col("_name").isNotNull()).distinct()
    s = servers.select("server_ip", "env_type", "role_type").distinct()
    return (
        r.join(res.filter(F.col("db_name").isNotNull()), "check_unit_id")
        .drop("check_unit_id")
        .distinct()
        .withColumn("_name", ci_key("db_name"))
        .join(i, "_name")
        .join(s, "server_ip")
        .withColumn("db_type", F.col("db_instance_type"))
        .select(*extra, *DB_COLUMNS)
    )


def db_rows_of_every_viewer(
    runs: DataFrame, log: DataFrame, members: DataFrame, instances: DataFrame, servers: DataFrame
) -> DataFrame:
    """DB_CONN results that each member may see, with their ``userid``; distinct per member.

    Members who see the same addresses see the same rows.  Those are made
    distinct once for each such set of addresses, and members join last, so
    the many rows of a shared address are only written, never compared.
    """
    views = member_addresses(members).groupBy("userid").agg(F.array_sort(F.collect_set("viewer_ip")).alias("view"))
    addresses = views.select("view").distinct().select("view", F.explode("view").alias("viewer_ip"))
    seen = runs.withColumn("viewer_ip", F.rtrim("pc_ip")).join(addresses, "viewer_ip").drop("viewer_ip")
    return db_rows(seen, log, instances, servers).join(views, "view").select("userid", *DB_COLUMNS)


def _day(runs: DataFrame, day: str | None) -> DataFrame:
    return runs if day is None else runs.filter(F.col("yyyymmdd") == day)


def telnet_history(
    runs: DataFrame, log: DataFrame, members: DataFrame, ports: DataFrame, servers: DataFrame,
    userid: str, client_ip: str, day: str,
) -> DataFrame:
    """One day's visible TELNET results, newest run first."""
    vis = _day(visible_runs(runs, members, userid, client_ip), day).filter(_method_is(TELNET))
    return telnet_rows(vis, results_near(log, vis), ports, servers).orderBy(F.desc("yyyymmdd"), F.desc("hhmmss"))


def db_check_history(
    runs: DataFrame, log: DataFrame, members: DataFrame, instances: DataFrame, servers: DataFrame,
    userid: str, client_ip: str, day: str,
) -> DataFrame:
    """One day's visible DB_CONN results, distinct, newest first."""
    vis = _day(visible_runs(runs, members, userid, client_ip), day).filter(_method_is(DB_CONN))
    return db_rows(vis, results_near(log, vis), instances, servers).orderBy(F.desc("yyyymmdd"), F.desc("hhmmss"))


def hhmmss_lists(runs: DataFrame, by: list[str]) -> DataFrame:
    """Per group, run times ascending joined with ', ', repeats kept.

    Times are first counted per distinct value (at most 1,440 HHmm values a
    day, aggregated map-side), and the list is rebuilt from those counts,
    so no group ever collects its raw rows.
    """
    counted = runs.groupBy(*by, "hhmmss").agg(F.count(F.lit(1)).cast("int").alias("_n"))
    return counted.groupBy(*by).agg(
        F.array_join(
            F.flatten(
                F.transform(
                    F.array_sort(F.collect_list(F.struct("hhmmss", "_n"))),
                    lambda x: F.array_repeat(x["hhmmss"], x["_n"]),
                )
            ),
            ", ",
        ).alias("hhmmss_list")
    )


def run_times_by_day(runs: DataFrame, members: DataFrame, userid: str, client_ip: str, day: str) -> DataFrame:
    """(check_method, yyyymmdd, hhmmss_list): TELNET for ``day``, DB_CONN for every day."""
    vis = visible_runs(runs, members, userid, client_ip)
    telnet = _day(vis.filter(_method_is(TELNET)), day).withColumn("check_method", F.lit(TELNET))
    db = vis.filter(_method_is(DB_CONN)).withColumn("check_method", F.lit(DB_CONN))
    return hhmmss_lists(telnet.unionByName(db), ["check_method", "yyyymmdd"])


def _runs_with_results(runs: DataFrame, log: DataFrame) -> DataFrame:
    return runs.join(results_near(log, runs).select("check_unit_id"), "check_unit_id", "left_semi")


def _by_method(runs: DataFrame) -> DataFrame:
    return runs.withColumn(
        "check_method",
        F.when(_method_is(TELNET), F.lit(TELNET)).when(_method_is(DB_CONN), F.lit(DB_CONN)),
    ).filter(F.col("check_method").isNotNull())


def check_dates(runs: DataFrame, log: DataFrame, members: DataFrame, userid: str, client_ip: str) -> DataFrame:
    """Distinct days with a visible run that has results, per method, newest first."""
    vis = _by_method(_runs_with_results(visible_runs(runs, members, userid, client_ip), log))
    return vis.select("check_method", "yyyymmdd").distinct().orderBy("check_method", F.desc("yyyymmdd"))


def check_times(
    runs: DataFrame, log: DataFrame, members: DataFrame, userid: str, client_ip: str, day: str
) -> DataFrame:
    """Distinct run times on ``day`` of visible runs with results, per method, ascending."""
    vis = _by_method(_runs_with_results(_day(visible_runs(runs, members, userid, client_ip), day), log))
    return vis.select("check_method", "hhmmss").distinct().orderBy("check_method", "hhmmss")


def telnet_history_report(history: DataFrame, run_times: DataFrame, client_ip: str, day: str) -> DataFrame:
    """One row: caller address, day, number of detail rows, the day's TELNET run-time list."""
    spark = history.sparkSession
    total = history.agg(F.count(F.lit(1)).cast("long")).scalar()
    times = run_times.filter((F.col("check_method") == TELNET) & (F.col("yyyymmdd") == day)).select(
        "hhmmss_list"
    )
    return spark.range(1).select(
        strip_v4_mapped(F.lit(client_ip)).alias("pc_ip"),
        F.lit(day).alias("yyyymmdd"),
        total.alias("total"),
        times.scalar().alias("hhmmss_list"),
    )


def db_check_history_report(history: DataFrame, run_times: DataFrame, client_ip: str) -> DataFrame:
    """One row per day with visible DB_CONN runs: address, day, run-time list, detail count.

    With no visible DB_CONN run at all, one row with NULL day and list.
    """
    spark = history.sparkSession
    total = history.agg(F.count(F.lit(1)).cast("long")).scalar()
    pc_ip = strip_v4_mapped(F.lit(client_ip)).alias("pc_ip")
    days = run_times.filter(F.col("check_method") == DB_CONN)
    rows = days.select(pc_ip, "yyyymmdd", "hhmmss_list", total.alias("total"))
    none = spark.range(1).filter(~days.exists()).select(
        pc_ip,
        F.lit(None).cast("string").alias("yyyymmdd"),
        F.lit(None).cast("string").alias("hhmmss_list"),
        total.alias("total"),
    )
    return rows.unionByName(none)
