from datetime import datetime

from pyspark.sql import functions as F

from fleetlens.operators import checks as ck
from fleetlens.operators import inventory as inv
from fleetlens.operators import sheet
from tests.sheet_rows import sheet_df


def _tables(spark):
    st = sheet.stage_inventory(sheet_df(spark))
    runs = spark.createDataFrame(
        [
            (1, "20240115", "0900", "172.16.0.1", "TELNET", datetime(2024, 1, 15, 9)),
            (2, "20240115", "0900", "172.16.0.2 ", "telnet", datetime(2024, 1, 15, 9)),
            (3, "20240115", "1000", "172.16.0.1", "TELNET", datetime(2024, 1, 15, 10)),
            (4, "20240115", "1100", "172.16.0.9", "TELNET", datetime(2024, 1, 15, 11)),
            (5, "20240114", "0800", "172.16.0.1", "DB_CONN", datetime(2024, 1, 14, 8)),
            (6, "20240115", "0800", "172.16.0.1", "DB_CONN", datetime(2024, 1, 15, 8)),
        ],
        "check_unit_id long, yyyymmdd string, hhmmss string, pc_ip string, check_method string, createdAt timestamp_ntz",
    )
    log = spark.createDataFrame(
        [
            (1, "10.0.0.1", "1433", None, "1", datetime(2024, 1, 15, 9, 0, 1)),
            (1, "10.9.9.9", "1433", None, "1", datetime(2024, 1, 15, 9, 0, 2)),
            (2, "10.0.0.2", "1433", None, "0", datetime(2024, 1, 15, 9, 0, 3)),
            (4, "10.0.0.1", "1433", None, "1", datetime(2024, 1, 15, 11, 0, 3)),
            (6, "10.0.0.1", "1433", "pack_a ", "1", datetime(2024, 1, 15, 8, 0, 3)),
        ],
        "check_unit_id long, server_ip string, port string, db_name string, result_code string, createdAt timestamp_ntz",
    ).selectExpr(
        "*", "cast(null as string) db_userid", "false perm_select", "false perm_insert", "false perm_update",
        "false perm_delete", "cast(null as string) error_code", "cast(null as string) error_msg",
    )
    # A made-up viewer registered at 172.16.0.1.
    members = spark.createDataFrame([("Viewer", "172.16.0.1")], "userid string, user_pc_ip string")
    ports = inv.derive_server_ports(st)
    return runs, log, members, inv.derive_servers(st), ports, inv.derive_db_instances(st, ports)


def test_visible_runs_hide_other_pcs(spark):
    runs, _, members, *_ = _tables(spark)
    ids = sorted(r.check_unit_id for r in ck.visible_runs(runs, members, "viewer", "::ffff:172.16.0.2").collect())
    assert ids == [1, 2, 3, 5, 6]


def test_history_reports(spark):
    runs, log, members, servers, ports, instances = _tables(spark)
    tel = ck.telnet_history(runs, log, members, ports, servers, "viewer", "::ffff:172.16.0.2", "20240115").collect()
    assert sorted((r.check_unit_id, r.server_ip) for r in tel) == [(1, "10.0.0.1"), (2, "10.0.0.2")]
    assert tel[0].check_datetime.startswith("2024-01-15 09:00:0")
    db = ck.db_check_history(runs, log, members, instances, servers, "viewer", "::ffff:172.16.0.2", "20240115")
    assert db.count() == 1
    times = {(r.check_method, r.yyyymmdd): r.hhmmss_list for r in
             ck.run_times_by_day(runs, members, "viewer", "::ffff:172.16.0.2", "20240115").collect()}
    assert times == {("TELNET", "20240115"): "0900, 0900, 1000", ("DB_CONN", "20240114"): "0800",
                     ("DB_CONN", "20240115"): "0800"}
    dates = [(r.check_method, r.yyyymmdd) for r in ck.check_dates(runs, log, members, "viewer", "172.16.0.2").collect()]
    assert ("DB_CONN", "20240115") in dates and ("DB_CONN", "20240114") not in dates
    t = ck.check_times(runs, log, members, "viewer", "172.16.0.2", "20240115").collect()
    assert [(r.check_method, r.hhmmss) for r in t] == [("DB_CONN", "0800"), ("TELNET", "0900")]


def test_report_rows(spark):
    runs, log, members, servers, ports, instances = _tables(spark)
    rows = ck.telnet_history(runs, log, members, ports, servers, "viewer", "::ffff:172.16.0.2", "20240115")
    rt = ck.run_times_by_day(runs, members, "viewer", "::ffff:172.16.0.2", "20240115")
    r = ck.telnet_history_report(rows, rt, "::ffff:172.16.0.2", "20240115").collect()
    assert [tuple(x) for x in r] == [("172.16.0.2", "20240115", 2, "0900, 0900, 1000")]
    none = ck.db_check_history_report(rows.limit(0), rt.limit(0), "10.1.1.1").collect()
    assert [tuple(x) for x in none] == [("10.1.1.1", None, None, 0)]


def test_all_viewers_match_single_viewer(spark):
    runs, log, members, servers, ports, _ = _tables(spark)
    allv = ck.for_every_viewer(runs, members, lambda own: ck.telnet_rows(own, log, ports, servers))
    one = ck.telnet_rows(ck.visible_runs(runs, members, "viewer", "172.16.0.1"), log, ports, servers)
    assert sorted(allv.drop("userid").collect()) == sorted(one.collect())


def test_members_join_the_login_history_after_repeats_are_gone(spark):
    runs, log, _, servers, _, instances = _tables(spark)
    # Run 7 repeats run 6 from the other form of the same address; all members are made up.
    again = runs.where("check_unit_id = 6").selectExpr("7L check_unit_id", "yyyymmdd", "hhmmss", "'::ffff:172.16.0.1' pc_ip", "check_method", "createdAt")
    repeated = log.where("check_unit_id = 6").withColumn("check_unit_id", F.lit(7).cast("long")).select(*log.columns)
    members = spark.createDataFrame([("a", "172.16.0.1"), ("b", "172.16.0.1"), ("both", "::ffff:172.16.0.1"), ("none", None)], "userid string, user_pc_ip string")
    found = ck.db_rows_of_every_viewer(runs.union(again), log.union(repeated), members, instances, servers)
    assert sorted((r.userid, r.server_ip, r.hhmmss) for r in found.collect()) == [(u, "10.0.0.1", "0800") for u in ("a", "b", "both")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[: plan.index("Join")]
