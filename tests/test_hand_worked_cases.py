"""Small cases worked out by hand; all people, addresses and hosts are made up."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import inventory, log_analysis, members, probes, quality
from fleetlens.operators import retention as rt
from fleetlens.operators.codes import codes_by_group
from fleetlens.plans import retention
from fleetlens.plans.inventory import upload_audit
from fleetlens.sources.snapshots import SnapshotStore
from fleetlens.sources.tables import SCHEMAS, SHEET_CELLS
from fleetlens.sources.writer import write_table

T = datetime(2025, 1, 6, 8)


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_write_table_appends_replaces_and_reports(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    batch = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id long")
    assert write_table(store, "t", batch(1, 2), True, T) == "2"
    assert write_table(store, "t", store.read("t").where("id = 2"), False, T) == "1"
    assert write_table(store, "t", batch().where("false"), True, T) == "No data"
    assert rows(store.read("t")) == [(1,), (2,), (2,)]
    assert write_table(store, "t", store.read("t").where("id = 1"), True, T) == "1"
    assert rows(store.read("t")) == [(1,)]


def test_upload_audit_counts_what_each_file_loaded(spark):
    cells = dict.fromkeys(SHEET_CELLS, "") | {"env_type": "prod", "corp_id": "C", "group_id": "1", "proc_id": "P", "usage_type": "DB", "server_ip": "10.0.0.1", "port": "22\n23"}
    sheet = [("a.csv", 1, "kim", "1.1.1.1", *cells.values()), ("empty.csv", 1, "lee", "2.2.2.2", *[""] * 14)]
    people = [("m.csv", 1, "kim", "1.1.1.1", "Ann", "a@x.org", "ann", "N", None), ("m.csv", 2, "kim", "1.1.1.1", "Bob", "no address", "bob", "N", None), ("n.csv", 1, "lee", "2.2.2.2", None, "c@x.org", "cy", "N", None)]
    audit = upload_audit(*(spark.createDataFrame(r, SCHEMAS[t]) for r, t in ((sheet, "inventory_sheet"), (people, "member_sheet"), ([], "members"))))
    assert rows(audit) == [("a.csv", "kim", "1.1.1.1", "servers", 2), ("m.csv", "kim", "1.1.1.1", "members", 1), ("n.csv", "lee", "2.2.2.2", "members", 0)]


@pytest.fixture
def ports(spark):
    return spark.createDataFrame([(1, "10.0.0.1", 22, "P2"), (2, "10.0.0.1", 1433, "P1"), (3, "10.0.0.9", 22, "P0")], "server_port_id long, server_ip string, port int, proc_id string")


def test_log_endpoints_get_their_port_id(spark, ports):
    log = spark.createDataFrame([("10.0.0.1", "22"), ("10.0.0.1", "022"), ("10.0.0.1", "x"), ("10.0.0.2", "22")], "server_ip string, port string")
    assert rows(inventory.resolve_port_ids(log, ports)) == [("10.0.0.1", 22, 1), ("10.0.0.1", None, None), ("10.0.0.2", 22, None)]


def test_instances_are_listed_by_address_and_process_of_the_port(spark, ports):
    own = "db_instance_name string, db_instance_type string, server_port_id long, corp_id string, proc_id string, proc_detail string"
    instances = spark.createDataFrame([("a", "MAIN", 1, "C", "x", "d"), ("b", "IF", 2, "C", "y", "d"), ("b", "IF", 2, "C", "y", "d"), ("lost", "IF", None, "C", "y", "d"), ("no server", "IF", 3, "C", "y", "d")], own)
    servers = spark.createDataFrame([("10.0.0.1", "PROD", "main")], "server_ip string, env_type string, role_type string")
    found = inventory.db_instance_list(instances, ports, servers).collect()
    assert [tuple(r) for r in found] == [("b", "IF", "C", "y", "d", "10.0.0.1", 1433, "PROD", "main")] * 2 + [("a", "MAIN", "C", "x", "d", "10.0.0.1", 22, "PROD", "main")]


def test_availability_of_ids_and_addresses(spark):
    known = spark.createDataFrame([("Ann", "ann@x.org "), ("administrator1", "b@x.org")], "userid string, email string")
    asked = [(1, "ANN ", "Ann@X.org"), (2, "AdminBob", "bob@x.org"), (3, "bob", None), (4, "", "")]
    found = members.identity_availability(spark.createDataFrame(asked, "n int, userid string, email string"), known)
    assert rows(found, "n", "id_status", "email_status") == [(1, "taken", "taken"), (2, "reserved", "available"), (3, "available", None), (4, None, None)]


def test_profiles_prefer_built_in_accounts(spark):
    own = "userid string, name string, email string, status_cd string, isAdmin boolean, user_pc_ip string"
    known = spark.createDataFrame([("ann", "Ann", "a@x.org", "Y", False, "1.1.1.1", "hash"), ("sysop", "Fake", "f@x.org", "N", False, None, "hash")], own + ", password string")
    builtin = spark.createDataFrame([("sysop", "Operator", "s@x.org", "Y", True, None)], own)
    asked = spark.createDataFrame([("ann", "::ffff:10.9.8.7"), ("sysop", "10.9.8.7")], "userid string, client_ip string")
    found = members.member_profiles(asked, known, builtin)
    assert "password" not in found.columns
    assert rows(found) == [("ann", "Ann", "a@x.org", "Y", False, "1.1.1.1", "10.9.8.7"), ("sysop", "Operator", "s@x.org", "Y", True, None, "10.9.8.7")]


def test_reports_take_the_latest_probe(spark, ports):
    log = [
        (1, " 10.0.0.1", 22, "tcp", "timeout", None, None, None, T + timedelta(1)), (2, "10.0.0.1", 22, "tcp", "error", None, None, "Port closed", T + timedelta(1)),
        (3, "10.0.0.1", 22, "tcp", "success", None, None, None, T), (4, "10.0.0.1", None, "db", None, True, "16.0", "old", T), (5, "h", 1, "db", None, None, "9", "refused", T),
    ]
    probed = spark.createDataFrame(log, SCHEMAS["probe_outcomes"])
    assert rows(probes.reachability_report(ports, probed)) == [("10.0.0.1", 1433, "db", "connected", "16.0"), ("10.0.0.1", 22, "tcp", "error", "Port closed"), ("10.0.0.9", 22, None, "unchecked", None)]
    hosts = spark.createDataFrame([("10.0.0.1",), ("h",), ("h",), ("#c",)], "host string")
    assert rows(probes.server_status_report(hosts, probed)) == [("#c", "unchecked", None, None), ("10.0.0.1", "connected", "16.0", None), ("h", "error", None, "refused")]


def test_codes_match_their_group_exactly(spark):
    codes = spark.createDataFrame([("ENV", "P", "Prod", "Y"), ("ENV", "X", "Old", "N"), ("role", "M", "Main", "Y")], "group_code string, code string, label string, use_yn string")
    asked = spark.createDataFrame([("ENV",), ("env",), ("ENV",), ("role ",), ("role",)], "group_code string")
    assert rows(codes_by_group(asked, codes)) == [("ENV", "P", "Prod"), ("ENV", "X", "Old"), ("role", "M", "Main")]


def test_new_rows_get_ids_in_request_order_and_defaults(spark):
    new = spark.createDataFrame([(9, "c"), (3, "a"), (5, "b")], "place int, v string").repartition(3)
    known = spark.createDataFrame([(40,), (7,)], "id long")
    found = quality.assign_ids_and_defaults(new, known, "id", ["place"], {"createdAt": F.lit(T).cast("timestamp_ntz")})
    assert rows(found, "id", "v", "createdAt") == [(41, "a", T), (42, "b", T), (43, "c", T)]


def test_week_statistics_and_upkeep(spark, tmp_path):
    spark.sql(f"CREATE DATABASE upkeep LOCATION '{tmp_path}/db'")
    log = spark.createDataFrame([(k, T - timedelta(weeks=w)) for k, w in enumerate([0, 1, 1, 2, 3, 3])], "check_unit_id long, createdAt timestamp_ntz")
    rt.create_weekly_log(spark, "upkeep.log", log)
    stats = rt.week_stats(spark.table("upkeep.log")).collect()
    assert [(r.yearweek, r.week_name, r.bound, r.row_count) for r in stats] == [(202451, "p202451", 202452, 2), (202452, "p202452", 202453, 1), (202501, "p202501", 202502, 2), (202502, "p202502", 202503, 1)]
    assert all(r.bytes > 0 and r.mb == round(r.bytes / 1048576, 2) for r in stats)
    report = retention.maintain_log(spark, "upkeep.log", T, 1)
    assert rows(report) == [(202451, "p202451", 2, "dropped"), (202452, "p202452", 1, "kept"), (202501, "p202501", 2, "kept"), (202502, "p202502", 1, "kept"), (202503, "p202503", 0, "next")]
    assert spark.table("upkeep.log").count() == 4
    missing = spark.table("upkeep.log").where("yearweek = 202451").count()
    spark.sql("DROP DATABASE upkeep CASCADE")
    assert missing == 0


def test_response_times_are_least_values_that_enough_checks_do_not_exceed(spark, ports):
    own = [(k, "10.0.0.1", "22", None, None, *[False] * 4, "1", None, None, ms, T) for k, ms in enumerate([10, 20, 30, 40])]
    other = [(9, "10.0.0.9", "22", "db", "u", *[False] * 4, "1", None, None, 7, T), (9, "10.0.0.1", "22", None, None, *[False] * 4, "0", None, None, 99, T)]
    log = spark.createDataFrame([*own, own[0], *other], SCHEMAS["check_results"])
    servers = spark.createDataFrame([("10.0.0.1", "C", "PROD"), ("10.0.0.9", "C", None)], "server_ip string, corp_id string, env_type string")
    telnet, login = ("TELNET", 4, 20, 40, 40), ("DB_CONN", 1, 7, 7, 7)
    expected = [("all", None, None), ("corp", "C", None)]
    assert rows(log_analysis.response_times(log, ports, servers)) == sorted(
        [(202502, *level, *own) for own, env in ((telnet, "PROD"), (login, None)) for level in (*expected, ("env", "C", env))], key=repr
    )
