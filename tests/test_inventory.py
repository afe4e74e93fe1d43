from pyspark.sql import functions as F

from fleetlens.operators import inventory as inv
from fleetlens.operators import sheet
from fleetlens.operators.quality import check_constraints, without_violations
from tests.sheet_rows import EXAMPLE, sheet_df


def _staging(spark, rows=EXAMPLE):
    staged = sheet.stage_inventory(sheet_df(spark, rows))
    return without_violations(staged, check_constraints(staged))


def test_stage_keeps_six_rows(spark):
    rows = sheet.stage_inventory(sheet_df(spark)).orderBy("row_no", "piece").collect()
    assert [(r.row_no, r.piece) for r in rows] == [(1, 1), (2, 1), (3, 1), (3, 2), (4, 1), (8, 1)]
    assert [r.port for r in rows] == [1433, 1433, 8001, 8002, 8003, 1433]
    assert rows[1].env_type == "PROD" and rows[1].corp_id == "KR"
    assert all(r.check_yn == "Y" for r in rows)


def test_screen_reasons(spark):
    got = {
        (r.row_no, r.piece): r.reject_reason
        for r in sheet.clean_sheet(sheet_df(spark)).collect()
    }
    assert got[(5, 1)] == "blank"
    assert got[(6, 1)] == "bad_ip" and got[(7, 1)] == "bad_ip"
    assert got[(3, 1)] is None and got[(3, 2)] is None


def test_split_pairs_by_position_without_repeating(spark):
    rows = [["prod", "kr", "1", "P", "X", "ap", "10.0.0.1", "h", "8001", "", "A\r\nB", ""]]
    out = sheet.split_multiline_rows(sheet.normalize_sheet(sheet_df(spark, rows))).orderBy("piece").collect()
    assert [(r.port, r.db_name, r.split) for r in out] == [("8001", "A", True), (None, "B", True)]


def test_fill_down_does_not_depend_on_bucket_size(spark):
    rows = EXAMPLE * 5
    norm = sheet.normalize_sheet(sheet_df(spark, rows))
    a = sheet.fill_down(norm, bucket_rows=100_000).orderBy("row_no").collect()
    b = sheet.fill_down(norm, bucket_rows=3).orderBy("row_no").collect()
    assert a == b
    assert a[1].env_type == "PROD" and a[7].env_type == "DEV" and a[8].env_type == "PROD"


def test_fill_down_never_crosses_files(spark):
    first = sheet_df(spark, [["prod", "kr", "1", "P", "X", "db", "10.0.0.1", "h", "1", "", "", ""]], "a.csv")
    second = sheet_df(spark, [["", "", "", "", "", "", "10.0.0.2", "h", "2", "", "", ""]], "b.csv")
    out = sheet.fill_down(sheet.normalize_sheet(first.unionByName(second))).filter("source_file = 'b.csv'").first()
    assert out.env_type == "" and out.corp_id == ""


def test_normalize_is_idempotent(spark):
    once = sheet.normalize_sheet(sheet_df(spark)).drop("blank_line")
    twice = sheet.normalize_sheet(once).drop("blank_line")
    assert once.orderBy("row_no").collect() == twice.orderBy("row_no").collect()


def test_derived_tables_of_the_example(spark):
    st = _staging(spark)
    assert [tuple(r) for r in inv.process_rollup(st).collect()] == [
        ("PROD", "KR", "Pack", "BOXING", "PACK_B", "PACK_A", 2)
    ]
    servers = inv.derive_servers(st).orderBy("server_ip").collect()
    assert [r.server_ip for r in servers] == ["10.0.0.1", "10.0.0.10", "10.0.0.2", "10.0.1.1"]
    ports = inv.derive_server_ports(st).orderBy("server_port_id").collect()
    assert [(r.server_port_id, r.server_ip) for r in ports] == [
        (1, "10.0.0.1"), (2, "10.0.0.10"), (3, "10.0.0.10"), (4, "10.0.0.10"), (5, "10.0.0.2"), (6, "10.0.1.1")
    ]
    assert inv.server_list(inv.derive_servers(st), inv.derive_server_ports(st)).count() == 6
    inst = inv.derive_db_instances(st, inv.derive_server_ports(st)).collect()
    got = sorted((r.db_instance_name, r.db_instance_type, r.server_port_id) for r in inst)
    assert got == [
        ("DEV_DB", "MAIN", 6),
        ("PACK_A", "MAIN", 1), ("PACK_A", "MAIN", 5),
        ("PACK_B", "MAIN", 1), ("PACK_B", "MAIN", 5),
        ("PACK_IF", "IF", 1), ("PACK_IF", "IF", 5),
    ]
    assert sorted(r.db_instance_id for r in inst) == list(range(1, 8))


def test_short_names_are_left_out_by_bytes(spark):
    rows = [
        ["prod", "kr", "1", "P", "X", "ap", "10.0.0.1", "h", "8001", "", "ABC", ""],
        ["", "", "", "", "", "", "", "", "8002", "", "한글", ""],
    ]
    st = _staging(spark, rows)
    assert [r.db_name for r in inv.app_databases(st).collect()] == ["한글"]


def test_constraints_keep_first_of_a_repeated_key(spark):
    rows = [
        ["prod", "kr", "1", "P", "X", "db", "10.0.0.1", "h", "1433", "", "", ""],
        ["prod", "KR ", "1", "P", "x", "db", "10.0.0.1", "h", "1433", "", "", ""],
        ["prod", "kr", "1", "P", "X", "db", "10.0.0.1", "h" * 101, "1434", "", "", ""],
    ]
    v = check_constraints(sheet.stage_inventory(sheet_df(spark, rows))).collect()
    assert sorted((r.row_no, r.rule, r.column) for r in v) == [(2, "unique", "key"), (3, "length", "hostname")]


def test_endpoint_last_checked_takes_latest(spark):
    ports = spark.createDataFrame([(1, "10.0.0.1", 1433), (2, "10.0.0.2", 80)], "server_port_id long, server_ip string, port int")
    log = spark.createDataFrame(
        [
            (5, "10.0.0.1", "1433", "0", "2025-01-01 10:00:00"),
            (6, "10.0.0.1", "1433", "1", "2025-01-01 10:00:00"),
            (4, "10.0.0.1", "01433", "0", "2024-12-01 10:00:00"),
        ],
        "check_unit_id long, server_ip string, port string, result_code string, ts string",
    ).withColumn("createdAt", F.col("ts").cast("timestamp_ntz"))
    out = {r.server_port_id: (r.last_result_code, r.last_checked_at) for r in inv.endpoint_last_checked(ports, log).collect()}
    assert out[1][0] == "1" and out[2] == (None, None)
