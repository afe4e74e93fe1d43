"""Dependent servers and database outages against brute force on small made-up inventories."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import inventory as inv
from fleetlens.operators import log_analysis as la
from fleetlens.operators.server_groups import dependent_servers, least_connected
from fleetlens.operators.sheet import STAGE_COLUMNS
from fleetlens.sources.tables import schema_of

START = datetime(2025, 1, 6)


def _staging(spark, rows):
    """Staging rows of (usage_type, group_id, server_ip, port, db_name)."""
    given = spark.createDataFrame(rows, "usage_type string, group_id string, server_ip string, port int, db_name string")
    fixed = {"env_type": "PROD", "corp_id": "KR", "proc_id": "p", "proc_detail": "q", "db_type": "", "check_yn": "Y"}
    others = {c: F.lit(fixed.get(c)) for c in STAGE_COLUMNS if c not in given.columns}
    return given.withColumns(others).checkpoint()


def test_servers_are_grouped_through_shared_databases(spark):
    staging = _staging(spark, [
        ("ap", "1", "A", 1, "MAIN"), ("AP", "1", "B", 1, "MAIN"), ("db", "1", "C", 1, ""),
        ("ap", "2", "B", 2, "OTHER"), ("db", "2", "D", 1, ""),
        ("db", "3", "E", 1, ""), ("db", "3", "F", 1, ""),     # no application links these two
        ("ap", "4", "G", 1, "LONE"), ("ap", "4", "H", 1, "LONE"),  # nor a database these
        ("ap", "0", "I", 1, "ZERO"), ("db", "0", "J", 1, ""),
    ])
    got = {r.server_ip: (r.first_server, r.servers) for r in dependent_servers(staging).collect()}
    assert got == {**{s: ("A", 4) for s in "ABCD"}, **{s: (s, 1) for s in "EFGHIJ"}}


@pytest.mark.parametrize("links", [
    [(i // 2, (i + 1) // 2 * 7 % 40) for i in range(78)],
    [(random.Random(5 + i).randrange(60), random.Random(i).randrange(80)) for i in range(90)],
    [(i, n) for i in range(30) for n in (99, i)],
    [],
])
def test_least_connected_equals_a_search(spark, links):
    expected = {}
    for start in sorted({n for _, n in links}):
        queue = [] if start in expected else [start]
        while queue:
            node = queue.pop()
            if node not in expected:
                expected[node] = start
                hubs = {h for h, n in links if n == node}
                queue += [n for h, n in links if h in hubs]
    found = least_connected(spark.createDataFrame(links, "hub int, node int")).collect()
    assert len(found) == len(expected) and {r.node: r["first"] for r in found} == expected


def _log(spark, checks):
    """A check log of (server_ip, port, hour, succeeded)."""
    rows = [(ip, str(port), "1" if ok else "0", START + timedelta(hours=hour), 1) for ip, port, hour, ok in checks]
    given = spark.createDataFrame(rows, "server_ip string, port string, result_code string, createdAt timestamp_ntz, check_unit_id long")
    return given.select(*[F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema_of("check_results")])


def test_standby_server_covers_part_of_an_outage(spark):
    staging = _staging(spark, [("ap", "1", "A", 9, "MAIN"), ("ap", "1", "A", 9, "SECOND"), ("db", "1", "C", 1, ""), ("db", "1", "D", 1, "")])
    log = _log(spark, [("C", 1, 9, False), ("C", 1, 11, True), ("D", 1, 10, False), ("D", 1, 12, True), ("C", 1, 40, False), ("D", 1, 41, False)])
    got = {(r.db_name, r.endpoints, r.lost_at.day, r.lost_at.hour, r.restored_at and r.restored_at.hour) for r in la.database_outages(log, staging).collect()}
    assert got == {(name, 2, *period) for name in ("MAIN", "SECOND") for period in ((6, 10, 11), (7, 17, None))}


def test_database_outages_equal_an_hourly_count(spark):
    rnd = random.Random(11)
    hosts = {"1": "C", "2": "CD", "3": "DEF"}
    staging = _staging(spark, [("ap", g, "A", 9, f"BASE{g}") for g in hosts] + [("db", g, s, 1, "") for g, own in hosts.items() for s in own * 2])
    checks = [(rnd.choice("CDEF"), 1, rnd.randrange(150), rnd.random() < 0.25) for _ in range(300)]
    log = _log(spark, checks + checks[:40])

    def is_down(server, hour):
        seen = [h for s, _, h, _ in checks if s == server and h <= hour]
        return bool(seen) and not any(ok for s, _, h, ok in checks if s == server and h == max(seen))

    expected = set()
    for group, own in hosts.items():
        lost = None
        for hour in range(150):
            down = all(is_down(s, hour) for s in own)
            if down and lost is None:
                lost = hour
            if not down and lost is not None:
                expected.add((f"BASE{group}", len(own), START + timedelta(hours=lost), START + timedelta(hours=hour)))
                lost = None
        if lost is not None:
            expected.add((f"BASE{group}", len(own), START + timedelta(hours=lost), None))
    found = la.database_outages(log, staging).collect()
    assert {(r.db_name, r.endpoints, r.lost_at, r.restored_at) for r in found} == expected and len(found) == len(expected)
    one = la.endpoint_outages(log).where("server_ip = 'C'").collect()
    assert {(r.started_at, r.recovered_at) for r in one} == {(r.lost_at, r.restored_at) for r in found if r.db_name == "BASE1"}
    assert inv.match_app_databases(staging).count() == 12
