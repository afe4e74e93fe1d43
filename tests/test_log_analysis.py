"""Reports over the check log against brute force on small made-up logs."""

import random
import re
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from fleetlens.operators import log_analysis as la
from fleetlens.plans.retention import LOG_COLUMNS as COLUMNS
from fleetlens.sources.tables import schema_of

START = datetime(2024, 12, 27)


def _row(**values):
    base = dict(check_unit_id=1, server_ip="a", port="1", perm_select=False, perm_insert=False, perm_update=False,
                perm_delete=False, result_code="1", createdAt=START)
    return tuple((base | values).get(c) for c in COLUMNS)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    out = [
        _row(
            check_unit_id=rnd.randrange(40), server_ip=rnd.choice("aab"), port=rnd.choice(["1", "1", "x", None]),
            db_name=rnd.choice(["d", None]), db_userid="u", perm_select=rnd.random() < 0.7, perm_delete=rnd.random() < 0.2,
            result_code=rnd.choice(["1", "0", "0"]), createdAt=START + timedelta(hours=7 * rnd.randrange(80)),
        )
        for _ in range(400)
    ]
    return out + out[:50]


@pytest.fixture(scope="module")
def log(spark, rows):
    return spark.createDataFrame(rows, schema_of("check_results")).repartition(5).checkpoint()


def _moments(rows, key):
    found = defaultdict(lambda: defaultdict(list))
    for values in rows:
        r = dict(zip(COLUMNS, values))
        r["port"] = int(r["port"]) if r["port"] and r["port"].isdigit() else None
        found[tuple(r[c] for c in key)][r["createdAt"]].append(r)
    return {k: sorted(v.items()) for k, v in found.items()}


def _outages(rows):
    out = set()
    for key, moments in _moments(rows, la.ENDPOINT).items():
        series = [(up, list(ms)) for up, ms in groupby(moments, lambda m: any(r["result_code"] == "1" for r in m[1]))]
        for i, (up, ms) in enumerate(series):
            if not up:
                recovered = series[i + 1][1][0][0] if i + 1 < len(series) else None
                out.add((*key, ms[0][0], ms[-1][0], recovered, len({r["check_unit_id"] for _, rs in ms for r in rs})))
    return out


def test_outages_match_a_walk_through_time(log, rows):
    got = [tuple(r) for r in la.endpoint_outages(log).collect()]
    assert len(got) == len(set(got)) and set(got) == _outages(rows)


def test_outages_around_rows_without_a_moment(spark):
    later = [START + timedelta(days=n) for n in range(3)]
    rows = [
        _row(createdAt=None, result_code="0"), _row(result_code="0"), _row(createdAt=START + timedelta(hours=5)),
        _row(createdAt=later[1], result_code=None, check_unit_id=2), _row(createdAt=later[2], result_code="0", check_unit_id=None),
        _row(server_ip="b", createdAt=None), _row(server_ip="b", result_code="0"), _row(server_ip="b", result_code="0"),
        _row(server_ip=None, result_code="0"), _row(server_ip="c", port=None, result_code="0"), _row(server_ip="d", createdAt=None, result_code="0"),
    ]
    got = {tuple(r) for r in la.endpoint_outages(spark.createDataFrame(rows, schema_of("check_results"))).collect()}
    assert got == {
        ("a", 1, None, START, later[1], 1), ("a", 1, later[1], later[2], None, 1), ("b", 1, START, START, None, 1), ("c", None, START, START, None, 1)
    }
    assert la.endpoint_outages(spark.createDataFrame([], schema_of("check_results"))).isEmpty()


def test_permission_periods_match_a_walk_through_time(log, rows):
    logins = [r for r in rows if r[COLUMNS.index("result_code")] == "1" and r[COLUMNS.index("db_name")]]
    expected = set()
    for key, moments in _moments(logins, la.ACCOUNT).items():
        held = [(t, tuple(any(r[p] for r in rs) for p in la.PERMISSIONS)) for t, rs in moments]
        starts = [h for i, h in enumerate(held) if i == 0 or held[i - 1][1] != h[1]]
        for i, (t, flags) in enumerate(starts):
            expected.add((*key, t, starts[i + 1][0] if i + 1 < len(starts) else None, *flags))
    got = [tuple(r) for r in la.permission_history(log).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_availability_adds_up_outage_time(spark, log, rows):
    ports = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1)], "server_ip string, port int")
    servers = spark.createDataFrame([("a", "x", "P"), ("b", "x", None), ("c", "y", "P")], "server_ip string, corp_id string, env_type string")
    got = {(r.yearweek, r.level, r.corp_id, r.env_type): r for r in la.availability(log, la.endpoint_outages(log), ports, servers).collect()}
    times = [r[COLUMNS.index("createdAt")] for r in rows]
    mondays = {t.date() - timedelta(days=t.weekday()) for t in times}
    assert len(got) == 4 * len(mondays)
    for monday in mondays:
        year, week, _ = monday.isocalendar()
        lo = datetime(monday.year, monday.month, monday.day)
        down = defaultdict(float)
        for ip, port, start, _, end, _ in _outages(rows):
            if port == 1:
                down[ip] += max(0, (min(end or max(times), lo + timedelta(days=7)) - max(start, lo)).total_seconds())
        for group, endpoints, seconds in [
            (("all", None, None), 2, down["a"] + down["b"]), (("corp", "x", None), 2, down["a"] + down["b"]),
            (("env", "x", "P"), 1, down["a"]), (("env", "x", None), 1, down["b"]),
        ]:
            r = got[(year * 100 + week, *group)]
            assert (r.endpoints, r.down_seconds) == (endpoints, seconds)
            assert r.availability == pytest.approx(1 - seconds / endpoints / 604800)


def test_causes_and_rates(spark):
    later = START + timedelta(days=7)
    rows = [
        _row(result_code="0", error_msg="connect 10.0.1.22:80\nat line 3", error_code="E"),
        _row(result_code="0", error_msg="connect 10.0.1.22:80\nat line 3", error_code="E"),
        _row(result_code="0", error_msg="connect 9.9.9.9:1", error_code="E", check_unit_id=2, port=None, createdAt=later, collapsed_time=9),
        _row(result_code="0", createdAt=later),
        _row(createdAt=later, collapsed_time=4),
    ]
    log = spark.createDataFrame(rows, schema_of("check_results"))
    causes = {(r.yearweek, r.error_code, r.cause): (r.failed_runs, r.endpoints, r.is_new) for r in la.failure_causes(log).collect()}
    assert causes == {
        (202452, "E", "connect #.#.#.#:#"): (1, 1, True), (202501, "E", "connect #.#.#.#:#"): (1, 1, False), (202501, "", ""): (1, 1, True)
    }
    rates = {tuple(r) for r in la.failure_rates(log.withColumn("yearweek", la.iso_yearweek("createdAt"))).collect()}
    assert rates == {("a", 1, 202452, 1, 1, 1.0, None), ("a", None, 202501, 1, 1, 1.0, 9), ("a", 1, 202501, 2, 1, 0.5, 4)}


@pytest.mark.parametrize("report", [la.endpoint_outages, la.permission_history])
def test_no_window_spans_all_changes_of_an_endpoint(log, report):
    plan = report(log)._jdf.queryExecution().optimizedPlan().toString()
    windows = re.findall(r"windowspecdefinition\((.*?) (?:ASC|DESC)", plan)
    assert windows and all("day#" in w for w in windows)


def test_availability_deals_out_the_log_once_to_find_outages(spark, log):
    ports = spark.createDataFrame([("a", 1)], "server_ip string, port int")
    servers = spark.createDataFrame([("a", "x", "P")], "server_ip string, corp_id string, env_type string")
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        plan = la.availability(log, la.endpoint_outages(log), ports, servers)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    by_day = [line for line in plan.splitlines() if re.search(r"Exchange hashpartitioning\(server_ip#\d+, port#\d+, day#", line)]
    # The log's rows, the same again, and the days in which an endpoint was down.
    assert ["ReusedExchange" in line for line in by_day].count(True) == 1 and len(by_day) == 3
    assert "check_unit_id#" not in "".join(line for line in plan.splitlines() if "Aggregate" in line)
