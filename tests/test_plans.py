"""Plan shape: no cartesian products or Python row functions, filters reach the scan."""

import os

import pytest

from fleetlens.plans import checks as ck
from fleetlens.plans import inventory, members


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_history_plan_has_no_cartesian_and_pushes_day(spark, tables, capsys):
    t = ck.CheckTables.load(spark, tables)
    caller = t.runs.where("yyyymmdd = '20250115' and check_method = 'TELNET'").first()["pc_ip"]
    plan = _plan(ck.telnet_history(t, ck.Viewer("nobody", caller), "20250115"), capsys)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(yyyymmdd), EqualTo(yyyymmdd,20250115)" in plan
    assert "GreaterThanOrEqual(check_unit_id," in plan


def test_inventory_plans_stay_in_the_jvm(spark, tables, capsys):
    for df in (inventory.server_listing(spark, tables), members.member_list(spark, tables)):
        plan = _plan(df, capsys)
        assert "CartesianProduct" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_member_list_reads_only_its_columns(spark, tables, capsys):
    plan = _plan(members.member_list(spark, tables), capsys)
    assert "password" not in plan.split("ReadSchema:")[1].split("\n")[0]
