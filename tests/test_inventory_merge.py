"""Imports into a stored inventory: what keeps its id, what is new and what is closed."""

from datetime import datetime

from fleetlens.operators import sheet
from fleetlens.plans.inventory import INVENTORY_TABLES, merge_inventory
from fleetlens.sources.snapshots import SnapshotStore
from tests.sheet_rows import EXAMPLE, sheet_df

TIMES = [datetime(2025, 1, day) for day in range(1, 6)]
# The same sheet with one server gone, one new, and a process retyped.
NEXT = [
    ["prod", "KR", "1", "Pack", "WRAPPING", "db", "10.0.0.1", "db-a", "1433", "active", "", ""],
    ["", "", "", "", "", "", "10.0.0.11", "db-c", "", "standby", "", ""],
    *EXAMPLE[2:],
]


def _all(store):
    return {name: sorted(map(repr, store.read(name).collect())) for name in INVENTORY_TABLES}


def test_ids_live_on_over_imports(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    first, following = (sheet.stage_inventory(sheet_df(spark, rows)).checkpoint() for rows in (EXAMPLE, NEXT))

    def ports():
        return {(r.server_ip, r.port): r for r in store.read("servers_port").collect()}

    merge_inventory(first, store, TIMES[0])
    before, everything = ports(), _all(store)
    assert sorted(r.server_port_id for r in before.values()) == [1, 2, 3, 4, 5, 6]
    merge_inventory(first, store, TIMES[1])
    assert _all(store) == everything

    merge_inventory(following, store, TIMES[2])
    after = ports()
    assert all(after[e].server_port_id == r.server_port_id and after[e].createdAt == TIMES[0] for e, r in before.items())
    gone, new, kept = after["10.0.0.2", 1433], after["10.0.0.11", 1433], after["10.0.0.1", 1433]
    assert (gone.stat_cd, gone.closedAt, gone.proc_id) == ("N", TIMES[2], "BOXING")
    assert (new.server_port_id, new.stat_cd, new.createdAt, new.closedAt) == (7, "Y", TIMES[2], None)
    assert (kept.proc_id, kept.stat_cd) == ("WRAPPING", "Y")
    servers = {r.server_ip: r for r in store.read("servers").collect()}
    assert servers["10.0.0.2"].status_cd == "N" and servers["10.0.0.11"].status_cd == "Y"

    instances = store.read("database_instances").collect()
    assert len({r.db_instance_id for r in instances}) == len(instances)
    closed = {r.server_port_id for r in instances if r.status_cd == "N"}
    assert gone.server_port_id in closed and new.server_port_id in {r.server_port_id for r in instances}

    merge_inventory(following, store, TIMES[3])
    assert ports() == after
    merge_inventory(first, store, TIMES[4])
    again = ports()
    assert again["10.0.0.2", 1433] == before["10.0.0.2", 1433]
    assert (again["10.0.0.11", 1433].stat_cd, again["10.0.0.11", 1433].server_port_id) == ("N", 7)


def test_columns_that_an_import_lacks_stay(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    staged = sheet.stage_inventory(sheet_df(spark)).checkpoint()
    merge_inventory(staged, store, TIMES[0])
    checked = store.read("servers_port").selectExpr("* EXCEPT (stat_check_target_yn)", "'N' AS stat_check_target_yn", "'seen' AS note")
    store.publish({"servers_port": checked}, TIMES[1])
    merge_inventory(staged, store, TIMES[2])
    assert {(r.note, r.stat_check_target_yn) for r in store.read("servers_port").collect()} == {("seen", "N")}
