"""Comparison that also ignores accents."""

from pyspark.sql import functions as F

from fleetlens.functions.text import ACCENT_INSENSITIVE
from fleetlens.operators import inventory as inv
from fleetlens.operators.members import identity_availability
from fleetlens.operators.sheet import STAGE_COLUMNS


def test_ids_that_differ_in_accents_are_one(spark):
    members = spark.createDataFrame([("José", "jose@example.org")], "userid string, email string")
    asked = spark.createDataFrame([("jose ", "JOSÉ@example.org"), ("josef", "x@example.org")], "userid string, email string")

    def statuses(**options):
        return [(r.id_status, r.email_status) for r in identity_availability(asked, members, **options).orderBy("userid").collect()]

    assert statuses() == [("available", "available")] * 2
    assert statuses(collation=ACCENT_INSENSITIVE) == [("taken", "taken"), ("available", "available")]


def test_inventory_groups_that_differ_in_accents_are_one(spark):
    names = ["Café", "CAFE ", "cafe"]
    fixed = {"env_type": "PROD", "corp_id": "KR", "group_id": "1", "usage_type": "ap", "db_name": "BASE", "db_type": "", "proc_id": "p", "server_ip": "a"}
    rows = spark.createDataFrame([(n, n) for n in names], "proc_detail string, hostname string")
    staging = rows.withColumns({c: F.lit(fixed.get(c)) for c in STAGE_COLUMNS if c not in rows.columns} | {"port": F.lit(1)})
    for derived in (inv.process_rollup, inv.app_databases):
        assert derived(staging).count() == 2 and derived(staging, ACCENT_INSENSITIVE).count() == 1
    # Accents count in the default order; else the three are equal and the exact text decides.
    for derived, column in ((inv.derive_servers, "hostname"), (inv.derive_server_ports, "proc_detail")):
        assert derived(staging).first()[column] == "Café" and derived(staging, ACCENT_INSENSITIVE).first()[column] == "cafe"
