"""A code dictionary that a running stream renews when it changes."""

from datetime import datetime

from fleetlens.operators.codes import codes_by_group
from fleetlens.sources.cached import CachedTable
from fleetlens.sources.snapshots import SnapshotStore
from fleetlens.sources.tables import schema_of

NOW = datetime(2025, 1, 15, 12)


def _codes(spark, *codes):
    return spark.createDataFrame([("ROLE", code, code.lower(), "Y", None, None) for code in codes], schema_of("common_codes"))


def test_a_new_code_is_found_in_the_next_batch(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    store.publish({"common_codes": _codes(spark, "A")}, NOW)
    codes, found = CachedTable(store, "common_codes"), []

    def look_up(batch, _):
        found.append(sorted(row.code for row in codes_by_group(batch, codes.rows()).collect()))

    requests = spark.createDataFrame([("ROLE",)], "group_code string")
    requests.write.parquet(str(tmp_path / "requests"))
    stream = spark.readStream.schema("group_code string").parquet(str(tmp_path / "requests"))
    query = stream.writeStream.foreachBatch(look_up).option("checkpointLocation", str(tmp_path / "state")).start()
    try:
        query.processAllAvailable()
        store.publish({"common_codes": _codes(spark, "B")}, NOW, append=True)
        requests.write.mode("append").parquet(str(tmp_path / "requests"))
        query.processAllAvailable()
    finally:
        query.stop()
        codes.release()
    assert found == [["A"], ["A", "B"]]


def test_an_unchanged_table_is_not_read_again(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.publish({"common_codes": _codes(spark, "A", "B")}, NOW)
    codes = CachedTable(store, "common_codes")
    assert codes.rows().count() == 2
    for file in (tmp_path / "segments").rglob("*.parquet"):
        file.write_bytes(b"")
    store.publish({"other": spark.range(1)}, NOW)
    assert sorted(row.code for row in codes.rows().collect()) == ["A", "B"]
    codes.release()
