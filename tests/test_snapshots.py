from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetlens.plans.inventory import INVENTORY_TABLES, inventory_import
from fleetlens.sources.snapshots import SnapshotStore
from fleetlens.sources.tables import read_table

NOW = datetime(2025, 1, 15, 12)


def test_later_snapshots_win_and_keep_other_tables(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    for value in range(4):
        store.publish({"a": spark.range(value, value + 1)}, NOW)
    store.publish({"log": spark.range(2)}, NOW, append=True)
    store.publish({"log": spark.range(3), "a": spark.range(9, 10)}, NOW, append={"log"})
    assert [r.id for r in store.read("a").collect()] == [9]
    assert store.read("log").count() == 5


def test_a_change_leaves_other_buckets_alone(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path), buckets=8)
    key, schema = F.col("id"), "id long, name string"
    store.publish({"a": spark.range(100).withColumn("name", F.lit("old"))}, NOW)

    def rename(ids, name):
        part = store.part("a", key, spark.createDataFrame([(i,) for i in ids], "id int"))
        rows = part.rows.withColumn("name", F.when(key.isin(ids), name).otherwise(F.col("name")))
        store.publish({"a": rows}, NOW, parts={"a": part})
        return part

    rename([1], "first")
    folders = store.current()["a"]
    assert len(folders) == 8
    reader = store.read("a")
    part = rename([7], "second")
    assert len(part.paths) == 1 and part.rows.count() < 40
    assert len(set(folders) & set(store.current()["a"])) == 7
    assert {r.id: r.name for r in reader.collect() if r.name != "old"} == {1: "first"}  # an open reader keeps its snapshot
    store.publish({"a": spark.createDataFrame([(200, "old")], schema)}, NOW, append=True)
    rename([200, 7], "third")
    found = store.read("a").collect()
    assert {r.id: r.name for r in found if r.name != "old"} == {1: "first", 7: "third", 200: "third"} and len(found) == 101

    part = store.part("a", key, store.read("a"))
    store.publish({"a": part.rows.limit(0)}, NOW, parts={"a": part})
    assert store.read("a").columns == ["id", "name"] and store.read("a").count() == 0


def test_a_damaged_log_is_an_error_not_an_empty_store(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    (tmp_path / "_published").mkdir()
    (tmp_path / "_published" / "part-0.parquet").write_bytes(b"no parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        store.current()


def test_import_publishes_every_table_and_can_run_again(spark, data_dir, tmp_path):
    rows = read_table(spark, f"{data_dir}/sf0.001", "inventory_sheet")
    store = SnapshotStore(spark, str(tmp_path))
    for run in (1, 2):
        inventory_import(rows, store, NOW)
        assert {*INVENTORY_TABLES, "servers_temp", "rejected_lines", "staging_violations", "csv_upload_his"} <= set(store.current())
        files = rows.select("source_file").distinct().count()
        assert store.read("csv_upload_his").count() == run * files
    with pytest.raises(Exception):
        inventory_import(rows.withColumn("port", F.raise_error(F.lit("unreadable"))), store, NOW)
    ports = store.read("servers_port")
    assert ports.count() == ports.select("server_port_id").distinct().count() > 0
