from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlens.functions import dense_ids, is_ipv4, iso_yearweek, port_int, strip_v4_mapped, trim_ws, week_name


def test_trim_ws_strips_unicode_spaces_only_at_ends(spark):
    df = spark.createDataFrame([("  a b　﻿\t",), ("x\ny",), ("",)], "v string")
    assert [r[0] for r in df.select(trim_ws("v")).collect()] == ["a b", "x\ny", ""]


def test_port_int_accepts_one_to_nine_ascii_digits(spark):
    df = spark.createDataFrame([("1433",), ("TBD",), ("１４３３",), ("0123456789",), ("8080\n",), (None,)], "v string")
    assert [r[0] for r in df.select(port_int("v")).collect()] == [1433, None, None, None, None, None]


def test_ipv4_rule(spark):
    cases = {
        "10.0.0.1": True,
        "010.000.001.002": True,
        "10.0.0.256": False,
        "10.0.1": False,
        "1.2.3.4.5": False,
        "host-a": False,
        "10.0.0.1\n": False,
        "": False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r[0]: r[1] for r in df.select("v", is_ipv4("v")).collect()}
    assert got == cases


def test_iso_yearweek_and_name(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 12, 30, 10),), (datetime(2021, 1, 3),), (datetime(2025, 1, 29),)], "ts timestamp_ntz"
    )
    rows = df.select(iso_yearweek("ts").alias("w")).select("w", week_name("w")).collect()
    assert [(r[0], r[1]) for r in rows] == [(202501, "p202501"), (202053, "p202053"), (202505, "p202505")]


def test_strip_v4_mapped_removes_one_prefix(spark):
    df = spark.createDataFrame([("::ffff:10.1.2.3",), ("10.1.2.3",), ("::ffff:::ffff:1.1.1.1",)], "v string")
    assert [r[0] for r in df.select(strip_v4_mapped("v")).collect()] == ["10.1.2.3", "10.1.2.3", "::ffff:1.1.1.1"]


def test_dense_ids_are_dense_and_ordered_across_partitions(spark):
    df = spark.range(0, 997, 1, 7).select(((F.col("id") * 7919) % 997).alias("k"))
    out = dense_ids(df, ["k"], "nid", start=41, partitions=5).collect()
    assert sorted(r.nid for r in out) == list(range(41, 41 + 997))
    assert all(r.nid - 41 == r.k for r in out)


def test_dense_ids_stay_dense_when_rows_come_from_files(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(0, 400_000, 1, 6).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 20).alias("other")).write.parquet(path)
    out = dense_ids(spark.read.parquet(path), ["k"], "nid", partitions=8)
    got = out.agg(F.count("*"), F.count_distinct("nid"), F.min("nid"), F.max("nid")).first()
    assert tuple(got) == (400_000, 400_000, 1, 400_000)
    after = Window.partitionBy(F.floor(F.col("nid") / 1000)).orderBy("nid")
    assert out.withColumn("before", F.lag("k").over(after)).where("before >= k").count() == 0
