from datetime import datetime, timedelta

from fleetlens.operators import retention as rt


def _weeks(spark, mondays):
    rows = [(rt.yearweek_of(d.date()), d, 1) for d in mondays]
    return spark.createDataFrame(rows, "yearweek int, createdAt timestamp_ntz, row_count long")


def test_retention_counts_real_weeks(spark):
    start = datetime(2024, 1, 1)
    weeks = _weeks(spark, [start + timedelta(weeks=i) for i in range(5)])
    got = {r.yearweek: r.action for r in rt.retention_plan(weeks, datetime(2024, 1, 30), 1).collect()}
    assert got == {202401: "dropped", 202402: "dropped", 202403: "kept", 202404: "kept", 202405: "kept"}


def test_retention_across_new_year(spark):
    weeks = _weeks(spark, [datetime(2024, 12, 9) + timedelta(weeks=i) for i in range(5)])
    got = {r.yearweek: r.action for r in rt.retention_plan(weeks, datetime(2025, 1, 1), 1).collect()}
    assert got == {202450: "dropped", 202451: "kept", 202452: "kept", 202501: "kept", 202502: "kept"}


def test_next_week_name():
    assert rt.next_week(datetime(2025, 1, 29)) == 202506
    assert rt.yearweek_of(datetime(2024, 12, 30).date()) == 202501


def test_drop_and_restore_through_the_catalog(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS rt_test LOCATION '{tmp_path}/db'")
    log = spark.createDataFrame(
        [(1, datetime(2024, 12, 23, 1)), (2, datetime(2024, 12, 30, 1)), (3, datetime(2025, 1, 6, 1))],
        "check_unit_id long, createdAt timestamp_ntz",
    )
    rt.create_weekly_log(spark, "rt_test.log", log)
    archived = rt.archive_week(spark, "rt_test.log", 202501, f"{tmp_path}/archive")
    assert [r.check_unit_id for r in archived.collect()] == [2]
    rt.drop_weeks(spark, "rt_test.log", [202501])
    assert sorted(r.check_unit_id for r in spark.table("rt_test.log").collect()) == [1, 3]
    rt.restore_week(spark, "rt_test.log", 202501, f"{tmp_path}/archive")
    rt.restore_week(spark, "rt_test.log", 202501, f"{tmp_path}/archive")
    assert sorted(r.check_unit_id for r in spark.table("rt_test.log").collect()) == [1, 2, 3]
