from datetime import datetime, timedelta

from fleetlens.operators import references
from fleetlens.operators.code_outcomes import code_outcomes


def test_missing_keys_are_counted_and_nulls_are_exempt(spark):
    posts = spark.createDataFrame([(1,), (2,)], "board_id long")
    files = spark.createDataFrame([(1,), (3,), (3,), (0,), (None,)], "board_id long")
    tables = {"boards": posts, "board_files": files}
    found = references.check_references(tables, [("board_files", "board_id", "boards", "board_id")])
    assert sorted(map(tuple, found.collect())) == [("board_files", "board_id", 0, 1), ("board_files", "board_id", 3, 2)]
    mended = {"boards": posts.union(found.select("missing_key")), "board_files": files}
    assert references.check_references(mended, [("board_files", "board_id", "boards", "board_id")]).count() == 0


def test_code_outcomes_do_not_depend_on_buckets(spark):
    t = datetime(2025, 1, 1)
    # Made-up codes; minutes after the start.
    events = [
        (1, 0, "a", "issue", "11"), (2, 1, "a", "verify", "12"), (3, 11, "a", "verify", "11"),  # too late
        (4, 20, "a", "issue", "21"), (5, 19, "a", "verify", "21"), (6, 21, "a", "verify", "21"),
        (7, 30, "a", "issue", None), (8, 31, "a", "verify", None), (9, 32, "a", "issue", "31"),
        (10, 33, "b", "verify", "1"), (11, 34, "b", "issue", "1"), (12, 41, "c", "verify", "9"),
    ]
    rows = spark.createDataFrame([(s, t + timedelta(minutes=m), e, a, c) for s, m, e, a, c in events], "seq long, ts timestamp_ntz, email string, action string, code string")
    expected = [(1, "expired", None, 2), (4, "used", 5, 0), (7, "replaced", None, 1), (9, "open", None, 0), (11, "open", None, 0)]
    for bucket in (100_000, 3, 1):
        assert sorted((r.seq, r.outcome, r.used_seq, r.failed_tries) for r in code_outcomes(rows, bucket_events=bucket).collect()) == expected
