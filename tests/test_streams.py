import time
from datetime import datetime, timedelta

from fleetlens.plans import streams as S
from fleetlens.sources.tables import SCHEMAS
from fleetlens.streaming import check_results, code_verification


def _feed(spark, tmp_path, rows, schema, pieces):
    path = str(tmp_path / "feed")
    n = len(rows)
    for i in range(pieces):
        part = rows[i * n // pieces:(i + 1) * n // pieces]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(path)
        time.sleep(0.05)
    return path


def _brute(events):
    pending, out = {}, []
    for seq, _, email, action, code in sorted(events, key=lambda event: event[0]):
        if action == "issue":
            pending[email] = code
        elif action == "verify":
            ok = code is not None and pending.get(email) == code
            if ok:
                pending.pop(email)
            out.append((seq, email, code, ok))
    return out


def test_code_verification_across_batches_and_restart(spark, tmp_path):
    t = datetime(2025, 1, 1)
    # Made-up addresses and codes.
    events = [
        (1, t, "a@x", "issue", "111111"), (2, t, "a@x", "issue", "222222"), (3, t, "a@x", "verify", "111111"),
        (4, t, "a@x", "verify", "222222"), (5, t, "a@x", "verify", "222222"), (6, t, "A@x", "verify", "222222"),
        (7, t, "b@x", "verify", "1"), (8, t, "b@x", "issue", " 3"), (9, t, "b@x", "verify", "3"),
        (10, t, "b@x", "verify", None), (11, t, "b@x", "verify", " 3"),
    ]
    schema = "seq long, ts timestamp_ntz, email string, action string, code string"
    src = _feed(spark, tmp_path, events, schema, 4)
    out = str(tmp_path / "out")
    S.verify_code_events(spark, src, out, files_per_batch=1)
    got = S.verify_code_events(spark, src, out, files_per_batch=1)
    assert sorted(tuple(r) for r in got.collect()) == _brute(events)


def test_code_verification_reads_only_what_its_rules_need(spark, tmp_path):
    events = [(1, datetime(2025, 1, 1), "a@x", "issue", "111111")]  # a made-up address and code
    src = _feed(spark, tmp_path, events, SCHEMAS["code_events"], 1)
    stream = spark.readStream.schema(SCHEMAS["code_events"]).parquet(src)
    query = code_verification.verify_stream(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "FlatMapGroupsInPandasWithState" in plan and "email#" in plan and "ts#" not in plan


def test_events_of_one_batch_are_applied_in_order(spark, tmp_path):
    t = datetime(2025, 1, 1)
    # Made-up addresses and codes: out of order, one event twice, some without action or code.
    events = [
        (6, t, "a@x", "verify", "2"), (2, t, "a@x", "verify", "1"), (5, t, "a@x", "issue", "2"), (1, t, "a@x", "issue", "1"),
        (7, t, "a@x", "verify", "2"), (3, t, "a@x", None, "1"), (4, t, "a@x", "verify", "1"), (4, t, "a@x", "verify", "1"),
        (9, t, None, "verify", "3"), (8, t, None, "issue", "3"), (10, t, "b@x", "issue", "4"), (11, t, "b@x", "issue", None),
        (12, t, "b@x", "verify", None), (13, t, "b@x", "verify", "4"), (14, t, "c@x", "issue", "5"),
    ]
    src = _feed(spark, tmp_path, events, SCHEMAS["code_events"], 1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        got = S.verify_code_events(spark, src, str(tmp_path / "out"))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((r.seq, r.email, r.code, r.verified) for r in got.collect()) == _brute([(s, at, e, a or "", c) for s, at, e, a, c in events])


def test_open_runs_stream_matches_batch_ids(spark, tmp_path):
    t = datetime(2025, 1, 1, 8, 0)
    bodies = ['{"check_method": "TELNET", "pc_ip": "1.1.1.1"}', "{bad", '{"check_method": "DB_CONN", "pc_ip": "2.2.2.2"}',
              '{"pc_ip": "2.2.2.2"}', '{"check_method": "TELNET", "pc_ip": "3.3.3.3"}']
    posts = [(i, "master", b, "c", t) for i, b in enumerate(bodies, start=1)]
    schema = "post_id long, route string, body string, client_ip string, received_at timestamp_ntz"
    src = _feed(spark, tmp_path, posts, schema, 3)
    runs = spark.createDataFrame([(40, "20241231", "0000", "x", "TELNET", t)],
                                 "check_unit_id long, yyyymmdd string, hhmmss string, pc_ip string, check_method string, createdAt timestamp_ntz")
    out = str(tmp_path / "runs")
    S.stream_open_check_runs(spark, src, runs, out, files_per_batch=1)
    got = S.stream_open_check_runs(spark, src, runs, out, files_per_batch=1)
    assert sorted((r.post_id, r.check_unit_id) for r in got.collect()) == [(1, 41), (3, 42), (5, 43)]


def test_expiring_codes_are_refused_late_and_their_state_goes(spark, tmp_path):
    t = datetime(2025, 1, 1)
    # Made-up addresses and codes.
    events = [
        (1, t, "late@x", "issue", "111111"), (2, t, "good@x", "issue", "222222"), (3, t, "gone@x", "issue", "333333"),
        (4, t + timedelta(minutes=10), "good@x", "verify", "222222"), (5, t + timedelta(minutes=11), "late@x", "verify", "111111"),
        (6, t + timedelta(days=2), "new@x", "issue", "444444"), (7, t + timedelta(days=2), "new@x", "verify", "1"),
    ]
    src = _feed(spark, tmp_path, events, "seq long, ts timestamp_ntz, email string, action string, code string", 4)
    out = str(tmp_path / "out")
    got = S.verify_code_events(spark, src, out, files_per_batch=1, valid_seconds=600)
    assert sorted((r.seq, r.verified) for r in got.collect()) == [(4, True), (5, False), (7, False)]
    state = spark.read.format("statestore").load(f"{out}/_checkpoints/verify")
    assert [r.key.email for r in state.collect()] == ["new@x"]


def test_both_writes_of_a_batch_use_one_screening(spark, tmp_path, monkeypatch):
    # Made-up bodies, the second without its fields.
    bodies = ['{"check_unit_id": 7, "server_ip": "10.0.0.9", "port": 22, "result_code": "1"}', "{}"]
    src = _feed(spark, tmp_path, [(i, "telnet", body, "c", datetime(2025, 1, 1)) for i, body in enumerate(bodies)], SCHEMAS["check_posts"], 1)
    plans = []

    def write(df, *args, write=check_results.write_batch):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(df, *args)

    monkeypatch.setattr(check_results, "write_batch", write)
    assert [r.post_id for r in S.stream_check_results(spark, src, str(tmp_path / "out")).collect()] == [0]
    assert ["InMemoryRelation" in plan for plan in plans] == [True, True, False]
