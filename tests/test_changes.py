"""Member and board changes: what the stored tables hold afterwards."""

from datetime import datetime

import pytest

from fleetlens.plans import board, members
from fleetlens.sources.snapshots import SnapshotStore
from fleetlens.sources.tables import schema_of

BEFORE, NOW = datetime(2025, 1, 1), datetime(2025, 2, 3)


def _member(userid, status="Y", admin=False):
    return (userid, f"name of {userid}", f"{userid}@example.org", "old", status, admin, None, None, None, "CSV", BEFORE, None)


@pytest.fixture(params=[None, 3], ids=["whole tables", "buckets"])
def store(request, spark, tmp_path):
    # Made-up members, posts and files.
    rows = {
        "members": [_member("Kim"), _member("lee", "A"), _member("boss", admin=True), _member("gone", "N")],
        "boards": [(1, "t1", "c1", "Kim", BEFORE), (2, "t2", "c2", "lee", BEFORE)],
        "board_files": [(10 + i, 1, f"s{i}", f"o{i}.txt", 5, "text/plain", i, BEFORE) for i in (1, 2, 3)],
        "board_replies": [(5, 1, None, "lee", "first", BEFORE, None), (6, 1, 5, "Kim", "second", BEFORE, None)],
    }
    s = SnapshotStore(spark, str(tmp_path), request.param)
    s.publish({name: spark.createDataFrame(r, schema_of(name)) for name, r in rows.items()}, BEFORE)
    return s


def _column(store, table, key, value):
    return {r[key]: r[value] for r in store.read(table).collect()}


def test_sign_ups_are_appended_and_rejects_kept(spark, store):
    requests = spark.createDataFrame(
        [(1, "NewOne", "N1@example.org", "n", "q1w2", "h1", "::ffff:10.0.0.1"),
         (2, "KIM", "k@example.org", "n", "q1w2", "h2", None),
         (3, "other", "n1@example.org", "n", "q1w2", "h3", None),
         (4, "third", "t@example.org", "", "q1w2", "h4", None),
         (5, "fourth", "f@example.org", "n", "1234", "h5", None)],
        "seq long, userid string, email string, name string, password string, password_hash string, client_ip string",
    )
    added = members.register_members(store, requests, NOW).collect()
    assert [(r.userid, r.email, r.password, r.status_cd, r.reg_pc_ip, r.createdAt) for r in added] == [
        ("newone", "n1@example.org", "h1", "A", "10.0.0.1", NOW)
    ]
    assert store.read("members").count() == 5
    assert _column(store, "rejected_sign_ups", "seq", "reason") == {2: "taken", 3: "taken", 4: "missing_field", 5: "407"}


def test_own_edits_rewrite_members(spark, store):
    requests = spark.createDataFrame(
        [(1, "kim ", "First", "a@example.org"), (2, "KIM", "Last", "B@example.org"), (3, "kim", "Bad", "no address")],
        "seq long, userid string, name string, email string",
    )
    assert members.update_members(store, requests, NOW).count() == 1
    assert _column(store, "members", "userid", "name") == {
        "Kim": "Last", "lee": "name of lee", "boss": "name of boss", "gone": "name of gone"
    }
    assert _column(store, "members", "userid", "updatedAt") == {"Kim": NOW, "lee": None, "boss": None, "gone": None}


def test_approval_deletion_and_reset(spark, store):
    everyone = store.read("members").select("userid")
    assert [r.userid for r in members.approve_members(store, everyone, NOW).collect()] == ["lee"]
    assert _column(store, "members", "userid", "status_cd") == {"Kim": "Y", "lee": "Y", "boss": "Y", "gone": "N"}
    members.delete_members(store, spark.createDataFrame([("gone",)], "userid string"), NOW)
    one = spark.createDataFrame([("KIM",), ("boss",)], "userid string")
    members.replace_credentials(store, "new", NOW, one)
    assert _column(store, "members", "userid", "password") == {"Kim": "new", "lee": "old", "boss": "old"}
    members.replace_credentials(store, "all", NOW)
    assert _column(store, "members", "userid", "password") == {"Kim": "all", "lee": "all", "boss": "old"}


def test_admin_requests_are_taken_in_order(spark, store):
    requests = spark.createDataFrame(
        [(1, "BOSS", "kim", "reset", None, False), (2, "boss", "kim", "edit", "K", True), (3, "boss", "Kim", "reset", None, False),
         (4, "kim", "lee", "edit", "L", True), (5, "boss", "lee", "edit", None, True), (6, "boss", "nobody", "edit", "N", True),
         (7, None, "lee", "reset", None, False), (8, "boss", "boss", "edit", "B", False), (9, "boss", "boss", "reset", None, True)],
        "seq long, caller string, userid string, action string, name string, isAdmin boolean",
    )
    out = members.member_admin_requests(store, requests, "initial", NOW).orderBy("seq").collect()
    assert [(r.seq, r.userid, r.outcome, r.name, r.isAdmin) for r in out] == [
        (1, "Kim", "done", "name of Kim", False), (2, "Kim", "done", "K", True), (3, "Kim", "not_found", "K", True),
        (4, "lee", "forbidden", "name of lee", False), (5, "lee", "failed", "name of lee", False),
        (7, "lee", "forbidden", "name of lee", False), (8, "boss", "done", "B", False), (9, "boss", "done", "B", False),
    ]
    assert _column(store, "members", "userid", "password") == {"Kim": "initial", "lee": "old", "boss": "initial", "gone": "old"}
    assert _column(store, "members", "userid", "updatedAt") == {"Kim": NOW, "lee": None, "boss": NOW, "gone": None}


def test_new_posts_bring_their_files(spark, store):
    requests = spark.createDataFrame(
        [(7, "a", "b", "Kim"), (8, "", "b", "Kim"), (9, "a", "b", "lee"), (11, "c", "d", "lee")],
        "request long, title string, content string, userid string",
    )
    uploads = spark.createDataFrame(
        [(1, 7, 4, "x.txt", "text/plain", 1, "s7a"), (2, 7, 9, "y.txt", "text/plain", 1, "s7b"), (3, 9, 1, "z.exe", "application/x", 1, "s9")],
        "file_id long, request long, seq int, name string, type string, size long, filename string",
    )
    out = board.create_posts(store, requests, uploads, NOW).orderBy("request").collect()
    assert [(r.request, r.new_board_id, r.file_count) for r in out] == [(7, 3, 2), (11, 4, 0)]
    assert _column(store, "boards", "board_id", "title") == {1: "t1", 2: "t2", 3: "a", 4: "c"}
    new = store.read("board_files").filter("board_id = 3").orderBy("file_id").collect()
    assert [(r.file_id, r.filename, r.upload_order, r.createdAt) for r in new] == [(14, "s7a", 1, NOW), (15, "s7b", 2, NOW)]


def test_edits_and_attachment_changes_are_stored(spark, store):
    edits = spark.createDataFrame(
        [(1, 1, "Kim", "x", "x"), (2, 1, "Kim", "y", "y"), (3, 1, "kim", "z", "z"), (4, 9, "Kim", "z", "z"), (5, 1, None, "z", "z"), (6, 2, "lee", "", "z")],
        "request long, board_id long, caller string, title string, content string",
    )
    out = {r.request: r.outcome for r in board.edit_posts(store, edits, NOW).collect()}
    assert out == {1: "ok", 2: "ok", 3: "forbidden", 4: "not_found", 5: "forbidden", 6: "missing"}
    assert _column(store, "boards", "board_id", "content") == {1: "y", 2: "c2"}
    board.revise_attachments(
        store,
        spark.createDataFrame([(1, "[11, 0]")], "board_id long, remove_json string"),
        spark.createDataFrame([(1, 1, "added")], "board_id long, seq int, filename string"),
        NOW,
    )
    assert _column(store, "board_files", "file_id", "upload_order") == {12: 2, 13: 3, 14: 3}
    assert [r.filename for r in store.read("removed_files").collect()] == ["s1"]


def test_deleted_posts_lose_files_but_not_replies(spark, store):
    requests = spark.createDataFrame([(1, "Kim"), (2, "Kim")], "board_id long, caller string")
    out = board.delete_posts(store, requests, NOW).collect()
    assert sorted(tuple(r) for r in out) == [(1, True, 3), (2, False, 0)]
    assert [r.board_id for r in store.read("boards").collect()] == [2]
    assert store.read("board_files").count() == 0 and store.read("board_replies").count() == 2
    assert sorted(r.filename for r in store.read("removed_files").collect()) == ["s1", "s2", "s3"]


def test_replies_are_appended_and_deleted(spark, store):
    requests = spark.createDataFrame(
        [(1, 1, "0", "0", "5"), (2, 0, "Kim", "x", ""), (3, 9, "Kim", "x", "0")],
        "request long, board_id long, userid string, content string, parent string",
    )
    board.add_replies(store, requests, NOW)
    assert _column(store, "board_replies", "reply_id", "parent_id") == {5: None, 6: 5, 7: 5, 8: None}
    board.delete_replies(store, spark.createDataFrame([(5,)], "reply_id long"), NOW)
    assert _column(store, "board_replies", "reply_id", "createdAt") == {6: BEFORE, 7: NOW, 8: NOW}
