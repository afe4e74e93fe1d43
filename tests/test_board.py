from datetime import datetime

from fleetlens.operators import board as bd


def _tables(spark):
    t = datetime(2025, 1, 1)
    boards = spark.createDataFrame(
        [(1, "t1", "c1", "owner", t), (2, "t2", "c2", "other", t)],
        "board_id long, title string, content string, userid string, createdAt timestamp_ntz",
    )
    replies = spark.createDataFrame(
        [(10, 1, None, "x", "r", t, None), (11, 1, 10, "y", "r", t, None), (12, 9, None, "z", "r", t, None)],
        "reply_id long, board_id long, parent_id long, userid string, content string, createdAt timestamp_ntz, "
        "updatedAt timestamp_ntz",
    )
    files = spark.createDataFrame(
        [(100 + i, 1, f"s{i}", f"o{i}.txt", 10, "text/plain", i, t) for i in (1, 2, 3)],
        "file_id long, board_id long, filename string, origin_filename string, file_size long, file_type string, "
        "upload_order int, createdAt timestamp_ntz",
    )
    return boards, replies, files


def test_post_list_counts(spark):
    boards, replies, files = _tables(spark)
    got = [(r.board_id, r.reply_count, r.file_count) for r in bd.post_list(boards, replies, files).collect()]
    assert got == [(2, 0, 0), (1, 2, 3)]


def test_post_details_nests_files_in_order(spark):
    boards, _, files = _tables(spark)
    rows = {r.board_id: r.files for r in bd.post_details(boards.select("board_id"), boards, files).collect()}
    assert [f.upload_order for f in rows[1]] == [1, 2, 3] and rows[2] == []


def test_revise_numbers_from_remaining_count(spark):
    _, _, files = _tables(spark)
    edits = spark.createDataFrame([(1, "[101, 0]")], "board_id long, remove_json string")
    new = spark.createDataFrame([(1, 1, None)], "board_id long, seq int, file_id long")
    table, removed = bd.revise_attachments(edits, new, files)
    assert sorted(r.upload_order for r in table.collect()) == [2, 3, 3]
    assert [r.file_id for r in removed.collect()] == [101]


def test_delete_posts_by_owner_only(spark):
    boards, replies, files = _tables(spark)
    req = spark.createDataFrame([(1, "owner"), (2, "owner")], "board_id long, caller string")
    outcome, b, f = bd.delete_posts(req, boards, files)
    assert sorted(tuple(r) for r in outcome.collect()) == [(1, True, 3), (2, False, 0)]
    assert [r.board_id for r in b.collect()] == [2] and f.count() == 0


def test_screen_attachments_rules(spark):
    # Made-up upload names; the second is UTF-8 text mis-read as Latin-1.
    rows = [(i, 7, i, "ok.pdf", "application/pdf", 1) for i in range(1, 7)]
    rows += [(20, 8, 1, "í\x95\x9c.txt", "text/plain", 5), (21, 9, 1, "big.png", "image/png", 10485761),
             (22, 10, 1, "a.exe", None, 1)]
    up = spark.createDataFrame(rows, "file_id long, request long, seq int, name string, type string, size long")
    got = {r.file_id: (r.reject_reason, r.request_ok, r.repaired_name, r.ext) for r in bd.screen_attachments(up).collect()}
    assert got[6][0] == "count" and got[1][1] is False
    assert got[20] == (None, True, "한.txt", ".txt")
    assert got[21][0] == "size" and got[22][0] == "type"


def test_add_replies_parent_rules(spark):
    _, replies, _ = _tables(spark)
    req = spark.createDataFrame(
        [(1, 1, "u", "hi", "0"), (2, 1, "u", "hi", ""), (3, 1, "u", "hi", "10"), (4, 1, "", "hi", "")],
        "request long, board_id long, userid string, content string, parent string",
    )
    out = [(r.request, r.reply_id, r.parent_id) for r in bd.add_replies(req, replies).orderBy("request").collect()]
    assert out == [(1, 13, None), (2, 14, None), (3, 15, 10)]


def test_attachments_are_read_once_with_fallbacks(spark):
    # Made-up attachments and download requests.
    files = spark.createDataFrame(
        [(1, "s1", "", None), (2, "s2", "report.txt", "text/plain")], "file_id long, filename string, origin_filename string, file_type string"
    )
    blobs = spark.createDataFrame([("s1", bytearray(b""))], "filename string, content binary")
    requests = spark.createDataFrame([(1,), (1,), (2,), (3,)], "file_id long")
    got = {r.file_id: tuple(r)[1:] for r in bd.read_attachments(requests, files, blobs).collect()}
    assert got == {
        1: (2, "ok", "s1", "application/octet-stream", b""),
        2: (1, "no_file", "report.txt", "text/plain", None),
        3: (1, "no_attachment", None, None, None),
    }
