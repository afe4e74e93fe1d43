



from fleetlens.operators import members as mem


def _codes(spark, records):
    df = spark.createDataFrame(records, "userid string, email string, name string, password string")
    return [r.error_code for r in mem.validate_members(df).collect()]


def test_validation_codes(spark):
    records = [
        ("a_b", None, None, None),
        ("Admin7", None, None, None),
        (None, "a@b", None, None),
        ("", "", "", ""),
        (None, None, None, "abc"),
        (None, None, None, "abcdefghi"),
        (None, None, None, "aaab"),
        (None, None, None, "1234"),
        (None, None, None, "dcba"),
        (None, None, None, "1235"),
        (None, None, None, "!!!a"),
        ("user1", "user1@example.com", "N", "q1w2"),
    ]
    assert _codes(spark, records) == [401, 402, 403, None, 405, 405, 406, 407, 407, None, None, None]


def _greedy(rows, taken_u, taken_e):
    """Brute force: take rows one by one."""
    used_u, used_e, out = set(taken_u), set(taken_e), []
    for seq, u, e in sorted(rows):
        if u in used_u or e in used_e:
            continue
        used_u.add(u)
        used_e.add(e)
        out.append(seq)
    return out


def test_first_claims_matches_sequential_processing(spark):
    # Chains of shared ids and emails need several rounds.
    rows = [(1, "a", "x"), (2, "a", "y"), (3, "b", "y"), (4, "b", "z"), (5, "c", "z"), (6, "d", "w"),
            (7, "e", "q"), (8, "e", "w"), (9, "f", "r")]
    taken_u, taken_e = {"f"}, {"q"}
    df = spark.createDataFrame(rows, "seq long, _uk string, _ek string")
    won = mem.first_claims(
        df, ["seq"], ["_uk", "_ek"],
        taken={"_uk": spark.createDataFrame([(u,) for u in taken_u], "v string"),
               "_ek": spark.createDataFrame([(e,) for e in taken_e], "v string")},
    )
    assert sorted(r.seq for r in won.collect()) == _greedy(rows, taken_u, taken_e)


def test_first_claims_random_against_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = [(i, rnd.choice("abcdef"), rnd.choice("uvwxyz")) for i in range(40)]
    df = spark.createDataFrame(rows, "seq long, _uk string, _ek string")
    won = mem.first_claims(df, ["seq"], ["_uk", "_ek"])
    assert sorted(r.seq for r in won.collect()) == _greedy(rows, set(), set())


def test_import_members_rules(spark):
    sheet = spark.createDataFrame(
        [
            ("f", 1, "up", "1.1.1.1", "Kim", "a@b", "New1", "TRUE", None),
            ("f", 2, "up", "1.1.1.1", "", "c@d", "new2", "1", None),
            ("f", 3, "up", "1.1.1.1", "Lee", "A@B ", "new3", "0", None),
            ("f", 4, "up", "1.1.1.1", "Park", "e@f", "new1", None, None),
            ("f", 5, "up", "1.1.1.1", "Choi", "g@h", "old", "", None),
            ("f", 6, "up", "1.1.1.1", "Yoon", "noat", "new6", "", None),
        ],
        "source_file string, row_no long, upload_userid string, upload_pc_ip string, name string, email string, "
        "userid string, isAdmin string, user_pc_ip string",
    )
    members = spark.createDataFrame([("OLD", "old@x")], "userid string, email string")
    out = mem.import_members(sheet, members).orderBy("row_no").collect()
    assert [(r.userid, r.isAdmin, r.status_cd, r.reg_method) for r in out] == [("New1", True, "Y", "CSV")]


def test_approve_changes_only_pending(spark):
    members = spark.createDataFrame(
        [("a", "A", "n1", "e1"), ("b", "Y", "n2", "e2"), ("c", "N", "n3", "e3")],
        "userid string, status_cd string, name string, email string",
    )
    table, notices = mem.approve_members(members.select("userid"), members)
    assert {r.userid: r.status_cd for r in table.collect()} == {"a": "Y", "b": "Y", "c": "N"}
    assert [r.userid for r in notices.collect()] == ["a"]


def test_pending_count_is_one_row_even_when_zero(spark):
    empty = spark.createDataFrame([], "status_cd string")
    assert [tuple(r) for r in mem.pending_member_count(empty).collect()] == [(0,)]
    some = spark.createDataFrame([("A",), ("a ",), ("Y",)], "status_cd string")
    assert mem.pending_member_count(some).first()[0] == 2


def test_eligibility_verdicts(spark):
    members = spark.createDataFrame(
        [("u1", ""), ("U2", "A"), ("u3", "N"), ("u4", "Y"), ("u5", "Q")], "userid string, status_cd string"
    )
    builtin = spark.createDataFrame([("sysop", "Y")], "userid string, status_cd string")
    req = spark.createDataFrame([(u,) for u in ["u1", "u2 ", "u3", "u4", "u5", "nobody", "sysop"]], "userid string")
    got = {r.userid: r.verdict for r in mem.account_eligibility(req, members, builtin).collect()}
    assert got == {"u1": "abnormal", "u2 ": "pending", "u3": "withdrawn", "u4": "active", "u5": "undefined",
                   "nobody": "unregistered", "sysop": "active"}


