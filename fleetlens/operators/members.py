"""Member table jobs: validation, lookups, imports and changes.

Single-request handlers of an account service are re-aimed at DataFrames
of requests, so a whole batch of sign-ups, edits or approvals is one job.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import ci_key, strip_v4_mapped
from fleetlens.session import ensure_checkpoint_dir

# Error codes of member validation, in the order they are tested.
ERR_ID_FORMAT = 401
ERR_ID_RESERVED = 402
ERR_EMAIL = 403
ERR_NAME = 404
ERR_PASSWORD_LENGTH = 405
ERR_PASSWORD_REPEAT = 406
ERR_PASSWORD_SEQUENCE = 407

ID_RE = r"\A[A-Za-z0-9]+\z"
EMAIL_RE = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
REPEAT_RE = r"([A-Za-z0-9])\1\1"
RESERVED_PREFIX = "admin"


def present(col: Column | str) -> Column:
    """Not NULL and not ''."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != "")


def _stepped(p: Column, step: int) -> Column:
    return F.forall(
        F.sequence(F.lit(2), F.greatest(F.length(p), F.lit(2))),
        lambda i: F.ascii(F.substring(p, i, 1)) == F.ascii(F.substring(p, i - 1, 1)) + step,
    )


def validation_error(
    userid: Column | None = None,
    email: Column | None = None,
    name: Column | None = None,
    password: Column | None = None,
) -> Column:
    """First failing validation code, NULL when valid; absent or '' fields are skipped."""
    rules: list[tuple[Column, int]] = []
    if userid is not None:
        rules.append((present(userid) & ~userid.rlike(ID_RE), ERR_ID_FORMAT))
        rules.append((present(userid) & F.lower(userid).startswith(RESERVED_PREFIX), ERR_ID_RESERVED))
    if email is not None:
        rules.append((present(email) & ~email.rlike(EMAIL_RE), ERR_EMAIL))
    # ERR_NAME applies only to a name checked on its own; a record with an
    # empty name skips the check like every other empty field.
    if password is not None:
        p = password
        rules.append((present(p) & ((F.length(p) < 4) | (F.length(p) > 8)), ERR_PASSWORD_LENGTH))
        rules.append((present(p) & p.rlike(REPEAT_RE), ERR_PASSWORD_REPEAT))
        rules.append(
            (present(p) & (F.length(p) >= 2) & (_stepped(p, 1) | _stepped(p, -1)), ERR_PASSWORD_SEQUENCE)
        )
    out = None
    for cond, code in rules:
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out.cast("int") if out is not None else F.lit(None).cast("int")


def validate_members(df: DataFrame) -> DataFrame:
    """Add ``error_code`` for records with userid, email, name and password columns."""
    cols = {c: F.col(c) if c in df.columns else None for c in ("userid", "email", "name", "password")}
    return df.withColumn("error_code", validation_error(**cols))


def first_claims(
    candidates: DataFrame,
    order: Sequence[str],
    keys: Sequence[str],
    taken: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Rows that win their keys when candidates are taken one by one in ``order``.

    A candidate is accepted when none of its ``keys`` values is already
    taken, by ``taken[key]`` (a one-column frame of values) or by an earlier
    accepted candidate.  Key columns must already be comparison keys.

    Solved in rounds, all distributed: a candidate that comes first for
    every one of its key values among the undecided is accepted, and the
    undecided that share a value with it are rejected.  The earliest
    undecided candidate is always accepted, so the rounds end; in practice
    a round or two settles everything.  Each round's state is checkpointed
    to keep the plan short.
    """
    ensure_checkpoint_dir(candidates.sparkSession)
    pending = candidates.dropDuplicates(list(order))
    for k, values in (taken or {}).items():
        pending = pending.join(values.select(F.col(values.columns[0]).alias(k)).distinct(), k, "left_anti")
    order_struct = F.struct(*order)
    accepted: DataFrame | None = None
    while True:
        pending = pending.checkpoint()
        if pending.isEmpty():
            break
        winners = pending
        for k in keys:
            firsts = (
                pending.filter(F.col(k).isNotNull())
                .groupBy(k)
                .agg(F.min(order_struct).alias(f"_first_{k}"))
            )
            winners = winners.join(firsts, k, "left").filter(
                F.col(k).isNull() | (F.col(f"_first_{k}") == order_struct)
            ).drop(f"_first_{k}")
        winners = winners.checkpoint()
        accepted = winners if accepted is None else accepted.unionByName(winners)
        rest = pending.join(winners.select(*order), list(order), "left_anti")
        for k in keys:
            rest = rest.join(winners.select(k).filter(F.col(k).isNotNull()).distinct(), k, "left_anti")
        pending = rest
    if accepted is None:
        return candidates.limit(0)
    return accepted


def import_members(sheet: DataFrame, members: DataFrame) -> DataFrame:
    """New active CSV members from upload rows with a name and an '@' email.

    The first row per userid or email wins (rows in source_file, row_no
    order); values already held by members block a row.  A NULL userid is
    never inserted.  Values are stored as given.
    """
    ok = sheet.filter(present("name") & F.coalesce(F.col("email").contains("@"), F.lit(False)))
    ok = ok.filter(F.col("userid").isNotNull()).withColumn("_uk", ci_key("userid")).withColumn(
        "_ek", ci_key("email")
    )
    won = first_claims(
        ok,
        ["source_file", "row_no"],
        ["_uk", "_ek"],
        taken={"_uk": members.select(ci_key("userid")), "_ek": members.select(ci_key("email"))},
    )
    return won.select(
        "source_file",
        "row_no",
        "userid",
        "name",
        "email",
        F.coalesce(F.lower(F.col("isAdmin")).isin("1", "true"), F.lit(False)).alias("isAdmin"),
        F.lit("Y").alias("status_cd"),
        "user_pc_ip",
        F.col("upload_userid").alias("reg_userid"),
        F.col("upload_pc_ip").alias("reg_pc_ip"),
        F.lit("CSV").alias("reg_method"),
    )


def identity_availability(candidates: DataFrame, members: DataFrame, collation: str | None = None) -> DataFrame:
    """Add id_status (reserved/taken/available) and email_status (taken/available).

    With an accent-insensitive ``collation`` an id is also taken by one that differs in accents.
    """
    ids = members.select(ci_key("userid", collation).alias("_uk")).distinct().withColumn("_id_taken", F.lit(True))
    emails = members.select(ci_key("email", collation).alias("_ek")).distinct().withColumn("_email_taken", F.lit(True))
    c = candidates.withColumn("_uk", ci_key("userid", collation)).withColumn("_ek", ci_key("email", collation))
    out = c.join(ids, "_uk", "left").join(emails, "_ek", "left")
    return out.withColumn(
        "id_status",
        F.when(~present("userid"), F.lit(None).cast("string"))
        .when(F.lower("userid").startswith(RESERVED_PREFIX), "reserved")
        .when(F.col("_id_taken"), "taken")
        .otherwise("available"),
    ).withColumn(
        "email_status",
        F.when(~present("email"), F.lit(None).cast("string")).when(F.col("_email_taken"), "taken").otherwise("available"),
    ).drop("_uk", "_ek", "_id_taken", "_email_taken")


PROFILE_COLUMNS = ("userid", "name", "email", "status_cd", "isAdmin", "user_pc_ip")


def member_profiles(requests: DataFrame, members: DataFrame, builtin: DataFrame) -> DataFrame:
    """Profile per request (userid, client_ip) without the password.

    Built-in accounts match by exact userid and override the member table.
    ``current_pc_ip`` is the calling address without ``::ffff:``.
    """
    accounts = members.select(*PROFILE_COLUMNS).join(builtin.select("userid"), "userid", "left_anti").unionByName(
        builtin.select(*PROFILE_COLUMNS)
    )
    return requests.join(accounts, "userid", "left").select(
        *PROFILE_COLUMNS, strip_v4_mapped("client_ip").alias("current_pc_ip")
    )


def account_eligibility(requests: DataFrame, members: DataFrame, builtin: DataFrame) -> DataFrame:
    """verdict per requested userid: unregistered, abnormal, pending, withdrawn, undefined, active."""
    b = builtin.select("userid", F.col("status_cd").alias("_b_status"), F.lit(True).alias("_b"))
    m = members.select(ci_key("userid").alias("_uk"), F.col("status_cd").alias("_m_status"), F.lit(True).alias("_m"))
    r = requests.select("userid").distinct()
    j = r.join(b, "userid", "left").withColumn("_uk", ci_key("userid")).join(m, "_uk", "left")
    status = F.when(F.col("_b"), F.col("_b_status")).otherwise(F.col("_m_status"))
    verdict = (
        F.when(F.col("_b").isNull() & F.col("_m").isNull(), "unregistered")
        .when(status.isNull() | (status == ""), "abnormal")
        .when(status == "A", "pending")
        .when(status == "N", "withdrawn")
        .when(status == "Y", "active")
        .otherwise("undefined")
    )
    return j.select("userid", verdict.alias("verdict"))


def register_members(requests: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Self sign-up: validate, lower-case id and email, first claim wins; pending status.

    ``requests`` has userid, email, name, password, the ``password_hash`` to
    store, client_ip and an order column ``seq``.  Returns (accepted members, rejected requests with reason).
    """
    r = requests.withColumn("error_code", validation_error(F.col("userid"), F.col("email"), None, F.col("password")))
    complete = present("userid") & present("email") & present("name") & present("password")
    r = r.withColumn(
        "reason",
        F.when(~complete, "missing_field").when(F.col("error_code").isNotNull(), F.col("error_code").cast("string")),
    )
    ok = r.filter(F.col("reason").isNull()).withColumn("_uk", ci_key(F.lower("userid"))).withColumn(
        "_ek", ci_key(F.lower("email"))
    )
    won = first_claims(
        ok,
        ["seq"],
        ["_uk", "_ek"],
        taken={"_uk": members.select(ci_key("userid")), "_ek": members.select(ci_key("email"))},
    )
    ip = strip_v4_mapped("client_ip")
    accepted = won.select(
        "seq",
        F.lower("userid").alias("userid"),
        F.lower("email").alias("email"),
        "name",
        F.col("password_hash").alias("password"),
        F.lit("A").alias("status_cd"),
        F.lit(False).alias("isAdmin"),
        ip.alias("user_pc_ip"),
        ip.alias("reg_pc_ip"),
        F.lit("SELF").alias("reg_method"),
    )
    rejected = r.join(won.select("seq"), "seq", "left_anti").select(
        "seq", "userid", F.coalesce(F.col("reason"), F.lit("taken")).alias("reason")
    )
    return accepted, rejected


def update_members(requests: DataFrame, members: DataFrame, as_of) -> DataFrame:
    """Own profile edits (userid, name, email, seq): the last valid edit per member wins."""
    valid = requests.filter(
        present("name") & present("email") & F.col("email").rlike(EMAIL_RE)
    ).withColumn("_uk", ci_key("userid"))
    last = valid.groupBy("_uk").agg(F.max(F.struct("seq", "name", "email")).alias("_e"))
    m = members.select("userid", ci_key("userid").alias("_uk"))
    return m.join(last, "_uk").select(
        "userid",
        F.col("_e.name").alias("name"),
        F.col("_e.email").alias("email"),
        F.lit(as_of).cast("timestamp_ntz").alias("updatedAt"),
    )


def apply_member_updates(members: DataFrame, updates: DataFrame) -> DataFrame:
    """Members with the edits of ``update_members`` applied."""
    changed = ("name", "email", "updatedAt")
    edits = updates.select("userid", F.struct(*changed).alias("_edit"))
    return members.join(edits, "userid", "left").select(
        *[F.coalesce(F.col(f"_edit.{c}"), F.col(c)).alias(c) if c in changed else F.col(c) for c in members.columns]
    )


def approve_members(requests: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Move requested members from exactly 'A' to 'Y'; returns (members, notices)."""
    req = requests.select("userid").distinct().withColumn("_req", F.lit(True))
    j = members.join(req, "userid", "left")
    hit = F.coalesce(F.col("_req"), F.lit(False)) & (F.col("status_cd") == "A")
    updated = j.withColumn("status_cd", F.when(hit, F.lit("Y")).otherwise(F.col("status_cd")))
    notices = j.filter(hit).select("userid", "name", "email")
    return updated.select(*members.columns), notices


def delete_members(ids: DataFrame, members: DataFrame) -> DataFrame:
    """Members without the requested userids (exact match)."""
    return members.join(ids.select("userid").distinct(), "userid", "left_anti")


def replace_credentials(members: DataFrame, new_hash: Column, requests: DataFrame | None = None) -> DataFrame:
    """Reset password hashes to ``new_hash``; administrators keep theirs.

    ``requests`` (userid) limits the reset to the members it names, ignoring
    case and trailing spaces; without it every member is reset.
    """
    reset = ~F.coalesce(F.col("isAdmin"), F.lit(False))
    rows = members
    if requests is not None:
        named = requests.select(ci_key("userid").alias("_uk")).distinct().withColumn("_named", F.lit(True))
        rows = members.withColumn("_uk", ci_key("userid")).join(named, "_uk", "left")
        reset = reset & F.coalesce(F.col("_named"), F.lit(False))
    return rows.withColumn("password", F.when(reset, new_hash).otherwise(F.col("password"))).select(*members.columns)


def admin_outcomes(requests: DataFrame, members: DataFrame) -> DataFrame:
    """What each administrator's request does, taken in ``seq`` order.

    ``requests`` has seq, caller, userid, action ('edit' or 'reset'), name
    and isAdmin, and may carry more columns.  One row per request and member
    it names (ignoring case and trailing spaces), with the stored userid, the
    member's name and isAdmin after the request, and the outcome:
    'forbidden' when the caller was no administrator before the batch,
    'failed' for an edit without a name, 'not_found' for a reset of a member
    who is an administrator by then, else 'done'.

    Whether an edit is done depends on no other request, so the state at any
    request is the last done edit before it: one running window per member.
    """
    admins = members.filter("isAdmin").select(ci_key("userid").alias("_caller")).distinct().withColumn("_allowed", F.lit(True))
    targets = members.select(
        ci_key("userid").alias("_target"), F.col("userid").alias("_id"), F.struct("name", "isAdmin").alias("_stored")
    )
    edit = F.col("action") == "edit"
    allowed = F.coalesce(F.col("_allowed"), F.lit(False))
    up_to_now = Window.partitionBy("_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    named = (
        requests.withColumn("_caller", ci_key("caller"))
        .withColumn("_target", ci_key("userid"))
        .join(admins, "_caller", "left")
        .join(targets, "_target")
        .withColumn("_edit", F.when(allowed & edit & F.col("name").isNotNull(), F.struct("name", "isAdmin")))
        .withColumn("_now", F.coalesce(F.last("_edit", ignorenulls=True).over(up_to_now), F.col("_stored")))
    )
    outcome = (
        F.when(~allowed, "forbidden")
        .when(edit & F.col("name").isNull(), "failed")
        .when(~edit & F.coalesce(F.col("_now.isAdmin"), F.lit(False)), "not_found")
        .otherwise("done")
    )
    replaced = {"userid": F.col("_id"), "name": F.col("_now.name"), "isAdmin": F.col("_now.isAdmin")}
    return named.withColumn("outcome", outcome).select(
        *[replaced.get(c, F.col(c)).alias(c) for c in requests.columns], "outcome"
    )


def apply_admin_requests(outcomes: DataFrame, members: DataFrame, initial_hash: str, run_time: datetime) -> DataFrame:
    """Members after the done requests of ``admin_outcomes``; a reset leaves ``updatedAt`` alone."""
    done = outcomes.filter(F.col("outcome") == "done").groupBy("userid").agg(
        F.max(F.when(F.col("action") == "edit", F.struct("seq", "name", "isAdmin"))).alias("_edit"),
        F.bool_or(F.col("action") == "reset").alias("_reset"),
    )
    stamp = F.when(F.col("_edit").isNotNull(), F.lit(run_time).cast("timestamp_ntz"))
    changed = {
        "name": F.coalesce(F.col("_edit.name"), F.col("name")),
        "isAdmin": F.coalesce(F.col("_edit.isAdmin"), F.col("isAdmin")),
        "password": F.when(F.col("_reset"), F.lit(initial_hash)).otherwise(F.col("password")),
        "updatedAt": F.coalesce(stamp, F.col("updatedAt")),
    }
    return members.join(done, "userid", "left").select(*[changed.get(c, F.col(c)).alias(c) for c in members.columns])


def member_list(members: DataFrame) -> DataFrame:
    """Seven columns, no password, every status."""
    return members.select("userid", "name", "email", "isAdmin", "status_cd", "createdAt", "user_pc_ip")


def pending_member_count(members: DataFrame) -> DataFrame:
    """Exactly one row: members whose status is 'A' ignoring case and trailing spaces."""
    return members.agg(F.count(F.when(ci_key("status_cd") == "a", 1)).cast("long").alias("pending"))
