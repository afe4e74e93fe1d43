"""Member jobs over the member tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import ci_key
from fleetlens.operators import members as mem
from fleetlens.session import ensure_checkpoint_dir, run_dir
from fleetlens.sources.snapshots import Part, SnapshotStore, open_store
from fleetlens.sources.tables import read_table, table_rows


def member_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All members, seven columns, no password."""
    return mem.member_list(read_table(spark, tables_dir, "members"))


def pending_member_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members waiting for approval; always one row."""
    return mem.pending_member_count(read_table(spark, tables_dir, "members"))


def import_members(spark: SparkSession, tables_dir: str, initial_hash: str = "INITIAL") -> DataFrame:
    """Insert the members of the uploaded member sheets; returns the rows inserted, without their password."""
    run_time = datetime.now()
    store = open_store(spark, tables_dir, "members")
    new = mem.import_members(read_table(spark, tables_dir, "member_sheet"), store.read("members"))
    _append_members(store, new.withColumn("password", F.lit(initial_hash)), run_time)
    return store.read_added("members").select(
        "userid", "name", "email", "isAdmin", "status_cd", "user_pc_ip", "reg_userid", "reg_pc_ip", "reg_method"
    )


def _append_members(store: SnapshotStore, new: DataFrame, run_time: datetime, **logs: DataFrame) -> None:
    rows = table_rows(new.withColumn("createdAt", F.lit(run_time).cast("timestamp_ntz")), "members")
    store.publish({"members": rows, **logs}, run_time, append=True)


def register_members(store: SnapshotStore, requests: DataFrame, run_time: datetime) -> DataFrame:
    """Append accepted sign-ups as pending members and log the others as ``rejected_sign_ups``; returns the new members."""
    accepted, rejected = mem.register_members(requests, store.read("members"))
    _append_members(store, accepted, run_time, rejected_sign_ups=rejected)
    return store.read_added("members")


def _named_members(store: SnapshotStore, requests: DataFrame) -> Part:
    """The part of the members that the requested ids lie in."""
    return store.part("members", ci_key("userid"), requests)


def update_members(store: SnapshotStore, requests: DataFrame, run_time: datetime) -> DataFrame:
    """Apply members' own edits of name and email; returns the members changed."""
    ensure_checkpoint_dir(store.spark)
    part = _named_members(store, requests)
    edits = mem.update_members(requests, part.rows, run_time).checkpoint()
    store.publish({"members": mem.apply_member_updates(part.rows, edits)}, run_time, parts={"members": part})
    return edits


def approve_members(store: SnapshotStore, requests: DataFrame, run_time: datetime) -> DataFrame:
    """Activate requested pending members and log one of ``approval_notices`` for each; returns the notices."""
    part = _named_members(store, requests)
    members, notices = mem.approve_members(requests, part.rows)
    store.publish({"members": members, "approval_notices": notices}, run_time, append={"approval_notices"}, parts={"members": part})
    return store.read_added("approval_notices")


def delete_members(store: SnapshotStore, ids: DataFrame, run_time: datetime) -> DataFrame:
    """Delete members for good, leaving their posts; returns the remaining members."""
    part = _named_members(store, ids)
    store.publish({"members": mem.delete_members(ids, part.rows)}, run_time, parts={"members": part})
    return store.read("members")


def replace_credentials(
    store: SnapshotStore, new_hash: str, run_time: datetime, requests: DataFrame | None = None
) -> DataFrame:
    """Reset the password hash of the requested members, or of all, but for administrators; returns all members."""
    part = _named_members(store, store.read("members") if requests is None else requests)
    store.publish({"members": mem.replace_credentials(part.rows, F.lit(new_hash), requests)}, run_time, parts={"members": part})
    return store.read("members")


def member_admin_requests(store: SnapshotStore, requests: DataFrame, initial_hash: str, run_time: datetime) -> DataFrame:
    """Apply administrators' edits and password resets in order; returns the outcome of each."""
    ensure_checkpoint_dir(store.spark)
    part = _named_members(store, requests.select("userid").union(requests.select("caller")))
    outcomes = mem.admin_outcomes(requests, part.rows).checkpoint()
    store.publish({"members": mem.apply_admin_requests(outcomes, part.rows, initial_hash, run_time)}, run_time, parts={"members": part})
    return outcomes


def member_import(
    sheet: DataFrame, members: DataFrame, store: SnapshotStore, initial_hash: str, run_time: datetime
) -> DataFrame:
    """Whole member upload: insert new members, log every file, report counts per file.

    Inserted rows get the configured initial password hash; every file gets
    an upload log row, even with 0 inserted.  Rows already present in the
    store are taken as existing, so importing the same files again inserts
    nothing more.
    """
    current = store.current()
    existing = members.select("userid", "email")
    if "members" in current:
        existing = existing.unionByName(store.read("members").select("userid", "email"))
    inserted = mem.import_members(sheet, existing)
    path = f"{store.root}/work/inserted-{run_time:%Y%m%d%H%M%S%f}"
    inserted.write.mode("errorifexists").parquet(path)
    inserted = sheet.sparkSession.read.parquet(path)
    stamp = F.lit(run_time).cast("timestamp_ntz")
    accepted = sheet.filter(mem.present("name") & F.coalesce(F.col("email").contains("@"), F.lit(False)))
    per_file = sheet.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("upload_userid").alias("userid"),
        F.max("upload_pc_ip").alias("user_pc_ip"),
    )
    acc = accepted.groupBy("source_file").agg(F.count(F.lit(1)).alias("accepted"))
    ins = inserted.groupBy("source_file").agg(F.count(F.lit(1)).alias("inserted"))
    counts = (
        per_file.join(acc, "source_file", "left")
        .join(ins, "source_file", "left")
        .select(
            "source_file",
            "userid",
            "user_pc_ip",
            F.col("rows").cast("long"),
            F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
            F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
        )
        .withColumn("duplicates", F.col("accepted") - F.col("inserted"))
    )
    new_members = inserted.select(
        "userid", "name", "email", F.lit(initial_hash).alias("password"), "status_cd", "isAdmin", "user_pc_ip",
        "reg_pc_ip", "reg_userid", "reg_method", stamp.alias("createdAt"), F.lit(None).cast("timestamp_ntz").alias("updatedAt"),
    )
    audit = counts.select(
        "userid", "user_pc_ip", F.lit("members").alias("upload_type"),
        F.col("inserted").cast("int").alias("upload_data_cnt"), stamp.alias("createdAt"),
    )
    skipped = sheet.join(inserted.select("source_file", "row_no"), ["source_file", "row_no"], "left_anti")
    store.publish({"members": new_members, "csv_upload_his": audit, "skipped_member_rows": skipped}, run_time, append=True)
    return counts.select("source_file", "rows", "accepted", "inserted", "duplicates")


def member_import_job(spark: SparkSession, tables_dir: str, initial_hash: str = "INITIAL") -> DataFrame:
    store = SnapshotStore(spark, run_dir(spark, "members"))
    return member_import(
        read_table(spark, tables_dir, "member_sheet"), read_table(spark, tables_dir, "members"), store,
        initial_hash, datetime.now(),
    )


# What member_list returns, stated in SQL.
MEMBER_LIST_SQL = """
SELECT userid, name, email, isAdmin, status_cd, createdAt, user_pc_ip FROM members
"""

# What pending_member_count returns, stated in SQL.
PENDING_MEMBER_COUNT_SQL = """
SELECT count(*) FILTER (WHERE lower(rtrim(status_cd)) = 'a') AS pending FROM members
"""
