"""Bulletin-board jobs: listings, and changes that publish the new tables in a snapshot store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.ids import dense_ids
from fleetlens.operators import board as bd
from fleetlens.operators.quality import next_id
from fleetlens.operators.reply_threads import reply_threads as arrange_threads
from fleetlens.session import ensure_checkpoint_dir
from fleetlens.sources.snapshots import SnapshotStore
from fleetlens.sources.tables import read_table, table_rows


# Posts and attachments are changed post by post.
POST = "board_id"


def post_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post with reply and attachment counts, highest id first."""
    return bd.post_list(
        read_table(spark, tables_dir, "boards"),
        read_table(spark, tables_dir, "board_replies"),
        read_table(spark, tables_dir, "board_files"),
    )


def post_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post with its attachments nested in order."""
    boards = read_table(spark, tables_dir, "boards")
    return bd.post_details(boards.select("board_id"), boards, read_table(spark, tables_dir, "board_files"))


def reply_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies of every existing post, oldest first within each post."""
    boards = read_table(spark, tables_dir, "boards")
    return bd.reply_list(boards.select("board_id"), read_table(spark, tables_dir, "board_replies"))


def reply_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reply's thread, depth and place in reading order."""
    ensure_checkpoint_dir(spark)
    return arrange_threads(read_table(spark, tables_dir, "board_replies"))


def uploads_of(files: DataFrame) -> DataFrame:
    """Stored attachment rows seen as uploads: request = post, seq = upload order."""
    return files.select(
        "file_id",
        "board_id",
        files["board_id"].alias("request"),
        files["upload_order"].alias("seq"),
        files["origin_filename"].alias("name"),
        files["file_type"].alias("type"),
        files["file_size"].alias("size"),
        "filename",
    )


def screen_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screen every stored attachment as if uploaded with its post."""
    s = bd.screen_attachments(uploads_of(read_table(spark, tables_dir, "board_files")))
    return s.select("file_id", "reject_reason", "request_ok", "repaired_name", "ext")


def read_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content and metadata of every attachment that download requests ask for."""
    return bd.read_attachments(*[read_table(spark, tables_dir, t) for t in ("download_requests", "board_files", "attachment_blobs")])


def _stamped(rows: DataFrame, table: str, run_time: datetime) -> DataFrame:
    return table_rows(rows.withColumn("createdAt", F.lit(run_time).cast("timestamp_ntz")), table)


def create_posts(store: SnapshotStore, requests: DataFrame, uploads: DataFrame, run_time: datetime) -> DataFrame:
    """Append requested posts with their attachments; one bad attachment rejects its whole request.

    Returns the accepted requests with ``new_board_id`` and ``file_count``.
    """
    boards, files = store.read("boards"), store.read("board_files")
    accepted, attached = bd.create_posts(requests, bd.screen_attachments(uploads), boards)
    new_files = attached.select(
        F.col("new_board_id").alias("board_id"),
        "filename",
        F.col("repaired_name").alias("origin_filename"),
        F.col("size").alias("file_size"),
        F.col("type").alias("file_type"),
        "upload_order",
    )
    numbered = dense_ids(new_files, ["board_id", "upload_order"], "file_id", start=next_id(files, "file_id"))
    posts = accepted.select(F.col("new_board_id").alias("board_id"), "title", "content", "userid")
    store.publish(
        {"boards": _stamped(posts, "boards", run_time), "board_files": _stamped(numbered, "board_files", run_time)},
        run_time,
        append=True,
    )
    counts = store.read_added("board_files").groupBy(F.col("board_id").alias("new_board_id")).agg(F.count(F.lit(1)).alias("_n"))
    return accepted.join(counts, "new_board_id", "left").select(
        *accepted.columns, F.coalesce("_n", F.lit(0)).cast("long").alias("file_count")
    )


def edit_posts(store: SnapshotStore, requests: DataFrame, run_time: datetime) -> DataFrame:
    """Apply the edits that posts' authors request, the last one per post; returns the outcome of each."""
    ensure_checkpoint_dir(store.spark)
    part = store.part("boards", POST, requests)
    outcomes = bd.edit_outcomes(requests, part.rows).checkpoint()
    store.publish({"boards": bd.apply_edits(outcomes, part.rows)}, run_time, parts={"boards": part})
    return outcomes.select("request", "outcome")


def revise_attachments(store: SnapshotStore, edits: DataFrame, new_files: DataFrame, run_time: datetime) -> DataFrame:
    """Remove and add attachments of edited posts; returns all attachments.

    Stored files that no attachment names any more are listed in
    ``removed_files``, for the job that deletes them.
    """
    part = store.part("board_files", POST, edits)
    numbered = dense_ids(new_files, ["board_id", "seq"], "file_id", start=next_id(store.read("board_files"), "file_id")).withColumn(
        "createdAt", F.lit(run_time).cast("timestamp_ntz")
    )
    kept, removed = bd.revise_attachments(edits, numbered, part.rows)
    store.publish(
        {"board_files": table_rows(kept, "board_files"), "removed_files": removed.select("filename")},
        run_time,
        append={"removed_files"},
        parts={"board_files": part},
    )
    return store.read("board_files")


def delete_posts(store: SnapshotStore, requests: DataFrame, run_time: datetime) -> DataFrame:
    """Delete posts and their attachments for their authors; returns the outcome of each request.

    Replies stay.  Stored files to delete are listed in ``removed_files``.
    """
    ensure_checkpoint_dir(store.spark)
    requests = requests.checkpoint()
    parts = {table: store.part(table, POST, requests) for table in ("boards", "board_files")}
    files = parts["board_files"].rows
    outcome, boards, kept = bd.delete_posts(requests, parts["boards"].rows, files)
    removed = files.join(kept.select("file_id"), "file_id", "left_anti").select("filename")
    store.publish({"boards": boards, "board_files": kept, "removed_files": removed}, run_time, append={"removed_files"}, parts=parts)
    return outcome


def add_replies(store: SnapshotStore, requests: DataFrame, run_time: datetime) -> DataFrame:
    """Append replies; returns the accepted requests with their new ``reply_id``."""
    accepted = bd.add_replies(requests, store.read("board_replies"))
    store.publish({"board_replies": _stamped(accepted, "board_replies", run_time)}, run_time, append=True)
    return accepted


def delete_replies(store: SnapshotStore, ids: DataFrame, run_time: datetime) -> DataFrame:
    """Delete replies by id, leaving the answers to them; returns the remaining replies."""
    part = store.part("board_replies", "reply_id", ids)
    store.publish({"board_replies": bd.delete_replies(ids, part.rows)}, run_time, parts={"board_replies": part})
    return store.read("board_replies")


# What post_list returns, stated in SQL over the board tables.
POST_LIST_SQL = """
SELECT b.board_id, b.title, b.content, b.userid, b.createdAt,
       coalesce(r.n, 0) AS reply_count, coalesce(f.n, 0) AS file_count
FROM boards b
LEFT JOIN (SELECT board_id, count(*) AS n FROM board_replies GROUP BY board_id) r ON r.board_id = b.board_id
LEFT JOIN (SELECT board_id, count(*) AS n FROM board_files GROUP BY board_id) f ON f.board_id = b.board_id
ORDER BY b.board_id DESC
"""

# What reply_list returns for every existing post, stated in SQL.
REPLY_LIST_SQL = """
SELECT reply_id, board_id, parent_id, userid, content, createdAt, updatedAt
FROM board_replies
WHERE board_id IN (SELECT board_id FROM boards)
ORDER BY board_id, createdAt, reply_id
"""


def attachment_store_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files nobody needs, attachments that lost their file, and contents stored more than once."""
    return bd.audit_attachment_store(*[read_table(spark, tables_dir, t) for t in ("board_files", "attachment_blobs")])


# What attachment_store_audit returns, stated in SQL.
ATTACHMENT_STORE_AUDIT_SQL = """
WITH named AS (SELECT filename, count(*) AS n FROM board_files GROUP BY filename),
files AS (
  SELECT filename, coalesce(n, 0) AS attachments, content,
         CASE WHEN content IS NULL THEN 'missing' WHEN n IS NULL THEN 'unused' ELSE 'ok' END AS state
  FROM named FULL JOIN attachment_blobs USING (filename)
)
SELECT filename, attachments, state, octet_length(content) AS stored_bytes,
       CASE WHEN state = 'ok' THEN nullif(min(filename) FILTER (state = 'ok') OVER (PARTITION BY content), filename) END AS same_as
FROM files
"""
