"""Bulletin board: listings, attachment screening and post/reply changes.

Each change takes the current tables and a DataFrame of requests and
returns new tables and a per-request outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.ids import dense_ids
from fleetlens.operators.quality import next_id

# MIME types accepted for attachments.
ALLOWED_TYPES = (
    "image/jpeg",
    "image/png",
    "image/gif",
    "image/webp",
    "application/pdf",
    "application/msword",
    "application/vnd.openxmlformats-officedocument.wordprocessingml.document",
    "application/vnd.ms-excel",
    "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
    "text/plain",
    "text/csv",
)
MAX_FILE_BYTES = 10 * 1024 * 1024
MAX_FILES_PER_REQUEST = 5
FILE_COLUMNS = ("file_id", "filename", "origin_filename", "file_size", "file_type", "upload_order", "createdAt")


def present(col: str) -> Column:
    return F.col(col).isNotNull() & (F.col(col).cast("string") != "")


def post_list(boards: DataFrame, replies: DataFrame, files: DataFrame) -> DataFrame:
    """Every post with reply and attachment counts (0 when none), highest id first."""
    rc = replies.groupBy("board_id").agg(F.count(F.lit(1)).alias("reply_count"))
    fc = files.groupBy("board_id").agg(F.count(F.lit(1)).alias("file_count"))
    return (
        boards.select("board_id", "title", "content", "userid", "createdAt")
        .join(rc, "board_id", "left")
        .join(fc, "board_id", "left")
        .select(
            "board_id", "title", "content", "userid", "createdAt",
            F.coalesce("reply_count", F.lit(0)).cast("long").alias("reply_count"),
            F.coalesce("file_count", F.lit(0)).cast("long").alias("file_count"),
        )
        .orderBy(F.desc("board_id"))
    )


def post_details(ids: DataFrame, boards: DataFrame, files: DataFrame) -> DataFrame:
    """Requested posts with attachments nested by (upload_order, file_id); [] when none."""
    nested = files.groupBy("board_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("upload_order").alias("_o"), *FILE_COLUMNS))).alias("_f")
    )
    posts = boards.join(ids.select("board_id").distinct(), "board_id", "left_semi")
    files_type = "array<struct<file_id:bigint,filename:string,origin_filename:string,file_size:bigint,file_type:string,upload_order:int,createdAt:timestamp_ntz>>"
    return posts.join(nested, "board_id", "left").select(
        "board_id", "title", "content", "userid", "createdAt",
        F.coalesce(
            F.transform("_f", lambda s: F.struct(*[s[c].alias(c) for c in FILE_COLUMNS])),
            F.array().cast(files_type),
        ).alias("files"),
    )


def reply_list(ids: DataFrame, replies: DataFrame) -> DataFrame:
    """Replies of the requested posts, by board_id, createdAt, reply_id."""
    return (
        replies.join(ids.select("board_id").distinct(), "board_id", "left_semi")
        .select(*replies.columns)
        .orderBy("board_id", "createdAt", "reply_id")
    )


def repaired_name(name: Column) -> Column:
    """Undo UTF-8 read as Latin-1: when every character is at most U+00FF and
    those bytes are valid UTF-8, the decoded text; else the name unchanged."""
    latin = name.rlike(r"\A[\x{00}-\x{FF}]*\z")
    decoded = F.try_validate_utf8(F.encode(F.when(latin, name), "ISO-8859-1").cast("string"))
    return F.coalesce(F.when(latin, decoded), name)


def screen_attachments(uploads: DataFrame) -> DataFrame:
    """Label uploads (request, seq, name, type, size, ...) with reject_reason and request_ok.

    'count' for the sixth and later file of a request, then 'type', then
    'size'; one rejected file fails its whole request.  Adds repaired_name
    and ext (from the last '.', '' without one).
    """
    w = Window.partitionBy("request").orderBy("seq", "file_id")
    ranked = uploads.withColumn("_rank", F.row_number().over(w))
    reason = (
        F.when(F.col("_rank") > MAX_FILES_PER_REQUEST, "count")
        .when(~F.coalesce(F.col("type").isin(*ALLOWED_TYPES), F.lit(False)), "type")
        .when(F.col("size") > MAX_FILE_BYTES, "size")
    )
    labelled = ranked.withColumn("reject_reason", reason).drop("_rank")
    bad = labelled.groupBy("request").agg(F.count(F.col("reject_reason")).alias("_bad"))
    name = repaired_name(F.col("name"))
    return (
        labelled.join(bad, "request")
        .withColumn("request_ok", F.col("_bad") == 0)
        .withColumn("repaired_name", name)
        .withColumn("ext", F.regexp_extract(F.col("repaired_name"), r"(\.[^.]*)\z", 1))
        .drop("_bad")
    )


def read_attachments(requests: DataFrame, files: DataFrame, blobs: DataFrame) -> DataFrame:
    """Every requested attachment once, with its content, name and type.

    ``outcome`` is 'no_attachment' when no attachment has the id, 'no_file'
    when its stored file is missing, else 'ok'.  Without an original name the
    stored one is given, without a type that of plain bytes.  Requests are
    counted before contents join, so a popular file is read and sent once.
    """
    wanted = requests.groupBy("file_id").agg(F.count(F.lit(1)).alias("requests"))
    stored = blobs.withColumn("_stored", F.lit(True))
    known = files.select("file_id", "filename", "origin_filename", "file_type", F.lit(True).alias("_known"))
    return wanted.join(known, "file_id", "left").join(stored, "filename", "left").select(
        "file_id",
        "requests",
        F.when(F.col("_known").isNull(), "no_attachment").when(F.col("_stored").isNull(), "no_file").otherwise("ok").alias("outcome"),
        F.when(present("origin_filename"), F.col("origin_filename")).otherwise(F.col("filename")).alias("name"),
        F.when(present("file_type"), F.col("file_type")).when(F.col("_known"), "application/octet-stream").alias("type"),
        "content",
    )


def create_posts(requests: DataFrame, screened: DataFrame, boards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accept requests (request, title, content, userid) with title, content and no bad file.

    Returns (accepted requests with new_board_id, their files numbered 1..
    in screening order).  New ids follow the current largest board_id in
    request order.
    """
    bad = screened.filter(~F.col("request_ok")).select("request").distinct()
    ok = requests.filter(present("title") & present("content")).join(bad, "request", "left_anti")
    accepted = dense_ids(ok, ["request"], "new_board_id", start=next_id(boards, "board_id"))
    files = screened.join(accepted.select("request", "new_board_id"), "request").withColumn(
        "upload_order", F.row_number().over(Window.partitionBy("request").orderBy("seq", "file_id")).cast("int")
    )
    return accepted, files


def edit_outcomes(requests: DataFrame, boards: DataFrame) -> DataFrame:
    """Outcome per edit request (request, board_id, caller, title, content):
    missing, not_found, forbidden or ok."""
    owners = boards.select("board_id", F.col("userid").alias("_owner"))
    j = requests.join(owners, "board_id", "left")
    outcome = (
        F.when(~(present("title") & present("content")), "missing")
        .when(F.col("_owner").isNull(), "not_found")
        .when(~F.col("caller").eqNullSafe(F.col("_owner")), "forbidden")
        .otherwise("ok")
    )
    return j.withColumn("outcome", outcome).drop("_owner")


def apply_edits(outcomes: DataFrame, boards: DataFrame) -> DataFrame:
    """Boards with the last 'ok' edit per post applied."""
    last = outcomes.filter(F.col("outcome") == "ok").groupBy("board_id").agg(
        F.max(F.struct("request", "title", "content")).alias("_e")
    )
    j = boards.join(last, "board_id", "left")
    return j.select(
        *[F.coalesce(F.col(f"_e.{c}"), F.col(c)).alias(c) if c in ("title", "content") else F.col(c) for c in boards.columns]
    )


def revise_attachments(edits: DataFrame, new_files: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply accepted edits (board_id, remove_json) and new uploads (board_id, seq, ...).

    Listed ids that belong to the post are removed; new files are numbered
    from the number of the post's remaining files + 1, in seq order.
    Returns (new files table, removed rows).
    """
    listed = edits.select("board_id", F.explode(F.from_json("remove_json", "array<long>")).alias("file_id"))
    removed = files.join(listed, ["board_id", "file_id"], "left_semi")
    kept = files.join(listed, ["board_id", "file_id"], "left_anti")
    remaining = kept.join(edits.select("board_id").distinct(), "board_id", "left_semi").groupBy("board_id").agg(
        F.count(F.lit(1)).alias("_left")
    )
    numbered = (
        new_files.join(edits.select("board_id").distinct(), "board_id", "left_semi")
        .join(remaining, "board_id", "left")
        .withColumn(
            "upload_order",
            (F.coalesce("_left", F.lit(0)) + F.row_number().over(Window.partitionBy("board_id").orderBy("seq"))).cast("int"),
        )
        .drop("_left", "seq")
    )
    return kept.unionByName(numbered, allowMissingColumns=True), removed


def delete_posts(requests: DataFrame, boards: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete posts whose author asks (board_id, caller); replies are untouched.

    Returns (outcome per request, remaining boards, remaining files); the
    outcome lists the number of attachments removed with each post.
    """
    owned = requests.join(boards.select("board_id", "userid"), "board_id", "left").withColumn(
        "deleted", F.coalesce(F.col("caller") == F.col("userid"), F.lit(False))
    )
    gone = owned.filter("deleted").select("board_id").distinct()
    fc = files.join(gone, "board_id", "left_semi").groupBy("board_id").agg(F.count(F.lit(1)).alias("_n"))
    outcome = owned.join(fc, "board_id", "left").select(
        "board_id", "deleted", F.when(F.col("deleted"), F.coalesce("_n", F.lit(0))).otherwise(0).cast("long").alias("files_removed")
    )
    return outcome, boards.join(gone, "board_id", "left_anti"), files.join(gone, "board_id", "left_anti")


def add_replies(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Accept requests (request, board_id, userid, content, parent) with post, user and content.

    Parent '0' or '' becomes NULL.  New reply ids follow the current largest,
    in request order.
    """
    ok = requests.filter(
        F.col("board_id").isNotNull() & (F.col("board_id") != 0) & present("userid") & present("content")
    )
    ided = dense_ids(ok, ["request"], "reply_id", start=next_id(replies, "reply_id"))
    return ided.withColumn(
        "parent_id", F.when(F.col("parent").isin("0", ""), F.lit(None)).otherwise(F.col("parent").try_cast("long"))
    )


def delete_replies(ids: DataFrame, replies: DataFrame) -> DataFrame:
    """Replies without the requested ids; children keep their parent_id."""
    return replies.join(ids.select("reply_id").distinct(), "reply_id", "left_anti")


def audit_attachment_store(files: DataFrame, blobs: DataFrame) -> DataFrame:
    """One row per file name of the board or the store: (filename, attachments, state, stored_bytes, same_as).

    'missing' files are on the board only, 'unused' ones in the store only.
    ``same_as`` names the first of several 'ok' files with the same content.
    Contents are compared by their SHA-256, so they stay where they are.
    """
    named = files.groupBy("filename").agg(F.count("*").alias("attachments"))
    held = blobs.select("filename", F.octet_length("content").cast("long").alias("stored_bytes"), F.sha2("content", 256).alias("_hash"))
    both = named.join(held, "filename", "full")
    state = F.when(F.col("_hash").isNull(), "missing").when(F.col("attachments").isNull(), "unused").otherwise("ok")
    first = both.filter(state == "ok").groupBy("_hash").agg(F.min("filename").alias("_first"))
    return both.join(first, "_hash", "left").select(
        "filename",
        F.coalesce("attachments", F.lit(0).cast("long")).alias("attachments"),
        state.alias("state"),
        "stored_bytes",
        F.when(state == "ok", F.nullif("_first", "filename")).alias("same_as"),
    )
