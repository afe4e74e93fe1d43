"""Cleaning of inventory spreadsheet exports.

A sheet is one row per spreadsheet line with ``source_file`` and ``row_no``
(1-based line inside the file).  Cleaning runs in a fixed order:

1. ``normalize_sheet``: trim every cell, fold the code columns to upper case.
2. ``fill_down``: a blank block cell repeats the value above it.
3. ``split_multiline_rows``: cells holding several lines become several rows.
4. ``screen_sheet_rows``: label rows to reject (blank, bad address, no env).

``stage_inventory`` chains them into typed staging rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import is_ipv4, port_int, trim_ws
from fleetlens.sources.tables import SHEET_CELLS

# Columns folded to upper case on load.
UPPER_COLUMNS = ("env_type", "corp_id", "usage_type", "role_type", "category_code")
# Block columns: blank means "same as the line above".
FILL_COLUMNS = (
    "env_type",
    "corp_id",
    "group_id",
    "proc_detail",
    "proc_id",
    "usage_type",
    "server_ip",
    "hostname",
    "port",
)
# Columns whose cells may hold several values on separate lines.
SPLIT_COLUMNS = ("port", "db_name")

# Lines per fill-down bucket: a sheet file is filled bucket by bucket, so
# even one enormous file spreads over many tasks.
FILL_BUCKET_ROWS = 100_000

_LINE_BREAK = r"\r?\n"


def _others(df: DataFrame, cells: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in cells]


def normalize_sheet(sheet: DataFrame, upper: Sequence[str] = UPPER_COLUMNS) -> DataFrame:
    """Trim all 14 cells and upper-case the code columns; one row per line.

    NULL and absent cells become ''.  ``blank_line`` is true when every cell
    was NULL or white space, which screening needs after filling.
    """
    cells = []
    for c in SHEET_CELLS:
        raw = F.col(c) if c in sheet.columns else F.lit(None).cast("string")
        v = trim_ws(F.coalesce(raw, F.lit("")))
        cells.append((F.upper(v) if c in upper else v).alias(c))
    out = sheet.select(*[F.col(c) for c in _others(sheet, SHEET_CELLS)], *cells)
    blank = None
    for c in SHEET_CELLS:
        cond = F.col(c) == ""
        blank = cond if blank is None else (blank & cond)
    return out.withColumn("blank_line", blank)


def fill_down(
    df: DataFrame,
    columns: Sequence[str] = FILL_COLUMNS,
    bucket_rows: int = FILL_BUCKET_ROWS,
) -> DataFrame:
    """Fill '' cells of ``columns`` with the last non-blank value above them.

    Each column fills on its own and never crosses ``source_file``.  Lines
    are cut into buckets of ``bucket_rows`` by ``row_no``: each bucket is
    filled by a window of its own, then takes the last value of earlier
    buckets from a per-bucket summary, which is ``bucket_rows`` times
    smaller than the sheet.
    """
    b = df.withColumn("_bucket", F.floor((F.col("row_no") - 1) / F.lit(bucket_rows)))
    in_bucket = Window.partitionBy("source_file", "_bucket").orderBy("row_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    for c in columns:
        b = b.withColumn(f"_local_{c}", F.last(F.when(F.col(c) != "", F.col(c)), ignorenulls=True).over(in_bucket))
    summary = b.groupBy("source_file", "_bucket").agg(
        *[F.max_by(F.col(c), F.when(F.col(c) != "", F.col("row_no"))).alias(f"_last_{c}") for c in columns]
    )
    before = Window.partitionBy("source_file").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        "source_file",
        "_bucket",
        *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in columns],
    )
    joined = b.join(carry, ["source_file", "_bucket"], "left")
    for c in columns:
        joined = joined.withColumn(c, F.coalesce(F.col(f"_local_{c}"), F.col(f"_carry_{c}"), F.lit("")))
    return joined.drop("_bucket", *[f"_local_{c}" for c in columns], *[f"_carry_{c}" for c in columns]).select(
        *df.columns
    )


def split_multiline_rows(df: DataFrame, columns: Sequence[str] = SPLIT_COLUMNS) -> DataFrame:
    """One row per line position of multi-line ``columns``, paired by position.

    A line is split when any of ``columns`` holds a line break.  Each of
    those cells is cut at CRLF/LF and every piece trimmed; row ``piece`` = i
    takes the i-th piece of each, NULL when missing or ''.  Unsplit lines
    give one row with ``piece`` 1 and ``split`` false, cells unchanged.
    """
    has_break = None
    for c in columns:
        cond = F.col(c).contains("\n")
        has_break = cond if has_break is None else (has_break | cond)
    pieces = {
        c: F.transform(F.split(F.col(c), _LINE_BREAK), lambda x: trim_ws(x)) for c in columns
    }
    n = F.greatest(*[F.size(p) for p in pieces.values()])
    out = df.withColumn("split", has_break).withColumn(
        "piece", F.explode(F.when(F.col("split"), F.sequence(F.lit(1), n)).otherwise(F.array(F.lit(1))))
    )
    for c in columns:
        piece = F.get(pieces[c], F.col("piece") - 1)
        out = out.withColumn(c, F.when(F.col("split"), F.when(piece != "", piece)).otherwise(F.col(c)))
    lead = ["source_file", "row_no", "piece", "split"]
    return out.select(*lead, *[c for c in df.columns if c not in lead])


def screen_sheet_rows(df: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``reject_reason``: 'blank', 'bad_ip', 'no_env' or NULL.

    Rows of split lines pass unchecked unless ``strict``.  'blank' uses the
    raw line (``blank_line``, judged before filling); the address and env
    tests use the filled cells.
    """
    reason = (
        F.when(F.col("blank_line"), "blank")
        .when(~is_ipv4("server_ip"), "bad_ip")
        .when(F.col("env_type") == "", "no_env")
    )
    if not strict:
        reason = F.when(~F.col("split"), reason)
    return df.withColumn("reject_reason", reason.cast("string"))


def clean_sheet(sheet: DataFrame, bucket_rows: int = FILL_BUCKET_ROWS, strict: bool = False) -> DataFrame:
    """normalize -> fill down -> split -> screen, rejected rows included."""
    return screen_sheet_rows(
        split_multiline_rows(fill_down(normalize_sheet(sheet), bucket_rows=bucket_rows)), strict=strict
    )


STAGE_COLUMNS = ["source_file", "row_no", "piece", *SHEET_CELLS, "check_yn"]


def stage_rows(screened: DataFrame) -> DataFrame:
    """Kept rows of a screened sheet as staging rows: int port, check flag 'Y'."""
    carry = [c for c in ("upload_userid", "upload_pc_ip") if c in screened.columns]
    return screened.filter(F.col("reject_reason").isNull()).select(
        "source_file",
        "row_no",
        "piece",
        *[port_int(c).alias(c) if c == "port" else F.col(c) for c in SHEET_CELLS],
        F.lit("Y").alias("check_yn"),
        *carry,
    )


def stage_inventory(sheet: DataFrame, bucket_rows: int = FILL_BUCKET_ROWS, strict: bool = False) -> DataFrame:
    """Raw sheet to typed staging rows (rejected lines removed)."""
    return stage_rows(clean_sheet(sheet, bucket_rows=bucket_rows, strict=strict))
