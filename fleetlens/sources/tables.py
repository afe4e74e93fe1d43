"""Domain tables with their declared schemas.

Tables are read with an explicit ``StructType`` (never inferred) so a job
fails early on a schema change, and Parquet column pruning and filter
pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.functions.text import port_int

_SHEET_CELLS = (
    "env_type, corp_id, group_id, proc_detail, proc_id, usage_type, server_ip, "
    "hostname, port, role_type, category_code, descryption, db_name, db_type"
)

SCHEMAS: dict[str, str] = {
    "inventory_sheet": "source_file string, row_no long, upload_userid string, upload_pc_ip string, "
    + ", ".join(f"{c.strip()} string" for c in _SHEET_CELLS.split(",")),
    "member_sheet": "source_file string, row_no long, upload_userid string, upload_pc_ip string, "
    "name string, email string, userid string, isAdmin string, user_pc_ip string",
    "members": "userid string, name string, email string, password string, status_cd string, "
    "isAdmin boolean, user_pc_ip string, reg_pc_ip string, reg_userid string, reg_method string, "
    "createdAt timestamp_ntz, updatedAt timestamp_ntz",
    "check_runs": "check_unit_id long, yyyymmdd string, hhmmss string, pc_ip string, "
    "check_method string, createdAt timestamp_ntz",
    "check_results": "check_unit_id long, server_ip string, port string, db_name string, "
    "db_userid string, perm_select boolean, perm_insert boolean, perm_update boolean, "
    "perm_delete boolean, result_code string, error_code string, error_msg string, "
    "collapsed_time int, createdAt timestamp_ntz",
    "check_posts": "post_id long, route string, body string, client_ip string, received_at timestamp_ntz",
    "boards": "board_id long, title string, content string, userid string, createdAt timestamp_ntz",
    "board_files": "file_id long, board_id long, filename string, origin_filename string, "
    "file_size long, file_type string, upload_order int, createdAt timestamp_ntz",
    "board_replies": "reply_id long, board_id long, parent_id long, userid string, content string, "
    "createdAt timestamp_ntz, updatedAt timestamp_ntz",
    "common_codes": "group_code string, code string, label string, use_yn string, category string, "
    "attributes string",
    "code_events": "seq long, ts timestamp_ntz, email string, action string, code string",
    "attachment_blobs": "filename string, content binary",
    "download_requests": "request_id long, file_id long, userid string, requested_at timestamp_ntz",
    "probe_outcomes": "probe_id long, host string, port int, probe_kind string, tcp_status string, "
    "db_connected boolean, version string, error string, probed_at timestamp_ntz",
}

SCHEMAS["inventory_sheet_next"] = SCHEMAS["inventory_sheet"]
SHEET_CELLS = [c.strip() for c in _SHEET_CELLS.split(",")]


def schema_of(table: str) -> StructType:
    """Declared schema of a domain table."""
    return StructType.fromDDL(SCHEMAS[table])


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read one domain table from a folder of ``<table>.parquet`` files."""
    return spark.read.schema(schema_of(table)).parquet(table_path(tables_dir, table))


def table_rows(rows: DataFrame, table: str, *more: Column) -> DataFrame:
    """Rows with exactly the columns of a domain table, and ``more``; those they lack are NULL."""
    return rows.select(
        *[
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema_of(table)
        ],
        *more,
    )


def scan_table(spark: SparkSession, tables_dir: str, table: str = "check_results") -> DataFrame:
    """Read a table with its declared types; the check log's text port becomes an int."""
    df = read_table(spark, tables_dir, table)
    if table == "check_results":
        df = df.withColumn("port", port_int("port"))
    return df


def typed_check_log(log: DataFrame) -> DataFrame:
    """The check log with its port as an integer (NULL when not 1-9 digits)."""
    if dict(log.dtypes).get("port") == "string":
        return log.withColumn("port", port_int("port"))
    return log


__all__ = ["SCHEMAS", "SHEET_CELLS", "read_table", "scan_table", "schema_of", "table_path", "table_rows", "typed_check_log"]


# What scan_table returns for the check log, stated in SQL.
SCAN_CHECK_LOG_SQL = """
SELECT check_unit_id, server_ip,
       CASE WHEN regexp_full_match(port, '[0-9]{1,9}') THEN CAST(port AS INTEGER) END AS port,
       db_name, db_userid, perm_select, perm_insert, perm_update, perm_delete,
       result_code, error_code, error_msg, collapsed_time, createdAt
FROM check_results
"""
