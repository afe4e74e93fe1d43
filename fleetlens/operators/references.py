"""References between tables that point to nothing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: (table, referring column, table and column referred to).
REFERENCES = (
    ("board_files", "board_id", "boards", "board_id"),
    ("board_replies", "board_id", "boards", "board_id"),
    ("board_replies", "parent_id", "board_replies", "reply_id"),
    ("check_results", "check_unit_id", "check_runs", "check_unit_id"),
)


def missing_keys(rows: DataFrame, column: str, target: DataFrame, key: str) -> DataFrame:
    """(missing_key, row_count): values of ``column`` that ``key`` of ``target`` lacks; NULL refers to nothing.

    Rows are counted by value before they meet the target, so a missing key
    with very many rows is one row by then.
    """
    held = rows.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("missing_key")).agg(F.count("*").alias("row_count"))
    return held.join(target.select(F.col(key).alias("missing_key")), "missing_key", "left_anti")


def check_references(tables: Mapping[str, DataFrame], references: Sequence[tuple[str, str, str, str]] = REFERENCES) -> DataFrame:
    """One row per reference and missing value: (table_name, column_name, missing_key, row_count)."""
    found = [
        missing_keys(tables[table], column, tables[target], key).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col("missing_key").cast("long"), "row_count"
        )
        for table, column, target, key in references
    ]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
