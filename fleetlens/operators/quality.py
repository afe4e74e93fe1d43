"""Constraint checks and id assignment for staged and appended rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.ids import dense_ids
from fleetlens.functions.text import ci_key

# Declared NOT NULL columns of the staging table ('' is allowed).
STAGING_NOT_NULL = ("env_type", "usage_type", "server_ip", "port")
# Declared character lengths of the staging table's text columns.
STAGING_LENGTHS = {
    "env_type": 10,
    "corp_id": 20,
    "group_id": 20,
    "proc_detail": 100,
    "proc_id": 20,
    "usage_type": 20,
    "server_ip": 20,
    "hostname": 100,
    "role_type": 20,
    "category_code": 20,
    "descryption": 2000,
    "db_name": 100,
    "db_type": 10,
}
# Unique key of the staging table.
STAGING_KEY = ("server_ip", "port", "corp_id", "group_id", "proc_id")
STAGING_ORDER = ("source_file", "row_no", "piece")


def check_constraints(
    rows: DataFrame,
    not_null: Sequence[str] = STAGING_NOT_NULL,
    lengths: Mapping[str, int] = STAGING_LENGTHS,
    key: Sequence[str] = STAGING_KEY,
    order: Sequence[str] = STAGING_ORDER,
) -> DataFrame:
    """One row per broken rule and column: (order..., rule, column).

    'not_null' and 'length' are row-local.  'unique' (column 'key') marks
    every row after the first of a key compared ignoring case and trailing
    spaces; keys with a NULL part are exempt.  The first row per key is
    found with a ``min`` aggregate and joined back, so a hot key is split by
    map-side aggregation and AQE's skew join rather than one window task.
    """
    checks: list[Column] = []
    for c in not_null:
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column"))))
    for c, n in lengths.items():
        checks.append(
            F.when(F.length(c) > n, F.struct(F.lit("length").alias("rule"), F.lit(c).alias("column")))
        )
    kcols = [ci_key(F.col(c).cast("string")).alias(f"_k{i}") for i, c in enumerate(key)]
    keyed = rows.select(*order, *kcols, F.array(*checks).alias("_local"))
    knames = [f"_k{i}" for i in range(len(key))]
    complete = F.lit(True)
    for k in knames:
        complete = complete & F.col(k).isNotNull()
    firsts = (
        keyed.filter(complete)
        .groupBy(*knames)
        .agg(F.min(F.struct(*order)).alias("_first"))
    )
    marked = keyed.join(firsts, knames, "left").withColumn(
        "_dup",
        F.when(
            F.col("_first").isNotNull() & (F.struct(*order) != F.col("_first")),
            F.struct(F.lit("unique").alias("rule"), F.lit("key").alias("column")),
        ),
    )
    every = F.filter(F.concat(F.col("_local"), F.array(F.col("_dup"))), lambda x: x.isNotNull())
    return marked.select(*order, F.explode(every).alias("v")).select(
        *order, F.col("v.rule").alias("rule"), F.col("v.column").alias("column")
    )


def without_violations(rows: DataFrame, violations: DataFrame, order: Sequence[str] = STAGING_ORDER) -> DataFrame:
    """Rows not reported by ``check_constraints``."""
    return rows.join(violations.select(*order).distinct(), list(order), "left_anti")


def assign_ids_and_defaults(
    new_rows: DataFrame,
    existing: DataFrame,
    id_col: str,
    request_order: Sequence[str],
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Give new rows ids after the existing maximum, in request order.

    ``defaults`` fills omitted columns (for example ``createdAt`` with the
    run time).  The current maximum is a scalar subquery.
    """
    out = dense_ids(new_rows, request_order, id_col, start=next_id(existing, id_col))
    for c, v in (defaults or {}).items():
        out = out.withColumn(c, v)
    return out


def next_id(existing: DataFrame, id_col: str) -> Column:
    """Scalar column: the table's largest id + 1 (1 for an empty table)."""
    return existing.agg((F.coalesce(F.max(id_col), F.lit(0)) + 1).cast("long")).scalar()
