"""Merges of a newly derived inventory table into the stored one, which keeps its ids."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.ids import dense_ids
from fleetlens.functions.text import ci_key


class Rule(NamedTuple):
    """How a table's rows are told apart, and what stays theirs when an import has them again."""

    key: tuple[str, ...]
    compared: Callable[[str], Column] = F.col
    row_id: str | None = None
    status: str = "status_cd"
    kept: tuple[str, ...] = ()


RULES = {
    "servers": Rule(("server_ip",)),
    "servers_port": Rule(("server_ip", "port"), row_id="server_port_id", status="stat_cd", kept=("stat_check_target_yn",)),
    "corp_proc_define": Rule(("env_type", "corp_id", "proc_name", "proc_type"), ci_key),
    "database_instances": Rule(
        ("server_port_id", "db_instance_name", "db_instance_type", "corp_id", "proc_id", "proc_detail"), ci_key, row_id="db_instance_id"
    ),
}
OPEN, CLOSED = "Y", "N"


def _keyed(rows: DataFrame, rule: Rule, side: str) -> DataFrame:
    """Each row as a struct named ``side``, with its key; rows that repeat a key are counted through."""
    keys = [rule.compared(c).cast("string").alias(f"{side}_k{i}") for i, c in enumerate(rule.key)]
    keyed = rows.select(F.struct("*").alias(side), *keys)
    order = F.col(f"{side}.{rule.row_id or rule.key[0]}")
    return keyed.withColumn(f"{side}_k{len(keys)}", F.row_number().over(Window.partitionBy(*[f"{side}_k{i}" for i in range(len(keys))]).orderBy(order)))


def merge_table(name: str, stored: DataFrame | None, incoming: DataFrame, run_time: datetime) -> DataFrame:
    """The stored table after an import at ``run_time``; ``stored`` is None before the first.

    Rows found again keep their id, ``createdAt`` and columns that the import
    doesn't have, take all other values from it and are open. Rows that are new
    get the ids after the greatest one ever given, in the import's own order.
    Rows that are gone keep everything but their status, and ``closedAt`` tells
    since when. Importing the same rows again changes nothing.
    """
    rule = RULES[name]
    now = F.lit(run_time).cast("timestamp_ntz")
    fresh = incoming.withColumns({rule.status: F.lit(OPEN), "createdAt": now, "closedAt": F.lit(None).cast("timestamp_ntz")})
    if stored is None:
        return fresh

    known = (F.col(f"_old_k{i}").eqNullSafe(F.col(f"_new_k{i}")) for i in range(len(rule.key) + 1))
    same = next(known)
    for part in known:
        same = same & part
    both = _keyed(stored, rule, "_old").join(_keyed(fresh, rule, "_new"), same, "full").select("_old", "_new").checkpoint()

    own = {rule.row_id, "createdAt", *rule.kept}
    old, new = F.col("_old"), F.col("_new")

    def value(column: str) -> Column:
        if column not in fresh.columns:
            return old[column]
        if column in own:
            return F.when(old.isNull(), new[column]).otherwise(old[column])
        if column == rule.status:
            return F.when(new.isNull(), CLOSED).otherwise(OPEN)
        if column == "closedAt":
            return F.when(new.isNull(), F.coalesce(old[column], now))
        return F.when(new.isNull(), old[column]).otherwise(new[column])

    merged = both.select(old.isNull().alias("_added"), *[value(c).alias(c) for c in stored.columns])
    if not rule.row_id:
        return merged.drop("_added")
    last = stored.agg(F.max(rule.row_id)).first()[0] or 0
    added = merged.where("_added").withColumnRenamed(rule.row_id, "_order")
    numbered = dense_ids(added, ["_order"], rule.row_id, last + 1)
    return merged.where("NOT _added").select(*stored.columns).union(numbered.select(*stored.columns))
