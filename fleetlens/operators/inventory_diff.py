"""Differences between two snapshots of the derived inventory tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What identifies a row of each table across snapshots.
ROW_KEYS = {
    "servers": ("server_ip",),
    "servers_port": ("server_ip", "port"),
    "corp_proc_define": ("env_type", "corp_id", "proc_name", "proc_type"),
    "database_instances": ("db_instance_name", "db_instance_type", "corp_id", "proc_id", "proc_detail", "server_ip", "port"),
}
# Numbers and times given anew by every rebuild.
GENERATED = ("server_port_id", "db_instance_id", "createdAt")


def _keyed(tables: dict[str, DataFrame], is_next: bool) -> DataFrame:
    ends = tables["servers_port"].select("server_port_id", "server_ip", "port")
    linked = tables | {"database_instances": tables["database_instances"].join(ends, "server_port_id", "left")}
    parts = []
    for name, key in ROW_KEYS.items():
        others = sorted(set(linked[name].columns) - {*key, *GENERATED})
        parts.append(
            linked[name].select(
                F.lit(name).alias("table_name"),
                F.array(*[F.col(c).cast("string") for c in key]).alias("row_key"),
                F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in others]).alias("cells"),
                F.lit(is_next).alias("is_next"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def snapshot_diff(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows added, removed or changed per table, with the names of the columns that differ.

    Text compares exactly and NULL equals NULL only.  Database instances may
    repeat a key; such rows agree in all other columns, so their number tells
    them apart.  Both snapshots meet in one aggregation on the row key.
    """
    old, new = F.col("_old"), F.col("_new")
    changed = F.transform(F.filter(F.arrays_zip("_old", "_new"), lambda c: ~c["_old"].eqNullSafe(c["_new"])), lambda c: c["_old"]["name"])
    both = (F.col("rows_before") > 0) & (F.col("rows_after") > 0)
    return (
        _keyed(before, False)
        .unionByName(_keyed(after, True))
        .groupBy("table_name", "row_key")
        .agg(
            F.count_if(~F.col("is_next")).alias("rows_before"),
            F.count_if("is_next").alias("rows_after"),
            F.max(F.when(~F.col("is_next"), F.col("cells"))).alias("_old"),
            F.max(F.when(F.col("is_next"), F.col("cells"))).alias("_new"),
        )
        .filter((F.col("rows_before") != F.col("rows_after")) | ~old.eqNullSafe(new))
        .select(
            "table_name",
            "row_key",
            F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed").alias("change"),
            "rows_before",
            "rows_after",
            F.when(both, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        )
    )
