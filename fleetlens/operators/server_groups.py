"""Servers that depend on each other through databases, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.inventory import DB_GROUP, app_rows, db_endpoints, db_group, derive_servers
from fleetlens.operators.reply_threads import follow_parents


def least_connected(members: DataFrame) -> DataFrame:
    """The least ``node`` that each node reaches through shared ``hub`` values: rows ``(node, first)``.

    Each round, every node points to the least node of all its hubs, and all
    nodes on one way down become a single one, so a graph shrinks to one node
    for each component.
    """
    links = members.select("hub", "node").distinct().checkpoint()
    found = links.select("node", F.col("node").alias("first")).distinct()
    while True:
        least = links.groupBy("hub").agg(F.min("node").alias("least"))
        least = links.join(least, "hub").groupBy("node").agg(F.min("least").alias("least")).checkpoint()
        if least.where("least < node").isEmpty():
            return found
        pointers = least.select(F.col("node").alias("id"), F.when(F.col("least") < F.col("node"), F.col("least")).alias("up"), F.lit(1).alias("path"))
        tops = follow_parents(pointers).select("id", "top")
        links = links.join(tops, F.col("node") == F.col("id")).select("hub", F.col("top").alias("node")).distinct().checkpoint()
        found = found.join(tops, F.col("first") == F.col("id")).select("node", F.col("top").alias("first")).checkpoint()


def dependent_servers(staging: DataFrame) -> DataFrame:
    """Each server with the least address of its group (``first_server``) and the group's number of ``servers``.

    An application's server depends on all database servers of its
    environment, company and group. Servers are linked to that group instead of
    to each other, so links grow with the rows, not with the pairs.
    """
    apps = app_rows(staging).select(*db_group(), "server_ip").distinct()
    databases = db_endpoints(staging).select(*DB_GROUP, "server_ip").distinct()
    both = apps.select(*DB_GROUP).distinct().join(databases.select(*DB_GROUP).distinct(), list(DB_GROUP))
    members = apps.union(databases).join(both, list(DB_GROUP)).select(F.struct(*DB_GROUP).alias("hub"), F.col("server_ip").alias("node"))
    firsts = least_connected(members.where("node IS NOT NULL"))
    placed = derive_servers(staging).join(firsts, F.col("server_ip") == F.col("node"), "left").select("server_ip", F.coalesce("first", "server_ip").alias("first_server"))
    sizes = placed.groupBy(F.col("first_server").alias("_first")).agg(F.count("*").alias("servers"))
    return placed.join(sizes, F.col("first_server").eqNullSafe(F.col("_first"))).select("server_ip", "first_server", "servers")
