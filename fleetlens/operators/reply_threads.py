"""Nested replies as threads in reading order, at any depth.

Parent links are followed for all replies at once, with strides that double
each round, so a chain of a thousand replies takes ten rounds. A reply's
position is the sum, over itself and the replies above it, of one and the
sizes of the threads beside each that come first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.ids import dense_ids

#: Replies whose sizes one task adds up at a time.
BLOCK = 100_000


def follow_parents(nodes: DataFrame) -> DataFrame:
    """Follow ``up`` from every ``id`` to the top.

    Adds ``top``, sums ``path`` over the way there and, if there is a column
    ``size``, sums that over all nodes below. ``up`` ends as null, except
    for nodes whose links form or lead into a circle.
    """
    sized = "size" in nodes.columns
    nodes = nodes.withColumn("top", F.col("id")).checkpoint()
    climbing = nodes.where("up IS NOT NULL").count()
    while climbing:
        above = nodes.select(*(F.col(c).alias(f"_{c}") for c in ("id", "up", "top", "path")))
        step = nodes.join(above, F.coalesce("up", "id") == F.col("_id"))
        sums = {"path": F.when(F.col("up").isNull(), F.col("path")).otherwise(F.col("path") + F.col("_path"))}
        if sized:
            below = nodes.where("up IS NOT NULL").groupBy(F.col("up").alias("_at")).agg(F.sum("size").alias("_size"))
            step = step.join(below, F.col("id") == F.col("_at"), "left")
            sums["size"] = F.col("size") + F.coalesce("_size", F.lit(0))
        nodes = step.withColumns(sums | {"up": F.col("_up"), "top": F.col("_top")}).select(*nodes.columns).checkpoint()
        before, climbing = climbing, nodes.where("up IS NOT NULL").count()
        if climbing == before:  # each round brings some node to the top unless all that are left go in circles
            break
    return nodes


def _earlier_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``earlier``: the summed ``size`` of the siblings before each node.

    Sizes run on over all nodes in order, block by block, so that a post with
    very many replies is spread over many tasks; the sum at the first sibling
    is then taken off.
    """
    placed = dense_ids(nodes, ["board_id", "parent", "createdAt", "id"], "_place").withColumn(
        "_block", F.floor(F.col("_place") / BLOCK)
    )
    blocks = placed.groupBy("_block").agg(F.sum("size").alias("_sum"))
    blocks = blocks.select("_block", (F.sum("_sum").over(Window.orderBy("_block")) - F.col("_sum")).alias("_before"))
    inside = F.sum("size").over(Window.partitionBy("_block").orderBy("_place")) - F.col("size")
    summed = placed.withColumn("_inside", inside).join(blocks, "_block").withColumn("_run", F.col("_before") + F.col("_inside"))
    first = summed.groupBy(F.col("board_id").alias("_board"), F.col("parent").alias("_parent")).agg(F.min("_run").alias("_first"))
    return summed.join(
        first, (F.col("board_id") == F.col("_board")) & F.col("parent").eqNullSafe(F.col("_parent"))
    ).select(*nodes.columns, (F.col("_run") - F.col("_first")).alias("earlier"))


def reply_threads(replies: DataFrame) -> DataFrame:
    """Each reply's thread (``root_id``), ``depth`` in it and ``position`` among its post's replies.

    A parent counts only if it is a reply to the same post. Siblings go by
    ``createdAt``, then ``reply_id``. Replies whose links never reach a first
    reply have null in all three columns and take no place.
    """
    own = replies.select(F.col("reply_id").alias("id"), "board_id", "parent_id", "createdAt")
    known = own.select(F.col("id").alias("parent"), F.col("board_id").alias("_board"))
    answers = own.where("parent_id IS NOT NULL").join(
        known, (F.col("parent_id") == F.col("parent")) & (own["board_id"] == F.col("_board")), "left"
    )
    firsts = own.where("parent_id IS NULL").withColumn("parent", F.lit(None).cast("long"))
    columns = ["id", "board_id", "createdAt", "parent"]
    one = F.lit(1).cast("long")
    tree = answers.select(*columns).unionByName(firsts.select(*columns))
    tree = follow_parents(tree.withColumns({"up": F.col("parent"), "path": one, "size": one}))

    ended = tree.where("up IS NULL").select(*columns, "size", (F.col("path") - 1).cast("int").alias("depth"))
    steps = _earlier_siblings(ended).withColumns({"up": F.col("parent"), "path": F.col("earlier") + 1}).drop("size", "earlier")
    threads = follow_parents(steps).select(
        F.col("id").alias("reply_id"), "board_id", F.col("top").alias("root_id"), "depth", F.col("path").alias("position")
    )
    circles = tree.where("up IS NOT NULL").select(F.col("id").alias("reply_id"), "board_id")
    return threads.unionByName(circles, allowMissingColumns=True)
