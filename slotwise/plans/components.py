"""Connected components of a graph given as a table of links.

Every round hooks each node to its smallest neighbour, follows those hooks
to their ends, and replaces the links by links between the merged groups.
At least half of the groups that still have a link merge in a round, and the
hooks are followed by doubling, so even a long chain takes few steps.  All
tables hold one row per node or link.  Both sides of each join are
checkpointed first, so adaptive execution can split a node that many rows
refer to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.session import work_dir


def _follow(hooks: DataFrame) -> DataFrame:
    """Replace each node's hook by the node at the end of its chain of hooks."""
    while True:
        ends = hooks.select(F.col("node").alias("_at"), F.col("hook").alias("_next"))
        moved = (hooks.join(ends, hooks["hook"] == ends["_at"])
                 .select("node", F.col("_next").alias("hook"),
                         (F.col("_next") != F.col("hook")).alias("_moved"))
                 .checkpoint())
        hooks = moved.drop("_moved")
        if moved.where("_moved").isEmpty():
            return hooks


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with a link to another node.

    ``component`` is the smallest node reachable.  Links are undirected;
    repeated links and links of a node to itself change nothing, links with
    a null end are ignored.
    """
    work_dir(links.sparkSession)
    edges = (links.select(F.least(a, b).alias("_a"), F.greatest(a, b).alias("_b"), F.col(a), F.col(b))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("_a") < F.col("_b")))
             .select("_a", "_b").distinct().checkpoint())
    labels = None
    while True:
        near = edges.select(F.inline(F.array(
            F.struct(F.col("_a").alias("node"), F.col("_b").alias("near")),
            F.struct(F.col("_b").alias("node"), F.col("_a").alias("near")))))
        hooks = _follow(near.groupBy("node").agg(F.min("near").alias("near"))
                        .select("node", F.least("node", "near").alias("hook")).checkpoint())
        if labels is None:
            labels = hooks.select("node", F.col("hook").alias("component"))
        else:
            ends = hooks.select(F.col("node").alias("_at"), "hook")
            labels = (labels.join(ends, labels["component"] == ends["_at"], "left")
                      .select("node", F.coalesce("hook", "component").alias("component"))
                      .checkpoint())
        for end in ("_a", "_b"):
            to = hooks.select(F.col("node").alias("_at"), "hook")
            edges = (edges.join(to, edges[end] == to["_at"])
                     .drop(end, "_at").withColumnRenamed("hook", end))
        edges = (edges.where("_a <> _b")
                 .select(F.least("_a", "_b").alias("_a"), F.greatest("_a", "_b").alias("_b"))
                 .distinct().checkpoint())
        if edges.isEmpty():
            return labels
