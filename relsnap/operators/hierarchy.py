"""Reporting trees: placing every node under its top, and rolling values up.

A parent-pointer table (node, parent) is walked with pointer doubling: in
round k every node learns its 2^k-th ancestor from a self-join, so the rounds
grow with the logarithm of the longest chain.  Each round is one shuffle join
over the node table, and its result is stored in the shared scratch folder so
the plan does not grow with the rounds.

Chains that never end run into a cycle.  After enough rounds a node's
ancestor pointer lies on the cycle its chain enters; the cycle nodes are
exactly those pointers, and the smallest node seen on a cycle's walk names
it.  For roll-ups every cycle is merged into one node, which turns the graph
into a forest; values are then added up along the same doubling pointers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relsnap.session import stored_step


def _walking(state: DataFrame) -> int:
    """How many nodes have not reached a root yet."""
    return state.where(~F.col("ends")).select("node").distinct().count()


def pointer_jump(nodes: DataFrame) -> DataFrame:
    """Walk (node, parent) chains to their end.

    Returns node, parent, anchor (the chain's root, or a node on the cycle
    the chain enters), dist (steps to a root; meaningless for cycles),
    path_min (smallest node on the walked path) and ends (the chain reaches
    a root, i.e. a node whose parent is NULL).
    """
    state = stored_step(nodes.select(
        "node", "parent",
        F.coalesce("parent", "node").alias("anchor"),
        F.when(F.col("parent").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dist"),
        F.col("node").alias("path_min"),
        F.col("parent").isNull().alias("ends"),
    ))
    steps, before, walking = 1, None, _walking(state)
    # Once a round ends no further chain, the rest run into cycles; no tail and cycle is longer than their nodes are many.
    while walking and (walking != before or steps < walking):
        hop = state.select(F.col("node").alias("_n"), F.col("anchor").alias("_a"),
                           F.col("dist").alias("_d"), F.col("path_min").alias("_m"), F.col("ends").alias("_e"))
        state = stored_step(state.join(hop, state["anchor"] == hop["_n"], "left").select(
            "node", "parent",
            F.coalesce("_a", "anchor").alias("anchor"),
            (F.col("dist") + F.coalesce("_d", F.lit(0))).alias("dist"),
            F.least("path_min", "_m").alias("path_min"),
            F.coalesce("_e", F.lit(False)).alias("ends"),
        ))
        steps, before, walking = 2 * steps, walking, _walking(state)
    return state


def parent_table(df: DataFrame, node: str, parent: str) -> DataFrame:
    """(node, parent, dangling): a parent naming no node becomes NULL and dangling."""
    ids = df.select(F.col(node).alias("_id")).distinct()
    return (df.select(F.col(node).alias("node"), F.col(parent).alias("_p"))
            .join(ids, F.col("_p") == F.col("_id"), "left")
            .select("node", F.col("_id").alias("parent"),
                    (F.col("_p").isNotNull() & F.col("_id").isNull()).alias("dangling")))


def place_in_tree(df: DataFrame, node: str, parent: str) -> DataFrame:
    """Every node's top, depth below it, and whether its chain is broken.

    top is the last node reached (NULL parent, or a parent naming nobody);
    broken means the chain ends at a reference to nobody or enters a cycle,
    and for a cycle top and depth are NULL.
    """
    pt = parent_table(df, node, parent)
    walked = pointer_jump(pt.select("node", "parent"))
    dangling = pt.select(F.col("node").alias("_t"), F.col("dangling").alias("_dangling"))
    out = walked.join(dangling, walked["anchor"] == dangling["_t"], "left")
    return out.select(
        F.col("node").alias(node),
        F.when(F.col("ends"), F.col("anchor")).alias("top"),
        F.when(F.col("ends"), F.col("dist")).cast("int").alias("depth"),
        (~F.col("ends") | F.coalesce("_dangling", F.lit(False))).alias("broken"),
    )


def subtree_totals(df: DataFrame, node: str, parent: str, values: DataFrame, value: str) -> DataFrame:
    """Per node: own value, the total over its whole subtree, and the subtree's size.

    The subtree of a node holds every node whose parent chain reaches it,
    each counted once; chains in cycles stop at the repeat, so all members of
    a cycle share one subtree.  ``values`` holds (node, value); absent nodes
    count 0.
    """
    pt = parent_table(df, node, parent).select("node", "parent")
    walked = pointer_jump(pt)
    cyc = walked.where(~F.col("ends")).select(F.col("anchor").alias("_c")).distinct()
    cycle_id = (walked.join(cyc, walked["node"] == cyc["_c"])
                .select(F.col("node").alias("_cn"), F.col("path_min").alias("_cid")))
    own = values.select(F.col(node).alias("_vn"), F.col(value).alias("_own"))
    base = stored_step(pt.join(cycle_id, pt["node"] == cycle_id["_cn"], "left")
                       .join(own, pt["node"] == own["_vn"], "left")
                       .select("node", "parent", F.col("_cid").alias("cid"),
                               F.coalesce("_own", F.lit(0)).alias("own")))
    # Merge each cycle into one node named by its smallest member.
    super_of = base.select(F.col("node").alias("_sn"), F.coalesce("cid", "node").alias("super"))
    merged = (base.join(super_of, base["parent"] == super_of["_sn"], "left")
              .select(F.coalesce("cid", "node").alias("node"),
                      F.when(F.col("cid").isNull(), F.col("super")).alias("parent"),
                      "own"))
    # After k rounds a node's total holds all below it within 2^k - 1 levels, and ``up`` is its 2^k-th ancestor.
    acc = stored_step(merged.groupBy("node").agg(
        F.max("parent").alias("up"), F.sum("own").alias("total"), F.count(F.lit(1)).alias("size")))
    while not acc.where(F.col("up").isNotNull()).isEmpty():
        below = (acc.where(F.col("up").isNotNull()).groupBy(F.col("up").alias("_b"))
                 .agg(F.sum("total").alias("_t"), F.sum("size").alias("_s")))
        above = acc.select(F.col("node").alias("_a"), F.col("up").alias("_up"))
        acc = stored_step(acc.join(below, acc["node"] == below["_b"], "left").join(above, acc["up"] == above["_a"], "left").select(
            "node", F.col("_up").alias("up"),
            (F.col("total") + F.coalesce("_t", F.lit(0))).alias("total"),
            (F.col("size") + F.coalesce("_s", F.lit(0))).alias("size")))
    totals = acc.select(F.col("node").alias("_an"), "total", "size")
    return (base.join(totals, F.coalesce(base["cid"], base["node"]) == totals["_an"])
            .select(F.col("node").alias(node), "own", F.col("total").alias("subtree"),
                    (F.col("size") - 1).alias("team_size")))
