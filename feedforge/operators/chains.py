"""Roots of reference chains by pointer jumping.

Each node points to its parent (the id it references, when that id exists). Pointer
jumping replaces every pointer by its parent's pointer and adds the depths, so chains of
length L resolve in about log2(L) rounds of one equi-join each; every round's result is
checkpointed to cut the lineage. Nodes still moving after enough rounds to cover any
acyclic chain lead into a cycle: their root is the smallest id of that cycle and their
depth the number of edges until the cycle is entered.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.session import work_root


def _cut(df: DataFrame) -> DataFrame:
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def chain_roots(nodes: DataFrame, id_col: str, ref_col: str) -> DataFrame:
    """``(transaction_id, root_id, depth)`` for every node of ``nodes`` (unique ids)."""
    n = nodes.select(F.col(id_col).alias("id"), F.col(ref_col).alias("ref"))
    ids = n.select(F.col("id").alias("ref"))
    edges = n.join(ids, "ref", "left_semi").where(F.col("ref") != F.col("id")).select("id", F.col("ref").alias("p"))
    edges = _cut(edges)  # read in every round
    self_loops = n.where(F.col("ref") == F.col("id")).select("id")
    # State: current pointer, depth walked, and whether the pointer is a chain end.
    state = n.select("id").join(edges, "id", "left").select(
        "id",
        F.coalesce("p", "id").alias("ptr"),
        F.when(F.col("p").isNull(), 0).otherwise(1).cast("bigint").alias("depth"),
    )
    state = state.join(self_loops.withColumn("loop", F.lit(True)), "id", "left")
    state = _cut(state.withColumn("loop", F.coalesce("loop", F.lit(False))))
    total = state.count()
    rounds = max(1, math.ceil(math.log2(max(total, 2))) + 1)
    ends_of_edges = edges.select(F.col("id").alias("ptr")).distinct()
    for _ in range(rounds):
        if state.join(ends_of_edges, "ptr", "left_semi").limit(1).count() == 0:
            break
        nxt = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("ptr2"), F.col("depth").alias("d2"))
        moved = state.join(nxt, "ptr", "left").select(
            "id",
            F.coalesce("ptr2", "ptr").alias("ptr"),
            (F.col("depth") + F.when(F.col("ptr2") != F.col("ptr"), F.col("d2")).otherwise(0)).alias("depth"),
            "loop",
        )
        state = _cut(moved)
    ends = edges.select(F.col("id").alias("ptr")).distinct().withColumn("has_edge", F.lit(True))
    resolved = state.join(ends, "ptr", "left")
    acyclic = resolved.where(F.col("has_edge").isNull()).select(
        F.col("id").alias("transaction_id"), F.col("ptr").alias("root_id"), F.col("depth").cast("int")
    )
    cyclic = resolved.where(F.col("has_edge").isNotNull()).select("id")
    return acyclic.unionByName(_cycle_roots(edges, cyclic))


def _cycle_roots(edges: DataFrame, cyclic: DataFrame) -> DataFrame:
    """Roots of nodes that lead into a cycle (a small set in practice).

    Cycle members are the nodes that reach themselves; their root is the cycle's smallest
    id and depth 0. Other nodes take the root of the first cycle node on their path and
    count the edges walked to reach it.
    """
    e = edges.join(cyclic, "id", "left_semi")
    # Reachability from each cyclic node, by repeated edge following (bounded by node count).
    reach = e.select("id", F.col("p").alias("to"), F.lit(1).alias("steps"))
    reach = _cut(reach)
    limit = max(1, cyclic.count())
    for _ in range(limit):
        nxt = reach.alias("r").join(e.alias("e"), F.col("r.to") == F.col("e.id")).select(
            F.col("r.id").alias("id"), F.col("e.p").alias("to"), (F.col("r.steps") + 1).alias("steps")
        )
        grown = _cut(reach.unionByName(nxt).groupBy("id", "to").agg(F.min("steps").alias("steps")))
        if grown.count() == reach.count():
            reach = grown
            break
        reach = grown
    members = reach.where(F.col("id") == F.col("to")).select("id").distinct()
    member_of = reach.join(members.withColumnRenamed("id", "to"), "to").join(members, "id")
    cycle_min = member_of.groupBy("id").agg(F.least(F.min("to"), F.min("id")).alias("root_id"))
    members_out = cycle_min.select(F.col("id").alias("transaction_id"), "root_id", F.lit(0).alias("depth"))
    tails = reach.join(members, "id", "left_anti").join(members.withColumnRenamed("id", "to"), "to")
    entry = tails.groupBy("id").agg(F.min(F.struct("steps", "to")).alias("f"))
    tails_out = entry.join(cycle_min.withColumnRenamed("id", "to"), F.col("f.to") == F.col("to")).select(
        F.col("id").alias("transaction_id"), "root_id", F.col("f.steps").cast("int").alias("depth")
    )
    return members_out.unionByName(tails_out)
