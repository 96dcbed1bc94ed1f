"""Connected components of a graph given by its edges.

Every round lets each node that has a smaller neighbour join the smallest of them, follows
these steps to their ends, and contracts the edges to the nodes that are left. The edges
shrink from round to round until none is left. Each round's tables are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.session import work_root


def _ends(steps: DataFrame) -> DataFrame:
    """``(node, to)`` with ``to`` moved to the end of the chain of steps; every step leads to a smaller node."""
    while True:
        onward = steps.select(F.col("node").alias("to"), F.col("to").alias("further"))
        moved = steps.join(onward, "to", "left")
        if moved.where(F.col("further").isNotNull()).isEmpty():
            return steps
        steps = moved.select("node", F.coalesce("further", "to").alias("to")).checkpoint()


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of the undirected edges ``(a, b)``; root is the smallest node of its
    component. Nodes whose only edges lead to themselves are left out."""
    work_root(edges.sparkSession)
    ordered = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    edges = edges.select(*ordered).where("a != b").distinct().checkpoint()
    roots = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not edges.isEmpty():
        steps = _ends(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")).checkpoint())

        def led(df: DataFrame, column: str, steps: DataFrame = steps) -> DataFrame:
            """``df`` with ``column`` replaced by the node that it joined."""
            others = [c for c in df.columns if c != column]
            joined = df.join(steps.withColumnRenamed("node", column), column, "left")
            return joined.select(*others, F.coalesce("to", column).alias(column))

        roots = led(roots, "root").checkpoint()
        edges = led(led(edges, "a"), "b").select(*ordered).where("a != b").distinct().checkpoint()
    return roots
