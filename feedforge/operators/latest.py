"""Choice of one current row per key.

The winner of a key is the row with the largest ordering tuple. The choice is a
``max(struct(order..., payload...))`` aggregation, which Spark combines partially on the
map side before the shuffle, so a hot key is reduced in every task instead of being
collected whole into one. The result does not depend on the order rows are read in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    order: list,
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is largest (NULLs smallest).

    ``order`` items are column names or Columns; they are compared in turn. With
    ``count_as`` the number of rows seen per key is added under that name.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    payload = [c for c in df.columns if c not in keys]
    places = {o: f"__o{i}" for i, o in enumerate(order) if isinstance(o, str)}  # these travel once
    winner = F.struct(
        *[c.alias(f"__o{i}") for i, c in enumerate(order_cols)],
        *[F.col(f"`{c}`").alias(c) for c in payload if c not in places],
    )
    aggs = [F.max(winner).alias("__w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col("__w")[places.get(c, c)].alias(c) for c in payload]]
    if count_as:
        cols.append(count_as)
    return out.select(*cols)

