"""Type-2 history: one snapshot step, and a replay of many load times in order.

A version row carries ``valid_from`` and ``valid_to`` (NULL while open). The *check*
strategy applies: a new key opens a version; a key whose checked columns differ from its
open version (NULL-safe) closes it and opens another; an unchanged key is untouched; a
key absent from the source stays open.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _differs(a: str, b: str, cols: list[str]) -> Column:
    if not cols:
        return F.lit(False)
    return reduce(or_, [~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in cols])


def snapshot_step(history: DataFrame, current: DataFrame, keys: list[str], check_cols: list[str], as_of) -> DataFrame:
    """Apply one snapshot of ``current`` at ``as_of`` to ``history``; returns the new history.

    ``history`` has the key, checked columns, ``valid_from`` and ``valid_to``. Keys must be
    unique in ``current``; a duplicate raises before anything is written.
    """
    dup = current.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError(f"duplicate keys in snapshot source on {keys}")
    as_of_ts = F.lit(str(as_of)).cast("timestamp_ntz")
    cols = [*keys, *check_cols]
    open_rows = history.where(F.col("valid_to").isNull()).select(*cols, "valid_from").alias("h")
    closed_rows = history.where(F.col("valid_to").isNotNull()).select(*cols, "valid_from", "valid_to")
    cur = current.select(*cols).alias("c")
    cond = reduce(lambda x, y: x & y, [F.col(f"h.{k}") == F.col(f"c.{k}") for k in keys])
    j = open_rows.join(cur, cond, "full_outer")
    in_h = F.col("h.valid_from").isNotNull()
    in_c = reduce(lambda x, y: x & y, [F.col(f"c.{k}").isNotNull() for k in keys])
    changed = in_h & in_c & _differs("h", "c", check_cols)
    hist_cols = [F.col(f"h.{c}").alias(c) for c in cols]
    cur_cols = [F.col(f"c.{c}").alias(c) for c in cols]
    # Open history rows: closed at as_of when changed, else kept open.
    kept = j.where(in_h).select(
        *hist_cols,
        F.col("h.valid_from").alias("valid_from"),
        F.when(changed, as_of_ts).cast("timestamp_ntz").alias("valid_to"),
    )
    # New versions: keys never seen, and changed keys.
    opened = j.where(in_c & (~in_h | changed)).select(
        *cur_cols, as_of_ts.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to")
    )
    return closed_rows.unionByName(kept).unionByName(opened)


def replay_versions(observations: DataFrame, keys: list[str], time_col: str, check_cols: list[str]) -> DataFrame:
    """Replay snapshots at every distinct ``time_col`` value in ascending order.

    ``observations`` holds at most one row per key and time. Because an unchanged key keeps
    its open version, whose columns equal the latest observation, a version starts exactly
    where an observation differs from the key's previous one. The replay is therefore two
    window passes per key (previous row, next version start), not a loop over load times.
    """
    w = Window.partitionBy(*keys).orderBy(time_col)
    prev = F.lag(F.struct(*[F.col(c) for c in check_cols])).over(w) if check_cols else F.lit(None)
    first = F.row_number().over(w) == 1
    marked = observations.withColumn("__prev", prev).withColumn("__first", first)
    starts = marked.where(
        F.col("__first")
        | reduce(or_, [~F.col(c).eqNullSafe(F.col("__prev")[c]) for c in check_cols], F.lit(False))
    ).drop("__prev", "__first")
    w2 = Window.partitionBy(*keys).orderBy(time_col)
    return starts.withColumn("valid_from", F.col(time_col)).withColumn(
        "valid_to", F.lead(time_col).over(w2)
    )
