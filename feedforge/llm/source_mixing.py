"""Mixing sources to temperature-scaled weights.

Each source's share of the tokens is raised to an exponent between 0 (all sources alike) and
1 (as they are). The largest exponent that meets a target entropy is found by bisection,
then raised if a source would repeat too often. The weights are realised without sorting
documents: documents fall into blocks by hash, each pass over a source is a permutation of
its blocks, and the last pass ends when the source's token budget is met.

Everything runs as DataFrame operations. Tables per source or block have a fixed number of
rows for each source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedforge.llm import common

BLOCKS = 512  # per source; a budget is met to about one block
EVENNESS = 0.97  # target entropy as a share of that of equal weights
MAX_PASSES = 4.0
SEED = 17
_SECTIONS = 16  # exponents tried per search step
_BROADCAST_SOURCES = 2_000  # up to some 20 MB of block positions


def _tokens() -> Column:
    """Words of a document, one at least, so that every document takes part."""
    return F.greatest(F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")), F.lit(1)).cast("double")


def _block() -> Column:
    return F.pmod(F.xxhash64(F.lit(SEED), F.col("doc_id")), F.lit(BLOCKS)).cast("int")


def _search(shares: DataFrame, measures, fits) -> float:
    """Where in [0, 1] ``fits(measured value)`` changes, to 2^-20; ``measures`` gives the aggregate
    for an exponent. ``fits`` is true at the side of the result's lower end."""
    low, high = 0.0, 1.0
    while high - low > 2**-20:
        tried = [low + (high - low) * i / _SECTIONS for i in range(_SECTIONS + 1)]
        row = shares.agg(*[measures(a).alias(f"m{i}") for i, a in enumerate(tried)]).first()
        good = [i for i in range(_SECTIONS + 1) if row[i] is not None and fits(row[i])]
        if not good:
            return low
        if good[-1] == _SECTIONS:
            return high
        low, high = tried[good[-1]], tried[good[-1] + 1]
    return low


def exponent(shares: DataFrame, evenness: float, max_passes: float, keep_all: bool) -> float:
    """The exponent for ``shares.share`` (positive, adding up to 1): the largest whose weights
    have ``evenness`` times the largest entropy, or a larger one if a source would otherwise be
    passed more than ``max_passes`` times."""

    def entropy(a: float) -> Column:
        raised = F.pow("share", F.lit(a))
        return F.log(F.sum(raised)) - a * F.sum(raised * F.log("share")) / F.sum(raised)

    def most(a: float) -> Column:
        passes = F.pow("share", F.lit(a - 1))
        return F.max(passes) / (F.min(passes) if keep_all else F.sum(F.pow("share", F.lit(a))))

    target = evenness * math.log(max(shares.count(), 1)) - 1e-9
    even = _search(shares, entropy, lambda h: h >= target)
    few = _search(shares, most, lambda m: m > max_passes * (1 + 1e-9))
    return max(even, few)


def plan(
    docs: DataFrame, evenness: float = EVENNESS, max_passes: float = MAX_PASSES, keep_all: bool = False
) -> DataFrame:
    """``(source, positions)`` per source: for each block, its place in [0, 1) of the mix for each
    pass that takes it. ``keep_all`` sets the total so that every source is passed once at
    least; otherwise the total is that of ``docs``."""
    blocks = docs.groupBy("source", _block().alias("block")).agg(F.sum(_tokens()).alias("tokens")).checkpoint()
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).checkpoint()
    total = sources.agg(F.sum("tokens")).first()[0] or 1.0
    shares = sources.withColumn("share", F.col("tokens") / total)
    a = exponent(shares, evenness, max_passes, keep_all)
    row = shares.agg(F.sum(F.pow("share", F.lit(a))), F.min(F.pow("share", F.lit(a - 1)))).first()
    scale = (row[1] if keep_all else row[0]) or 1.0
    passes = shares.select("source", F.col("tokens").alias("all"), F.greatest(F.pow("share", F.lit(a - 1)) / scale, F.lit(0.0)).alias("passes"))
    passes = passes.withColumn("passes", F.when(F.abs(F.col("passes") - F.round("passes")) < 1e-6, F.round("passes")).otherwise(F.col("passes")))
    turns = passes.withColumn("turn", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1)))
    order = Window.partitionBy("source", "turn").orderBy("mixed", "block")  # BLOCKS rows at most
    taken = (
        blocks.join(turns.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .withColumn("mixed", F.xxhash64(F.lit(SEED), "source", "turn", "block"))
        .withColumn("before", F.sum("tokens").over(order) - F.col("tokens"))
        .where(F.col("before") + F.col("tokens") / 2 <= F.least(F.lit(1.0), F.col("passes") - F.col("turn")) * F.col("all"))
        .withColumn("place", (F.col("turn") + F.col("before") / F.col("all")) / F.col("passes"))
    )
    per_block = taken.groupBy("source", "block").agg(F.sort_array(F.collect_list("place")).alias("places"))
    return per_block.groupBy("source").agg(F.map_from_entries(F.collect_list(F.struct("block", "places"))).alias("positions"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` repeated or left out to meet the weights, with ``pass`` (from 0) and ``position``.

    Sorting by position mixes the sources evenly. NULL is a source of its own; documents
    without a word count as one token; rows that share an id go together. An empty table
    gives an empty mix. Columns called pass and position are replaced.
    """
    docs = docs.drop("pass", "position")
    positions = plan(docs, **options).select(F.col("source").alias("__source"), F.col("positions").alias("__positions")).checkpoint()
    if positions.count() <= _BROADCAST_SOURCES:
        positions = F.broadcast(positions)
    joined = docs.join(positions, F.col("source").eqNullSafe(F.col("__source")))
    found = joined.select(*docs.columns, F.posexplode(F.element_at("__positions", _block())).alias("pass", "position"))
    return found


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pass over each document in a mix of the corpus' own size, with its position."""
    docs = common.read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "source", "pass", "position")


def repeat_small_sources(docs: DataFrame, max_passes: float = 2.0) -> DataFrame:
    """``docs`` whole, with documents of small sources repeated up to ``max_passes`` times, and
    without the columns that :func:`mix` adds."""
    return mix(docs, evenness=1.0, max_passes=max_passes, keep_all=True).drop("pass", "position")
