"""Exact nearest neighbours of binary codes by Hamming distance.

Multi-index hashing: each 64-bit code is cut into its eight bytes, the segments, and an index lists
for every value of a segment the codes that have it. The search radius of the segments grows in
steps, ``GROWN`` segments at a time. If it is r + 1 for the first s segments and r for the rest, a code
that was not met differs from the query in at least 8 (r + 1) + s bits. A query is done once its kth
distance is below that bound, and steps go on for the other queries alone.

The queries that look up a value are compared with the codes listed there as one block, and only
codes within a query's current kth distance leave it. Long lists are split into several blocks, so no
task holds a whole list of a frequent value. Rows with equal codes enter the index once, with the k
smallest of their ids. The comparisons themselves grow with the number of rows times that of queries.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedforge.llm import common

SEGMENTS = 8
BITS = 64 // SEGMENTS
GROWN = 4
CODES_LISTED, QUERIES_LISTED = 32768, 1024  # about the most that one block can hold
CELLS = 1 << 18  # distances computed at once
SALTS = 16
NEIGHBOURS = 10
SEED = 31

def binary_codes(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, code bigint)``: on which side of 64 fixed random hyperplanes each vector lies.

    NULL and empty vectors, and those with a NULL or NaN part, have a NULL code.
    """
    common.prepare(vectors.sparkSession)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes: list[int | None] = []
        for vector in batch.column(1).to_pylist():
            x = np.array(vector or [], float)
            if not len(x) or np.isnan(x).any():
                codes.append(None)
                continue
            if len(x) not in planes:
                planes[len(x)] = np.random.default_rng([SEED, len(x)]).normal(size=(64, len(x)))
            codes.append(int(np.packbits(planes[len(x)] @ x > 0).view(">i8")[0]))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.int64())], ["id", "code"])

    planes: dict[int, np.ndarray] = {}
    chosen = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return common.map_batches(chosen, work, f"id {vectors.schema[id_col].dataType.simpleString()}, code bigint")


def _lists(rows: DataFrame, code: str, size: int, per_block: int, *carried: str) -> DataFrame:
    """``(segment, value, block, <code>s)``: the sorted rows per segment value, in blocks by hash of the code."""
    segments = F.array(*[F.struct(F.lit(i).alias("segment"), F.col("segments")[i].alias("values")) for i in range(SEGMENTS)])
    block = F.pmod(F.xxhash64(code), F.lit(max(1, -(-size // per_block)))).cast("int").alias(f"{code}_block")
    opened = rows.select(code, *carried, block, F.explode(segments).alias("s")).where("s.values IS NOT NULL")
    flat = opened.select(code, *carried, f"{code}_block", "s.segment", F.explode("s.values").alias("value"))
    return flat.groupBy("segment", "value", f"{code}_block").agg(F.sort_array(F.collect_list(F.struct(*carried, code))).alias(f"{code}_list"))


def _values(code: Column, radius: int, grown: range) -> Column:
    """Per segment of ``grown`` all values that differ from the code's in ``radius`` bits; NULL for other segments."""
    flips = F.lit([sum(1 << b for b in bits) for bits in combinations(range(BITS), radius)])

    def near(i: int) -> Column:
        own = F.shiftrightunsigned(code, BITS * i).bitwiseAND(F.lit((1 << BITS) - 1)).cast("int")
        return F.transform(flips, lambda flip: own.bitwiseXOR(flip))

    return F.array(*[near(i) if i in grown else F.lit(None).cast("array<int>") for i in range(SEGMENTS)])


def _compared(k: int):
    """Batch function: the ``k`` best codes of each block for each query that looks into it."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for segment, asked, listed in zip(*batch.columns, strict=True):
            limits, queries = asked.values.flatten()
            ids, codes = listed.values.flatten()
            queries, codes = queries.to_numpy().view(np.uint64), codes.to_numpy().view(np.uint64)
            rows = max(1, CELLS // len(codes))
            for start in range(0, len(queries), rows):
                part = queries[start : start + rows]
                differs = part[:, None] ^ codes
                distances = np.bitwise_count(differs)
                q, c = np.nonzero(distances <= limits.to_numpy()[start : start + rows, None])
                # A code is met in its nearest segment, the first of these if several are.
                first = np.bitwise_count(differs[q, c].astype("<u8").view(np.uint8).reshape(-1, SEGMENTS)).argmin(1) == segment.as_py()
                q, c = q[first], c[first]
                order = np.lexsort((c, distances[q, c], q))
                q, c = q[order], c[order]
                best = np.arange(len(q)) - np.searchsorted(q, q) < k
                q, c = q[best], c[best]
                found.append(pa.RecordBatch.from_arrays([pa.array(part[q].view(np.int64)), pa.array(distances[q, c].astype(np.int32)), ids.take(pa.array(c))], ["query", "distance", "ids"]))
        return pa.Table.from_batches(found).combine_chunks().to_batches(None)[0] if sum(map(len, found)) else found[0]

    return work


def search(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``(query_id, rank, id, distance)``: the ``k`` rows of ``codes`` (id, code) nearest to each row of
    ``queries`` (id, code); equal distances go by id. Rows with a NULL id or code take no part. Fewer
    than ``k`` rows are all returned, so an empty index answers nothing; rows that repeat an id count each."""
    id_type = codes.schema["id"].dataType.simpleString()
    known = codes.where(F.col("id").isNotNull() & F.col("code").isNotNull())
    firsts = known.withColumn("n", F.row_number().over(Window.partitionBy("code").orderBy("id"))).where(F.col("n") <= k)
    members = firsts.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    size = members.count()
    index = _lists(members.withColumn("segments", _values(F.col("code"), 0, range(SEGMENTS))), "code", size, CODES_LISTED, "ids").checkpoint()
    blocks = F.explode(F.sequence(F.lit(0), F.lit(max(1, -(-size // CODES_LISTED)) - 1))).alias("code_block")
    best = f"array<struct<distance: int, ids: array<{id_type}>>>"
    asked = queries.where(F.col("id").isNotNull() & F.col("code").isNotNull())
    waiting = asked.select(F.col("code").alias("query"), F.lit(64).alias("limit"), F.array().cast(best).alias("best")).distinct().checkpoint()
    n_queries = waiting.count()
    done = waiting.limit(0)
    nearest_first = Window.partitionBy("query").orderBy("distance", "ids")
    for step in range((BITS + 1) * SEGMENTS // GROWN):
        radius, group = divmod(step, SEGMENTS // GROWN)
        grown = range(group * GROWN, (group + 1) * GROWN)
        looking = _lists(waiting.withColumn("segments", _values(F.col("query"), radius, grown)), "query", n_queries, QUERIES_LISTED, "limit")
        pairs = looking.select("segment", "value", "query_list", blocks).join(index, ["segment", "value", "code_block"])
        met = common.map_batches(pairs.select("segment", "query_list", "code_list"), _compared(k), f"query bigint, distance int, ids array<{id_type}>")
        both = met.unionByName(waiting.select("query", F.inline("best")))
        ranked = both.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
        lists = ranked.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("distance", "ids"))).alias("best"))
        full = F.size("best") >= min(k, size)
        limit = F.when(full & (F.size("best") > 0), F.array_max("best")["distance"]).when(full, 0).otherwise(64)
        state = waiting.select("query").join(lists, "query", "left").withColumn("best", F.coalesce("best", F.array().cast(best)))
        state = state.select("query", limit.alias("limit"), "best", full.alias("full")).checkpoint()
        # Every code at up to this distance has been met.
        covered = F.col("full") & (F.col("limit") <= SEGMENTS * radius + grown.stop - 1)
        done = done.unionByName(state.where(covered).drop("full"))
        waiting = state.where(~covered).drop("full")
        if waiting.isEmpty():
            break
    rows = F.flatten(F.transform("best", lambda b: F.transform(b["ids"], lambda i: F.struct(b["distance"], i)))).cast(f"array<struct<distance: int, id: {id_type}>>")
    # Many queries may share one code, so their rows are spread over several keys.
    answers = done.select("query", F.slice(F.sort_array(rows), 1, k).alias("nearest"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    spread = asked.select(F.col("id").alias("query_id"), F.col("code").alias("query"), F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int").alias("salt"))
    told = spread.join(answers, ["query", "salt"]).select("query_id", F.posexplode("nearest").alias("at", "row"))
    return told.select("query_id", (F.col("at") + 1).alias("rank"), "row.id", "row.distance")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest rows, among all, of each embedding whose id is divisible by 100."""
    codes = binary_codes(common.read(spark, data_dir, "embeddings"), "vec_id", "embedding").checkpoint()
    return search(codes, codes.where(F.col("id") % 100 == 0)).withColumnRenamed("id", "vec_id")
