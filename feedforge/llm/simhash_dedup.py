"""Near-duplicate groups of documents by SimHash fingerprints.

A fingerprint takes one bit from the majority over all word-shingle hashes. Two
fingerprints are linked when few bits differ. Links are found in an inverted index over
(byte position, byte) postings: with at most four differing bits at least four of the
eight bytes agree, so any seven positions share three, and postings are keyed by three
positions at once. A pair's shared positional bytes are then tallied, pairs below the
guaranteed minimum go, and the bit distance decides.

Copies share one fingerprint and enter the index once, whatever their number.

Both sides of every join grow with the documents, so all joins sort and merge in the tasks
and none is broadcast through the driver.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm import common

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42


def _fingerprints(texts: list[str], words: int) -> np.ndarray:
    """SimHash of each text: ASCII lower case, words cut at ASCII white space."""
    digest, digests, counts = xxhash.xxh64_digest, [], []
    for text in texts:
        found = text.encode().lower().split()
        if len(found) > words:
            shingles = map(b" ".join, zip(*(found[i:] for i in range(words)), strict=False))
        else:
            shingles = [b" ".join(found)] if found else []
        hashes = [digest(s, HASH_SEED) for s in shingles]
        digests.append(b"".join(hashes))
        counts.append(len(hashes))
    out = np.zeros(len(texts), np.uint64)
    counts = np.array(counts)
    # Bits are counted for some hundred thousand hashes at a time.
    for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(np.cumsum(counts) // 200_000)) + 1):
        rows = rows[counts[rows] > 0]
        if not len(rows):
            continue
        hashes = np.frombuffer(b"".join(digests[r] for r in rows), ">u8").astype(np.uint64)
        first = np.concatenate(([0], np.cumsum(counts[rows])[:-1]))
        for bit in range(64):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), first).astype(np.int64)
            out[rows] |= (ones * 2 > counts[rows]).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fingerprint bigint)`` of every document; a text without words gets zero."""
    common.prepare(docs.sparkSession)
    id_type = docs.schema[id_col].dataType

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = _fingerprints(batch.column(1).to_pylist(), words)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return common.map_batches(common.texts(docs, text_col, F.col(id_col).alias("id")), work, f"id {id_type.simpleString()}, fingerprint bigint")


def _mask(positions: tuple[int, ...]) -> int:
    """The bits of some bytes of a fingerprint, as a signed 64-bit integer."""
    mask = sum(255 << 8 * p for p in positions)
    return mask - (1 << 64) if mask >> 63 else mask


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` with a < b of the distinct values of ``prints.fingerprint`` that differ in
    at most ``max_bits`` bits, each once."""
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must leave at least one of eight bytes equal")
    least = 8 - max_bits
    size = min(3, least)
    chosen = list(combinations(range(8 - least + size), size))  # any so many positions share ``size`` bytes
    postings = prints.select("fingerprint").distinct().select(
        "fingerprint",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(part).alias("part"),
                        F.lit((2 << positions[-1]) - 1).alias("upto"),
                        F.col("fingerprint").bitwiseAND(F.lit(_mask(positions))).alias("value"),
                    )
                    for part, positions in enumerate(chosen)
                ]
            )
        ).alias("k"),
    )
    # Spark's size estimate leaves out how many postings a fingerprint has; by it, it would broadcast them all.
    postings = postings.select("k.*", "fingerprint").hint("merge")
    a, b = postings.alias("a"), postings.alias("b")
    x, y = F.col("a.fingerprint"), F.col("b.fingerprint")
    same = sum((F.when(x.bitwiseXOR(y).bitwiseAND(F.lit(_mask((p,)))) == 0, 1 << p).otherwise(0) for p in range(8)), F.lit(0))
    # A pair meets under each combination of its shared bytes; the one of lowest positions reports it.
    return a.join(
        b,
        (F.col("a.part") == F.col("b.part")) & (F.col("a.value") == F.col("b.value")) & (x < y)
        & (F.bit_count(x.bitwiseXOR(y)) <= max_bits)
        & (F.bit_count(same) >= least)
        & (F.bit_count(same.bitwiseAND(F.col("a.upto"))) == size),
    ).select(x.alias("a"), y.alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the undirected edges ``(a, b)``; root is the smallest
    node reachable.

    Stars are merged in turns: each node's neighbours move to the smallest of them, first
    the larger neighbours, then the smaller ones, until nothing moves. Each turn is stored.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def turn(df: DataFrame, both_ways: bool) -> DataFrame:
        near = df.unionByName(df.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else df
        lowest = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = near.join(lowest.hint("merge"), "a")
        if both_ways:
            return moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        pairs = moved.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("p"))
        return pairs.select("p.*").where("a != b").distinct()

    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while (now := state(current)) != before:
        before = now
        current = turn(turn(current, True), False).checkpoint()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(id, fingerprint, component_id)``: component_id is the smallest id that links reach.

    NULL and empty texts have fingerprint zero and link like any other. Rows that share an
    id keep one row each. A group whose ids are all NULL has component_id NULL.
    """
    prints = fingerprints(docs, id_col, text_col, words).checkpoint()
    groups = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    linked = components(links(groups, max_bits))
    merged = groups.join(linked.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    ).checkpoint()
    least = merged.groupBy("root").agg(F.min("least").alias("component_id"))
    by_print = merged.join(least.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(by_print.hint("merge"), "fingerprint").select("id", "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(common.read(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest id, ties by a hash of the text.

    Rows count by id and text, so different texts that share an id, or have none, are kept unless
    they are near duplicates. A row with an id is preferred to one without.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    row = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), F.xxhash64(text).alias("h"), F.xxhash64(F.lit(1), text).alias("g"))
    keyed = docs.withColumn("__row", row)
    found = near_duplicate_groups(keyed, "__row", text_col, **options)
    kept = found.where(F.col("id") == F.col("component_id")).select(F.col("id").alias("__row")).distinct()
    return keyed.join(kept.hint("merge"), "__row", "left_semi").dropDuplicates(["__row"]).select(docs.columns)
