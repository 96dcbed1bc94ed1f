"""Removal of lines that many documents repeat, such as menus, notices and boilerplate.

Lines become rows of hashes: each is trimmed, lower-cased and hashed, and the distinct
documents of each hash are counted. Hashes over the threshold go back to their documents as
line numbers, and each text is put together from the stretches between these lines.

Only hashes travel to be counted, and they are reduced to one row per line and document, then
to partial counts, before each shuffle. So a line of every document is spread over all tasks.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm import common

MIN_CHARS = 40
MIN_DOCUMENTS = 5

_SPACES = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    trimmed = F.btrim(line, F.lit(_SPACES))
    ascii_only = F.octet_length(trimmed) == F.char_length(trimmed)
    return F.when(ascii_only, F.lower(trimmed)).otherwise(F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase))


def _hashes(text: Column, names: tuple[str, str]) -> list[Column]:
    """128 bits of hash as two columns; the second hash continues from another seed."""
    return [F.xxhash64(text).alias(names[0]), F.xxhash64(F.lit(1), text).alias(names[1])]


def repeated_lines(lines: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(k1, k2, keeper)``: line hashes found in at least ``min_documents`` documents, with the
    largest id that holds each. ``lines`` has k1, k2 and id; rows with a NULL id count as one
    document."""
    per_document = lines.select("k1", "k2", "id").distinct()
    counted = per_document.groupBy("k1", "k2").agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("keeper"))
    return counted.where(F.col("documents") >= min_documents).select("k1", "k2", "keeper")


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """``docs`` with ``text_col`` freed of repeated lines, and ``n_lines`` and ``n_dropped``.

    A line of at least ``min_chars`` characters that at least ``min_documents`` documents hold
    stays only in the document of the largest id, wherever it stands there. All other lines
    stay in place. NULL and empty texts are one empty line. Rows that share an id count as one
    document; equal rows give equal results. Other columns are kept, but columns of ``docs`` named
    n_lines or n_dropped are replaced.
    """
    common.prepare(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped")]).alias("row")
    keyed = docs.select(F.col(id_col).alias("id"), *_hashes(text, ("t1", "t2")), text.alias("text"), row)
    # A row is known by its id and text, so rows that are alike share their line numbers.
    exploded = keyed.select("id", "t1", "t2", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
    long = exploded.where(F.length("line") >= min_chars).select("id", "t1", "t2", "at", line_key(F.col("line")).alias("key"))
    lines = long.where(F.length("key") >= min_chars).select("id", "t1", "t2", "at", *_hashes(F.col("key"), ("k1", "k2")))
    found = lines.join(repeated_lines(lines, min_documents), ["k1", "k2"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
    dropped = found.groupBy("id", "t1", "t2").agg(F.array_sort(F.collect_set("at")).alias("dropped"))

    d, k = dropped.alias("d"), keyed.alias("k")
    same = F.col("k.id").eqNullSafe(F.col("d.id")) & (F.col("k.t1") == F.col("d.t1")) & (F.col("k.t2") == F.col("d.t2"))
    whole = F.coalesce(F.col("k.row")[text_col], F.lit(""))  # the text travels once, in its row
    joined = k.join(d, same, "left").select("k.row", whole.alias("text"), F.split(whole, "\n", -1).alias("lines"), "d.dropped")
    before = F.concat(F.array(F.lit(-1)), F.col("dropped"))
    after = F.concat(F.col("dropped"), F.array(F.size("lines")))
    stretches = F.transform(F.arrays_zip(before.alias("a"), after.alias("b")), lambda s: F.slice("lines", s["a"] + 2, s["b"] - s["a"] - 1))
    kept = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(stretches), "\n"))
    fields = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(
        *[kept.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in fields],
        F.size("lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines, number of dropped lines and hash of the remaining text of every document."""
    docs = common.read(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
