"""Fingerprints of documents as Merkle trees.

A tree's leaves are short phrases; lines are paragraphs, and some paragraphs in a row are a
section. Phrases and sections end where the text itself says so, by a rule on a few bytes or
on a hash, so an edit changes the branches around it and no others. A fingerprint is the
tree as text: the root (16 hexadecimal digits), then four characters for each leaf, with
``.`` after a paragraph and ``|`` after a section. Inner nodes follow from these.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm import common

ROOT_DIGITS = 16
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)
_LEAF = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+-", np.uint8)
_CHUNK = 1 << 21
_OPENING = 4  # bytes of each of a text's first leaves, so that short texts have several
_LONGEST = 64  # bytes of a leaf
_NEWLINE, _SPACE = 10, 32


def _above(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each group of consecutive nodes, from their hashes and order; no group is empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = np.diff(np.append(starts, len(hashes)))
    order = (np.arange(len(hashes)) - np.repeat(starts, sizes)).astype(np.uint64)
    return common.mixed(np.add.reduceat(common.mixed(hashes + order * np.uint64(0x9E3779B97F4A7C15)), starts) + sizes.astype(np.uint64))


def _trees(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Fingerprints of the texts, all leaves' codes (24 bits), and the first leaf of each text."""
    n, size = len(offsets) - 1, len(data)
    cut = np.zeros(size, bool)
    cut[offsets[:-1][offsets[:-1] < size]] = True
    after = np.flatnonzero(data[:-1] == _NEWLINE) + 1 if size else np.zeros(0, np.int64)
    cut[after] = True
    space = data == _SPACE
    for edge in (offsets[:-1], offsets[1:] - 1, offsets[1:] - 2):  # the rule looks at no other text
        space[edge[(edge >= 0) & (edge < size)]] = False
    words = np.flatnonzero(space)
    near = data[words - 1].astype(np.uint64) << np.uint64(16) | data[words + 1].astype(np.uint64) << np.uint64(8) | data[words + 2]
    cut[words[common.mixed(near) % np.uint64(4) == 0]] = True
    opening = offsets[:-1, None] + np.arange(_OPENING, 8 * _OPENING + 1, _OPENING)
    cut[opening[opening < offsets[1:, None]]] = True
    starts = np.flatnonzero(cut)
    pieces = (np.diff(np.append(starts, size)) - 1) // _LONGEST + 1  # long phrases are cut to size
    starts = np.repeat(starts, pieces) + _LONGEST * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    leaves = common.run_hashes(data, starts, np.append(starts[1:], size))
    texts = np.searchsorted(starts, offsets[:-1])
    full = np.flatnonzero(np.diff(np.append(texts, len(starts))))
    line = np.zeros(len(starts), bool)  # the first leaf of each paragraph
    line[texts[full]] = True
    line[np.searchsorted(starts, after)] = True
    paragraphs = np.flatnonzero(line)
    paragraph_hashes = _above(leaves, paragraphs)
    section = np.zeros(len(paragraphs), bool)
    section[1:] = paragraph_hashes[:-1] % np.uint64(4) == 0
    section[np.searchsorted(paragraphs, texts[full])] = True
    sections = np.flatnonzero(section)
    roots = np.zeros(n, np.uint64)
    roots[full] = _above(_above(paragraph_hashes, sections), np.searchsorted(paragraphs[sections], texts[full]))

    ends = np.zeros(len(starts), np.uint8)  # the mark after each leaf
    ends[np.append(paragraphs[1:], len(starts))[: len(paragraphs)] - 1] = ord(".")
    ends[np.append(paragraphs[sections][1:], len(starts))[: len(sections)] - 1] = ord("|")
    width = 4 + (ends > 0)
    leaf_at = np.concatenate(([0], np.cumsum(width)))
    bounds = leaf_at[np.append(texts, len(starts))] + ROOT_DIGITS * np.arange(n + 1)
    out = np.zeros(int(bounds[-1]), np.uint8)
    for digit in range(ROOT_DIGITS):
        out[bounds[:-1] + digit] = _HEX[(roots >> np.uint64(60 - 4 * digit) & np.uint64(15)).astype(np.int64)]
    of_text = np.repeat(np.arange(n), np.diff(np.append(texts, len(starts))))
    place = leaf_at[:-1] + ROOT_DIGITS * (of_text + 1)
    codes = leaves >> np.uint64(40)
    for digit in range(4):
        out[place + digit] = _LEAF[(codes >> np.uint64(18 - 6 * digit) & np.uint64(63)).astype(np.int64)]
    out[place[ends > 0] + 4] = ends[ends > 0]
    prints = pa.StringArray.from_buffers(n, pa.py_buffer(bounds.astype(np.int32).tobytes()), pa.py_buffer(out.tobytes()))
    return prints, codes, np.append(texts, len(starts))


def _likeness(codes_a, texts_a, codes_b, texts_b) -> np.ndarray:
    """For each pair of texts, the share of leaves that both trees have (two of two empty: 1)."""

    def keyed(codes, texts):
        keys = np.sort(np.repeat(np.arange(len(texts) - 1, dtype=np.uint64), np.diff(texts)) << np.uint64(24) | codes)
        first = np.searchsorted(keys, keys)  # equal leaves of a text count one by one
        return keys << np.uint64(16) | (np.arange(len(keys)) - first).clip(0, 65535).astype(np.uint64)

    sizes = np.diff(texts_a) + np.diff(texts_b)
    both = np.intersect1d(keyed(codes_a, texts_a), keyed(codes_b, texts_b))
    shared = np.bincount((both >> np.uint64(40)).astype(np.int64), minlength=len(sizes))
    return np.where(sizes > 0, 2 * shared / np.maximum(sizes, 1), 1.0).clip(0, 1)


def likeness(a: str, b: str) -> float:
    """Likeness of two fingerprints, 0 to 1: the share of leaves that both have."""
    if a[:ROOT_DIGITS] == b[:ROOT_DIGITS]:
        return 1.0
    value = {c: i for i, c in enumerate(_LEAF.tobytes().decode())}

    def codes(text: str):
        body = text[ROOT_DIGITS:].replace("|", "").replace(".", "")
        return np.array([sum(value[c] << 18 - 6 * j for j, c in enumerate(body[i : i + 4])) for i in range(0, len(body), 4)], np.uint64)

    x, y = codes(a), codes(b)
    return float(_likeness(x, np.array([0, len(x)]), y, np.array([0, len(y)]))[0])


def changed_paragraphs(a: str, b: str) -> tuple[list[int], list[int]]:
    """Numbers of the paragraphs of each fingerprint that the other lacks; whole sections that both
    have are passed over."""

    def branches(text: str) -> dict[int, tuple[str, str]]:
        found, number = {}, 0
        for section in filter(None, text[ROOT_DIGITS:].split("|")):
            for paragraph in section.split("."):
                found[number] = (section, paragraph)
                number += 1
        return found

    def lacking(own, other):
        sections, paragraphs = {s for s, _ in other.values()}, {p for _, p in other.values()}
        return [n for n, (s, p) in own.items() if s not in sections and p not in paragraphs]

    x, y = branches(a), branches(b)
    return lacking(x, y), lacking(y, x)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` of each text; equal texts, and no others, have equal roots. NULL
    counts as empty, whose root is zero."""
    common.prepare(docs.sparkSession)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column(0), _trees(*common.utf8(batch.column(1)))[0]], ["id", "fingerprint"])

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, fingerprint string"
    return common.map_batches(common.texts(docs, text_col, F.col(id_col).alias("id")), work, schema)


def with_following(docs: DataFrame, work, schema: str) -> DataFrame:
    """Apply ``work(ids, texts, following texts)`` to documents ``(id bigint, text)`` in descending id
    order, where the first document follows the last.

    Each id range is one sorted run. The first row of a range also goes to the range before
    it, so no range waits for another.
    """
    ranged = common.in_id_ranges(docs, "id", descending=True)
    first = [(r["range"], r["id"]) for r in ranged.groupBy("range").agg(F.max("id").alias("id")).orderBy("range").collect()]
    before = [first[i - 1][0] for i in range(len(first))]
    to = F.create_map(*[F.lit(x) for (here, _), there in zip(first, before, strict=True) for x in (here, there)]) if first else F.lit(None)
    heads = F.array(*[F.lit(i) for _, i in first]) if first else F.array()
    own = F.struct(F.col("range").alias("run"), F.lit(0).alias("borrowed"))
    lent = F.struct(F.element_at(to, F.col("range")).alias("run"), F.lit(1).alias("borrowed")) if first else own
    sent = F.when(F.coalesce(F.array_contains(heads, F.col("id")), F.lit(False)) | F.col("id").isNull(), F.array(own, lent)).otherwise(F.array(own))
    dealt = ranged.select("id", "text", F.explode(sent).alias("to")).select("to.run", "to.borrowed", "id", "text")
    order = ["run", "borrowed", F.col("id").desc_nulls_last(), "text"]

    def run(batches):
        ids, texts, size, at = [], [], 0, None
        last = None  # a document that waits for the next one

        for batch in batches:
            for here, borrowed, doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if last is not None and here == at:
                    ids.append(last[0])
                    texts.append((last[1], text))
                    size += len(last[1])
                last = None if borrowed else (doc, text)
                at = here
                if size >= _CHUNK:
                    yield work(ids, *map(list, zip(*texts, strict=True)))
                    ids, texts, size = [], [], 0
        if ids:
            yield work(ids, *map(list, zip(*texts, strict=True)))

    return dealt.repartition("run").sortWithinPartitions(*order).mapInArrow(run, schema)


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited copy, whose last third is replaced by the beginning
    of the next document's text, with the likeness to that copy and to the next document.

    Documents are in descending order of their bigint id, NULL last, ties by text. NULL texts
    count as empty.
    """
    common.prepare(docs.sparkSession)
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def work(ids, texts, following):
        thirds = [len(t) // 3 for t in texts]
        edited = [t[: len(t) - k] + f[:k] for t, f, k in zip(texts, following, thirds, strict=True)]
        own, changed, after = (_trees(*common.utf8(pa.array(x, pa.string()))) for x in (texts, edited, following))
        hashes = [hashlib.sha256(t.encode()).hexdigest() for t in edited]
        near = [pa.array(_likeness(*own[1:], *other[1:])) for other in (changed, after)]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()), pa.array(hashes), own[0], changed[0], *near], names
        )

    schema = "id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_following(common.texts(docs, text_col, F.col(id_col).cast("bigint").alias("id")), work, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle fingerprints of all documents and of their edited copies."""
    return edited_fingerprints(common.read(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
