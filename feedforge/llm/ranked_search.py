"""Ranked lexical search: the best documents of a whole corpus for each text of a query set.

Documents are indexed in blocks. A block's posting list of a term holds the documents with that
term in order, and a sparse table over it gives the highest impact in any stretch of the
list, and the document that has it, with two lookups. The search of a block is best-first: an
interval of documents is bounded by the sum of its terms' highest impacts. The interval of
highest bound is split at the document of the highest single impact; that document is scored
exactly and both sides are bounded anew. Intervals whose bound is below the score of the
current last hit are never opened, so most documents are never scored, yet nothing is missed.

All queries search a block side by side in numpy, and a task carries their hits from block to
block. Only postings of terms that the query set holds are stored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.llm import common
from feedforge.session import run_folder

TOP = 20

#: Queries that are searched for in one pass over the index; more take several passes.
QUERIES_PER_PASS = 2000

_BLOCK_BITS = 12  # documents of a block are numbered in so many bits
_BLOCK_BYTES = 32 << 20
_POSITION = (1 << _BLOCK_BITS) - 1

_INDEX = "docs binary, lengths binary, slots binary, places binary, counts binary, slot_docs array<struct<slot:int,n:bigint>>"


def _term_classes() -> np.ndarray:
    """Letters, digits and all of non-ASCII make up terms; every other byte ends one."""
    classes = np.full(256, common.SPACE, np.uint8)
    classes[48:58] = classes[65:91] = classes[97:123] = classes[128:] = common.LETTER
    return classes


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of each term of the texts, A-Z in lower case."""
    data, offsets = common.utf8(column)
    starts, ends, rows = common.tokens(data, offsets, _term_classes())
    return common.run_hashes(_LOWER[data], starts, ends), rows


def _index_block(ids: list[np.ndarray], hashes: list[np.ndarray], rows: list[np.ndarray], vocabulary: np.ndarray) -> list[pa.Array]:
    """One index row: the documents' ids and term counts, and the postings of known terms."""
    docs, terms, owners = np.concatenate(ids), np.concatenate(hashes), np.concatenate(rows)
    lengths = np.bincount(owners, minlength=len(docs)).astype(np.int64)
    slots = np.searchsorted(vocabulary, terms).clip(0, max(len(vocabulary) - 1, 0))
    known = vocabulary[slots] == terms if len(vocabulary) else np.zeros(len(terms), bool)
    keys, counts = np.unique(slots[known] << _BLOCK_BITS | owners[known], return_counts=True)
    slots, in_slot = np.unique(keys >> _BLOCK_BITS, return_counts=True)
    found = pa.StructArray.from_arrays([pa.array(slots, pa.int32()), pa.array(in_slot, pa.int64())], ["slot", "n"])
    parts = [docs, lengths, (keys >> _BLOCK_BITS).astype(np.int32), (keys & _POSITION).astype(np.int16), counts.astype(np.int64)]
    return [*[pa.array([p.tobytes()], pa.binary()) for p in parts], pa.ListArray.from_arrays(pa.array([0, len(slots)], pa.int32()), found)]


def index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Index rows of ``docs`` ``(id bigint, text)``, one for each block of documents. ``vocabulary`` has the
    sorted hashes of the terms to keep."""
    names = [part.split(" ")[0] for part in _INDEX.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, size = ([], [], []), 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, _POSITION + 1):
                part = batch.slice(at, _POSITION + 1)
                if documents and (documents + part.num_rows > _POSITION + 1 or size > _BLOCK_BYTES):
                    yield pa.RecordBatch.from_arrays(_index_block(*held, vocabulary), names)
                    held, documents, size = ([], [], []), 0, 0
                hashes, rows = _terms(part.column(1))
                for kept, new in zip(held, (np.asarray(part.column(0)), hashes, rows + documents), strict=True):
                    kept.append(new)
                documents += part.num_rows
                size += 16 * len(hashes)
        if documents:
            yield pa.RecordBatch.from_arrays(_index_block(*held, vocabulary), names)

    return docs.mapInArrow(run, _INDEX)


class _Postings:
    """The posting lists of a block, with a range-maximum table over each."""

    def __init__(self, row: dict, weights: np.ndarray, mean: tuple[int, int]):
        self.docs = np.frombuffer(row["docs"], np.int64)
        lengths = np.frombuffer(row["lengths"], np.int64)
        self.slots = np.frombuffer(row["slots"], np.int32).astype(np.int64)
        places = np.frombuffer(row["places"], np.int16).astype(np.int64)
        counts = np.frombuffer(row["counts"], np.int64)
        documents, terms = mean
        norm = 100 - 25 + (25 * lengths * documents) // max(terms, 1)
        self.impacts = (1_000_000_000 * counts) // (1000 * counts + 12 * norm[places])
        self.keys = self.slots << _BLOCK_BITS | places
        # The impact is below a million, so impact and document fit in one number; maxima of it
        # over 1, 2, 4, ... postings tell both. Tables may reach into the next list: no lookup does.
        longest = int(np.bincount(self.slots).max()) if len(self.slots) else 1
        self.table = [self.impacts << _BLOCK_BITS | (_POSITION - places)]
        for level in range(1, longest.bit_length()):
            below, step = self.table[-1], 1 << level - 1
            above = below.copy()
            np.maximum(below[:-step], below[step:], out=above[:-step])
            self.table.append(above)
        self.table = np.concatenate(self.table) if len(self.slots) else np.zeros(0, np.int64)
        self.weights = weights

    def highest(self, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest impact of the postings ``first`` to ``end`` of each stretch, and its document."""
        level = np.frexp((end - first).astype(np.float64))[1] - 1
        row = level * len(self.keys)
        top = np.maximum(self.table[row + first], self.table[row + end - (1 << level)])
        return top >> _BLOCK_BITS, _POSITION - (top & _POSITION)


class _Hits:
    """The best ``top`` documents of each query so far, equal scores by smaller id."""

    def __init__(self, queries: int, top: int):
        self.top = top
        self.query = self.score = self.doc = np.zeros(0, np.int64)
        self.least = np.ones(queries, np.int64)  # a new hit needs this score

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        good = score >= self.least[query]
        if not good.any():
            return
        query, score, doc = (np.concatenate(p) for p in ((self.query, query[good]), (self.score, score[good]), (self.doc, doc[good])))
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.least[query[rank == self.top - 1]] = score[rank == self.top - 1]
        kept = rank < self.top
        self.query, self.score, self.doc = query[kept], score[kept], doc[kept]


def _search(block: _Postings, asked: tuple[np.ndarray, np.ndarray, np.ndarray], hits: _Hits) -> None:
    """Add the block's best documents to ``hits``. ``asked`` has query, term slot and number of uses of
    each term of each query, sorted by query.

    An interval is a number in ``owner`` and the stretches of postings that its terms have in it.
    """
    query, slot, uses = asked
    first, end = np.searchsorted(block.slots, slot), np.searchsorted(block.slots, slot, side="right")
    worth = uses * block.weights[slot]
    held = (end > first) & (worth > 0)
    term, first, end, worth = slot[held], first[held], end[held], worth[held]
    of_query, owner = np.unique(query[held], return_inverse=True)

    def bounded(owner, first, end, worth, count):
        """Bound of each interval, and the document of its highest single impact."""
        impact, doc = block.highest(first, end)
        impact = impact * worth
        begins = np.searchsorted(owner, np.arange(count))
        bound = np.add.reduceat(impact, begins)
        best = np.maximum.reduceat(impact, begins)
        at = np.flatnonzero(impact == best[owner])
        split = np.zeros(count, np.int64)
        split[owner[at]] = doc[at]
        return bound, split

    if not len(term):
        return
    bound, split = bounded(owner, first, end, worth, len(of_query))
    width = 1
    while len(of_query):
        # The best intervals of each query are opened; the others wait for a higher last hit.
        order = np.lexsort((-bound, of_query))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order)) - np.searchsorted(of_query[order], of_query[order])
        opened = rank < width
        width = min(2 * width, 256)
        number = np.cumsum(opened) - 1
        inside = opened[owner]
        o, t, a, b, w = number[owner[inside]], term[inside], first[inside], end[inside], worth[inside]
        q, d = of_query[opened], split[opened]

        cut = np.searchsorted(block.keys, t << _BLOCK_BITS | d[o])
        has = (cut < b) & (block.keys[np.minimum(cut, len(block.keys) - 1)] == (t << _BLOCK_BITS | d[o]))
        score = np.zeros(len(q), np.int64)
        np.add.at(score, o[has], w[has] * block.impacts[cut[has]])
        hits.add(q, score, block.docs[d])

        # Both sides of the opened intervals join those that wait, less all that cannot hold a hit.
        sides_owner = np.concatenate((2 * o, 2 * o + 1))
        sides = [np.concatenate(p) for p in ((t, t), (a, cut + has), (cut, b), (w, w))]
        filled = sides[2] > sides[1]
        order = np.argsort(sides_owner[filled], kind="stable")
        side, new_owner = np.unique(sides_owner[filled][order], return_inverse=True)
        new = [p[filled][order] for p in sides]
        new_query = q[side >> 1]
        if len(side):
            new_bound, new_split = bounded(new_owner, new[1], new[2], new[3], len(side))
        else:
            new_bound = new_split = np.zeros(0, np.int64)

        waiting = ~opened
        number = np.cumsum(waiting) - 1
        left = waiting[owner]
        owner = np.concatenate((number[owner[left]], new_owner + int(waiting.sum())))
        term, first, end, worth = (np.concatenate((old[left], p)) for old, p in zip((term, first, end, worth), new, strict=True))
        of_query = np.concatenate((of_query[waiting], new_query))
        bound, split = np.concatenate((bound[waiting], new_bound)), np.concatenate((split[waiting], new_split))

        alive = bound >= hits.least[of_query]
        number = np.cumsum(alive) - 1
        left = alive[owner]
        owner, term, first, end, worth = number[owner[left]], term[left], first[left], end[left], worth[left]
        of_query, bound, split = of_query[alive], bound[alive], split[alive]


def _pass(docs: DataFrame, queries: list[str | None], top: int) -> DataFrame:
    """``(query, doc_id, score)``: candidates for the best documents of each of ``queries``, by number."""
    asked = [Counter(_terms(pa.array([q or ""], pa.string()))[0].tolist()) for q in queries]
    vocabulary = np.array(sorted(set().union(*asked)), np.uint64)
    spark = docs.sparkSession
    folder = run_folder(spark, "search_index")
    index(docs, vocabulary).write.parquet(folder)
    stored = spark.read.schema(_INDEX).parquet(folder)

    sizes = stored.select("lengths").mapInArrow(_block_sizes, "documents bigint, terms bigint")
    documents, terms = (int(v or 0) for v in sizes.agg(F.sum("documents"), F.sum("terms")).first())
    counted = stored.select(F.inline("slot_docs")).groupBy("slot").agg(F.sum("n").alias("n")).collect()
    frequencies = np.zeros(len(vocabulary), np.int64)
    for row in counted:  # no more rows than terms in the queries of this pass
        frequencies[row["slot"]] = row["n"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequencies.tolist()], np.int64)
    uses = [(number, int(np.searchsorted(vocabulary, np.uint64(term))), n) for number, found in enumerate(asked) for term, n in found.items()]
    uses = tuple(np.array(column, np.int64) for column in zip(*uses, strict=True)) if uses else (np.zeros(0, np.int64),) * 3

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = _Hits(len(queries), top)
        for batch in batches:
            for row in batch.to_pylist():
                _search(_Postings(row, weights, (documents, terms)), uses, hits)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (hits.query, hits.doc, hits.score)], ["query", "doc_id", "score"])

    postings = stored.select("docs", "lengths", "slots", "places", "counts")
    return postings.mapInArrow(run, "query bigint, doc_id bigint, score bigint")


def _block_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = [np.frombuffer(v, np.int64) for v in batch.column(0).to_pylist()]
        sizes = [[int((n > 0).sum()) for n in lengths], [int(n.sum()) for n in lengths]]
        yield pa.RecordBatch.from_arrays([pa.array(s, pa.int64()) for s in sizes], ["documents", "terms"])


def search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` documents of ``docs`` for each row of ``queries`` ``(item_id, text)``: item_id, rank (from
    1), doc_id and score.

    Scores are integers: a term's weight falls with the number of documents that hold it, and
    its impact grows with its count in a document and falls with the document's length.
    Repeated query terms count as often as they occur. Equal scores rank by smaller id. Only
    scores above 0 count, so texts without a known term, empty or NULL, find nothing. Repeated
    documents are hits of their own; documents with a NULL id are searched as id -1.

    The queries are read in passes of ``QUERIES_PER_PASS``, each over all documents.
    """
    spark = common.prepare(docs.sparkSession)
    texts = common.texts(docs, text_col, F.coalesce(F.col(id_col).cast("bigint"), F.lit(-1)).alias("id"))
    schema = f"item_id {queries.schema['item_id'].dataType.simpleString()}, query bigint"
    found, held = [], []

    def search_held() -> None:
        numbers = spark.createDataFrame([(row["item_id"], i) for i, row in enumerate(held)], schema)
        hits = _pass(texts, [row["text"] for row in held], top)
        best = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
        ranked = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        found.append(ranked.join(F.broadcast(numbers), "query").select("item_id", "rank", "doc_id", "score"))
        held.clear()

    for row in queries.select("item_id", "text").toLocalIterator():
        held.append(row)
        if len(held) == QUERIES_PER_PASS:
            search_held()
    if held or not found:
        search_held()
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return search(common.read(spark, data_dir, "documents"), common.read(spark, data_dir, "benchmark"))
