"""Document quality from random-indexing word vectors and a small neural network.

Random indexing gives each word a fixed sparse index vector (a few +1 and -1 at hashed
places) and sums the index vectors of its neighbours over the whole corpus. Words share
``BUCKETS`` hashed rows, so the table has a fixed size. A document is the mean and the
spread of its words' vectors and the likeness of neighbours; a two-layer network, fitted on labelled documents, scores
it, and a temperature fitted on held-back documents calibrates the score.

Only the text counts: no label, language, source or id enters a score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm import common

BUCKETS = 1 << 13
DIMENSIONS = 32
ENTRIES = 4  # non-zero places of an index vector
WINDOW = 2  # neighbours on each side
MAX_LABELLED = 20_000  # labelled documents that the network is fitted on
HIDDEN = 24
THRESHOLD = 0.7
_SLICE = 1024  # buckets that travel together
_CLASSES = common.byte_classes()


def _index_table() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the index vector of each bucket."""
    h = common.mixed(np.arange(BUCKETS * ENTRIES, dtype=np.uint64) + np.uint64(1))
    shape = (BUCKETS, ENTRIES)
    places = (h % np.uint64(DIMENSIONS)).astype(np.int64).reshape(shape)
    return places, np.where(h >> np.uint64(40) & np.uint64(1), 1.0, -1.0).reshape(shape)


def _words(column: pa.Array, chunk: int = 1 << 21):
    """Per some MB of text: the first row, the number of rows, and bucket and row of each word."""
    data, offsets = common.utf8(column)
    cuts = np.flatnonzero(np.diff(offsets[:-1] // chunk)) + 1
    for first, last in zip([0, *cuts], [*cuts, len(column)], strict=True):
        own = offsets[first : last + 1]
        part = data[own[0] : own[-1]]
        starts, ends, rows = common.tokens(part, own - own[0], _CLASSES)
        yield first, last - first, (common.run_hashes(part, starts, ends) % np.uint64(BUCKETS)).astype(np.int64), rows


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Random-indexing vectors of all buckets, from every word of ``docs``, at unit length.

    Each task sends one table of fixed size; tables are added up in two steps.
    """
    common.prepare(docs.sparkSession)

    def count(batches):
        places, signs = _index_table()
        table = np.zeros(BUCKETS * DIMENSIONS)
        for batch in batches:
            for _, _, buckets, rows in _words(batch.column(0)):
                for step in range(1, WINDOW + 1):
                    near = rows[step:] == rows[:-step]
                    left, right = buckets[:-step][near], buckets[step:][near]
                    for word, neighbour in ((left, right), (right, left)):
                        for entry in range(ENTRIES):
                            table += np.bincount(word * DIMENSIONS + places[neighbour, entry], signs[neighbour, entry], len(table))
        if table.any():
            yield from sliced(table.reshape(BUCKETS, DIMENSIONS))

    def sliced(table):
        parts = table.reshape(-1, _SLICE * DIMENSIONS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), pa.array([p.astype("<f8").tobytes() for p in parts])], ["part", "sums"])

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(sums, "<f8")
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(list(total)), pa.array([x.tobytes() for x in total.values()])], ["part", "sums"])

    schema = "part bigint, sums binary"
    tables = common.texts(docs, text_col).select("text").mapInArrow(count, schema)
    spread = tables.withColumn("salt", F.spark_partition_id() % 16)
    partial = spread.repartition("part", "salt").select("part", "sums").mapInArrow(add, schema)
    vectors = np.zeros((BUCKETS // _SLICE, _SLICE * DIMENSIONS))
    for row in partial.repartition("part").mapInArrow(add, schema).toLocalIterator():  # a fixed number of fixed-size rows
        vectors[row.part] = np.frombuffer(bytes(row.sums), "<f8")
    vectors = vectors.reshape(BUCKETS, DIMENSIONS)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.maximum(norms, 1e-9)).astype(np.float32)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of the word vectors of each text, and how like neighbouring
    words are; zeros without words."""
    out = np.zeros((len(column), 2 * DIMENSIONS + WINDOW), np.float32)
    for first, n, buckets, rows in _words(column):
        counts = np.bincount(rows, minlength=n)
        own = np.flatnonzero(counts)
        if not len(own):
            continue
        starts = np.concatenate(([0], np.cumsum(counts[own])[:-1]))
        seen = vectors[buckets]
        mean = np.add.reduceat(seen, starts) / counts[own, None]
        square = np.add.reduceat(seen * seen, starts) / counts[own, None]
        alike = []
        for step in range(1, WINDOW + 1):
            like = np.where(rows[step:] == rows[:-step], np.einsum("ij,ij->i", seen[step:], seen[:-step]), 0)
            alike.append(np.bincount(rows[step:], like, n)[own] / np.maximum(counts[own] - step, 1))
        out[first + own] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0)), np.stack(alike, 1)])
    return out


class Network:
    """Two layers (tanh, then a logit) with a temperature; inputs are standardised."""

    def __init__(self, x: np.ndarray, y: np.ndarray, seed: int = 7, epochs: int = 60):
        random = np.random.default_rng(seed)
        self.temperature, self.centre, self.scale = 1.0, x.mean(0), x.std(0) + 1e-3
        self.weights = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        order = random.permutation(len(x))
        held, used = order[: len(x) // 5], order[len(x) // 5 :]
        z, steps = (x - self.centre) / self.scale, 0
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        size = min(64, max(8, len(used) // 20))
        epochs = max(epochs, 3000 * size // max(len(used), 1))
        for epoch in range(epochs):
            rate = 0.01 * (1 - epoch / epochs)
            for rows in np.array_split(random.permutation(used), max(1, len(used) // size)):
                steps += 1
                for w, (m, v), g in zip(self.weights, moments, self._gradients(z[rows], y[rows]), strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.999**steps)) + 1e-8)
        if len(held):
            logits = self.logits(x[held])
            losses = {t: np.logaddexp(0, np.where(y[held] == 1, -logits, logits) / t).mean() for t in np.geomspace(1, 8, 31)}
            self.temperature = float(min(losses, key=losses.get))

    def _gradients(self, z, y):
        first, bias, second, last = self.weights
        hidden = np.tanh(z @ first + bias)
        error = (1 / (1 + np.exp(-np.clip(hidden @ second + last, -30, 30))) - y) / len(y)
        back = np.outer(error, second) * (1 - hidden * hidden)
        return [z.T @ back + 1e-4 * first, back.sum(0), hidden.T @ error + 1e-4 * second, error.sum(keepdims=True)]

    def logits(self, x: np.ndarray) -> np.ndarray:
        first, bias, second, last = self.weights
        return np.tanh((x - self.centre) / self.scale @ first + bias) @ second + last

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, max_labelled: int = MAX_LABELLED) -> Network | None:
    """The network fitted on ``labels`` (doc_id, quality 0 or 1); None without both classes.

    With more than ``max_labelled`` labels, a random sample of about that size is used.
    """
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("double").alias("quality"))
    share = min(1.0, max_labelled / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    rows = common.texts(docs, "text", F.col("doc_id")).join(chosen, "doc_id").select("quality", "text")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in pooled(batch.column(1), vectors)])], ["quality", "x"])

    found = common.map_batches(rows, work, "quality double, x binary").collect()
    found.sort(key=lambda r: (bytes(r.x), r.quality))  # row order must not matter
    y = np.array([r.quality for r in found])
    if len(set(y.tolist())) < 2:
        return None
    return Network(np.array([np.frombuffer(bytes(r.x), np.float32) for r in found]), y)


def score(docs: DataFrame, network: Network | None, vectors: np.ndarray, name: str = "score") -> DataFrame:
    """``docs`` with the probability that a document is of quality 1, under ``name``.

    NULL and empty texts are scored as texts without words. Without a network (no labels
    of both kinds) every score is 1, which keeps all documents. A column called ``name`` is replaced.
    """
    common.prepare(docs.sparkSession)
    docs = docs.drop(name)
    at = len(docs.columns)
    schema = docs.withColumn(name, F.lit(0.0)).schema

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = network.scores(pooled(batch.column(at), vectors)) if network else np.ones(batch.num_rows)
        return pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(scores)], schema.names)

    return common.map_batches(docs.select("*", F.coalesce("text", F.lit("")).alias("__text")), work, schema)


def _learned(docs: DataFrame, labels: DataFrame):
    vectors = word_vectors(docs)
    return fit(docs, labels, vectors), vectors


def held_out(doc_id: str) -> Column:
    """A quarter of all ids, by checksum, that takes no part in learning."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; labels of held-out documents are not learned from."""
    docs = common.read(spark, data_dir, "documents").select("doc_id", "text")
    labels = common.read(spark, data_dir, "labels").where(~held_out("doc_id"))
    scored = score(docs, *_learned(docs, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that the classifier accepts, with their columns."""
    network, vectors = _learned(docs, labels)
    return score(docs, network, vectors, "__score").where(F.col("__score") >= threshold).select(docs.columns)
