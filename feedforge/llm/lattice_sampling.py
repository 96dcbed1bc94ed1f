"""SentencePiece encoding by sampling distinct segmentations, and decoding.

The lattice of a text has its UTF-8 bytes as nodes and vocabulary pieces as edges. A piece's
unigram probability follows Zipf's law on its rank in the model. Gumbel top-k draws ``k``
different segmentations without replacement: a perturbed A-star search keeps, for every node
of the paths found so far, the perturbed score of all paths that leave there, opens the best,
and completes it by ancestral sampling. Backward sums make these scores exact, so each
opening ends in a complete segmentation. Random numbers depend on the row's key alone.

A piece never crosses from a non-space to a space, so the lattice falls into words, and each
distinct word of a batch is built once. Long runs without a space, as in Japanese text or encoded
data, are also cut wherever no piece crosses from one character to the next.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm import common

MODEL_FILE = "piece_bpe_32k.model"
SAMPLES = 2
SEED = 23
LONG_RUN = 48  # bytes without a space, from which on further cuts are looked for
CHUNK = 1 << 20  # bytes of text in one lattice; a longer document has one of its own


class Vocabulary:
    """Pieces of a SentencePiece model as a byte trie, with log probabilities."""

    def __init__(self, model: bytes):
        import sentencepiece

        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = loaded.get_piece_size()
        self.bytes = [b""] * count
        ranks, self.fallback = np.zeros(count), np.zeros(256, np.int32)
        rows, ends = [{}], {}
        for piece in range(count):
            text = loaded.id_to_piece(piece)
            if loaded.is_byte(piece):
                value = int(text[3:5], 16)
                self.bytes[piece], self.fallback[value] = bytes([value]), piece
            elif not (loaded.is_control(piece) or loaded.is_unknown(piece) or loaded.is_unused(piece)):
                self.bytes[piece] = text.replace("▁", " ").encode()
                ranks[piece] = -loaded.get_score(piece)
                at = 0
                for byte in self.bytes[piece]:
                    at = rows[at].setdefault(byte, len(rows))
                    if at == len(rows):
                        rows.append({})
                ends[at] = piece
        child = np.zeros((len(rows), 256), np.uint16 if len(rows) < 1 << 16 else np.int32)
        for at, row in enumerate(rows):
            child[at, list(row)] = list(row.values())
        self.child, self.piece = child, np.full(len(rows), -1, np.int32)
        self.piece[list(ends)] = list(ends.values())
        weights = 1 / (ranks + 10)
        self.log_p = np.log(weights / weights.sum())
        self.lengths = np.array([len(b) for b in self.bytes], np.int64)
        self.text = np.frombuffer(b"".join(self.bytes), np.uint8)
        self.text_at = np.cumsum(self.lengths) - self.lengths

    def matches(self, data: np.ndarray, left: np.ndarray):
        """All pieces found in ``data``: for each length in turn, the places where they begin, the pieces and
        their length. ``left`` has the bytes from each place to the end of its word."""
        at, state, size = np.arange(len(data)), np.zeros(len(data), np.int32), 0
        while len(at):
            state = self.child[state, data[at + size]]
            size += 1
            alive = state > 0
            at, state = at[alive], state[alive]
            found = self.piece[state]
            hit = found >= 0
            yield at[hit], found[hit], size
            more = left[at] > size
            at, state = at[more], state[more]

    def texts(self, pieces: np.ndarray, bounds: np.ndarray) -> pa.StringArray:
        """The text of each list of pieces, ``pieces[bounds[i]:bounds[i + 1]]``, without the space put first."""
        lengths = self.lengths[pieces]
        at = np.concatenate(([0], np.cumsum(lengths)))
        taken = np.arange(at[-1]) + np.repeat(self.text_at[pieces] - at[:-1], lengths)
        ends = at[bounds]
        filled = ends[:-1][np.diff(ends) > 0]
        kept = np.ones(len(taken), bool)
        kept[filled] = False
        offsets = ends - np.concatenate(([0], np.cumsum(np.diff(ends) > 0)))
        data = self.text[taken[kept]]
        return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


class Lattice:
    """Edges of many words at once. Nodes are bytes, numbered by their distance from the end of
    their word, so that one pass over the distances computes the backward sums."""

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        lengths = ends - starts
        first = np.concatenate(([0], np.cumsum(lengths)))
        n = int(first[-1])
        data = data[np.arange(n) - np.repeat(first[:-1] - starts, lengths)]
        left = np.repeat(first[1:], lengths) - np.arange(n)  # bytes to the end of the word
        order = np.argsort(left.astype(np.uint16) if n and left.max() < 1 << 16 else left, kind="stable")
        number = np.empty(n + 1, np.int64)
        number[order] = np.arange(1, n + 1)  # node 0 is the end of any word
        number[n] = 0
        tails, pieces, sizes = [], [], []
        reached = np.zeros(n, bool)
        for at, found, size in vocabulary.matches(data, left):
            tails.append(at)
            pieces.append(found)
            sizes.append(np.full(len(at), size))
        # Characters that are no piece fall back to their bytes.
        width = np.select([data < 0x80, data < 0xC0, data < 0xE0, data < 0xF0], [1, 0, 2, 3], 4)
        for t, s in zip(tails, sizes, strict=True):
            reached[t[s == width[t]]] = True
        head = np.maximum.accumulate(np.where(width > 0, np.arange(n), 0))
        alone = np.flatnonzero(~reached[head])
        # Long pieces come first: they are the likely ones.
        tail = np.concatenate([alone, *tails[::-1]])
        piece = np.concatenate([vocabulary.fallback[data[alone]], *pieces[::-1]])
        size = np.concatenate([np.ones(len(alone), np.int64), *sizes[::-1]])
        node = number[tail]
        by_node = np.argsort(node, kind="stable")
        self.piece, tail, size = piece[by_node], tail[by_node], size[by_node]
        target = tail + size
        self.to = np.where(left[tail] == size, 0, number[target]) if n else target
        counts = np.bincount(node, minlength=n + 1)
        self.edge = np.concatenate(([0], np.cumsum(counts)))  # edges of node v: edge[v] to edge[v + 1]
        self.root = number[first[:-1]]
        score = vocabulary.log_p[self.piece]
        total = np.full(n + 1, -np.inf)
        total[0] = 0.0
        distances = np.concatenate(([1], 1 + np.cumsum(np.bincount(left, minlength=2)[1:]))) if n else [1]
        self.log_q = np.empty(len(score))
        for low, high in zip(distances[:-1], distances[1:], strict=True):
            a, b = self.edge[low], self.edge[high]
            own = counts[low:high]
            some = own > 0
            if b == a:
                continue
            value = score[a:b] + total[self.to[a:b]]
            begin = self.edge[low:high][some] - a
            top = np.maximum.reduceat(value, begin)
            top = np.where(np.isfinite(top), top, 0.0)
            with np.errstate(divide="ignore"):
                total[low:high][some] = top + np.log(np.add.reduceat(np.exp(value - np.repeat(top, own[some])), begin))
            with np.errstate(invalid="ignore"):
                self.log_q[a:b] = value - np.repeat(total[low:high][some], own[some])
        self.log_q[~np.isfinite(self.log_q)] = -np.inf  # edges into dead ends
        q = np.exp(self.log_q)
        running = np.cumsum(q)
        before = np.concatenate(([0.0], running))[self.edge[:-1]]
        self.upto = running - np.repeat(before, counts)
        self.upto[self.edge[1:][counts > 0] - 1] = np.inf

    def choose(self, node: np.ndarray, u: np.ndarray) -> np.ndarray:
        """The edge of each node that the uniform number ``u`` falls on."""
        found = self.edge[node]
        open_ = np.flatnonzero(self.upto[found] <= u)
        while len(open_):
            found[open_] += 1
            open_ = open_[self.upto[found[open_]] <= u[open_]]
        return found


def _crossed_by_none(vocabulary: Vocabulary, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``starts`` of words in ``text``, with the further places in long runs that no piece crosses. All
    segmentations have an end there, so both sides can be sampled on their own."""
    ends = np.append(starts[1:], len(text))
    long = ends - starts > LONG_RUN
    if not long.any():
        return starts
    lengths = (ends - starts)[long]
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) + np.repeat(starts[long] - first, lengths)
    data = text[place]
    change = np.zeros(len(data) + 1, np.int64)
    for at, _, size in vocabulary.matches(data, np.repeat(ends[long], lengths) - place):
        np.add.at(change, at + 1, 1)
        np.add.at(change, at + size, -1)
    free = (np.cumsum(change[:-1]) == 0) & (data & 0xC0 != 0x80)  # between characters
    return np.union1d(starts, place[free])


def _uniform(keys: np.ndarray, place: np.ndarray | int, stream: int) -> np.ndarray:
    h = common.mixed(keys + np.uint64(stream * 0x9E3779B97F4A7C15 % 2**64))
    return (common.mixed(h ^ np.asarray(place, np.uint64)) >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54


def _walk(lattice: Lattice, nodes: np.ndarray, keys: np.ndarray, places: np.ndarray, stream: int):
    """Ancestral samples from ``nodes`` to the ends of their words: the edges in order, and how many
    each walk has."""
    walk, at, found, owners, step = np.arange(len(nodes)), nodes, [], [], 0
    counts = np.zeros(len(nodes), np.int64)
    walk, at = walk[at > 0], at[at > 0]
    while len(walk):
        edges = lattice.choose(at, _uniform(keys[walk], places[walk] * np.int64(4096) + step, stream))
        found.append(edges)
        owners.append(walk)
        counts[walk] += 1
        at = lattice.to[edges]
        step += 1
        walk, at = walk[at > 0], at[at > 0]
    out, next_place = np.zeros(int(counts.sum()), np.int64), np.concatenate(([0], np.cumsum(counts)[:-1]))
    for step, (edges, walk) in enumerate(zip(found, owners, strict=True)):
        out[next_place[walk] + step] = edges
    return out, counts


def _truncated(log_mass: np.ndarray, u: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """Gumbel values at location ``log_mass``, drawn from below ``bound``."""
    with np.errstate(divide="ignore", over="ignore"):
        return -np.logaddexp(-bound, np.log(-np.log(u)) - log_mass)


class _Path:
    """One segmentation of each row: edges of all rows, with the perturbed score of what leaves at
    each edge. ``spent`` is the probability of the edges already taken there."""

    def __init__(self, lattice, edges, rows, count, bound, fixed, keys, stream):
        self.edges, self.rows = edges, rows
        self.first = np.searchsorted(rows, np.arange(count + 1))
        own = lattice.log_q[edges]
        sums = np.concatenate(([0.0], np.cumsum(own)))
        self.before = sums[:-1] - sums[self.first[rows]] if len(rows) else sums[:-1]
        self.log_p = sums[self.first[1:]] - sums[self.first[:-1]]
        self.spent = np.minimum(np.exp(own), 1.0)
        place = np.arange(len(rows)) - self.first[rows] if len(rows) else np.zeros(0, np.int64)
        with np.errstate(divide="ignore"):
            mass = self.before + np.log(np.where(self.spent < 1 - 1e-12, 1 - self.spent, 0))
        self.leaving = _truncated(mass, _uniform(keys[rows], place, stream), bound[rows])
        self.leaving[place <= fixed[rows]] = -np.inf  # counted at the path that this one left
        self.taken: dict[int, list[int]] = {}


def sample(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, k: int):
    """Up to ``k`` distinct segmentations of each row, best perturbed score first. Yields per
    sample: pieces, the row of each piece, log probability and log inclusion probability of
    each row (NaN where a row has no further segmentation)."""
    n = len(keys)
    # Every row gets the space that SentencePiece puts first; empty rows stay empty.
    lengths = np.diff(offsets)
    full = lengths > 0
    at = np.cumsum(lengths + full) - lengths
    text = np.full(int((lengths + full).sum()), 32, np.uint8)
    text[np.arange(len(data)) + np.repeat(at - offsets[:-1], lengths)] = data
    begin = (at - full)[full]
    space = text == 32
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    cut[begin] = True
    starts = _crossed_by_none(vocabulary, text, np.flatnonzero(cut))
    ends = np.append(starts[1:], len(text))
    row_of = np.flatnonzero(full)[np.searchsorted(begin, starts, side="right") - 1] if len(starts) else starts
    _, sample_of, word = np.unique(common.run_hashes(text, starts, ends), return_index=True, return_inverse=True)
    lattice = Lattice(vocabulary, text, starts[sample_of], ends[sample_of])
    roots = lattice.root[word] if len(word) else np.zeros(0, np.int64)
    first_word = np.searchsorted(row_of, np.arange(n + 1))
    place = np.arange(len(starts)) - first_word[row_of] if len(starts) else starts

    edges, counts = _walk(lattice, roots, keys[row_of], place, 1)
    word_at = np.repeat(np.arange(len(starts)), counts)
    bound = -np.log(-np.log(_uniform(keys, 0, 2)))
    paths = [_Path(lattice, edges, row_of[word_at], n, bound, np.full(n, -1), keys, 3)]
    words = [word_at]
    alive = np.ones(n, bool)
    drawn = []
    for turn in range(1, k + 1):
        # The best of all that leaves any path so far: the next segmentation, or the bound of the last.
        best, source, where = np.full(n, -np.inf), np.zeros(n, np.int64), np.zeros(n, np.int64)
        for number, path in enumerate(paths):
            some = np.flatnonzero(np.diff(path.first))
            if len(some):
                top = np.maximum.reduceat(path.leaving, path.first[some])
                hit = path.leaving == np.repeat(top, np.diff(path.first)[some])
                spots = np.flatnonzero(hit)
                _, lead = np.unique(path.rows[spots], return_index=True)
                better = top > best[some]
                best[some[better]], source[some[better]], where[some[better]] = top[better], number, spots[lead][better]
        drawn.append((paths[-1], alive))
        if turn == k:
            break
        alive = alive & np.isfinite(best)
        rows = np.flatnonzero(alive)
        spots = where[rows]
        node, excluded = np.zeros(len(rows), np.int64), np.zeros((len(rows), k), np.int64) - 1
        for i in range(len(paths)):
            mine = source[rows] == i
            edge = paths[i].edges[spots[mine]]
            node[mine] = np.searchsorted(lattice.edge, edge, side="right") - 1
            excluded[mine, 0] = edge
            for j, spot in zip(np.flatnonzero(mine), spots[mine], strict=True) if paths[i].taken else ():
                for m, other in enumerate(paths[i].taken.get(int(spot), ())):
                    excluded[j, m + 1] = other
        # Another edge at that node, by what probability is left there.
        widest = int((lattice.edge[node + 1] - lattice.edge[node]).max()) if len(rows) else 0
        options = lattice.edge[node][:, None] + np.arange(widest)
        known = options < lattice.edge[node + 1][:, None]
        q = np.where(known, np.exp(lattice.log_q[np.where(known, options, 0)]), 0.0)
        for column in excluded.T:
            q[options == column[:, None]] = 0.0
        sums = np.cumsum(q, axis=1)
        u = _uniform(keys[rows], 0, 100 * turn) * sums[:, -1] if len(rows) else np.zeros(0)
        chosen = options[np.arange(len(rows)), np.minimum((sums <= u[:, None]).sum(1), widest - 1)] if len(rows) else node
        bound = np.where(alive, best, 0.0)
        # The new path: what came before, the chosen edge, the rest of its word and all later words afresh.
        kept_edges, kept_rows, kept_words, fixed = [], [], [], np.full(n, -1)
        last_word = np.zeros(len(rows), np.int64)
        for i, path in enumerate(paths):
            mine = np.flatnonzero(source[rows] == i)
            low, high = path.first[rows[mine]], spots[mine]
            size = high - low
            take = np.arange(size.sum()) + np.repeat(low - (np.cumsum(size) - size), size)
            kept_edges.append(path.edges[take])
            kept_rows.append(path.rows[take])
            kept_words.append(words[i][take])
            fixed[rows[mine]] = size
            last_word[mine] = words[i][high]
            left = 1 - path.spent[high] - np.exp(lattice.log_q[chosen[mine]])
            path.spent[high] = 1 - left
            with np.errstate(divide="ignore"):
                mass = path.before[high] + np.log(np.where(left > 1e-12, left, 0))
            path.leaving[high] = _truncated(mass, _uniform(keys[rows[mine]], 1, 100 * turn), bound[rows[mine]])
            if k > 2:
                for spot, edge in zip(high, chosen[mine], strict=True):
                    path.taken.setdefault(int(spot), []).append(int(edge))
        later = first_word[rows + 1] - last_word  # the word left and those after it
        total = np.arange(later.sum()) + np.repeat(last_word - (np.cumsum(later) - later), later)
        begin = roots[total]
        if len(rows):
            begin[np.cumsum(later) - later] = lattice.to[chosen]
        edges, counts = _walk(lattice, begin, keys[row_of[total]], place[total], 100 * turn + 2)
        new_words = np.concatenate([*kept_words, last_word, np.repeat(total, counts)])
        new_rows = np.concatenate([*kept_rows, rows, np.repeat(row_of[total], counts)])
        new_edges = np.concatenate([*kept_edges, chosen, edges])
        order = np.argsort(new_rows, kind="stable")  # kept, chosen, new: in order within a row
        paths.append(_Path(lattice, new_edges[order], new_rows[order], n, bound, fixed, keys, 100 * turn + 3))
        words.append(new_words[order])
    kappa = np.where(np.isfinite(best), best, -np.inf)
    for path, there in drawn:
        with np.errstate(over="ignore", divide="ignore"):
            gap = path.log_p - kappa  # certain to be drawn when nothing is left out
            inclusion = np.where(gap > 30, 0.0, np.where(gap < -30, gap, np.log(-np.expm1(-np.exp(np.clip(gap, -30, 30))))))
        yield lattice.piece[path.edges], path.rows, np.where(there, path.log_p, np.nan), np.where(there, inclusion, np.nan)


def model_bytes(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the one in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encode(
    docs: DataFrame, model: bytes, samples: int = SAMPLES, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """``samples`` distinct segmentations of each text, or as many as it has.

    Returns ``(id, sample, pieces array<int>, log_probability, log_inclusion)``; the last is the
    log probability that the segmentation is among those drawn. NULL and empty texts have one
    segmentation without pieces. Rows with the same id and text give the same rows. With ``decoded``
    each row also has the ``text`` that its pieces decode to.
    """
    common.prepare(docs.sparkSession)
    names = ["id", "sample", "pieces", "log_probability", "log_inclusion", *(["text"] if decoded else [])]

    def run(batches):
        vocabulary = _vocabulary(model)
        for batch in batches:
            data, offsets = common.utf8(batch.column(2))
            keys = batch.column(1).to_numpy().view(np.uint64)
            cuts = np.flatnonzero(np.diff(offsets[:-1] // CHUNK)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(keys)], strict=True):
                if last == first:
                    continue
                own = offsets[first : last + 1]
                drawn = sample(vocabulary, data[own[0] : own[-1]], own - own[0], keys[first:last], samples)
                for number, (pieces, rows, log_p, inclusion) in enumerate(drawn):
                    there = np.flatnonzero(~np.isnan(log_p))
                    bounds = np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=last - first)[there])))
                    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(pieces, pa.int32()))
                    ids = batch.column(0).slice(first, last - first).take(pa.array(there))
                    values = [ids, pa.array(np.full(len(there), number + 1, np.int32)), lists, pa.array(log_p[there]), pa.array(inclusion[there])]
                    yield pa.RecordBatch.from_arrays(values + ([vocabulary.texts(pieces, bounds)] if decoded else []), names)

    keyed = common.texts(docs, text_col, F.col(id_col).alias("id"), F.xxhash64(F.lit(SEED), id_col).alias("key"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, sample int, pieces array<int>, log_probability double, log_inclusion double"
    return keyed.mapInArrow(run, schema + (", text string" if decoded else ""))


def decode(encoded: DataFrame, model: bytes, pieces_col: str = "pieces", name: str = "text") -> DataFrame:
    """``encoded`` with the text of its pieces under ``name``, which replaces a column of that
    name; NULL pieces give NULL."""
    common.prepare(encoded.sparkSession)
    encoded = encoded.drop(name)
    schema = encoded.withColumn(name, F.lit("")).schema
    at = encoded.columns.index(pieces_col)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column(at)
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        texts = _vocabulary(model).texts(lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(lengths))))
        return pa.RecordBatch.from_arrays([*batch.columns, pc.if_else(lists.is_valid(), texts, None)], schema.names)

    return common.map_batches(encoded, work, schema)


def encode_and_decode(docs: DataFrame, model: bytes, **options) -> DataFrame:
    """The rows of ``encode`` with the decoded ``text`` of each segmentation, in one pass."""
    return encode(docs, model, decoded=True, **options)


def sampled_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two distinct sampled encodings of every document, and the text that each decodes to."""
    return encode_and_decode(common.read(spark, data_dir, "documents"), model_bytes()).withColumnRenamed("id", "doc_id")
