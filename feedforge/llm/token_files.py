"""Token ids of a corpus in compact files of 64-bit words, and back.

A part holds some consecutive documents. Its ids are renumbered by frequency, so common ids
take few bits, and packed word-aligned: four bits of each word select how many numbers of
what width the other sixty hold. An id that occurs once in a part escapes the numbering and
has a word of its own. Every ``BLOCK`` ids start a new word, whose offset is stored, so a
reader decodes all blocks side by side.

Parts are rows of a Parquet dataset, written by Spark's own committed writes.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedforge.llm import common
from feedforge.session import run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
BLOCK = 1024
PART_IDS = 1 << 20  # a part ends with the document that reaches this
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])  # numbers per word, by selector
WIDTHS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])
ESCAPE = 15
PART_SCHEMA = "range int, part int, doc_ids array<bigint>, sizes array<bigint>, ids bigint, numbering binary, offsets binary, words binary"
_CACHED_UNITS = 1_000_000

_BLANK, _SPACE, _LETTER, _DIGIT, _SIGN, _GLUE = range(6)
_ODD_SPACES = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _SIGN, np.uint8)
    kinds[48:58], kinds[65:91], kinds[97:123] = _DIGIT, _LETTER, _LETTER
    kinds[9:14], kinds[32] = _SPACE, _BLANK
    kinds[128:] = kinds[39] = _GLUE  # bytes of other letters or signs; the apostrophe of endings such as 's
    return kinds


_KINDS = _byte_kinds()


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where the tokenizer surely begins a new token, so that the text between them can be encoded
    on its own.

    It splits where letters, digits, signs and white space meet. One blank goes with what follows
    it, and of several white-space characters the last stands apart. Beside glue nothing is cut.
    """
    kinds = _KINDS[data]
    white = kinds <= _SPACE
    before, here = kinds[:-1], kinds[1:]
    cut = np.zeros(len(data) + 1, bool)
    change = (before != here) & (before != _GLUE) & (here != _GLUE)
    after = np.append(white[2:], True)  # whether white space, or the end, follows
    ends = np.zeros(len(data) + 1, bool)
    ends[offsets] = True
    after |= ends[2:]
    inside = np.where(white[1:], ~white[:-1] | ~after, np.where(white[:-1], before == _SPACE, change))
    cut[1:-1] = inside
    cut[offsets[:-1]] = True
    return np.flatnonzero(cut[:-1])


class TextEncoder:
    """The tokenizer with a memory for the short units that texts fall into (see :func:`unit_starts`).

    Units are known by a 64-bit hash, so equal ones are encoded once. Texts with white space outside of
    ASCII or with the tokenizer's own marks are encoded whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        marks = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.odd = "|".join([_ODD_SPACES, *marks])
        # Byte-level pieces have one character per byte.
        self.lengths = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.first, self.sizes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, "<u4")

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of each text's ids."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), "<u4", int(sizes.sum())), sizes

    def _encoded_in_one(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The same for units that begin with a blank and hold no other white space: no token crosses
        from one to the next, so they are encoded as one text and told apart by their length."""
        ids, _ = self._encoded([b"".join(texts).decode()])
        ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(t) for t in texts])) + 1
        return ids, np.diff(ends, prepend=0)

    def _learn(self, hashes: np.ndarray, texts: list[bytes]) -> None:
        plain = np.array([t[:1] == b" " and len(t) > 1 and not t[1:2].isspace() for t in texts], bool)
        ids, sizes = self._encoded([t.decode() for t, p in zip(texts, plain.tolist(), strict=True) if not p])
        if plain.any():
            more = self._encoded_in_one([t for t, p in zip(texts, plain.tolist(), strict=True) if p])
            ids, sizes = np.concatenate((ids, more[0])), np.concatenate((sizes, more[1]))
            hashes = np.concatenate((hashes[~plain], hashes[plain]))
        first = np.concatenate((self.first, len(self.ids) + np.cumsum(sizes) - sizes))
        hashes, sizes = np.concatenate((self.hashes, hashes)), np.concatenate((self.sizes, sizes))
        order = np.argsort(hashes)
        self.hashes, self.first, self.sizes, self.ids = hashes[order], first[order], sizes[order], np.concatenate((self.ids, ids))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        whole = np.flatnonzero(pc.match_substring_regex(texts, self.odd).to_numpy(zero_copy_only=False))
        data, offsets = common.utf8(texts)
        if not len(data):
            return [b""] * len(texts)
        starts = unit_starts(data, np.minimum(offsets, len(data)))
        ends = np.append(starts[1:], len(data))
        distinct, sample, unit = np.unique(common.run_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > _CACHED_UNITS:
            self._forget()
        new = np.flatnonzero(~np.isin(distinct, self.hashes, assume_unique=True))
        if len(new):
            raw = data.tobytes()
            self._learn(distinct[new], [raw[a:b] for a, b in zip(starts[sample[new]].tolist(), ends[sample[new]].tolist(), strict=True)])
        known = np.searchsorted(self.hashes, distinct)[unit]
        sizes = self.sizes[known]
        at = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.arange(at[-1]) + np.repeat(self.first[known] - at[:-1], sizes)]
        bounds = at[np.searchsorted(starts, offsets)].tolist()
        found = [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
        for row in whole.tolist():
            found[row] = self._encoded([texts[row].as_py()])[0].tobytes()
        return found


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker."""
    return TextEncoder(definition)


def _counted(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their counts, without sorting: for ids of a vocabulary's size."""
    counts = np.bincount(ids)
    known = np.flatnonzero(counts)
    return known, counts[known]


def _places(known: np.ndarray) -> np.ndarray:
    """For each id up to the largest of ``known``, its place there."""
    places = np.zeros(known[-1] + 1, np.int32)
    places[known] = np.arange(len(known))
    return places


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(numbering, offsets, words)`` of 32-bit ids: see the module's text."""
    if not len(ids):
        return np.zeros(0, np.uint32), np.zeros(1, np.uint32), np.zeros(0, np.uint64)
    known, counts = np.unique(ids, return_counts=True) if ids.max() >= 1 << 20 else _counted(ids)
    order = np.argsort(-counts, kind="stable")
    numbering = known[order[counts[order] > 1]]
    # Number and width of each distinct id; those that occur once escape.
    values, widths = known.astype(np.uint64), np.full(len(known), 64, np.uint8)
    ranks = np.arange(len(numbering))
    values[order[: len(ranks)]] = ranks
    widths[order[: len(ranks)]] = np.frexp(ranks.astype(float))[1]  # bit length
    which = _places(known)[ids] if known[-1] < 1 << 20 else np.searchsorted(known, ids)
    blocks = -(-len(ids) // BLOCK)
    number = np.zeros((blocks, BLOCK + 60), np.uint64)
    bits = np.zeros((blocks, BLOCK + 60), np.uint8)
    for table, column in ((number, values), (bits, widths)):
        padded = np.zeros(blocks * BLOCK, table.dtype)
        padded[: len(ids)] = column[which]
        table[:, :BLOCK] = padded.reshape(blocks, BLOCK)
    # The widest number among the next 1, 2, 4, ... of each place gives the selector that fits.
    widest = [bits]
    for step in (1, 2, 4, 8, 16):
        last = widest[-1]
        widest.append(last.copy())
        np.maximum(last[:, :-step], last[:, step:], out=widest[-1][:, :-step])
    best = np.full((blocks, BLOCK), ESCAPE, np.uint8)
    for selector in range(14, 0, -1):
        count = int(COUNTS[selector])
        level = count.bit_length() - 1
        gap = count - (1 << level)
        fits = np.maximum(widest[level][:, :BLOCK], widest[level][:, gap : gap + BLOCK]) <= WIDTHS[selector]
        best[fits] = selector
    # All blocks advance word by word together.
    at, live, taken = np.zeros(blocks, np.int64), np.arange(blocks), []
    sizes = np.full(blocks, BLOCK)
    sizes[-1] = len(ids) - BLOCK * (blocks - 1)
    while len(live):
        chosen = best[live, at[live]]
        taken.append((live, at[live], chosen))
        at[live] += COUNTS[chosen]
        live = live[at[live] < sizes[live]]
    block, start, selector = (np.concatenate(x) for x in zip(*taken, strict=True))
    order_of = np.argsort(block, kind="stable")
    block, start, selector = block[order_of], start[order_of], selector[order_of]
    words = selector.astype(np.uint64) << np.uint64(60)
    number, first = number.ravel(), block * (BLOCK + 60) + start
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        places, packed = first[mine], words[mine]
        for i in range(COUNTS[s]):
            packed |= number[places + i] << np.uint64(i * WIDTHS[s])
        words[mine] = packed
    offsets = np.concatenate(([0], np.cumsum(np.bincount(block, minlength=blocks))))
    return numbering.astype(np.uint32), offsets.astype(np.uint32), words


def unpack(size: int, numbering: np.ndarray, offsets: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The ``size`` ids that :func:`pack` was given."""
    out = np.zeros(size, np.uint32)
    if not size:
        return out
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    before = np.cumsum(counts) - counts
    block = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets.astype(np.int64)))
    start = before - before[offsets[:-1].astype(np.int64)][block] + block * BLOCK
    limit = np.minimum((block + 1) * BLOCK, size)
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for i in range(COUNTS[s]):
            inside = mine[start[mine] + i < limit[mine]]
            number = (words[inside] >> np.uint64(i * WIDTHS[s])) & mask
            out[start[inside] + i] = number if s == ESCAPE else numbering[number.astype(np.int64)]
    return out


def tokenizer_definition(path: str | None = None) -> str:
    """A tokenizer's JSON; by default that of the file in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def write(docs: DataFrame, path: str, definition: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write the parts to ``path``, in ascending order of a bigint id.

    Each document ends with ``END_ID``, so a NULL or empty text has that id alone. NULL ids
    come first; rows that share an id are ordered by text.
    """
    common.prepare(docs.sparkSession)

    def run(batches):
        encoder = _encoder(definition)
        end = np.array([END_ID], "<u4").tobytes()
        held: list[tuple[int, bytes]] = []
        number, size, at = 0, 0, None

        def part():
            ids = np.frombuffer(b"".join(x for _, x in held), "<u4")
            packed = [x.tobytes() for x in pack(ids)]
            row = [at, number, [d for d, _ in held], [len(x) // 4 for _, x in held], len(ids), *packed]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        names = ["range", "part", "doc_ids", "sizes", "ids", "numbering", "offsets", "words"]
        types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        for batch in batches:
            ranges, ids = (c.to_pylist() for c in batch.columns[:2])
            for here, doc, tokens in zip(ranges, ids, encoder.encode(batch.column(2)), strict=True):
                if held and (here != at or size >= PART_IDS):
                    yield part()
                    number, size, held = (number + 1 if here == at else 0), 0, []
                at = here
                held.append((doc, tokens + end))
                size += len(tokens) // 4 + 1
        if held:
            yield part()

    ranged = common.in_id_ranges(common.texts(docs, text_col, F.col(id_col).cast("bigint").alias("id")), "id")
    ordered = ranged.select("range", "id", "text").repartition("range").sortWithinPartitions("range", "id", "text")
    ordered.mapInArrow(run, PART_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``(id, start, tokens array<int as bigint>)`` is too wide for most uses: this returns one row per
    document with ``start``, the ids of all documents before it, ``n_tokens`` and ``ids_crc32``."""
    common.prepare(spark)
    parts = spark.read.schema(PART_SCHEMA).parquet(path)
    sums = parts.groupBy("range").agg(F.sum("ids").alias("all"))
    ranges = sums.select("range", (F.sum("all").over(Window.orderBy("range")) - F.col("all")).alias("range_start"))  # one row per range
    within = Window.partitionBy("range").orderBy("part")
    starts = parts.select("range", "part", (F.sum("ids").over(within) - F.col("ids")).alias("part_start"))
    placed = starts.join(ranges, "range").select("range", "part", (F.col("range_start") + F.col("part_start")).alias("start"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for r in batch.to_pylist():
            packed = [np.frombuffer(r[c], t) for c, t in (("numbering", "<u4"), ("offsets", "<u4"), ("words", "<u8"))]
            ids, at = unpack(r["ids"], *packed), 0
            for doc, size in zip(r["doc_ids"], r["sizes"], strict=True):
                rows.append((r["range"], r["part"], doc, at, size, zlib.crc32(ids[at : at + size].astype("<u4").tobytes())))
                at += size
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    names, types = ["range", "part", "id", "offset", "n_tokens", "ids_crc32"], [pa.int32(), pa.int32(), *[pa.int64()] * 4]
    read = common.map_batches(parts, work, "range int, part int, id bigint, offset bigint, n_tokens bigint, ids_crc32 bigint")
    return read.join(placed, ["range", "part"]).select("id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents, read the files back and describe each document's ids."""
    path = run_folder(spark, "token_files")
    write(common.read(spark, data_dir, "documents"), path, tokenizer_definition())
    return read_documents(spark, path).withColumnRenamed("id", "doc_id")
