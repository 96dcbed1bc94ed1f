"""Helpers shared by the corpus operators: reading documents and batch-wise text work."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedforge.session import configure, work_root
from feedforge.sources.tables import table_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

#: Rows and bytes that travel to a Python worker at once; documents can be long.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}

SPACE, LETTER, DIGIT, SYMBOL = 0, 1, 2, 3


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings of the corpus operators: small Arrow batches, shared checkpoints."""
    configure(spark)
    for key, value in BATCH_SETTINGS.items():
        spark.conf.set(key, value)
    work_root(spark)
    return spark


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))


def texts(df: DataFrame, text_col: str = "text", *keys: str) -> DataFrame:
    """The key columns and the whole text (NULL counts as empty), leaving all else behind."""
    return df.select(*keys, F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType) -> DataFrame:
    """``df`` with ``work`` applied to each Arrow batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield work(batch)

    return df.mapInArrow(run, schema)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column without NULLs, and the offsets of its values in them."""
    if not pa.types.is_string(column.type):
        column = pc.cast(column, pa.string())
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def byte_classes() -> np.ndarray:
    """Class of each byte: space, letter (with all of non-ASCII), digit or symbol."""
    table = np.full(256, SYMBOL, np.uint8)
    table[[9, 10, 11, 12, 13, 32]] = SPACE
    table[48:58] = DIGIT
    table[65:91] = table[97:123] = LETTER
    table[128:] = LETTER
    return table


def mixed(h: np.ndarray) -> np.ndarray:
    """Finaliser that spreads 64-bit keys over all bits (wraps around by design)."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_POWERS = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte run ``data[start:end]``; runs are in order and adjacent or apart."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    at = np.concatenate(([0], np.cumsum(lengths)))
    within = np.arange(at[-1]) - np.repeat(at[:-1], lengths)
    taken = data[within + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    # Positions beyond 256 bytes reuse the powers, so long runs mix in their block number too.
    taken += (within >> 8).astype(np.uint64) << np.uint64(9)
    sums = np.add.reduceat(taken * _POWERS[within & 255], at[:-1])
    return mixed(sums ^ (lengths.astype(np.uint64) << np.uint64(48)))


def tokens(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of one byte class other than space: starts, ends, and the row of each run."""
    if not len(data):
        empty = np.zeros(0, np.int64)
        return empty, empty, empty
    kinds = classes[data]
    cut = np.empty(len(data), bool)
    cut[0] = True
    np.not_equal(kinds[1:], kinds[:-1], out=cut[1:])
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data))
    kept = kinds[starts] != SPACE
    starts, ends = starts[kept], ends[kept]
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def in_id_ranges(df: DataFrame, id_col: str, descending: bool = False) -> DataFrame:
    """``df`` with ``range``: numbers of id ranges of about equal row count, in id order.

    There are as many ranges as shuffle partitions. NULL ids sort below all others. Rows are
    not moved; ids that repeat often share one range.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(id_col).cast("double"), F.lit(-float("inf")))
    found = df.select(F.col(id_col).cast("double").alias("id")).approxQuantile("id", [i / parts for i in range(1, parts)], 0.2 / parts)
    splits = [-float("inf"), *sorted(set(found)), float("inf")]
    if len(splits) == 2:
        return df.withColumn("range", F.lit(0))
    numbered = Bucketizer(splits=splits, inputCol="__key", outputCol="range").transform(df.withColumn("__key", key)).drop("__key")
    last = len(splits) - 2
    return numbered.withColumn("range", (F.lit(last) - F.col("range") if descending else F.col("range")).cast("int"))
