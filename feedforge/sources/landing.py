"""The landing zone: downloaded payload files by feed, entity and day.

Paths read ``{feed}/{entity}/{yyyy-mm-dd}.json``. A path can be rewritten; the *current*
file of a path is its version with the latest write time (ties: the larger content).
Payload text is never parsed here, so invalid JSON travels to validation unchanged.
"""

from __future__ import annotations

import os
import re
import shutil
import uuid
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedforge.operators.latest import latest_per_key
from feedforge.session import configure, load_stamp
from feedforge.sources.store import local_path

DATE_IN_NAME = r"(\d{4}-\d{2}-\d{2})\.json$"

_PARTITION = ("feed", "entity", "ds")
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for missing and empty values
_ESCAPED = r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]"""  # characters that Spark escapes in partition folders


def path_feed(path="path") -> Column:
    return F.split_part(F.col(path), F.lit("/"), F.lit(1))


def path_entity(path="path") -> Column:
    return F.split_part(F.col(path), F.lit("/"), F.lit(2))


def path_day(path="path") -> Column:
    return F.regexp_extract(F.col(path), DATE_IN_NAME, 1).try_cast("date")


_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def current_files(landing: DataFrame) -> DataFrame:
    """The current version of every landing path."""
    return latest_per_key(landing, ["path"], ["modified_at", "content"])


def is_empty_array(content="content") -> Column:
    """True when the text is a JSON array with no elements (white space allowed)."""
    return F.col(content).rlike(r"^\s*\[\s*\]\s*$")


def is_blank(content="content") -> Column:
    return F.trim(F.col(content), F.lit(" \t\r\n")) == ""


def single_json(content: str) -> Column:
    """The text as a variant if it is one complete JSON value, else NULL.

    The parser ignores what follows a complete value, so the text is parsed as an element before an
    end mark, which must leave an array of exactly two.
    """
    framed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), F.col(content), F.lit(',"#end#"]'))), "$", "array<variant>")
    complete = (F.size(framed) == 2) & (F.try_variant_get(F.get(framed, F.lit(1)), "$", "string") == "#end#")
    return F.when(complete, F.get(framed, F.lit(0)))


def parse_check(content: str, feed: Column) -> Column:
    """Validation reason of a landing payload: 'empty', 'invalid_json', 'wrong_shape' or
    NULL when valid."""
    text = F.col(content)
    parsed = single_json(content)
    is_array = F.try_variant_get(parsed, "$", "array<variant>").isNotNull()
    is_object = F.try_variant_get(parsed, "$", "map<string,variant>").isNotNull()
    shape_ok = F.when(feed == "bars", is_array).when(feed.isin("news", "payments"), is_object).otherwise(F.lit(True))
    return (
        F.when(text.isNull() | is_blank(content), "empty")
        .when(parsed.isNull(), "invalid_json")
        .when(~shape_ok, "wrong_shape")
    )


def write_landing(payloads: DataFrame, root: str) -> None:
    """Store payloads under ``root`` partitioned by feed, entity and day. Only the
    partitions present in ``payloads`` are replaced (dynamic partition overwrite).

    ``payloads`` has feed, entity, ds, payload and modified_at; one row per partition.
    Payloads are stored as JSON-lines strings, so multi-line and empty text round-trips.

    A store that does not exist yet on a local or mounted file system is written by
    :func:`_create_store`, in the same layout.
    """
    configure(payloads.sparkSession)
    folder = local_path(payloads.sparkSession, root)
    if folder and not os.path.exists(folder):
        _create_store(payloads, folder)
        return
    payloads.select("payload", "modified_at", "feed", "entity", "ds").write.mode("overwrite").partitionBy(
        "feed", "entity", "ds"
    ).option("timestampNTZFormat", _MICROSECONDS).json(root)


def _create_store(payloads: DataFrame, folder: str) -> None:
    """Write a new store whose tasks create the partition folders and files themselves.

    Hadoop's local file system starts a process for every file and folder it creates, to set its
    permissions, which takes far longer than writing a payload. The store appears whole or not at all.
    """
    hidden = os.path.join(os.path.dirname(folder), f".{os.path.basename(folder)}.{uuid.uuid4().hex}")

    def folder_name(column: str, value: str | None) -> str:  # as Spark names partitions
        return f"{column}=" + (_NO_VALUE if value is None else re.sub(_ESCAPED, lambda c: f"%{ord(c[0]):02X}", value))

    def write(rows: Iterator[Row]) -> None:
        for values, group in groupby(rows, key=lambda row: row[:3]):
            partition = os.path.join(hidden, *map(folder_name, _PARTITION, values))
            os.makedirs(partition, exist_ok=True)
            unfinished = os.path.join(partition, f".{uuid.uuid4().hex}")
            with open(unfinished, "wb") as out:
                out.writelines(row.line + b"\n" for row in group)
            os.replace(unfinished, os.path.join(partition, "payload.json"))  # a repeated task replaces its files

    line = F.to_json(F.struct("payload", "modified_at"), {"timestampNTZFormat": _MICROSECONDS})
    # Empty and missing values share a folder, so their rows have to meet in one task.
    names = [F.when(~F.col(c).cast("string").isin("", _NO_VALUE), F.col(c).cast("string")).alias(c) for c in _PARTITION]
    rows = payloads.select(*names, line.cast("binary").alias("line"))
    os.makedirs(hidden)
    try:
        rows.repartition(*_PARTITION).sortWithinPartitions(*_PARTITION).foreachPartition(write)
        os.rename(hidden, folder)
    except BaseException:
        shutil.rmtree(hidden, ignore_errors=True)
        raise


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """Read payloads stored by :func:`write_landing` without parsing them. ``root`` may also be the
    folder of one feed or entity in the store, which reads that part alone.

    Feed, entity and day are taken from each file's path, because the time of Spark's partition
    discovery grows with the square of the number of partitions. Files are read whole and split
    here, because Spark's JSON source takes far longer to open a file than to read a payload.
    """
    configure(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    lines = files.select("path", F.explode(F.split(F.col("content").cast("string"), "\n")).alias("line")).where("line <> ''")
    row = F.from_json("line", "payload STRING, modified_at TIMESTAMP_NTZ", {"timestampNTZFormat": _MICROSECONDS})
    feed, entity, day = (_partition_value(c, place) for place, c in enumerate(_PARTITION, -4))
    return lines.select(row.alias("row"), feed, entity, day.cast("date").alias("ds")).select("row.*", *_PARTITION)


def _partition_value(column: str, place: int) -> Column:
    """The value in the folder name ``column=value`` at ``place`` of a stored file's path."""
    text = F.substring(F.element_at(F.split("path", "/"), place), len(column) + 2, 2**31 - 1)
    return F.url_decode(F.replace(F.nullif(text, F.lit(_NO_VALUE)), F.lit("+"), F.lit("%2B"))).alias(column)


def read_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Read a one-file-per-payload landing folder (``root/{feed}/{entity}/{day}.json``)
    as whole texts with feed, entity and day taken from each file's path."""
    configure(spark)
    df = spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(root).select(
        F.col("value").alias("payload"), F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
    rel = F.regexp_extract("file_path", r"([^/]+/[^/]+/[^/]+\.json)$", 1)
    return df.select(
        rel.alias("path"),
        F.split_part(rel, F.lit("/"), F.lit(1)).alias("feed"),
        F.split_part(rel, F.lit("/"), F.lit(2)).alias("entity"),
        F.regexp_extract(rel, DATE_IN_NAME, 1).try_cast("date").alias("ds"),
        "payload",
        F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
    )


def raw_envelope(files: DataFrame, as_of, with_ticker: bool = True) -> DataFrame:
    """Wrap payload files into raw rows: value, (_ticker,) and the load time as text."""
    cols = [F.col("content").alias("value")]
    if with_ticker:
        cols.append(path_entity().alias("_ticker"))
    cols.append(load_stamp(as_of).alias("_loaded_at"))
    return files.select(*cols)


def append_raw(rows: DataFrame, table_path: str) -> None:
    """Append rows to a raw feed table, creating it when absent. Every column is stored as
    text and an empty string becomes NULL; rows already present are appended again."""
    text = rows.select(*[F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in rows.columns])
    text.write.mode("append").parquet(table_path)
