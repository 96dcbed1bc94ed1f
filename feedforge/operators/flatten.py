"""Flattening JSON payload columns into rows: unnesting arrays and typing bar records."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.functions.json import parse_payload, payload_uid
from feedforge.functions.time import loaded_timestamp
from feedforge.plans.staging import BAR_RECORD_TYPE

# Keys of a bar record and the snake-case columns they become.
BAR_KEYS = {
    "Datetime": "datetime",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
    "Dividends": "dividends",
    "Stock Splits": "stock_splits",
}

# A record is empty when all of these are NULL.
PRICE_VOLUME_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]

BAR_VALUE_COLUMNS = list(BAR_KEYS.values())[1:]


def unnest_json(df: DataFrame, column: str, alias: str = "element", with_pos: bool = False) -> DataFrame:
    """One row per element of a JSON array (text or variant column), keeping the other
    columns. An empty, missing or JSON-null array drops the row; a non-array fails."""
    c = F.col(column)
    if dict(df.dtypes)[column] == "string":
        c = parse_payload(c)
    arr = c.cast("array<variant>")
    others = [F.col(x) for x in df.columns if x != column]
    if with_pos:
        return df.select(*others, F.posexplode(arr).alias("pos", alias))
    return df.select(*others, F.explode(arr).alias(alias))


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Project and rename columns, including source names with spaces."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def all_null(cols: list[str]) -> Column:
    """True when every listed column is SQL NULL (NaN is a value, not missing)."""
    return reduce(and_, [F.col(c).isNull() for c in cols])


def drop_all_null(df: DataFrame, cols: list[str] = PRICE_VOLUME_COLUMNS) -> DataFrame:
    """Drop a row only when all of ``cols`` are NULL."""
    return df.where(~all_null(cols))


def bar_records(raw: DataFrame) -> DataFrame:
    """Every record of every non-null bar download, typed as in the price bar model.

    Keeps all records (none dropped, duplicates kept) with the raw columns, the
    download's content ``uid``, the record's 0-based ``pos`` and ``loaded_ts``, the load
    time read as a timestamp (NULL when unreadable).
    """
    parsed = raw.where(F.col("value").isNotNull()).select(
        "value", "_ticker", "_loaded_at", parse_payload("value").alias("doc")
    )
    # The uid is computed per download, before the records are exploded.
    keyed = parsed.select("value", "_ticker", "_loaded_at", "doc", payload_uid("doc", "_ticker").alias("uid"))
    exploded = keyed.select(
        "value",
        "_ticker",
        "_loaded_at",
        "uid",
        F.posexplode(F.col("doc").cast(BAR_RECORD_TYPE)).alias("pos", "r"),
    )
    return exploded.select(
        "value",
        "_ticker",
        "_loaded_at",
        loaded_timestamp("_loaded_at").alias("loaded_ts"),
        "uid",
        "pos",
        *[F.col("r")[key].alias(name) for key, name in BAR_KEYS.items()],
    )


def bar_record_text(raw: DataFrame) -> DataFrame:
    """Every record of every non-null bar download with its values as unquoted text.

    Numbers keep their JSON spelling, JSON null and missing keys give NULL, keys match
    case-sensitively and other keys are dropped.
    """
    text_type = "ARRAY<STRUCT<" + ", ".join(f"`{k}`: STRING" for k in BAR_KEYS) + ">>"
    records = raw.where(F.col("value").isNotNull()).select(
        "_ticker", F.explode(F.from_json("value", text_type)).alias("r")
    )
    return records.select(*[F.col("r")[k].alias(v) for k, v in BAR_KEYS.items()], "_ticker")
