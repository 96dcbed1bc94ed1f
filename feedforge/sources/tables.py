"""Named tables of a data folder, read with declared schemas (schema-on-read).

A data folder holds one Parquet dataset per table, ``{folder}/{name}.parquet``. Raw feed
tables keep every column as text; parsing happens in the staged models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedforge.session import configure

SCHEMAS = {
    "bar_raw": "value STRING, _ticker STRING, _loaded_at STRING",
    "news_raw": "value STRING, _loaded_at STRING",
    "payment_raw": "value STRING, _loaded_at STRING",
    "landing_files": "path STRING, content STRING, modified_at TIMESTAMP_NTZ, size_bytes BIGINT",
    "tickers": (
        "ticker STRING, company STRING, news_query STRING, exchange STRING, currency STRING, "
        "calendar STRING, listed_on DATE, delisted_on DATE"
    ),
    "payment_accounts": "account STRING, merchant STRING, currency STRING",
    "vendor_replies": "reply_id BIGINT, feed STRING, entity STRING, ds DATE, next_ds DATE, page INT, body STRING",
    "quality_rules": (
        "rule_id BIGINT, relation STRING, column_name STRING, rule STRING, warn_after_hours INT"
    ),
}

RAW_TABLES = ("bar_raw", "news_raw", "payment_raw")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder; known tables get their declared schema."""
    configure(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def scan_raw(spark: SparkSession, data_dir: str, table: str = "bar_raw") -> DataFrame:
    """A raw feed table exactly as stored: no parsing, no filtering, repeated rows kept."""
    if table not in RAW_TABLES:
        raise ValueError(f"not a raw feed table: {table!r}")
    return read_table(spark, data_dir, table)
