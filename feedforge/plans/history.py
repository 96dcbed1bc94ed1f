"""Type-2 history of the raw feed tables and a single snapshot step.

Raw snapshots key each row by the surrogate key of its raw text (bars: text and ticker)
and replay one snapshot per distinct load time in ascending order. Since the key hashes
the content, a reload differs only in ``_loaded_at`` and closes the previous version.
Each result is written to a new version folder and the history view is repointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions.json import surrogate_key
from feedforge.functions.time import loaded_timestamp
from feedforge.operators.history import replay_versions, snapshot_step
from feedforge.operators.latest import latest_per_key
from feedforge.session import configure
from feedforge.sources import store
from feedforge.sources.tables import read_table


def raw_history_frame(raw: DataFrame, key_cols: list[str]) -> DataFrame:
    """Versions of a raw table keyed by the surrogate key of ``key_cols``."""
    raw_cols = raw.columns
    obs = raw.select(
        surrogate_key(*key_cols).alias("uid"), *raw_cols, loaded_timestamp("_loaded_at").alias("t")
    ).where(F.col("t").isNotNull())
    # One row per key and load time; rows that tie are equal, the largest text is taken.
    obs = latest_per_key(obs, ["uid", "t"], raw_cols)
    versions = replay_versions(obs, ["uid"], "t", raw_cols)
    return versions.select(
        "uid",
        *raw_cols,
        F.md5(F.concat_ws("|", F.col("uid"), F.col("valid_from").cast("string"))).alias("scd_id"),
        F.col("valid_from").alias("updated_at"),
        "valid_from",
        "valid_to",
    )


def _snapshot(spark: SparkSession, data_dir: str, table: str, key_cols: list[str], name: str, base: str | None) -> DataFrame:
    raw = read_table(configure(spark), data_dir, table)
    return store.write_version(raw_history_frame(raw, key_cols), name, base)


def bar_history_snapshot(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """History of raw bar downloads keyed by the hash of value and ticker."""
    return _snapshot(spark, data_dir, "bar_raw", ["value", "_ticker"], "bar_raw_history", base)


def news_history_snapshot(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """History of raw news responses keyed by the hash of the value text."""
    return _snapshot(spark, data_dir, "news_raw", ["value"], "news_raw_history", base)


def payment_history_snapshot(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """History of raw payment pages keyed by the hash of the value text."""
    return _snapshot(spark, data_dir, "payment_raw", ["value"], "payment_raw_history", base)


def snapshot_merge(spark: SparkSession, data_dir: str, history_from: str = "2020-01-01 00:00:00", as_of: str = "2021-01-01 00:00:00") -> DataFrame:
    """One snapshot step over the ticker list.

    The history opens every ticker at ``history_from``. The current source normalises
    company names (trimmed, lower-case), leaves out tickers ending in 'A' and adds a new
    ticker 'NEW1' without attributes; the step is applied at ``as_of``.
    """
    configure(spark)
    t = read_table(spark, data_dir, "tickers").select("ticker", "company", "news_query", "calendar")
    history = t.withColumn("valid_from", F.lit(history_from).cast("timestamp_ntz")).withColumn(
        "valid_to", F.lit(None).cast("timestamp_ntz")
    )
    current = t.where(~F.col("ticker").endswith("A")).withColumn("company", F.lower(F.trim("company")))
    new_row = spark.createDataFrame([("NEW1", None, None, None)], "ticker string, company string, news_query string, calendar string")
    current = current.unionByName(new_row)
    return snapshot_step(history, current, ["ticker"], ["company", "news_query", "calendar"], as_of)
