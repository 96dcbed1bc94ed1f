"""Merges into stored tables: late or new loads change the rows that they concern, and no others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions.time import loaded_timestamp
from feedforge.operators.history import replay_versions
from feedforge.operators.latest import latest_per_key
from feedforge.plans.bars import BAR_KEYS, BAR_STATE_COLUMNS, latest_bars, raw_downloads
from feedforge.plans.payments import STATUS_COLUMNS, STATUS_ORDER, status_observations
from feedforge.session import configure, run_folder
from feedforge.sources import landing as L
from feedforge.sources.keyed import KeyedTable
from feedforge.sources.tables import read_table

BAR_STATE_SCHEMA = (
    "_ticker STRING, datetime TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, adj_close DOUBLE, volume DECIMAL(38,9), "
    "dividends DOUBLE, stock_splits DECIMAL(38,9), loaded_ts TIMESTAMP_NTZ, text_hash BIGINT, pos INT"
)


def bar_table(spark: SparkSession, root: str, parts: int = 32) -> KeyedTable:
    """The stored table of current bars below ``root``."""
    return KeyedTable(spark, root, BAR_KEYS, BAR_STATE_SCHEMA, parts)


def _same(a: str, b: str, columns: list[str]):
    return F.struct(*[f"{a}.{c}" for c in columns]).eqNullSafe(F.struct(*[f"{b}.{c}" for c in columns]))


def merge_bars(table: KeyedTable, batch: DataFrame, archive: DataFrame) -> DataFrame:
    """Merge the bars of ``batch`` into the stored current bars and return the whole table with
    ``change``: 'inserted', 'updated' or 'kept'.

    ``batch`` and ``archive`` are downloads ``(value, _ticker, loaded_ts)``. The archive holds those merged
    before; its texts are read only where two downloads of the same load time have a bar in
    common. Parts of the table without an inserted or updated row are not written.
    """
    fresh = latest_bars(batch).checkpoint()
    touched = table.parts_of(fresh)
    before = table.read(touched)
    merged = latest_bars(archive.unionByName(batch), before.unionByName(fresh)).alias("m").join(before.alias("b"), BAR_KEYS, "left")
    values = [c for c in BAR_STATE_COLUMNS if c not in (*BAR_KEYS, "text_hash", "pos")]
    change = F.when(F.col("b.loaded_ts").isNull(), "inserted").when(_same("m", "b", values), "kept").otherwise("updated")
    merged = merged.select(*BAR_KEYS, *[f"m.{c}" for c in BAR_STATE_COLUMNS if c not in BAR_KEYS], change.alias("change")).checkpoint()
    rest = table.read(touched, other_than=True).withColumn("change", F.lit("kept"))
    changed = table.parts_of(merged.where("change != 'kept'"))
    if changed:
        table.replace(merged.where(table.part().isin(changed)), changed)
    return merged.unionByName(rest).drop("text_hash", "pos").withColumnRenamed("loaded_ts", "loaded_at")


def landed_downloads(landing: DataFrame) -> DataFrame:
    """All versions of landing bar files as downloads; those that are not one valid JSON array of
    objects are left out."""
    files = landing.where(F.col("path").startswith("bars/"))
    valid = files.where(L.parse_check("content", F.lit("bars")).isNull())
    elements = F.try_variant_get(F.try_parse_json("content"), "$", "array<variant>")
    objects = F.forall(elements, lambda e: F.try_variant_get(e, "$", "map<string,variant>").isNotNull())
    return valid.where(objects).select(F.col("content").alias("value"), L.path_entity().alias("_ticker"), F.col("modified_at").alias("loaded_ts"))


def keyed_table_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge all landed bar downloads into the stored table of current bars.

    The table is built from the raw bar table if ``root`` holds none yet. Without ``root`` each call
    starts afresh.
    """
    raw = raw_downloads(read_table(configure(spark), data_dir, "bar_raw"))
    landed = landed_downloads(read_table(spark, data_dir, "landing_files"))
    table = bar_table(spark, root or run_folder(spark, "current_bars"))
    if not table.exists():
        table.replace(latest_bars(raw))
        archive = raw
    else:
        archive = raw.unionByName(landed)
    return merge_bars(table, landed, archive)


# ---------------------------------------------------------------- late payment loads

_STATUS = "transaction_status STRING, transaction_updated_date DATE, amount DECIMAL(18,2), currency STRING"
OBSERVATION_SCHEMA = f"transaction_id STRING, loaded_ts TIMESTAMP_NTZ, updated_text STRING, amount_text STRING, {_STATUS}"
VERSION_SCHEMA = f"transaction_id STRING, {_STATUS}, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"


class StatusHistory:
    """The stored status history of payment transactions, with the observations it was built from.

    A version spans all loads that saw no change, so the versions alone don't tell where a late
    load must split them. The observations do, and only those of the transactions it mentions are
    read again.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int = 32):
        self.observations = KeyedTable(spark, f"{root}/observations", ["transaction_id"], OBSERVATION_SCHEMA, parts)
        self.versions = KeyedTable(spark, f"{root}/versions", ["transaction_id"], VERSION_SCHEMA, parts)

    def _replayed(self, observations: DataFrame) -> DataFrame:
        return replay_versions(observations, ["transaction_id"], "loaded_ts", STATUS_COLUMNS).select("transaction_id", *STATUS_COLUMNS, "valid_from", "valid_to")

    def add(self, raw: DataFrame) -> DataFrame:
        """Add raw payment rows of any age and return the history with ``change``: 'new', 'changed' or 'kept'
        for each version, compared with the one of the same transaction and ``valid_from`` before."""
        late = status_observations(raw).checkpoint()
        touched = self.observations.parts_of(late)
        known = self.observations.read(touched)
        merged = latest_per_key(known.unionByName(late.select(known.columns)), ["transaction_id", "loaded_ts"], STATUS_ORDER)
        mentioned = late.select("transaction_id").distinct()
        before = self.versions.read(touched)
        old, new = before.alias("b"), self._replayed(merged.join(mentioned, "transaction_id", "left_semi")).alias("n")
        change = F.when(F.col("b.transaction_id").isNull(), "new").when(_same("n", "b", before.columns), "kept").otherwise("changed")
        joined = new.join(old, (F.col("n.transaction_id") == F.col("b.transaction_id")) & (F.col("n.valid_from") == F.col("b.valid_from")), "left")
        untouched = before.join(mentioned, "transaction_id", "left_anti").withColumn("change", F.lit("kept"))
        after = joined.select("n.*", change.alias("change")).unionByName(untouched).checkpoint()
        rest = self.versions.read(touched, other_than=True).withColumn("change", F.lit("kept"))
        if touched:
            self.observations.replace(merged, touched)
        changed = self.versions.parts_of(after.where("change != 'kept'").unionByName(self._gone(before, after)))
        if changed:
            self.versions.replace(after.where(self.versions.part().isin(changed)), changed)
        return after.unionByName(rest)

    def _gone(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """Versions that the late rows made superfluous."""
        return before.join(after, ["transaction_id", "valid_from"], "left_anti").withColumn("change", F.lit("gone")).select(after.columns)


def history_late_load(
    spark: SparkSession, data_dir: str, first: str = "2021-01-01", until: str = "2022-01-01", root: str | None = None
) -> DataFrame:
    """Add the payment loads of ``first`` to ``until`` (exclusive) to the status history of all others.

    The history is built from the other loads if ``root`` holds none yet. Without ``root`` each call
    starts afresh.
    """
    raw = read_table(configure(spark), data_dir, "payment_raw")
    loaded = loaded_timestamp("_loaded_at")
    late = F.coalesce((loaded >= F.lit(first).cast("timestamp_ntz")) & (loaded < F.lit(until).cast("timestamp_ntz")), F.lit(False))
    history = StatusHistory(spark, root or run_folder(spark, "status_history"))
    if not history.observations.exists():
        history.add(raw.where(~late))
    return history.add(raw.where(late))
