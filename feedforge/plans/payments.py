"""Jobs over the raw payment table: current transactions, settlements, refunds and chains.

A *version* is one occurrence of a transaction in a report page. Transactions reappear in
later pages with a new status and updated time; ``transaction_latest`` keeps the winning
version per transaction id, and most analytics read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.functions.json import json_date, json_field, json_text, parse_payload
from feedforge.functions.time import loaded_timestamp, offset_instant
from feedforge.operators.chains import chain_roots
from feedforge.operators.history import replay_versions
from feedforge.operators.latest import latest_per_key
from feedforge.plans import staging
from feedforge.session import DEFAULT_AS_OF, configure
from feedforge.sources import store
from feedforge.sources.tables import read_table


def _payments_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(configure(spark), data_dir, "payment_raw")


def transaction_versions(raw: DataFrame) -> DataFrame:
    """Every transaction occurrence of every non-null page, with typed fields."""
    pages = raw.where(F.col("value").isNotNull()).select(
        loaded_timestamp("_loaded_at").alias("loaded_ts"), parse_payload("value").alias("doc")
    )
    details = pages.select(
        "loaded_ts", F.explode(json_field("doc", "transaction_details").cast("array<variant>")).alias("d")
    )
    info = details.select("loaded_ts", json_field("d", "transaction_info").alias("i"))
    return info.select(
        json_text("i", "transaction_id").alias("transaction_id"),
        json_text("i", "paypal_account_id").alias("account"),
        json_text("i", "transaction_event_code").alias("event_code"),
        json_text("i", "transaction_status").alias("status"),
        json_text("i", "transaction_initiation_date").alias("initiation_text"),
        json_date("i", "transaction_initiation_date").alias("initiated_on"),
        json_text("i", "transaction_updated_date").alias("updated_text"),
        offset_instant(json_text("i", "transaction_updated_date")).alias("updated_at"),
        json_text("i", "transaction_amount", "value").alias("amount_text"),
        json_text("i", "transaction_amount", "value").try_cast("decimal(18,2)").alias("amount"),
        json_text("i", "transaction_amount", "currency_code").alias("currency"),
        json_text("i", "fee_amount", "value").try_cast("decimal(18,2)").alias("fee"),
        json_text("i", "ending_balance", "value").try_cast("decimal(18,2)").alias("ending_balance"),
        json_text("i", "paypal_reference_id").alias("reference_id"),
        F.to_json("i").alias("info_json"),
        "loaded_ts",
    )


LATEST_COLUMNS = [
    "transaction_id", "account", "event_code", "status", "initiated_on", "amount", "currency",
    "reference_id", "updated_at", "versions",
]


def latest_frame(raw: DataFrame) -> DataFrame:
    """One row per transaction id: the latest updated version (offset applied), then the
    latest load, then the larger transaction_info text; plus the number of versions."""
    versions = transaction_versions(raw).where(F.col("transaction_id").isNotNull())
    return latest_per_key(
        versions,
        ["transaction_id"],
        ["updated_at", "loaded_ts", "info_json"],
        count_as="versions",
    )


def transaction_latest(spark: SparkSession, data_dir: str, table: str = "transactions", base: str | None = None) -> DataFrame:
    """Merge all payment versions into the transactions table keyed by transaction id."""
    latest = latest_frame(_payments_raw(spark, data_dir)).select(*LATEST_COLUMNS)
    return store.write_version(latest, table, base)


def payment_daily_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net settled amount, inflow, outflow and count per account, currency and day."""
    t = latest_frame(_payments_raw(spark, data_dir)).where(
        (F.col("status") == "S") & F.col("amount").isNotNull()
    )
    zero = F.lit(0).cast("decimal(18,2)")
    return t.groupBy("account", "currency", "initiated_on").agg(
        F.sum("amount").cast("decimal(28,2)").alias("net"),
        F.sum(F.when(F.col("amount") > 0, F.col("amount")).otherwise(zero)).cast("decimal(28,2)").alias("inflow"),
        F.sum(F.when(F.col("amount") < 0, F.col("amount")).otherwise(zero)).cast("decimal(28,2)").alias("outflow"),
        F.count(F.lit(1)).alias("transactions"),
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds (event T1107) matched to the originals they refer to."""
    t = latest_frame(_payments_raw(spark, data_dir))
    refunds = t.where((F.col("event_code") == "T1107") & F.col("reference_id").isNotNull())
    per_original = refunds.groupBy(F.col("reference_id").alias("original_id")).agg(
        F.count(F.lit(1)).alias("refunds"),
        (-F.sum("amount")).cast("decimal(28,2)").alias("refunded"),
    )
    originals = t.select(
        F.col("transaction_id").alias("original_id"),
        F.col("amount").alias("original_amount"),
        "currency",
        F.lit(True).alias("known"),
    )
    out = per_original.join(originals, "original_id", "left")
    status = (
        F.when(F.col("known").isNull(), "orphan")
        .when(F.col("refunded") >= F.col("original_amount"), "full")
        .otherwise("partial")
    )
    return out.select(
        "original_id",
        F.col("original_amount").cast("decimal(18,2)"),
        "currency",
        "refunds",
        "refunded",
        status.alias("status"),
    )


def reference_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction that starts each chain of reference links, and the chain depth."""
    t = latest_frame(_payments_raw(spark, data_dir)).select("transaction_id", "reference_id")
    return chain_roots(t, "transaction_id", "reference_id")


def balance_continuity_check(spark: SparkSession, data_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Check each account's reported ending balances against the previous balance plus
    the transaction amount and fee, in order of initiation (then transaction id).

    One row per current transaction with a reported ending balance and an earlier one:
    expected_balance = previous reported balance + amounts and fees since then (missing ones
    count as 0; transactions without a balance take part),
    difference = ending_balance - expected_balance, consistent when |difference| <=
    ``tolerance``, per currency of the balance.
    """
    raw = _payments_raw(spark, data_dir)
    versions = transaction_versions(raw).where(F.col("transaction_id").isNotNull())
    latest = latest_per_key(versions, ["transaction_id"], ["updated_at", "loaded_ts", "info_json"])
    rows = latest.where(F.col("account").isNotNull()).select(
        "account",
        "currency",
        "transaction_id",
        offset_instant("initiation_text").alias("initiated_at"),
        "amount",
        "fee",
        "ending_balance",
    )
    # An account may have any number of transactions, so each day is summed up by itself; what came
    # before it is carried over from one row per day.
    rows = rows.withColumn("day", F.coalesce(F.to_date("initiated_at"), F.lit("0001-01-01").cast("date"))).withColumn("unit", F.coalesce("currency", F.lit("")))
    within = Window.partitionBy("account", "unit", "day").orderBy("initiated_at", "transaction_id")
    moved = rows.withColumn("moved", F.sum(F.coalesce("amount", F.lit(0)) + F.coalesce("fee", F.lit(0))).over(within))
    reported = F.when(F.col("ending_balance").isNotNull(), F.struct("ending_balance", "moved"))
    moved = moved.withColumn("last", F.last(reported, ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, -1)))
    at = F.struct("initiated_at", "transaction_id")
    days = moved.groupBy("account", "unit", "day").agg(F.max_by("moved", at).alias("total"), F.max_by(reported, F.when(F.col("ending_balance").isNotNull(), at)).alias("closing"))
    earlier = Window.partitionBy("account", "unit").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    closing = F.when(F.col("closing").isNotNull(), F.struct("closing.ending_balance", (F.col("before") + F.col("closing.moved")).alias("moved")))
    days = days.select("account", "unit", "day", "before", F.last(closing, ignorenulls=True).over(earlier).alias("carried"))
    joined = moved.join(days, ["account", "unit", "day"])
    same_day = F.when(F.col("last").isNotNull(), F.struct("last.ending_balance", (F.col("before") + F.col("last.moved")).alias("moved")))
    last = joined.withColumn("last", F.coalesce(same_day, "carried")).withColumn("moved", F.col("before") + F.col("moved"))
    with_prev = last.where(F.col("last").isNotNull() & F.col("ending_balance").isNotNull()).withColumn("previous_balance", F.col("last.ending_balance"))
    expected = F.col("previous_balance") + F.col("moved") - F.col("last.moved")
    out = with_prev.withColumn("expected_balance", expected.cast("decimal(28,2)")).withColumn(
        "difference", (F.col("ending_balance") - F.col("expected_balance")).cast("decimal(28,2)")
    )
    return out.withColumn("consistent", F.abs(F.col("difference")) <= F.lit(tolerance)).select(
        "account", "currency", "transaction_id", "initiated_at", "previous_balance", "amount", "fee",
        "expected_balance", "ending_balance", "difference", "consistent",
    )


def page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report windows whose later pages were never loaded."""
    return report_windows(_payments_raw(spark, data_dir))


def report_windows(raw: DataFrame) -> DataFrame:
    """The report windows in a raw payment table, each with its missing pages and whether it is complete."""
    pages = raw.where(F.col("value").isNotNull()).select(parse_payload("value").alias("doc")).select(
        json_text("doc", "account_number").alias("account_number"),
        json_text("doc", "start_date").alias("start_text"),
        json_text("doc", "end_date").alias("end_text"),
        json_date("doc", "start_date").alias("start_date"),
        json_date("doc", "end_date").alias("end_date"),
        json_text("doc", "page").cast("int").alias("page"),
        json_text("doc", "total_pages").cast("int").alias("total_pages"),
    ).where(F.col("account_number").isNotNull() & F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    win = pages.groupBy("account_number", "start_text", "end_text").agg(
        F.max("total_pages").alias("total_pages"),
        F.count_distinct("page").alias("pages_loaded"),
        F.collect_set("page").alias("seen"),
    )
    expected = F.when(F.col("total_pages") >= 1, F.sequence(F.lit(1), F.col("total_pages"))).otherwise(
        F.array().cast("array<int>")
    )
    missing = F.array_sort(F.array_except(expected, F.coalesce(F.col("seen"), F.array().cast("array<int>"))))
    return win.select(
        "account_number",
        "start_text",
        "end_text",
        "total_pages",
        "pages_loaded",
        missing.alias("missing_pages"),
        ((F.size(missing) == 0) & F.col("total_pages").isNotNull()).alias("complete"),
    )


STATUS_COLUMNS = ["transaction_status", "transaction_updated_date", "amount", "currency"]
STATUS_ORDER = ["updated_text", "transaction_status", "amount_text"]


def status_observations(raw: DataFrame) -> DataFrame:
    """What each load said of each transaction's status: one row per transaction and load time."""
    v = transaction_versions(raw).where(F.col("transaction_id").isNotNull() & F.col("loaded_ts").isNotNull())
    seen = v.select(
        "transaction_id",
        "loaded_ts",
        "updated_text",
        F.col("status").alias("transaction_status"),
        "amount_text",
        F.substring("updated_text", 1, 10).try_cast("date").alias("transaction_updated_date"),
        "amount",
        "currency",
    )
    return latest_per_key(seen, ["transaction_id", "loaded_ts"], STATUS_ORDER)


def transaction_status_history_frame(raw: DataFrame) -> DataFrame:
    """Type-2 history of each transaction's status, updated date, amount and currency,
    replayed over load times in ascending order."""
    versions = replay_versions(status_observations(raw), ["transaction_id"], "loaded_ts", STATUS_COLUMNS)
    return versions.select("transaction_id", *STATUS_COLUMNS, "valid_from", "valid_to")


def transaction_status_history(spark: SparkSession, data_dir: str, table: str = "transaction_status_history", base: str | None = None) -> DataFrame:
    """Write the transaction status history as a new version and repoint readers."""
    return store.write_version(transaction_status_history_frame(_payments_raw(spark, data_dir)), table, base)


def payment_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of status changes between consecutive versions of each transaction."""
    h = transaction_status_history_frame(_payments_raw(spark, data_dir))
    w = Window.partitionBy("transaction_id").orderBy("valid_from")
    steps = h.select(
        "transaction_id",
        F.lag("transaction_status").over(w).alias("from_status"),
        F.col("transaction_status").alias("to_status"),
        (F.row_number().over(w) > 1).alias("has_prev"),
    ).where(F.col("has_prev") & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return steps.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("transaction_id").alias("transactions")
    )


def payment_initiation_offset_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose written initiation date differs from their UTC date, per offset."""
    t = latest_frame(_payments_raw(spark, data_dir))
    readable = t.where(offset_instant("initiation_text").isNotNull())
    return readable.groupBy(F.substring("initiation_text", 20, 5).alias("offset")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.to_date(offset_instant("initiation_text")) != F.col("initiated_on")).alias("shifted"),
    )


def account_activity_top(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Accounts ranked by settled transactions per month; the ``top`` of each month."""
    t = latest_frame(_payments_raw(spark, data_dir)).where(
        (F.col("status") == "S") & F.col("account").isNotNull() & F.col("initiated_on").isNotNull()
    )
    counts = t.groupBy(F.trunc("initiated_on", "month").alias("month"), "account").agg(
        F.count(F.lit(1)).alias("transactions")
    )
    w = Window.partitionBy("month").orderBy(F.col("transactions").desc(), F.col("account").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("month", "rank", "account", "transactions")


# ---------------------------------------------------------------- staged payment models


def payment_pages(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return staging.payment_pages(_payments_raw(spark, data_dir), as_of)


def payment_details(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return staging.payment_details(_payments_raw(spark, data_dir), as_of)


def payment_info(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return staging.payment_info(_payments_raw(spark, data_dir), as_of)


def load_audit_stamp(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Payment pages stamped with one load time per run (the run start when ``as_of`` is None)."""
    pages = staging.payment_pages(_payments_raw(spark, data_dir), as_of)
    return pages.select("uid", "account_number", "start_date", "page", "_loaded_at")


def json_date_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's initiation text and the date written in it (offset not applied)."""
    v = transaction_versions(_payments_raw(spark, data_dir))
    return v.select("transaction_id", "initiation_text", F.col("initiated_on").alias("initiation_date"))


def json_int_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paging fields of every page as integers; a non-integer fails the query."""
    raw = _payments_raw(spark, data_dir).where(F.col("value").isNotNull())
    doc = raw.select("_loaded_at", parse_payload("value").alias("doc"))
    return doc.select(
        "_loaded_at",
        json_text("doc", "page").cast("int").alias("page"),
        json_text("doc", "total_items").cast("int").alias("total_items"),
        json_text("doc", "total_pages").cast("int").alias("total_pages"),
    )
