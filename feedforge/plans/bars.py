"""Jobs over the raw bar table: staged bars, current bars and daily analytics.

Every job takes the Spark session and the data folder holding the raw tables. Daily
analytics work on the current hourly bars rolled up to one row per ticker and day, so
their windows run over calendar days per ticker (bounded by the calendar), never over
raw rows, and a hot ticker costs no more than any other in those stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.functions.json import parse_payload, surrogate_key
from feedforge.functions.time import loaded_timestamp, micros_between
from feedforge.operators.flatten import BAR_KEYS as BAR_KEYS_IN_JSON
from feedforge.operators.flatten import (
    BAR_VALUE_COLUMNS,
    PRICE_VOLUME_COLUMNS,
    all_null,
    bar_record_text,
    bar_records,
)
from feedforge.operators.latest import latest_per_key
from feedforge.plans import staging
from feedforge.session import DEFAULT_AS_OF, as_of_literal, configure
from feedforge.sources import store
from feedforge.sources.tables import read_table

# The seven hourly slots of a trading day, as bar times.
TRADING_SLOTS = ["09:30:00", "10:30:00", "11:30:00", "12:30:00", "13:30:00", "14:30:00", "15:30:00"]


def _bars_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(configure(spark), data_dir, "bar_raw")


# ---------------------------------------------------------------- staged and current bars


def price_bars(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Typed hourly bars from every raw bar download (see ``plans.staging.price_bars``)."""
    return staging.price_bars(_bars_raw(spark, data_dir), as_of)


BAR_KEYS = ["_ticker", "datetime"]

# A current bar, with the download that it comes from and its place there.
BAR_STATE_COLUMNS = [*BAR_KEYS, *BAR_VALUE_COLUMNS, "loaded_ts", "text_hash", "pos"]


def raw_downloads(raw: DataFrame) -> DataFrame:
    """``(value, _ticker, loaded_ts)`` of the raw rows that have all three."""
    return raw.select("value", "_ticker", loaded_timestamp("_loaded_at").alias("loaded_ts")).dropna()


def downloaded_bars(downloads: DataFrame, *texts: str) -> DataFrame:
    """The dated, non-empty bars of ``downloads``, with the columns ``texts`` of their download."""
    parsed = downloads.select(
        "_ticker", "loaded_ts", F.xxhash64("value").alias("text_hash"), *texts,
        F.posexplode(parse_payload("value").cast(staging.BAR_RECORD_TYPE)).alias("pos", "r"),
    )
    typed = parsed.select("_ticker", *[F.col("r")[k].alias(v) for k, v in BAR_KEYS_IN_JSON.items()], "loaded_ts", "text_hash", "pos", *texts)
    return typed.where(F.col("datetime").isNotNull() & ~all_null(PRICE_VOLUME_COLUMNS))


def latest_bars(downloads: DataFrame, bars: DataFrame | None = None, per_load: bool = False) -> DataFrame:
    """One row per ticker and bar time: the latest load's bar, ties by larger payload text, then by the
    record that appears last in it.

    The choice is among ``bars``, by default all of ``downloads``. Bars travel with a hash of their payload.
    The texts themselves are compared only where two payloads of one load time have a bar in
    common, and only those are read again. With ``per_load`` each load time keeps a row of its own.
    """
    keys = [*BAR_KEYS, "loaded_ts"] if per_load else BAR_KEYS
    candidates = downloaded_bars(downloads) if bars is None else bars
    others = [c for c in BAR_STATE_COLUMNS if c not in keys]
    newest = F.max(F.struct("loaded_ts", "text_hash", "pos", *BAR_VALUE_COLUMNS))
    # The smallest hash among the bars of the latest load tells whether it has several payloads.
    least = F.min(F.struct((-F.unix_micros(F.col("loaded_ts").cast("timestamp"))).alias("age"), "text_hash"))
    best = candidates.groupBy(*keys).agg(newest.alias("w"), least["text_hash"].alias("least"))
    best = best.select(*keys, *[F.col("w")[c].alias(c) for c in others], (F.col("w.text_hash") != F.col("least")).alias("tied")).checkpoint()
    best = best.select(*BAR_STATE_COLUMNS, "tied")
    tied = best.where("tied").select(*BAR_KEYS, "loaded_ts")
    if tied.isEmpty():
        return best.drop("tied")
    loads = tied.select("_ticker", "loaded_ts").distinct()
    texts = downloaded_bars(downloads.join(loads, ["_ticker", "loaded_ts"], "left_semi"), "value")
    decided = latest_per_key(texts.join(tied, [*BAR_KEYS, "loaded_ts"], "left_semi"), keys, ["value", "pos"] if per_load else ["loaded_ts", "value", "pos"])
    return best.where("not tied").drop("tied").unionByName(decided.select(*BAR_STATE_COLUMNS))


def current_bars_frame(raw: DataFrame) -> DataFrame:
    """One current row per ticker and bar time (see :func:`latest_bars`)."""
    return latest_bars(raw_downloads(raw)).select(*BAR_KEYS, *BAR_VALUE_COLUMNS, F.col("loaded_ts").alias("loaded_at"))


def current_bars(spark: SparkSession, data_dir: str, table: str = "current_bars", base: str | None = None) -> DataFrame:
    """Build the current-bars table keyed by ticker and hour from all rows of the raw bar table.

    The result is a new version of the table. To merge new downloads into a stored table instead,
    see :func:`feedforge.plans.merges.merge_bars`.
    """
    return store.write_version(current_bars_frame(_bars_raw(spark, data_dir)), table, base)


# ---------------------------------------------------------------- daily analytics


def daily_rollup_frame(current: DataFrame) -> DataFrame:
    """Daily open, high, low, close, volume, bar count and dividends per ticker and day."""
    ds = F.to_date("datetime")
    open_first = F.min(F.when(F.col("open").isNotNull(), F.struct("datetime", "open")))
    close_last = F.max(F.when(F.col("close").isNotNull(), F.struct("datetime", "close")))
    out = current.groupBy("_ticker", ds.alias("ds")).agg(
        open_first["open"].alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        close_last["close"].alias("close"),
        F.sum(F.coalesce(F.col("volume"), F.lit(0).cast("decimal(38,9)"))).cast("decimal(38,9)").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
        F.sum("dividends").alias("dividends"),
    )
    return out.where(F.col("close").isNotNull())


def daily_ohlcv_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLCV per ticker from the current hourly bars."""
    return daily_rollup_frame(current_bars_frame(_bars_raw(spark, data_dir)))


def vwap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted average typical price per ticker and day."""
    cur = current_bars_frame(_bars_raw(spark, data_dir)).where(
        F.col("high").isNotNull() & F.col("low").isNotNull() & F.col("close").isNotNull()
        & (F.col("volume") > 0)
    )
    typical = (F.col("high") + F.col("low") + F.col("close")) / 3
    return cur.groupBy("_ticker", F.to_date("datetime").alias("ds")).agg(
        (F.sum(typical * F.col("volume").cast("double")) / F.sum(F.col("volume").cast("double"))).alias("vwap"),
        F.sum("volume").cast("decimal(38,9)").alias("volume"),
    )


def moving_average_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-day simple moving average of the daily close over the days with data."""
    days = daily_ohlcv_rollup(spark, data_dir)
    w = Window.partitionBy("_ticker").orderBy("ds").rowsBetween(-19, 0)
    return days.select(
        "_ticker",
        "ds",
        "close",
        F.avg("close").over(w).alias("sma_20"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_days"),
    )


def with_returns(days: DataFrame) -> DataFrame:
    """Daily rows with the previous day that has data, its close, and the return since then."""
    w = Window.partitionBy("_ticker").orderBy("ds")
    out = days.withColumns({"prev_ds": F.lag("ds").over(w), "prev_close": F.lag("close").over(w)})
    return out.withColumn("ret", F.when(F.col("prev_close") != 0, F.col("close") / F.col("prev_close") - 1))


def ticker_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close return between consecutive days with data."""
    days = with_returns(daily_ohlcv_rollup(spark, data_dir)).where(F.col("prev_ds").isNotNull())
    return days.select("_ticker", "ds", "prev_ds", "close", "prev_close", "ret")


def bar_volume_anomalies(spark: SparkSession, data_dir: str, window_days: int = 20, min_days: int = 10, z_limit: float = 3.0) -> DataFrame:
    """Days whose volume is more than ``z_limit`` standard deviations above the ticker's
    trailing ``window_days`` days (the day itself excluded)."""
    days = daily_ohlcv_rollup(spark, data_dir)
    w = Window.partitionBy("_ticker").orderBy("ds").rowsBetween(-window_days, -1)
    vol = F.col("volume").cast("double")
    stats = days.select(
        "_ticker",
        "ds",
        "volume",
        F.count(F.lit(1)).over(w).alias("n_prev"),
        F.avg(vol).over(w).alias("mean_volume"),
        F.stddev_samp(vol).over(w).alias("stdev_volume"),
    )
    stats = stats.where((F.col("n_prev") >= min_days) & (F.col("stdev_volume") > 0))
    stats = stats.withColumn(
        "z", (F.col("volume").cast("double") - F.col("mean_volume")) / F.col("stdev_volume")
    )
    return stats.where(F.col("z") > z_limit).select(
        "_ticker", "ds", "volume", "mean_volume", "stdev_volume", "z"
    )


def top_volume_tickers_monthly(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` tickers by traded volume in each calendar month."""
    days = daily_ohlcv_rollup(spark, data_dir)
    monthly = days.groupBy(F.trunc("ds", "month").alias("month"), "_ticker").agg(
        F.sum("volume").cast("decimal(38,9)").alias("volume")
    )
    w = Window.partitionBy("month").orderBy(F.col("volume").desc(), F.col("_ticker").asc())
    ranked = monthly.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("month", "rank", "_ticker", "volume")


def corporate_actions_frame(raw: DataFrame) -> DataFrame:
    """Dividend and split events per ticker and day from every record, including the
    dividend-only records that the staged bars drop."""
    recs = bar_records(raw).where(F.col("_ticker").isNotNull() & F.col("datetime").isNotNull())
    events = recs.select(
        "_ticker",
        F.to_date("datetime").alias("ds"),
        F.explode(
            F.array(
                F.when(F.col("dividends") > 0, F.struct(F.lit("dividend").alias("kind"), F.col("dividends").alias("amount"))),
                F.when(
                    F.col("stock_splits") > 0,
                    F.struct(F.lit("split").alias("kind"), F.col("stock_splits").cast("double").alias("amount")),
                ),
            )
        ).alias("e"),
    ).where(F.col("e").isNotNull())
    return events.groupBy("_ticker", "ds", F.col("e.kind").alias("kind"), F.col("e.amount").alias("amount")).agg(
        F.count(F.lit(1)).alias("records")
    )


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dividend and stock-split events per ticker and day."""
    return corporate_actions_frame(_bars_raw(spark, data_dir))


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closes divided by the product of all later split ratios of the ticker."""
    raw = _bars_raw(spark, data_dir)
    days = daily_rollup_frame(current_bars_frame(raw))
    splits = corporate_actions_frame(raw).where(F.col("kind") == "split")
    # Split rows sort before day rows of the same date, so "following" is strictly later.
    marks = days.select(
        "_ticker", "ds", F.lit(1).alias("k"), "close", "volume", F.lit(None).cast("double").alias("ratio")
    ).unionByName(
        splits.select(
            "_ticker", "ds", F.lit(0).alias("k"), F.lit(None).cast("double").alias("close"),
            F.lit(None).cast("decimal(38,9)").alias("volume"), F.col("amount").alias("ratio"),
        )
    )
    w = Window.partitionBy("_ticker").orderBy("ds", "k").rowsBetween(1, Window.unboundedFollowing)
    out = marks.withColumn("factor", F.coalesce(F.product("ratio").over(w), F.lit(1.0))).where(F.col("k") == 1)
    return out.select(
        "_ticker",
        "ds",
        "close",
        "factor",
        (F.col("close") / F.col("factor")).alias("adj_close"),
        (F.col("volume").cast("double") * F.col("factor")).alias("adj_volume"),
    )


# Rules of bar sanity, as (reason, condition); NULL fields never break a rule.
def _sanity_rules():
    o, h, l, c = (F.col(x) for x in ("open", "high", "low", "close"))
    return [
        ("high_below_low", h < l),
        ("open_outside_range", (o > h) | (o < l)),
        ("close_outside_range", (c > h) | (c < l)),
        ("non_positive_price", (o <= 0) | (h <= 0) | (l <= 0) | (c <= 0)),
        ("negative_volume", F.col("volume") < 0),
        ("missing_time", F.col("datetime").isNull()),
    ]


def sanity_violations_frame(bars: DataFrame) -> DataFrame:
    """One row per bar and broken sanity rule."""
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in _sanity_rules()]),
        lambda x: x.isNotNull(),
    )
    return bars.select("uid", "_ticker", "datetime", F.explode(reasons).alias("reason"))


def bar_sanity_violations(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, table: str = "bar_quarantine", base: str | None = None) -> DataFrame:
    """Quarantine staged bars whose prices contradict each other or are out of range."""
    bars = price_bars(spark, data_dir, as_of)
    return store.write_version(sanity_violations_frame(bars), table, base)


def bar_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected hourly slots with no bar, for each ticker and day that has bars."""
    cur = current_bars_frame(_bars_raw(spark, data_dir)).select("_ticker", "datetime")
    days = cur.select("_ticker", F.to_date("datetime").alias("ds")).distinct()
    slots = days.select(
        "_ticker",
        "ds",
        F.explode(
            F.array(*[F.concat_ws(" ", F.col("ds").cast("string"), F.lit(s)).cast("timestamp_ntz") for s in TRADING_SLOTS])
        ).alias("missing_slot"),
    )
    return slots.join(
        cur.withColumnRenamed("datetime", "missing_slot"), ["_ticker", "missing_slot"], "left_anti"
    ).select("_ticker", "ds", "missing_slot")


def volume_quantiles_by_ticker(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 95th percentile of hourly volume per ticker.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches,
    so it needs no sort of a ticker's bars; with ``accuracy`` 10000 the rank error is at
    most n/10000.
    """
    cur = current_bars_frame(_bars_raw(spark, data_dir)).where(F.col("volume").isNotNull())
    q = F.percentile_approx(F.col("volume").cast("double"), [0.5, 0.95], accuracy)
    return cur.groupBy("_ticker").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "_ticker", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def all_null_bar_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: records, kept, dropped (all six price and volume fields NULL) and the
    dropped records that carry a dividend."""
    recs = bar_records(_bars_raw(spark, data_dir))
    empty = all_null(PRICE_VOLUME_COLUMNS)
    return recs.groupBy("_ticker").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~empty).alias("kept"),
        F.count_if(empty).alias("dropped"),
        F.count_if(empty & F.col("dividends").isNotNull() & (F.col("dividends") != 0)).alias("dividend_only"),
    )


def bar_record_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar record keys projected to snake-case text columns, no typing or filtering."""
    return bar_record_text(_bars_raw(spark, data_dir))


def whole_row_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed, non-empty bar records with their download uid and ticker."""
    recs = bar_records(_bars_raw(spark, data_dir)).where(~all_null(PRICE_VOLUME_COLUMNS))
    return recs.select("uid", "datetime", *BAR_VALUE_COLUMNS, "_ticker").distinct()


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar downloads loaded more than a day after the last trading day they cover."""
    raw = _bars_raw(spark, data_dir).where(
        F.col("value").isNotNull() & F.col("_ticker").isNotNull() & loaded_timestamp("_loaded_at").isNotNull()
    )
    times = parse_payload("value").cast("ARRAY<STRUCT<Datetime: TIMESTAMP_NTZ>>")
    per_row = raw.select(
        "_ticker",
        F.to_date(loaded_timestamp("_loaded_at")).alias("load_day"),
        F.array_max(F.transform(times, lambda r: F.to_date(r["Datetime"]))).alias("last_day"),
    ).where(F.col("last_day").isNotNull())
    per_row = per_row.withColumn("lag_days", F.datediff("load_day", "last_day"))
    return per_row.groupBy("_ticker", F.trunc("last_day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("downloads"),
        F.count_if(F.col("lag_days") > 1).alias("late"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


def load_time_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct load-time text with its timestamp reading and row count."""
    raw = _bars_raw(spark, data_dir).where(F.col("_loaded_at").isNotNull())
    return raw.groupBy(F.col("_loaded_at").alias("loaded_text")).agg(F.count(F.lit(1)).alias("rows")).select(
        "loaded_text", loaded_timestamp("loaded_text").alias("loaded_at"), "rows"
    )


def surrogate_key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot key of each distinct (value, ticker) pair of the raw bar table."""
    raw = _bars_raw(spark, data_dir)
    return raw.groupBy("value", "_ticker").agg(F.count(F.lit(1)).alias("rows")).select(
        "value", "_ticker", surrogate_key("value", "_ticker").alias("uid"), "rows"
    )


def pack_records(bars: DataFrame) -> DataFrame:
    """Serialise bars into one JSON array payload per ticker and day, keeping NULL fields
    as JSON null and bar times as ISO text, records ordered by time then values."""
    rec = F.struct(
        F.date_format("datetime", "yyyy-MM-dd'T'HH:mm:ss").alias("Datetime"),
        F.col("open").alias("Open"),
        F.col("high").alias("High"),
        F.col("low").alias("Low"),
        F.col("close").alias("Close"),
        F.col("adj_close").alias("Adj Close"),
        F.col("volume").cast("double").alias("Volume"),
        F.col("dividends").alias("Dividends"),
        F.col("stock_splits").cast("double").alias("Stock Splits"),
    )
    grouped = bars.groupBy(F.col("_ticker").alias("ticker"), F.to_date("datetime").alias("ds")).agg(
        F.count(F.lit(1)).alias("n_bars"), F.sort_array(F.collect_list(rec)).alias("recs")
    )
    return grouped.select("ticker", "ds", "n_bars", F.to_json("recs", {"ignoreNullFields": "false"}).alias("payload"))


def bar_record_packing(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged bars packed back into one vendor-style payload per ticker and day."""
    bars = price_bars(spark, data_dir, as_of).where(F.col("_ticker").isNotNull() & F.col("datetime").isNotNull())
    return pack_records(bars.select("_ticker", "datetime", *BAR_VALUE_COLUMNS).distinct())


def freshness_by_entity(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, warn_after_hours: int = 24) -> DataFrame:
    """Per ticker: latest bar load time, its age in hours and a pass/warn status."""
    configure(spark)
    tickers = read_table(spark, data_dir, "tickers").select("ticker")
    last = _bars_raw(spark, data_dir).where(F.col("_ticker").isNotNull()).groupBy(F.col("_ticker").alias("ticker")).agg(
        F.max(loaded_timestamp("_loaded_at")).alias("max_loaded_at")
    )
    out = tickers.join(last, "ticker", "left")
    as_of_ts = F.lit(as_of_literal(as_of)).cast("timestamp_ntz")
    age = micros_between("max_loaded_at", as_of_ts) / F.lit(3_600_000_000.0)
    return out.select(
        "ticker",
        "max_loaded_at",
        age.alias("age_hours"),
        F.when(age.isNotNull() & (age <= warn_after_hours), "pass").otherwise("warn").alias("status"),
    )


def ticker_coverage_calendar(spark: SparkSession, data_dir: str, start: str = "2019-01-01", end: str = "2022-12-30") -> DataFrame:
    """Scheduled days per ticker against the days that have current bars."""
    from feedforge.plans.landing import request_window_frame

    configure(spark)
    expected = request_window_frame(read_table(spark, data_dir, "tickers"), start, end).select(
        F.col("entity").alias("ticker"), "ds"
    )
    covered = current_bars_frame(_bars_raw(spark, data_dir)).select(
        F.col("_ticker").alias("ticker"), F.to_date("datetime").alias("ds")
    ).distinct().withColumn("covered", F.lit(1))
    per_ticker = expected.join(covered, ["ticker", "ds"], "left").groupBy("ticker").agg(
        F.count(F.lit(1)).alias("expected_days"), F.count("covered").alias("covered_days")
    )
    tickers = read_table(spark, data_dir, "tickers").select("ticker")
    out = tickers.join(per_ticker, "ticker", "left").select(
        "ticker",
        F.coalesce("expected_days", F.lit(0)).alias("expected_days"),
        F.coalesce("covered_days", F.lit(0)).alias("covered_days"),
    )
    return out.select(
        "ticker",
        "expected_days",
        "covered_days",
        (F.col("expected_days") - F.col("covered_days")).alias("missing_days"),
        F.when(F.col("expected_days") > 0, F.col("covered_days") / F.col("expected_days")).alias("coverage"),
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating
# what some of the jobs above return; the tests compare the Spark jobs with them.

LOAD_TIME_CAST_SQL = r"""
SELECT _loaded_at AS loaded_text,
       CASE WHEN regexp_full_match(_loaded_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN TRY_CAST(_loaded_at AS TIMESTAMP) END AS loaded_at,
       count(*) AS "rows"
FROM bar_raw
WHERE _loaded_at IS NOT NULL
GROUP BY _loaded_at
"""

SURROGATE_KEY_HASH_SQL = r"""
SELECT value, _ticker, md5(coalesce(value, '') || '-' || coalesce(_ticker, '')) AS uid, count(*) AS "rows"
FROM bar_raw
GROUP BY value, _ticker
"""

FRESHNESS_BY_ENTITY_SQL = r"""
WITH last AS (
    SELECT _ticker,
           max(CASE WHEN regexp_full_match(_loaded_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                    THEN TRY_CAST(_loaded_at AS TIMESTAMP) END) AS max_loaded_at
    FROM bar_raw GROUP BY _ticker
)
SELECT t.ticker, l.max_loaded_at,
       (epoch_us(TIMESTAMP '2023-03-01 00:00:00') - epoch_us(l.max_loaded_at)) / 3600000000.0 AS age_hours,
       CASE WHEN (epoch_us(TIMESTAMP '2023-03-01 00:00:00') - epoch_us(l.max_loaded_at)) / 3600000000.0 <= 24
            THEN 'pass' ELSE 'warn' END AS status
FROM tickers t LEFT JOIN last l ON l._ticker = t.ticker
"""
