"""Prices as they were known at a time, for back-tests that never look ahead.

A bar is *known* from its first load with a close on, until a later load takes the close away.
Nearly all of these spans have no end. The latest bar known at a time is then a running
maximum over the spans' beginnings, and only the few spans with an end are matched by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.plans.bars import BAR_KEYS, latest_bars, raw_downloads
from feedforge.plans.news import occurrences_frame, trimmed_name
from feedforge.session import configure
from feedforge.sources.tables import read_table


def running_max(events: DataFrame, probes: DataFrame) -> DataFrame:
    """``probes`` ``(ticker, at)`` with ``value``, the largest value of the ticker's ``events`` ``(ticker, at, value)``
    at or before each.

    The maximum runs within months, and the months' own maxima are carried over, so one ticker's
    events are never sorted in one piece.
    """
    month = F.trunc("at", "month").alias("month")
    rows = events.groupBy("ticker", "at").agg(F.max("value").alias("value")).withColumn("probe", F.lit(False))
    rows = rows.unionByName(probes.select("ticker", "at", F.lit(None).cast(rows.schema["value"].dataType).alias("value"), F.lit(True).alias("probe")))
    rows = rows.select("*", month)
    until = Window.partitionBy("ticker", "month").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = rows.withColumn("within", F.max("value").over(until)).where("probe")
    earlier = Window.partitionBy("ticker").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = rows.groupBy("ticker", "month").agg(F.max("value").alias("value")).withColumn("carried", F.max("value").over(earlier))
    return within.join(months.select("ticker", "month", "carried"), ["ticker", "month"]).select("ticker", "at", F.greatest("within", "carried").alias("value"))


def covering_max(spans: DataFrame, probes: DataFrame) -> DataFrame:
    """``(ticker, at, value)``: the largest value of the ticker's ``spans`` ``(ticker, start, end, value)`` that contain
    each probe (end exclusive). Probes in no span are left out.

    Time is cut into bins of a second and its doubles. A span lies in the one or two bins that
    are just as wide as itself, and a probe looks into one bin of each width in use.
    """
    seconds = F.unix_seconds(F.col("end").cast("timestamp")) - F.unix_seconds(F.col("start").cast("timestamp")) + 1
    sized = spans.withColumn("width", F.ceil(F.log2(seconds)).cast("int"))
    widths = [r["width"] for r in sized.select("width").distinct().collect()]  # at most 64 doublings

    def bin_of(column: str):
        return F.expr(f"shiftright(unix_seconds(CAST({column} AS TIMESTAMP)), width)")

    binned = sized.select("*", F.explode(F.array_distinct(F.array(bin_of("start"), bin_of("end")))).alias("bin"))
    asked = probes.select("ticker", "at", F.explode(F.array(*map(F.lit, widths)).cast("array<int>")).alias("width"))
    met = asked.withColumn("bin", bin_of("at")).join(binned, ["ticker", "width", "bin"]).where("start <= at AND at < end")
    return met.groupBy("ticker", "at").agg(F.max("value").alias("value"))


def latest_known_bars(downloads: DataFrame, probes: DataFrame) -> DataFrame:
    """``probes`` ``(ticker, at)`` with the latest bar that has a close, as ``downloads`` until then gave it:
    bar_time, close and bar_loaded_at. Probes without one are left out."""
    seen = latest_bars(downloads, per_load=True).select(F.col("_ticker").alias("ticker"), "datetime", "loaded_ts", "close")
    loads = Window.partitionBy("ticker", "datetime").orderBy("loaded_ts")
    has_close = F.col("close").isNotNull()
    turns = seen.withColumn("turned", ~has_close.eqNullSafe(F.lag(has_close).over(loads))).where("turned")
    spans = turns.withColumn("end", F.lead("loaded_ts").over(loads)).where(has_close)
    spans = spans.select("ticker", F.col("loaded_ts").alias("start"), "end", F.col("datetime").alias("value")).checkpoint()

    lasting = running_max(spans.where("end IS NULL").select("ticker", F.col("start").alias("at"), "value"), probes)
    ended = covering_max(spans.where("end IS NOT NULL"), probes)
    latest = lasting.unionByName(ended).groupBy("ticker", "at").agg(F.max("value").alias("datetime"))
    versions = latest.join(seen, ["ticker", "datetime"]).where("loaded_ts <= at")
    known = versions.groupBy("ticker", "at", "datetime").agg(F.max(F.struct("loaded_ts", "close")).alias("v"))
    return known.select("ticker", "at", F.col("datetime").alias("bar_time"), "v.close", F.col("v.loaded_ts").alias("bar_loaded_at"))


def history_as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article and ticker of its company, with the latest price known when the article was first
    loaded for that company. The price columns are NULL if no bar of the ticker was known."""
    configure(spark)
    seen = occurrences_frame(read_table(spark, data_dir, "news_raw")).where("link IS NOT NULL AND company IS NOT NULL AND loaded_ts IS NOT NULL")
    first = seen.groupBy("link", trimmed_name("company").alias("match")).agg(F.min("loaded_ts").alias("known_at"))
    tickers = read_table(spark, data_dir, "tickers").where("news_query IS NOT NULL").select("ticker", trimmed_name("news_query").alias("match"))
    articles = first.join(tickers, "match").select("link", "ticker", "known_at").checkpoint()
    probes = articles.select("ticker", F.col("known_at").alias("at")).distinct()
    known = latest_known_bars(raw_downloads(read_table(spark, data_dir, "bar_raw")), probes).withColumnRenamed("at", "known_at")
    return articles.join(known, ["ticker", "known_at"], "left").select("link", "ticker", "known_at", "bar_time", "close", "bar_loaded_at")
