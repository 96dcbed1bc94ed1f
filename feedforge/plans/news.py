"""Jobs over the raw news table: articles, mentions, sources, duplicates and reactions.

An *occurrence* is one entry of one news response. Responses are parsed once; each
occurrence carries its response uid, the searched company (``feed.title_detail.value``)
and the response's load time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.functions.json import json_field, json_subtree, json_text, parse_payload, payload_uid
from feedforge.functions.text import normalize_title
from feedforge.functions.time import loaded_timestamp, micros_between, rfc822_timestamp
from feedforge.operators.similarity import shingle_sets, similar_groups, similar_pairs
from feedforge.plans import staging
from feedforge.plans.bars import current_bars_frame
from feedforge.session import DEFAULT_AS_OF, configure
from feedforge.sources import store
from feedforge.sources.tables import read_table


def _news_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(configure(spark), data_dir, "news_raw")


def occurrences_frame(raw: DataFrame) -> DataFrame:
    """One row per entry of every non-null news response, with link, title, published text,
    published_at (UTC, NULL if unreadable), summary, source, company, uid and loaded_ts."""
    parsed = raw.where(F.col("value").isNotNull()).select(
        loaded_timestamp("_loaded_at").alias("loaded_ts"), parse_payload("value").alias("doc")
    )
    keyed = parsed.select(
        "doc",
        "loaded_ts",
        payload_uid("doc").alias("uid"),
        json_text("doc", "feed", "title_detail", "value").alias("company"),
    )
    entries = keyed.select(
        "uid", "company", "loaded_ts", F.explode(json_field("doc", "entries").cast("array<variant>")).alias("e")
    )
    return entries.select(
        "uid",
        "company",
        "loaded_ts",
        json_text("e", "link").alias("link"),
        json_text("e", "title").alias("title"),
        json_text("e", "published").alias("published"),
        rfc822_timestamp(json_text("e", "published")).alias("published_at"),
        json_text("e", "summary").alias("summary"),
        json_text("e", "source", "title").alias("source_title"),
    )


def article_frame(raw: DataFrame, *texts: str) -> DataFrame:
    """One row per distinct link with the fields of its latest occurrence (ties: larger
    title), first and last load, and how many responses and companies carried it. Long
    columns such as summary are carried along only if named in ``texts``."""
    occ = occurrences_frame(raw).where(F.col("link").isNotNull())
    latest = F.max(F.struct("loaded_ts", "title", "published_at", "source_title", *texts))
    return occ.groupBy("link").agg(
        latest.alias("w"),
        F.min("loaded_ts").alias("first_loaded_at"),
        F.max("loaded_ts").alias("last_loaded_at"),
        F.count_distinct("uid").alias("responses"),
        F.count_distinct("company").alias("companies"),
        F.count(F.lit(1)).alias("occurrences"),
    ).select(
        "link",
        F.col("w.title").alias("title"),
        F.col("w.published_at").alias("published_at"),
        "first_loaded_at",
        "last_loaded_at",
        "responses",
        "companies",
        "occurrences",
        F.col("w.source_title").alias("source_title"),
        *[F.col("w")[t].alias(t) for t in texts],
    )


ARTICLE_COLUMNS = [
    "link", "title", "published_at", "first_loaded_at", "last_loaded_at", "responses", "companies", "occurrences",
]


def news_article_dedup(spark: SparkSession, data_dir: str, table: str = "news_articles", base: str | None = None) -> DataFrame:
    """Merge the distinct articles of all news responses into an articles table keyed by link."""
    articles = article_frame(_news_raw(spark, data_dir)).select(*ARTICLE_COLUMNS)
    return store.write_version(articles, table, base)


def news_daily_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct articles per searched company and UTC publication day."""
    occ = occurrences_frame(_news_raw(spark, data_dir)).where(
        F.col("link").isNotNull() & F.col("published_at").isNotNull()
    )
    return occ.groupBy("company", F.to_date("published_at").alias("ds")).agg(
        F.count_distinct("link").alias("articles")
    )


def news_top_sources(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` sources by distinct articles in each month of publication."""
    arts = article_frame(_news_raw(spark, data_dir)).where(
        F.col("published_at").isNotNull() & F.col("source_title").isNotNull()
    )
    counts = arts.groupBy(F.trunc("published_at", "month").alias("month"), "source_title").agg(
        F.count(F.lit(1)).alias("articles")
    )
    w = Window.partitionBy("month").orderBy(F.col("articles").desc(), F.col("source_title").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("month", "rank", "source_title", "articles")


def news_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct articles per source, searched company and month of publication (UTC), from all
    occurrences. Source and company count as written; occurrences without either are left out."""
    known = ["link", "published_at", "source_title", "company"]
    occ = occurrences_frame(_news_raw(spark, data_dir)).dropna(subset=known)
    month = F.trunc("published_at", "month").alias("month")
    return occ.groupBy("source_title", "company", month).agg(F.count_distinct("link").alias("articles"))


def news_company_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of searched companies sharing articles, with the number of shared links."""
    occ = occurrences_frame(_news_raw(spark, data_dir))
    pairs = occ.where(F.col("link").isNotNull()).select("link", F.trim("company").alias("company")).where(
        F.col("company").isNotNull()
    ).distinct()
    a, b = pairs.alias("a"), pairs.alias("b")
    joined = a.join(b, "link").where(F.col("a.company") < F.col("b.company"))
    return joined.groupBy(F.col("a.company").alias("company_a"), F.col("b.company").alias("company_b")).agg(
        F.count_distinct("link").alias("shared")
    )


def news_title_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised titles carried by two or more distinct links."""
    occ = occurrences_frame(_news_raw(spark, data_dir)).where(
        F.col("link").isNotNull() & F.col("title").isNotNull()
    )
    # Normalise each distinct title once, not once per occurrence.
    titles = occ.select("title", "link").distinct()
    norm = titles.select("title").distinct().withColumn("norm_title", normalize_title("title"))
    joined = titles.join(norm, "title").where(F.col("norm_title") != "")
    out = joined.groupBy("norm_title").agg(
        F.count_distinct("link").alias("links"), F.count_distinct("title").alias("variants")
    )
    return out.where(F.col("links") >= 2)


def news_near_duplicate_summaries(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of different articles whose summaries have word 3-shingle Jaccard >= threshold."""
    arts = article_frame(_news_raw(spark, data_dir), "summary").where(F.col("summary").isNotNull())
    sets = shingle_sets(arts, "link", "summary", k=3)
    pairs = similar_pairs(sets, threshold=threshold)
    return pairs.select(F.col("id_a").alias("link_a"), F.col("id_b").alias("link_b"), "similarity")


def news_story_groups(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Each article with its story: all articles that chains of nearly equal summaries connect.

    ``story_id`` is the story's smallest link and ``articles`` their number. Articles without a summary
    of at least three words are stories of their own.
    """
    arts = article_frame(_news_raw(spark, data_dir), "summary").select("link", "summary").checkpoint()
    grouped = similar_groups(shingle_sets(arts, "link", "summary", k=3), threshold)
    stories = arts.select("link").join(grouped.withColumnRenamed("id", "link"), "link", "left").withColumn("group", F.coalesce("group", "link"))
    sizes = stories.groupBy("group").agg(F.min("link").alias("story_id"), F.count(F.lit(1)).alias("articles"))
    return stories.join(sizes, "group").select("link", "story_id", "articles")


def approx_distinct_articles_daily(spark: SparkSession, data_dir: str, log2_entries: int = 14) -> DataFrame:
    """Approximate distinct links per UTC publication day.

    Each day is a theta sketch of up to ``2 ** log2_entries`` hashes: exact while a day has fewer
    links than that, and within about one percent beyond.
    """
    occ = occurrences_frame(_news_raw(spark, data_dir)).where(
        F.col("link").isNotNull() & F.col("published_at").isNotNull()
    ).select(F.to_date("published_at").alias("ds"), "link")
    sketches = occ.groupBy("ds").agg(F.theta_sketch_agg("link", log2_entries).alias("links"))
    return sketches.select("ds", F.theta_sketch_estimate("links").cast("bigint").alias("approx_articles"))


def news_load_latency(spark: SparkSession, data_dir: str, late_hours: float = 48.0) -> DataFrame:
    """Hours from publication to first load, per month of publication."""
    arts = article_frame(_news_raw(spark, data_dir)).where(
        F.col("published_at").isNotNull() & F.col("first_loaded_at").isNotNull()
    )
    lag = micros_between("published_at", "first_loaded_at") / F.lit(3_600_000_000.0)
    arts = arts.withColumn("lag_hours", lag)
    return arts.groupBy(F.trunc("published_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("articles"),
        F.avg("lag_hours").alias("mean_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"),
        F.count_if(F.col("lag_hours") > late_hours).alias("late_articles"),
    )


def trimmed_name(column: str) -> Column:
    """A company name for comparison: without surrounding white space, in lower case."""
    return F.lower(F.trim(column, F.lit(" \t\r\n")))


def ticker_articles(raw: DataFrame, tickers: DataFrame) -> DataFrame:
    """``(link, ticker, published_at)``: dated articles of each ticker's searched company. Names are
    compared without case and surrounding white space; an article can belong to several tickers."""

    occ = occurrences_frame(raw).where(F.col("link").isNotNull() & F.col("company").isNotNull())
    arts = article_frame(raw).where(F.col("published_at").isNotNull()).select("link", "published_at")
    companies = occ.select("link", trimmed_name("company").alias("match")).distinct()
    searched = tickers.where(F.col("news_query").isNotNull()).select("ticker", trimmed_name("news_query").alias("match"))
    return arts.join(companies, "link").join(searched, "match").select("link", "ticker", "published_at").distinct()


def news_price_reaction(spark: SparkSession, data_dir: str, horizon_days: int = 3) -> DataFrame:
    """Each article joined to the first hourly bar of its company's ticker at or after
    publication (within ``horizon_days``), with the next bar's price change.

    The as-of match is an equi-join on (ticker, day) over the publication day and the
    ``horizon_days`` days after it, so each article meets only the bars of those days and
    the work is spread by day rather than by ticker.
    """
    pairs = ticker_articles(_news_raw(spark, data_dir), read_table(spark, data_dir, "tickers"))

    bars = current_bars_frame(read_table(spark, data_dir, "bar_raw")).where(F.col("close").isNotNull())
    w = Window.partitionBy("_ticker").orderBy("datetime")
    bars = bars.select(
        F.col("_ticker").alias("ticker"),
        F.col("datetime").alias("bar_time"),
        F.col("close").alias("price"),
        F.lead("datetime").over(w).alias("next_time"),
        F.lead("close").over(w).alias("next_close"),
    ).withColumn("day", F.to_date("bar_time"))

    probe = pairs.withColumn(
        "day", F.explode(F.sequence(F.to_date("published_at"), F.date_add(F.to_date("published_at"), horizon_days)))
    )
    limit = F.col("published_at") + F.expr(f"INTERVAL {horizon_days} DAYS")
    matched = probe.join(bars, ["ticker", "day"]).where(
        (F.col("bar_time") >= F.col("published_at")) & (F.col("bar_time") <= limit)
    )
    first = matched.groupBy("link", "ticker", "published_at").agg(
        F.min(F.struct("bar_time", "price", "next_time", "next_close")).alias("b")
    )
    return first.select(
        "link",
        "ticker",
        "published_at",
        F.col("b.bar_time").alias("bar_time"),
        F.col("b.price").alias("price"),
        F.col("b.next_time").alias("next_time"),
        F.col("b.next_close").alias("next_close"),
        (F.col("b.next_close") / F.nullif(F.col("b.price"), F.lit(0)) - 1).alias("reaction"),
    )


# ---------------------------------------------------------------- staged news models


def news_payloads(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return staging.news_payloads(_news_raw(spark, data_dir), as_of)


def news_feeds(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return staging.news_feeds(_news_raw(spark, data_dir), as_of)


def news_entries(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return staging.news_entries(_news_raw(spark, data_dir), as_of)


def payload_content_uid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct news payload text with its content uid (parsed-JSON hash)."""
    raw = _news_raw(spark, data_dir).where(F.col("value").isNotNull()).select("value").distinct()
    return raw.select("value", payload_uid(parse_payload("value")).alias("uid"))


def json_array_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of each response's entries array, with uid and position."""
    parsed = _news_raw(spark, data_dir).where(F.col("value").isNotNull()).select(
        "_loaded_at", parse_payload("value").alias("doc")
    )
    keyed = parsed.select("_loaded_at", "doc", payload_uid("doc").alias("uid"))
    out = keyed.select(
        "uid", "_loaded_at", F.posexplode(json_field("doc", "entries").cast("array<variant>")).alias("pos", "e")
    )
    return out.select("uid", F.col("pos").cast("int"), F.to_json("e").alias("element"), "_loaded_at")


def json_subtree_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed and entries subtrees of every response as JSON text, one row per key."""
    parsed = _news_raw(spark, data_dir).where(F.col("value").isNotNull()).select(
        "_loaded_at", parse_payload("value").alias("doc")
    )
    return parsed.select(
        "_loaded_at",
        F.explode(
            F.array(
                F.struct(F.lit("feed").alias("key"), json_subtree("doc", "feed").alias("subtree")),
                F.struct(F.lit("entries").alias("key"), json_subtree("doc", "entries").alias("subtree")),
            )
        ).alias("r"),
    ).select("_loaded_at", "r.key", "r.subtree")


def json_text_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, link, guidislink and source of every entry as unquoted text."""
    parsed = _news_raw(spark, data_dir).where(F.col("value").isNotNull()).select(parse_payload("value").alias("doc"))
    entries = parsed.select(F.explode(json_field("doc", "entries").cast("array<variant>")).alias("e"))
    return entries.select(
        json_text("e", "title").alias("title"),
        json_text("e", "link").alias("link"),
        json_text("e", "guidislink").alias("guidislink"),
        json_text("e", "source").alias("source_text"),
    )
