"""Reporting tables that join the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.plans.bars import daily_ohlcv_rollup, with_returns
from feedforge.plans.news import ticker_articles
from feedforge.sources import store
from feedforge.sources.tables import read_table


def company_day_mart(spark: SparkSession, data_dir: str, table: str = "company_day_mart", base: str | None = None) -> DataFrame:
    """Close, volume, return and number of articles per listed ticker and day, published as a table.

    A day is kept if it has prices, news or both. Prices are NULL on days with news only (the
    return also on a ticker's first day), and ``articles`` is 0 on days with prices only.
    """
    tickers = read_table(spark, data_dir, "tickers")
    days = with_returns(daily_ohlcv_rollup(spark, data_dir)).select(F.col("_ticker").alias("ticker"), "ds", "close", "volume", "ret")
    articles = ticker_articles(read_table(spark, data_dir, "news_raw"), tickers)
    news = articles.groupBy("ticker", F.to_date("published_at").alias("ds")).agg(F.count_distinct("link").alias("articles"))
    listed = tickers.select("ticker", "company", "exchange")
    mart = days.join(news, ["ticker", "ds"], "full").join(listed, "ticker").select(
        "ticker", "ds", "company", "exchange", "close", "volume", "ret", F.coalesce("articles", F.lit(0)).alias("articles")
    )
    return store.write_version(mart, table, base)
