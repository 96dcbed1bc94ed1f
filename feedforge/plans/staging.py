"""The seven staged models, each defined once as SQL text over a raw table.

Each model flattens one raw feed table: payload text is parsed once into a variant,
fields are read from it, arrays are unnested with a generator, and every row is stamped
with one load time. The same SQL text backs the DataFrame functions below and the live
views that :func:`feedforge.sources.publish.publish_model` creates, so a view and a
rebuilt table cannot drift apart.

Placeholders: ``{docs}`` is a relation with the parsed payloads as ``doc`` (bars: and ``_ticker``),
``{loaded_at}`` the SQL of the load stamp, and ``{carried}`` further columns of that relation, which are
usually none. Models built together share payloads that are
parsed once and stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from feedforge.session import as_of_sql, configure, run_folder

# Record type of one hourly bar in a bar download. Keys match case-sensitively; the cast
# from variant accepts numeric strings ("12.5") and drops a time's offset.
BAR_RECORD_TYPE = (
    "ARRAY<STRUCT<Datetime: TIMESTAMP_NTZ, Open: DOUBLE, High: DOUBLE, Low: DOUBLE, "
    "Close: DOUBLE, `Adj Close`: DOUBLE, Volume: DECIMAL(38,9), Dividends: DOUBLE, "
    "`Stock Splits`: DECIMAL(38,9)>>"
)

PRICE_BARS_SQL = f"""
SELECT DISTINCT
    uid,
    Datetime AS datetime,
    Open AS open,
    High AS high,
    Low AS low,
    Close AS close,
    `Adj Close` AS adj_close,
    Volume AS volume,
    Dividends AS dividends,
    `Stock Splits` AS stock_splits,
    _ticker,
    {{loaded_at}} AS _loaded_at{{carried}}
FROM (
    SELECT uid, _ticker{{carried}}, inline(CAST(doc AS {BAR_RECORD_TYPE}))
    FROM (
        SELECT md5(concat_ws('-', coalesce(to_json(doc), ''), coalesce(_ticker, ''))) AS uid, _ticker, doc{{carried}}
        FROM {{docs}}
    )
)
WHERE NOT (Open IS NULL AND High IS NULL AND Low IS NULL AND Close IS NULL
           AND `Adj Close` IS NULL AND Volume IS NULL)
"""

NEWS_PAYLOADS_SQL = """
SELECT md5(coalesce(to_json(doc), '')) AS uid,
       to_json(variant_get(doc, '$.feed', 'variant')) AS feed,
       to_json(variant_get(doc, '$.entries', 'variant')) AS entries,
       {loaded_at} AS _loaded_at{carried}
FROM {docs}
"""

NEWS_FEEDS_SQL = """
SELECT md5(coalesce(to_json(doc), '')) AS uid,
       to_json(variant_get(doc, '$.feed.generator_detail', 'variant')) AS generator_detail,
       variant_get(doc, '$.feed.generator', 'string') AS generator,
       variant_get(doc, '$.feed.title', 'string') AS title,
       to_json(variant_get(doc, '$.feed.title_detail', 'variant')) AS title_detail,
       to_json(variant_get(doc, '$.feed.links', 'variant')) AS links,
       variant_get(doc, '$.feed.link', 'string') AS link,
       variant_get(doc, '$.feed.language', 'string') AS language,
       variant_get(doc, '$.feed.publisher', 'string') AS publisher,
       to_json(variant_get(doc, '$.feed.publisher_detail', 'variant')) AS publisher_detail,
       variant_get(doc, '$.feed.rights', 'string') AS rights,
       to_json(variant_get(doc, '$.feed.rights_detail', 'variant')) AS rights_detail,
       variant_get(doc, '$.feed.updated', 'string') AS updated,
       to_json(variant_get(doc, '$.feed.updated_parsed', 'variant')) AS updated_parsed,
       variant_get(doc, '$.feed.subtitle', 'string') AS subtitle,
       to_json(variant_get(doc, '$.feed.subtitle_detail', 'variant')) AS subtitle_detail,
       {loaded_at} AS _loaded_at{carried}
FROM {docs}
"""

NEWS_ENTRIES_SQL = """
SELECT uid,
       variant_get(entry, '$.title', 'string') AS title,
       to_json(variant_get(entry, '$.title_detail', 'variant')) AS title_detail,
       to_json(variant_get(entry, '$.links', 'variant')) AS links,
       variant_get(entry, '$.link', 'string') AS link,
       variant_get(entry, '$.id', 'string') AS id,
       variant_get(entry, '$.guidislink', 'string') AS guidislink,
       variant_get(entry, '$.published', 'string') AS published,
       to_json(variant_get(entry, '$.published_parsed', 'variant')) AS published_parsed,
       variant_get(entry, '$.summary', 'string') AS summary,
       to_json(variant_get(entry, '$.summary_detail', 'variant')) AS summary_detail,
       to_json(variant_get(entry, '$.source', 'variant')) AS source,
       to_json(variant_get(entry, '$.sub_articles', 'variant')) AS sub_articles,
       {loaded_at} AS _loaded_at{carried}
FROM (
    SELECT uid{carried}, explode(CAST(variant_get(doc, '$.entries', 'variant') AS ARRAY<VARIANT>)) AS entry
    FROM (
        SELECT md5(coalesce(to_json(doc), '')) AS uid, doc{carried}
        FROM {docs}
    )
)
"""

PAYMENT_PAGES_SQL = """
SELECT md5(coalesce(to_json(doc), '')) AS uid,
       to_json(variant_get(doc, '$.transaction_details', 'variant')) AS transaction_details,
       variant_get(doc, '$.account_number', 'string') AS account_number,
       try_cast(substring(variant_get(doc, '$.start_date', 'string'), 1, 10) AS DATE) AS start_date,
       try_cast(substring(variant_get(doc, '$.end_date', 'string'), 1, 10) AS DATE) AS end_date,
       try_cast(substring(variant_get(doc, '$.last_refreshed_datetime', 'string'), 1, 10) AS DATE)
           AS last_refreshed_datetime,
       CAST(variant_get(doc, '$.page', 'string') AS INT) AS page,
       CAST(variant_get(doc, '$.total_items', 'string') AS INT) AS total_items,
       CAST(variant_get(doc, '$.total_pages', 'string') AS INT) AS total_pages,
       to_json(variant_get(doc, '$.links', 'variant')) AS links,
       {loaded_at} AS _loaded_at{carried}
FROM {docs}
"""

PAYMENT_DETAILS_SQL = """
SELECT uid,
       to_json(variant_get(detail, '$.transaction_info', 'variant')) AS transaction_info,
       {loaded_at} AS _loaded_at{carried}
FROM (
    SELECT uid{carried}, explode(CAST(variant_get(doc, '$.transaction_details', 'variant') AS ARRAY<VARIANT>)) AS detail
    FROM (
        SELECT md5(coalesce(to_json(doc), '')) AS uid, doc{carried}
        FROM {docs}
    )
)
"""

PAYMENT_INFO_SQL = """
SELECT uid,
       variant_get(info, '$.paypal_account_id', 'string') AS paypal_account_id,
       variant_get(info, '$.transaction_id', 'string') AS transaction_id,
       variant_get(info, '$.paypal_reference_id', 'string') AS paypal_reference_id,
       variant_get(info, '$.paypal_reference_id_type', 'string') AS paypal_reference_id_type,
       variant_get(info, '$.transaction_event_code', 'string') AS transaction_event_code,
       try_cast(substring(variant_get(info, '$.transaction_initiation_date', 'string'), 1, 10) AS DATE)
           AS transaction_initiation_date,
       try_cast(substring(variant_get(info, '$.transaction_updated_date', 'string'), 1, 10) AS DATE)
           AS transaction_updated_date,
       to_json(variant_get(info, '$.transaction_amount', 'variant')) AS transaction_amount,
       variant_get(info, '$.transaction_status', 'string') AS transaction_status,
       to_json(variant_get(info, '$.ending_balance', 'variant')) AS ending_balance,
       to_json(variant_get(info, '$.available_balance', 'variant')) AS available_balance,
       variant_get(info, '$.invoice_id', 'string') AS invoice_id,
       variant_get(info, '$.protection_eligibility', 'string') AS protection_eligibility,
       {loaded_at} AS _loaded_at{carried}
FROM (
    SELECT uid{carried}, variant_get(detail, '$.transaction_info', 'variant') AS info
    FROM (
        SELECT uid{carried}, explode(CAST(variant_get(doc, '$.transaction_details', 'variant') AS ARRAY<VARIANT>)) AS detail
        FROM (
            SELECT md5(coalesce(to_json(doc), '')) AS uid, doc{carried}
            FROM {docs}
        )
    )
)
"""

MODEL_SQL = {
    "price_bars": PRICE_BARS_SQL,
    "news_payloads": NEWS_PAYLOADS_SQL,
    "news_feeds": NEWS_FEEDS_SQL,
    "news_entries": NEWS_ENTRIES_SQL,
    "payment_pages": PAYMENT_PAGES_SQL,
    "payment_details": PAYMENT_DETAILS_SQL,
    "payment_info": PAYMENT_INFO_SQL,
}

# The raw table each staged model reads.
MODEL_SOURCE = {
    "price_bars": "bar_raw",
    "news_payloads": "news_raw",
    "news_feeds": "news_raw",
    "news_entries": "news_raw",
    "payment_pages": "payment_raw",
    "payment_details": "payment_raw",
    "payment_info": "payment_raw",
}


def _docs_sql(source: str, raw: str, carried: str = "") -> str:
    ticker = ", _ticker" if source == "bar_raw" else ""
    return f"SELECT parse_json(value) AS doc{ticker}{carried} FROM {raw} WHERE value IS NOT NULL"


def model_sql(model: str, raw: str, as_of=None, *carried: str) -> str:
    """SQL text of a staged model over the raw table named ``raw``. Its columns ``carried`` come with each
    row of the model."""
    more = "".join(f", {c}" for c in carried)
    return MODEL_SQL[model].format(docs=f"({_docs_sql(MODEL_SOURCE[model], raw, more)})", loaded_at=as_of_sql(as_of), carried=more)


def stage(model: str, raw: DataFrame, as_of=None, *carried: str) -> DataFrame:
    """Build a staged model from a raw DataFrame, with its columns ``carried`` if any."""
    spark = configure(raw.sparkSession)
    view = f"raw_{model}_{uuid.uuid4().hex}"
    raw.createOrReplaceTempView(view)
    return spark.sql(model_sql(model, view, as_of, *carried))


def stage_all(raws: dict[str, DataFrame], as_of=None, models=None) -> dict[str, DataFrame]:
    """Build ``models`` (default: all) of the raw tables ``raws``, by model name.

    The payloads of a raw table with several models are parsed once and stored in the shared
    folder. A malformed payload fails here or in the first read of its model.
    """
    staged = {}
    for source, raw in raws.items():
        wanted = [m for m, s in MODEL_SOURCE.items() if s == source and (models is None or m in models)]
        if len(wanted) < 2:
            staged |= {m: stage(m, raw, as_of) for m in wanted}
            continue
        spark = configure(raw.sparkSession)
        view = f"{source}_{uuid.uuid4().hex}"
        raw.createOrReplaceTempView(view)
        folder = run_folder(spark, "parsed_payloads")
        spark.sql(_docs_sql(source, view)).write.parquet(folder)
        spark.read.parquet(folder).createOrReplaceTempView(f"{view}_parsed")
        staged |= {m: spark.sql(MODEL_SQL[m].format(docs=f"{view}_parsed", loaded_at=as_of_sql(as_of), carried="")) for m in wanted}
    return staged


def price_bars(raw: DataFrame, as_of=None) -> DataFrame:
    """Typed hourly bars: one row per distinct non-empty record of each bar download.

    ``uid`` keys the download by its parsed content and ticker. A record whose six price
    and volume fields are all NULL is dropped (dividend-only records vanish, halted hours
    with volume 0 stay); whole-row duplicates collapse, so a reload counts once.
    """
    return stage("price_bars", raw, as_of)


def news_payloads(raw: DataFrame, as_of=None) -> DataFrame:
    """One row per news response with its ``feed`` and ``entries`` subtrees as JSON text."""
    return stage("news_payloads", raw, as_of)


def news_feeds(raw: DataFrame, as_of=None) -> DataFrame:
    """One row per news response with the feed's eight text and seven JSON attributes."""
    return stage("news_feeds", raw, as_of)


def news_entries(raw: DataFrame, as_of=None) -> DataFrame:
    """One row per article of each news response, sharing the response's ``uid``."""
    return stage("news_entries", raw, as_of)


def payment_pages(raw: DataFrame, as_of=None) -> DataFrame:
    """One row per payment report page with account, dates, paging integers and subtrees."""
    return stage("payment_pages", raw, as_of)


def payment_details(raw: DataFrame, as_of=None) -> DataFrame:
    """One row per transaction element of each page, keeping its ``transaction_info``."""
    return stage("payment_details", raw, as_of)


def payment_info(raw: DataFrame, as_of=None) -> DataFrame:
    """One row per transaction with eight text fields, two dates and three money objects."""
    return stage("payment_info", raw, as_of)
