"""Staged models and JSON functions on small rows built here (all values made up)."""

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feedforge.functions.json import payload_uid, parse_payload, surrogate_key
from feedforge.plans import staging

RAW_BAR = "value string, _ticker string, _loaded_at string"

BARS = json.dumps([
    {"Datetime": "2021-03-01T09:30:00", "Open": 10.0, "High": 10.5, "Low": 9.5, "Close": 10.25,
     "Adj Close": 10.25, "Volume": 1200, "Dividends": 0.0, "Stock Splits": 0},
    {"Datetime": "2021-03-01T10:30:00", "Open": None, "High": None, "Low": None, "Close": None,
     "Adj Close": None, "Volume": 0, "Dividends": 0.0, "Stock Splits": 0},
    {"Datetime": "2021-03-01T11:30:00", "Open": None, "High": None, "Low": None, "Close": None,
     "Adj Close": None, "Volume": None, "Dividends": 0.56, "Stock Splits": 0},
])


def bars_of(spark, rows):
    return staging.price_bars(spark.createDataFrame(rows, RAW_BAR), "2023-03-01 00:00:00").collect()


def test_price_bars_drops_dividend_only_keeps_halted(spark):
    rows = bars_of(spark, [(BARS, "ACME", "2021-03-02 00:00:05")])
    assert sorted(r.datetime.hour for r in rows) == [9, 10]
    assert all(r._loaded_at == dt.datetime(2023, 3, 1) for r in rows)


def test_price_bars_reload_counts_once_other_ticker_kept(spark):
    rows = bars_of(spark, [(BARS, "ACME", "a"), (BARS, "ACME", "b"), (BARS, "OTHR", "c"), (None, "ACME", "d")])
    assert len(rows) == 4
    assert len({r.uid for r in rows}) == 2


def test_price_bars_types_strings_and_drops_offset(spark):
    v = '[{"Datetime": "2021-03-01T09:30:00-05:00", "Open": "1.5", "open": 3, "Volume": 7, "Open": "2.5"}]'
    (row,) = bars_of(spark, [(v, None, None)])
    assert row.datetime == dt.datetime(2021, 3, 1, 9, 30)
    assert row.open == 2.5  # repeated key keeps its last value; lower-case key is ignored
    assert row._ticker is None


def test_price_bars_bad_number_fails(spark):
    with pytest.raises(PySparkException):
        bars_of(spark, [('[{"Open": "abc"}]', "X", None)])


def test_equal_bars_without_time_collapse(spark):
    v = '[{"Open": 1.0, "Volume": 5}, {"Open": 1.0, "Volume": 5}]'
    rows = bars_of(spark, [(v, "X", None)])
    assert len(rows) == 1 and rows[0].datetime is None


def test_surrogate_key_examples(spark):
    df = spark.createDataFrame([("[]", "aaa"), (None, "a"), ("", "a")], "v string, t string")
    keys = [r.k for r in df.select(surrogate_key("v", "t").alias("k")).collect()]
    assert keys[0] == "1e57fc5f436fc7cd6008c4db4d38dc97"
    assert keys[1] == keys[2]


def test_payload_uid_ignores_order_and_spacing(spark):
    a = '{"a": 1, "b": [1, 2], "b2": {"x": null}}'
    b = '{"b2":{"x":null},"b":[1,2],"a":1}'
    c = '{"a": 1, "b": [2, 1], "b2": {"x": null}}'
    df = spark.createDataFrame([(a,), (b,), (c,)], "v string")
    u = [r.u for r in df.select(payload_uid(parse_payload("v")).alias("u")).collect()]
    t = [r.k for r in df.select(surrogate_key("v").alias("k")).collect()]
    assert u[0] == u[1] != u[2]
    assert t[0] != t[1]
    assert all(len(x) == 32 for x in u)


NEWS = json.dumps({
    "feed": {"title": "acme", "title_detail": {"value": "acme"}, "link": "https://news.example.com/?q=acme"},
    "entries": [
        {"title": "A", "link": "https://example.org/a", "guidislink": False, "source": None, "sub_articles": []},
        {"title": None, "link": "https://example.org/b", "source": {"title": "S"}},
        {"link": "https://example.org/c"},
    ],
})


def test_news_models(spark):
    raw = spark.createDataFrame([(NEWS, "x"), (NEWS, "y"), ('{"feed": {}}', "z"), (None, "w")], "value string, _loaded_at string")
    payloads = staging.news_payloads(raw).collect()
    assert len(payloads) == 3
    assert [p.entries for p in payloads].count(None) == 1
    feeds = staging.news_feeds(raw).collect()
    assert len(feeds) == 3
    entries = staging.news_entries(raw).collect()
    assert len(entries) == 6
    first = [e for e in entries if e.link == "https://example.org/a"][0]
    assert first.source == "null" and first.guidislink == "false" and first.sub_articles == "[]"
    nulls = [e for e in entries if e.link == "https://example.org/b"][0]
    assert nulls.title is None and json.loads(nulls.source) == {"title": "S"}
    assert len({e.uid for e in entries}) == 1


PAGE = json.dumps({
    "account_number": "ACC1", "start_date": "2021-03-01T00:00:00+0000", "end_date": "2021-03-03T00:00:00+0000",
    "last_refreshed_datetime": "2021-03-03T01:59:59+0000", "page": 1, "total_items": "1", "total_pages": 1,
    "transaction_details": [{"transaction_info": {
        "transaction_id": "T1", "transaction_initiation_date": "2021-03-01T23:30:00-0800",
        "transaction_amount": {"currency_code": "USD", "value": "-12.30"}}, "payer_info": {}}],
})


def test_payment_models(spark):
    raw = spark.createDataFrame([(PAGE, "x")], "value string, _loaded_at string")
    (page,) = staging.payment_pages(raw).collect()
    assert page.start_date == dt.date(2021, 3, 1) and page.total_items == 1
    (info,) = staging.payment_info(raw).collect()
    assert info.transaction_initiation_date == dt.date(2021, 3, 1)
    assert json.loads(info.transaction_amount) == {"currency_code": "USD", "value": "-12.30"}
    (detail,) = staging.payment_details(raw).collect()
    assert "payer_info" not in detail.transaction_info


def test_paging_field_must_be_integer(spark):
    raw = spark.createDataFrame([(PAGE.replace('"page": 1', '"page": 1.5'), "x")], "value string, _loaded_at string")
    with pytest.raises(PySparkException):
        staging.payment_pages(raw).collect()


def test_fixed_stamp_repeatable_and_run_stamp_constant(spark):
    raw = spark.createDataFrame([(PAGE, "x"), (PAGE, "y")], "value string, _loaded_at string")
    a = staging.payment_pages(raw, "2023-03-01 00:00:00").collect()
    b = staging.payment_pages(raw, "2023-03-01 00:00:00").collect()
    assert a == b
    live = staging.payment_pages(raw, None).select("_loaded_at").distinct().count()
    assert live == 1
