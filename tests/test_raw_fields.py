"""Queries on single fields of the raw tables against expected values, on small made-up downloads."""

import datetime as dt
import json

import pytest

from feedforge.plans import bars, news, payments
from feedforge.session import run_folder
from feedforge.sources.tables import SCHEMAS, table_path

TRADED = {"Datetime": "2021-03-01T09:30:00", "Open": 10.0, "High": 10.5, "Low": 9.5, "Close": 10.25, "Adj Close": 10.2, "Volume": 1200, "Dividends": 0.0, "Stock Splits": 0}
HALTED = {"Datetime": "2021-03-01T10:30:00", "Volume": 0, "note": "halted"}
DIVIDEND = {"Datetime": "2021-03-01T11:30:00", "Open": None, "Dividends": 0.56}
NEWS = {
    "feed": {"title": "acme", "n": 1.0},
    "entries": [{"title": "A \"b\"", "link": "https://example.org/a", "guidislink": False, "source": {"title": "S"}}, {"title": None, "link": "https://example.org/b"}],
}
PAGE = {"page": 2, "total_items": "7", "transaction_details": [{"transaction_info": {"transaction_id": "T1", "transaction_initiation_date": "2021-03-01T23:30:00-0800"}}]}


@pytest.fixture(scope="module")
def folder(spark):
    root = run_folder(spark, "raw_fields")
    day = json.dumps([TRADED, HALTED, DIVIDEND])
    at = dt.datetime(2021, 3, 2, 1)
    files = [
        ("bars/ACME/2021-03-01.json", "[]", at), ("bars/ACME/2021-03-01.json", day, at + dt.timedelta(hours=1)),
        ("bars/OTHR/2021-03-01.json", " [ ] ", at), ("bars/OTHR/2021-03-02.json", "[1", at), ("news/ACME/2021-03-01.json", "{}", at),
    ]
    tables = {
        "bar_raw": [(day, "ACME", "2021-03-02 00:00:05"), (day, "ACME", "2021-03-03 00:00:05"), (json.dumps([TRADED]), "ACME", None), (None, "ACME", None), ("[]", "OTHR", None)],
        "news_raw": [(json.dumps(NEWS), "2021-03-02 00:00:05"), ('{"feed": null}', "x"), (None, "y")],
        "payment_raw": [(json.dumps(PAGE), "2021-03-02 00:00:05"), (None, "y")],
        "landing_files": [(path, text, when, len(text)) for path, text, when in files],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(root, name))
    return root


def test_bar_records_keep_their_spelling(spark, folder):
    got = [tuple(r) for r in bars.bar_record_rename(spark, folder).collect()]
    traded = ("2021-03-01T09:30:00", "10.0", "10.5", "9.5", "10.25", "10.2", "1200", "0.0", "0", "ACME")
    halted = ("2021-03-01T10:30:00", None, None, None, None, None, "0", None, None, "ACME")
    dividend = ("2021-03-01T11:30:00", None, None, None, None, None, None, "0.56", None, "ACME")
    assert sorted(got) == sorted([traded] * 3 + [halted] * 2 + [dividend] * 2)


def test_records_without_price_and_volume_are_dropped(spark, folder):
    assert [tuple(r) for r in bars.all_null_bar_filter(spark, folder).collect()] == [("ACME", 7, 5, 2, 2)]


def test_equal_rows_count_once_per_download(spark, folder):
    got = bars.whole_row_distinct(spark, folder).collect()
    # The reload adds nothing; the same bar in another download does.
    assert sorted((r.datetime.hour, float(r.volume)) for r in got) == [(9, 1200), (9, 1200), (10, 0)]
    assert len({r.uid for r in got}) == 2


def test_news_fields(spark, folder):
    elements = {(r.pos, r._loaded_at): json.loads(r.element) for r in news.json_array_unnest(spark, folder).collect()}
    assert elements == {(i, "2021-03-02 00:00:05"): e for i, e in enumerate(NEWS["entries"])}
    trees = {(r._loaded_at, r.key): r.subtree and json.loads(r.subtree) for r in news.json_subtree_extract(spark, folder).collect()}
    assert trees == {("2021-03-02 00:00:05", k): NEWS[k] for k in NEWS} | {("x", "feed"): None, ("x", "entries"): None}
    assert {(r.key, r.subtree) for r in news.json_subtree_extract(spark, folder).where("_loaded_at = 'x'").collect()} == {("feed", "null"), ("entries", None)}
    texts = {tuple(r) for r in news.json_text_extract(spark, folder).collect()}
    assert texts == {('A "b"', "https://example.org/a", "false", '{"title":"S"}'), (None, "https://example.org/b", None, None)}


def test_payment_fields(spark, folder):
    assert [tuple(r) for r in payments.json_date_cast(spark, folder).collect()] == [("T1", "2021-03-01T23:30:00-0800", dt.date(2021, 3, 1))]
    assert [tuple(r) for r in payments.json_int_cast(spark, folder).collect()] == [("2021-03-02 00:00:05", 2, 7, None)]
