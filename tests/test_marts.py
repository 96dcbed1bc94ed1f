"""The company mart on small made-up feeds."""

import datetime as dt
import json

from feedforge.plans import marts
from feedforge.session import run_folder
from feedforge.sources.tables import SCHEMAS, table_path


def _bar(day, close):
    return {"Datetime": f"{day}T09:30:00", "Open": 1.0, "High": 9.0, "Low": 1.0, "Close": close, "Adj Close": close, "Volume": 5, "Dividends": 0.0, "Stock Splits": 0}


def _news(company, *articles):
    entries = [{"link": link, "title": link, "published": published} for link, published in articles]
    return json.dumps({"feed": {"title_detail": {"value": company}}, "entries": entries})


def test_days_with_only_prices_or_only_news_are_kept(spark):
    folder, loaded = run_folder(spark, "mart"), "2022-02-01 00:00:00"
    monday, friday = "Mon, 03 Jan 2022 10:00:00 GMT", "Fri, 07 Jan 2022 10:00:00 GMT"
    response = (_news("acme ", ("a", monday), ("b", monday), ("c", friday), ("undated", None)), loaded)
    listed = dt.date(2019, 1, 1)
    tables = {
        "bar_raw": [
            (json.dumps([_bar("2022-01-03", 2.0), _bar("2022-01-04", 3.0)]), "AAA", loaded),
            (json.dumps([_bar("2022-01-03", 2.0)]), "UNLISTED", loaded),
        ],
        "news_raw": [response, response, (_news("Other", ("a", monday)), loaded), (None, None)],
        "tickers": [
            ("AAA", " Acme", "ACME", "X", "EUR", "weekday", listed, None),
            ("BBB", "Other", "other", "Y", "EUR", "weekday", listed, None),
            ("CCC", "Silent", None, "Y", "EUR", "weekday", listed, None),
        ],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(folder, name))
    got = {(r.ticker, r.ds.day): (r.company, r.close, r.volume, r.ret, r.articles) for r in marts.company_day_mart(spark, folder).collect()}
    assert got == {
        ("AAA", 3): (" Acme", 2.0, 5, None, 2),
        ("AAA", 4): (" Acme", 3.0, 5, 0.5, 0),
        ("AAA", 7): (" Acme", None, None, None, 1),
        ("BBB", 3): ("Other", None, None, None, 1),
    }
