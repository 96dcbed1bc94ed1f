"""Bar jobs against a plain-Python reading of the raw downloads."""

import datetime as dt
import json
import re

import duckdb
import pytest

from feedforge.plans import bars
from feedforge.sources.tables import table_path

LOAD_TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
PRICE_KEYS = ["Open", "High", "Low", "Close", "Adj Close", "Volume"]


def _num(x):
    return None if x is None else float(x)


def brute_force(folder):
    rows = duckdb.sql(f"SELECT value, _ticker, _loaded_at FROM read_parquet('{table_path(folder, 'bar_raw')}')").fetchall()
    staged, current = set(), {}
    for value, ticker, loaded in rows:
        if value is None:
            continue
        loaded_ts = dt.datetime.fromisoformat(loaded) if loaded and LOAD_TIME.match(loaded) else None
        doc = json.loads(value)
        for pos, rec in enumerate(doc):
            vals = tuple(_num(rec.get(k)) for k in PRICE_KEYS)
            if all(v is None for v in vals):
                continue
            when = rec.get("Datetime")
            when = dt.datetime.fromisoformat(when[:19]) if when else None
            staged.add((json.dumps(doc, sort_keys=True), ticker, when, vals, _num(rec.get("Dividends")), _num(rec.get("Stock Splits"))))
            if ticker is None or when is None or loaded_ts is None:
                continue
            order = (loaded_ts, value, pos)
            if (ticker, when) not in current or order > current[(ticker, when)][0]:
                current[(ticker, when)] = (order, vals)
    return staged, {k: v[1] for k, v in current.items()}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_price_and_current_bars(spark, request, folder):
    d = request.getfixturevalue(folder)
    staged, current = brute_force(d)
    assert bars.price_bars(spark, d).count() == len(staged)
    got = {
        (r._ticker, r.datetime): (r.open, r.high, r.low, r.close, r.adj_close, None if r.volume is None else float(r.volume))
        for r in bars.current_bars(spark, d).collect()
    }
    assert got == current
    # A second run in the same session starts from its own raw table again.
    again = bars.current_bars(spark, d).count()
    assert again == len(current)
