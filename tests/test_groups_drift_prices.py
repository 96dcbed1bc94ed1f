"""Story groups, payload drift and prices as known, against brute force on made-up rows."""

import datetime as dt
import json
import random

import pytest

from feedforge.operators.components import components
from feedforge.operators.similarity import shingle_sets, similar_groups
from feedforge.plans import drift, known_prices, news


def union(pairs, nodes=()):
    parent = {n: n for n in (*nodes, *(x for p in pairs for x in p))}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in parent}


@pytest.mark.parametrize("edges", [[], [(i, i + 1) for i in range(70)], [(99, i) for i in range(30)], "random"])
def test_components(spark, edges):
    if edges == "random":
        rng = random.Random(6)
        edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(90)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {n: r for n, r in union(edges).items() if any(n in e and e[0] != e[1] for e in edges)}


def test_chains_of_similar_texts_share_a_group(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words[i : i + 40]) for i in range(0, 12)]  # each is close to the next alone
    texts += [texts[0]] * 3 + [" ".join(f"v{i}" for i in range(30)), "too short"]
    docs = spark.createDataFrame([(f"d{i:02}", t) for i, t in enumerate(texts)], "link string, summary string")
    got = {r.id: r.group for r in similar_groups(shingle_sets(docs, "link", "summary")).collect()}
    assert len({got[f"d{i:02}"] for i in range(15)}) == 1 and got["d15"] == "d15" and "d16" not in got


def test_stories_connect_all_near_duplicates(spark, sf_dir):
    stories = {r.link: (r.story_id, r.articles) for r in news.news_story_groups(spark, sf_dir).collect()}
    roots = union([(r.link_a, r.link_b) for r in news.news_near_duplicate_summaries(spark, sf_dir).collect()], stories)
    assert stories == {link: (root, list(roots.values()).count(root)) for link, root in roots.items()}


def walk(value, path, found):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    found.add((path, kinds.get(type(value), "number")))
    for key, inner in value.items() if isinstance(value, dict) else ():
        walk(inner, f"{path}.{key}", found)
    for inner in value if isinstance(value, list) else ():
        walk(inner, f"{path}[]", found)


def test_fields_of_any_depth(spark):
    deep = json.dumps({"x": 1})
    for _ in range(11):
        deep = json.dumps({"a b": [json.loads(deep), None, True]})
    texts = [deep, "7", "null", '""', "[]", "{}", '{"K": 1, "k": "1", "k": 2.5}', '[[1], {"a.b": 1, "a": {"b": 2}}]', "", "{", "1 2", '{"a":1}]']
    rows = [("t", text, dt.datetime(2020, 1, i + 1) if i % 2 else None) for i, text in enumerate(texts)] + [("t", None, None)]
    want = {}
    for _, text, at in rows[:-1]:
        found = set()
        try:
            walk(json.loads(text), "", found)
        except ValueError:
            found = {("", "invalid")}
        for key in found:
            want.setdefault(key, []).append(at)
    payloads = spark.createDataFrame(rows, "relation string, value string, loaded_ts timestamp_ntz")
    got = {(r.path, r.json_type): (r.payloads, r.first_loaded_at, r.last_loaded_at) for r in drift.payload_fields(payloads).collect()}
    times = {k: [t for t in v if t] for k, v in want.items()}
    assert got == {k: (len(v), min(times[k], default=None), max(times[k], default=None)) for k, v in want.items()}


def test_latest_bar_known_at_each_time(spark):
    """Bars are loaded again with another close, without one, and at the same time."""
    rng = random.Random(8)
    start = dt.datetime(2020, 1, 1)
    loads = []
    for _ in range(150):
        hours = [start + dt.timedelta(hours=rng.randrange(12)) for _ in range(3)]
        records = [{"Datetime": h.isoformat(), "Open": 1, "Close": rng.choice([None, None, 1.5, 2.5])} for h in hours]
        loads.append((json.dumps(records), rng.choice("AB"), start + dt.timedelta(seconds=rng.choice([1, 3600, 86400]) * rng.randrange(90))))
    probes = [(t, start + dt.timedelta(seconds=rng.choice([1, 1800, 86400]) * rng.randrange(-3, 90))) for t in "ABC" for _ in range(60)]
    want = set()
    for ticker, at in set(probes):
        bars = {}
        for text, own, loaded in loads:
            for pos, r in enumerate(json.loads(text)) if own == ticker and loaded <= at else ():
                key = dt.datetime.fromisoformat(r["Datetime"])
                bars[key] = max(bars.get(key, ((start - dt.timedelta(9),),)), ((loaded, text, pos), r["Close"] or 0))
        known = [(key, close, order[0]) for key, (order, close) in bars.items() if close]
        if known:
            want.add((ticker, at, *max(known)))
    downloads = spark.createDataFrame(loads, "value string, _ticker string, loaded_ts timestamp_ntz")
    asked = spark.createDataFrame(sorted(set(probes)), "ticker string, at timestamp_ntz")
    assert set(map(tuple, known_prices.latest_known_bars(downloads, asked).collect())) == want
    assert len(want) > 60
