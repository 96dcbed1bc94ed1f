"""Operators checked against brute-force versions on small rows built here (made up)."""

import datetime as dt
import itertools
import json
import random

import pytest
from pyspark.sql import functions as F

from feedforge.operators.chains import chain_roots
from feedforge.operators.history import replay_versions, snapshot_step
from feedforge.operators.latest import latest_per_key
from feedforge.operators.similarity import shingle_sets, similar_pairs
from feedforge.plans import staging
from feedforge.plans.bars import pack_records
from feedforge.sources.vendor import extract

T0 = "2020-01-01 00:00:00"
T1 = "2021-01-01 00:00:00"


def hist(spark, rows):
    return spark.createDataFrame(rows, "k string, v string, valid_from timestamp_ntz, valid_to timestamp_ntz")


def test_snapshot_step_cases(spark):
    t0 = dt.datetime(2020, 1, 1)
    h = hist(spark, [("new_absent", "x", t0, None), ("changed", "a", t0, None), ("null", None, t0, None),
                     ("same", "s", t0, None)])
    cur = spark.createDataFrame([("changed", "b"), ("null", "v"), ("same", "s"), ("brand", "n")], "k string, v string")
    out = {(r.k, r.valid_to is None): r for r in snapshot_step(h, cur, ["k"], ["v"], T1).collect()}
    t1 = dt.datetime(2021, 1, 1)
    assert out[("new_absent", True)].valid_from == t0
    assert out[("changed", False)].valid_to == t1 and out[("changed", True)].v == "b"
    assert out[("null", False)].valid_to == t1 and out[("null", True)].v == "v"
    assert out[("same", True)].valid_from == t0 and ("same", False) not in out
    assert out[("brand", True)].valid_from == t1
    again = snapshot_step(snapshot_step(h, cur, ["k"], ["v"], T1), cur, ["k"], ["v"], "2022-01-01 00:00:00")
    assert sorted(map(repr, again.collect())) == sorted(map(repr, snapshot_step(h, cur, ["k"], ["v"], T1).collect()))


def test_snapshot_step_rejects_duplicate_keys(spark):
    h = hist(spark, [])
    cur = spark.createDataFrame([("a", "1"), ("a", "2")], "k string, v string")
    with pytest.raises(ValueError):
        snapshot_step(h, cur, ["k"], ["v"], T1)


def test_replay_matches_loop(spark):
    rnd = random.Random(7)
    obs = []
    for k in "abcd":
        for t in sorted(rnd.sample(range(30), 8)):
            obs.append((k, dt.datetime(2020, 1, 1) + dt.timedelta(days=t), rnd.choice(["x", "y", None])))
    df = spark.createDataFrame(obs, "k string, t timestamp_ntz, v string")
    got = sorted((r.k, r.valid_from, r.valid_to, r.v) for r in replay_versions(df, ["k"], "t", ["v"]).collect())
    want = []
    for k, grp in itertools.groupby(sorted(obs), key=lambda o: o[0]):
        versions = []
        for _, t, v in grp:
            if not versions or versions[-1][2] != v:
                if versions:
                    versions[-1][1] = t
                versions.append([t, None, v])
        want += [(k, a, b, v) for a, b, v in versions]
    assert got == sorted(want)


def test_latest_per_key_order_free(spark):
    rows = [("k", 1, "a"), ("k", 2, "b"), ("k", 2, "c"), ("j", None, "z"), ("j", 0, "y")]
    for perm in (rows, list(reversed(rows))):
        df = spark.createDataFrame(perm, "key string, t int, v string")
        got = {r.key: (r.t, r.v, r.n) for r in latest_per_key(df, ["key"], ["t", "v"], count_as="n").collect()}
        assert got == {"k": (2, "c", 3), "j": (0, "y", 2)}


def jaccard(a, b):
    return len(a & b) / len(a | b)


def test_near_duplicates_match_brute_force(spark):
    rnd = random.Random(3)
    vocab = [f"w{i}" for i in range(40)]
    base = [" ".join(rnd.choice(vocab) for _ in range(60)) for _ in range(6)]
    docs = []
    for i, b in enumerate(base):
        docs.append((f"d{i}", f"<p>{b}</p>"))
        words = b.split()
        words[rnd.randrange(60)] = "changed"
        docs.append((f"d{i}x", " ".join(words)))
        docs.append((f"d{i}y", b.upper()))
    docs += [("short", "two words"), ("empty", "")]
    df = spark.createDataFrame(docs, "id string, text string")
    got = {(r.id_a, r.id_b): r.similarity for r in similar_pairs(shingle_sets(df, "id", "text")).collect()}
    sets = {r.id: set(r.shingles) for r in shingle_sets(df, "id", "text").collect()}
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        s = jaccard(sets[a], sets[b])
        if s >= 0.8:
            want[(a, b)] = s
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_chain_roots_with_cycle(spark):
    rows = [("a", None), ("b", "a"), ("c", "b"), ("d", "c"), ("e", "zz"), ("f", "f"),
            ("x", "y"), ("y", "z"), ("z", "x"), ("t", "x"), ("u", "t")]
    df = spark.createDataFrame(rows, "transaction_id string, reference_id string")
    got = {r.transaction_id: (r.root_id, r.depth) for r in chain_roots(df, "transaction_id", "reference_id").collect()}
    assert got["a"] == ("a", 0) and got["d"] == ("a", 3) and got["e"] == ("e", 0) and got["f"] == ("f", 0)
    assert got["x"] == ("x", 0) and got["y"] == ("x", 0) and got["z"] == ("x", 0)
    assert got["t"] == ("x", 1) and got["u"] == ("x", 2)


def test_pack_then_stage_round_trip(spark):
    bars = spark.createDataFrame(
        [("X", dt.datetime(2021, 3, 1, 9, 30), 1.0, 2.0, 0.5, 1.5, 1.5, 10, 0.0, 0),
         ("X", dt.datetime(2021, 3, 1, 10, 30), None, None, None, None, None, 0, 0.0, 0),
         ("X", dt.datetime(2021, 3, 1, 11, 30), None, None, None, None, None, None, 0.3, None)],
        "_ticker string, datetime timestamp_ntz, open double, high double, low double, close double, "
        "adj_close double, volume long, dividends double, stock_splits long",
    ).withColumn("volume", F.col("volume").cast("decimal(38,9)")).withColumn(
        "stock_splits", F.col("stock_splits").cast("decimal(38,9)"))
    (packed,) = pack_records(bars).collect()
    assert packed.n_bars == 3 and len(json.loads(packed.payload)[2]) == 9
    raw = spark.createDataFrame([(packed.payload, "X", None)], "value string, _ticker string, _loaded_at string")
    staged = staging.price_bars(raw).select("datetime", "open", "volume").collect()
    assert sorted(r.datetime.hour for r in staged) == [9, 10]


def test_extract_keeps_every_page_of_a_request(spark):
    requests = spark.createDataFrame([("a", 0), ("b", 2), ("c", 3)], "entity string, pages int")
    # A made-up vendor that answers with as many pages as the request names.
    got = extract(requests, lambda r: (f"{r['entity']}{i}" for i in range(r["pages"])), parallelism=2)
    assert sorted((r.entity, r.page, r.payload) for r in got.collect()) == [
        ("b", 0, "b0"), ("b", 1, "b1"), ("c", 0, "c0"), ("c", 1, "c1"), ("c", 2, "c2"),
    ]
