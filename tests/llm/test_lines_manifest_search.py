"""Line removal, the dataset manifest and ranked search against brute force on small odd tables.

All texts are made up for these tests.
"""

import hashlib
import math
import random
import re
import string
from collections import Counter, defaultdict

import pytest

from feedforge.llm import line_dedup, merkle_manifest, ranked_search

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
MENU = "Home | News | About us | Contact | Imprint | Login"
SCHEMA = "doc_id bigint, text string, source string, lang string, n_chars bigint"


def odd_documents(count=60, seed=5):
    rng = random.Random(seed)
    words = ["Ärger", "menu", "Tea", "tea", "x", "straße", "42", "日本語", "end-of", "a_b"]
    rows = []
    for i in range(count):
        lines = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 12))) for _ in range(rng.randint(1, 5))]
        if i % 3 == 0:
            lines.insert(rng.randint(0, len(lines)), rng.choice(["  ", ""]) + rng.choice([MENU, MENU.upper()]) + "\t")
        rows.append((i, "\n".join(lines), rng.choice([None, "", "a", "ä", "hot", "hot", "hot"]), rng.choice([None, "en"]), len(lines)))
    rows += [(1000, None, None, None, None), (1001, "", "a", "en", 0), (1002, "\n\n", "b", "en", 2), (1003, "tea " * 30000, "b", "en", 5)]
    return rows


def line_key(line):
    return line.strip(" \t\n\x0b\f\r").translate(LOWER)


def test_repeated_lines_go_and_all_else_stays(spark):
    rows = odd_documents()
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[line_key(line)].add(doc_id)
    want = {}
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(line_key(x)) < 40 or len(holders[line_key(x)]) < 5 or doc_id == max(holders[line_key(x)])]
        want[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("lang", "n_dropped")  # a clashing name
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == want
    assert sum(n for *_, n in want.values()) == 19


def test_repeated_rows_and_missing_ids_count_as_one_document(spark):
    rows = [(1, MENU), (1, MENU), (None, MENU), (None, MENU + "\nrest"), (2, MENU), (3, MENU)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert line_dedup.drop_repeated_lines(docs).where("n_dropped > 0").count() == 0  # four documents
    got = line_dedup.drop_repeated_lines(docs, min_documents=4).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in got) == [(0, ""), (0, "rest"), (1, ""), (1, ""), (2, ""), (3, MENU)]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(hashes):
    levels = [hashes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels, place):
    found = []
    for nodes in levels[:-1]:
        first = place - place % 3
        found.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 3])))
        place //= 3
    return found


@pytest.mark.parametrize("sizes", [{"only": 1}, {None: 1, "a": 9, "hot": 31}, {"b": 2, "": 28, "ä": 3, None: 10}])
def test_manifest_equals_a_whole_tree(spark, sizes):
    rows = [(i, source, sha(str(source), str(i)), sha("changed", str(i)) if i % 2 else None) for source, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([sha(str(s), str(i)) for i in range(sizes[s])]) for s in order}
    top = tree([trees[s][-1][0] for s in order])
    want = set()
    for number, source in enumerate(order):
        for i in range(sizes[source]):
            path = siblings(trees[source], i) + siblings(top, number)
            node = sha("changed", str(i)) if i % 2 else trees[source][0][i]
            for left, right in path:
                node = sha(left, node, right)
            proof = sha(*[a + b for a, b in path])
            want.add((i, trees[source][0][i], trees[source][-1][0], top[-1][0], proof, node))
    leaves = spark.createDataFrame(rows, "id bigint, source string, hash string, changed string")
    got = merkle_manifest.manifest(leaves, block_levels=2).collect()  # small blocks, so that trees span several layers
    assert {(r["id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["folded_root"]) for r in got} == want
    assert all((r["folded_root"] == r["root"]) == (r["changed_leaf"] is None) for r in got)


def test_manifest_of_an_empty_table(spark):
    assert merkle_manifest.manifest(spark.createDataFrame([], "id bigint, source string, hash string, changed string")).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def best_documents(rows, queries, top):
    counts = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in rows]
    documents = sum(bool(c) for _, c in counts)
    terms = sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    found = set()
    for item, text in queries:
        scores = []
        for doc_id, c in counts:
            norm = 75 + 25 * sum(c.values()) * documents // max(terms, 1)
            score = sum(
                n * math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * norm))
                for t, n in Counter(TERM.findall((text or "").translate(LOWER))).items()
                if t in c
            )
            scores.append((-score, doc_id))
        found |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1) if score < 0}
    return found


@pytest.mark.parametrize("per_pass", [2, 100])
def test_search_finds_the_best_documents(spark, monkeypatch, per_pass):
    monkeypatch.setattr(ranked_search, "QUERIES_PER_PASS", per_pass)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["Ä", "ä", "the", "日本"]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for i in range(700)]
    rows += [(i + 5000, rows[7][1]) for i in range(40)]  # copies tie
    rows += [(9000, None), (9001, ""), (9002, " ..;\n"), (9003, "w5 " * 20000)]
    rng.shuffle(rows)
    queries = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 30)))) for i in range(5)] + [(7, rows[7][1]), (8, "nowhere"), (9, None), (10, "W5 w5, W6")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = ranked_search.search(docs, spark.createDataFrame(queries, "item_id bigint, text string"), top=10)
    assert {tuple(r) for r in got.collect()} == best_documents(rows, queries, 10)


def test_search_without_documents_or_queries(spark):
    docs, queries = (spark.createDataFrame([(1, "tea")], s) for s in ("doc_id bigint, text string", "item_id bigint, text string"))
    assert ranked_search.search(docs.limit(0), queries).count() == 0
    assert ranked_search.search(docs, queries.limit(0)).count() == 0
