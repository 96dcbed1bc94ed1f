"""Secrets in texts, with a random forest that removes false positives.

Candidates are long runs of key characters with a digit or a capital, and all values after an
assignment, quoted or not. The forest judges each by its length, its changes of character class,
how much of it consists of dictionary words or reads like words, whether it is part of a path,
and the words before it.
It is trained from labelled findings: pass your own, or use the examples made here.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm import common

KEY_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
MIN_RUN = 12
# A value ends at white space, at a quote, or where the next parameter is named; "://" assigns nothing.
ASSIGNED = re.compile(r"""(?:=++>?|:(?!//)[:=]*+)\s*+["']?((?:[^\s"'?&;,]|[?&;,](?!\w++[=:]))++)""")
CLOSING = ".,;:)]}>"  # punctuation that follows an unquoted value
CONTEXT = 60  # characters before a candidate that hold its neighbouring words

# Words before a value that speak for a secret, and for something public.
SECRET_WORDS = frozenset("token secret password passwd pwd passphrase key apikey api auth bearer credential credentials access private login".split())
PUBLIC_WORDS = frozenset("commit sha sha1 sha256 md5 hash checksum digest etag id uuid guid version revision build file image path url isbn order number phone card".split())
# Words that placeholders, names and paths are made of.
DICTIONARY = frozenset(
    "example sample test demo dummy fake your placeholder change changeme replace value name user admin here token secret password key api public "
    "private section chapter page image figure table part version release build source module package static assets index main data file files "
    "home docs document report january february march april may june july august september october november december the and for with from".split()
)
# Neighbouring letters that are frequent in English, German, French and Spanish words.
LETTER_PAIRS = frozenset(
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea ra ce li ch ll be ma si om ur "
    "ca el ta la ns di fo ho pe ec pr no ct us ac ot il tr ly nc et ut ss so rs un lo wa ge ie wh ee wi em ad ol rt po we na ul ni ts mo ow pa im mi ai sh ir su id os iv "
    "ia am fi ci vi pl ig tu ev ld ry mp fe bl ab gh ty op wo sa ay ex ke fr oo av ag if ap gr od bo sp rd do uc bu ei ov by rm ep tt oc fa ef cu rn sc gi da yo cr cl du ga "
    "qu ue ff ba ey ls va um pp ua up lu go ht ru ug ds lt pi rc rr eg au ck ew mu br bi pt ak pu ui rg ib tl ny ki rk ys ob mm fu ph og ms ye ud mb ip ub oi rl gu dr hr cc tw ft "
    "wn nu af hu nn eo vo rv nf xp gn sm fl iz ok nl my gl aw ju oa eq sy sl ps jo lf nv je nk kn gs dy hy ze ks bs uf zu uh lb kt eb eu ka nz tz ja ko ek ux".split()
)
FEATURES = ["length", "transitions", "digits", "distinct", "hex", "coverage", "path", "secret_word", "public_word", "assigned", "wordlike", "symbols", "capitals"]
REDACTED = "[SECRET]"
_RUN = re.compile("(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{10,}+={0,2}")
_TELLING = re.compile("[A-Z0-9]")
_LETTERS = re.compile(r"[A-Za-z]{3,}")
_WORDS = re.compile(r"[A-Za-z]+[0-9]{0,3}")


def _kind(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def describe(before: str, value: str) -> list[float]:
    """The features of a candidate ``value`` that follows the text ``before``."""
    kinds = [_kind(c) for c in value]
    covered = sum(len(w) for w in _LETTERS.findall(value) if w.lower() in DICTIONARY)
    words = [w.lower() for w in _WORDS.findall(before.replace("_", " "))[-3:]]
    joined = before[len(before.rstrip("/.:\\")) :] if before else ""
    letters = value.lower()
    pairs = [a + b for a, b in zip(letters, letters[1:], strict=False) if a.isalpha() and b.isalpha()]
    n = max(len(value), 1)
    return [
        len(value),
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / n,
        sum(k == 2 for k in kinds) / n,
        len(set(value)) / min(n, 40),
        sum(c in "0123456789abcdefABCDEF" for c in value) / n,
        covered / n,
        float(value.count("/") + ("/" in joined or "\\" in joined)),
        float(any(w in SECRET_WORDS for w in words)),
        float(any(w in PUBLIC_WORDS for w in words)),
        float(before.rstrip(" \"'")[-1:] in ("=", ":") and before != ""),
        sum(p in LETTER_PAIRS or not p.isascii() for p in pairs) / max(len(pairs), 1),
        sum(not c.isalnum() for c in value) / n,
        sum(k == 1 for k in kinds) / n,
    ]


def _key_runs(text: str) -> list[tuple[int, int]]:
    """Runs of key characters with a digit or a capital; others are words, alone or joined."""
    return [m.span() for m in _RUN.finditer(text) if len(m[0]) >= MIN_RUN and _TELLING.search(m[0])]


def _assigned(text: str) -> list[tuple[int, int]]:
    """Values after an equals sign or colon, of any length, without the punctuation that follows."""
    found = []
    for m in ASSIGNED.finditer(text):
        start, end = m.span(1)
        if text[start - 1] not in "\"'":
            end = start + len(m[1].rstrip(CLOSING))
        if end > start:
            found.append((start, end))
    return found


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans of possible secrets in order, none overlapping; assigned values come first."""
    assigned = _assigned(text)
    taken = iter([*assigned, (len(text) + 1, len(text) + 1)])
    start, end = next(taken)
    found = []
    for run in _key_runs(text):
        while end <= run[0]:
            start, end = next(taken)
        if run[1] <= start:
            found.append(run)
    return sorted(assigned + found)


class Forest:
    """Random forest on a feature table: each tree sees a bootstrap sample and, at each split,
    some of the features. Trees are kept as flat arrays."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 24, depth: int = 8, seed: int = 11):
        random = np.random.default_rng(seed)
        self.depth, self.trees = depth, []
        for _ in range(trees):
            rows = random.integers(0, len(x), len(x))
            nodes: list[list[float]] = []
            self._grow(x[rows], y[rows], depth, random, nodes)
            self.trees.append(np.array(nodes))

    def _grow(self, x, y, depth, random, nodes) -> int:
        at = len(nodes)
        nodes.append([0, np.inf, at, at, y.mean()])  # a leaf leads to itself
        if depth and len(y) >= 6 and 0 < y.mean() < 1:
            best = (np.inf, 0, 0.0)
            for f in random.choice(x.shape[1], 1 + int(x.shape[1] ** 0.5), replace=False):
                values = np.unique(x[:, f])
                for cut in np.unique(np.quantile((values[1:] + values[:-1]) / 2, np.linspace(0, 1, 9))) if len(values) > 1 else ():
                    left = x[:, f] <= cut
                    a, b = y[left], y[~left]
                    if len(a) and len(b):
                        best = min(best, (len(a) * a.mean() * (1 - a.mean()) + len(b) * b.mean() * (1 - b.mean()), f, cut))
            if best[0] < np.inf:
                left = x[:, best[1]] <= best[2]
                nodes[at][:2] = best[1:]
                nodes[at][2] = self._grow(x[left], y[left], depth - 1, random, nodes)
                nodes[at][3] = self._grow(x[~left], y[~left], depth - 1, random, nodes)
        return at

    def scores(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for tree in self.trees:
            at = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = tree[at]
                at = np.where(x[rows, node[:, 0].astype(np.int64)] <= node[:, 1], node[:, 2], node[:, 3]).astype(np.int64)
            total += tree[at, 4]
        return total / len(self.trees)


def example_findings(count: int = 4800, seed: int = 5) -> pd.DataFrame:
    """Labelled findings ``(before, value, is_secret)`` made up by rule: random keys and passwords in
    code and prose, against checksums, ids, paths, placeholders, names, words and plain numbers."""
    random = np.random.default_rng(seed)
    hexes, numbers = "0123456789abcdef", "0123456789"
    both = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"

    def drawn(alphabet, low, high):
        return "".join(random.choice(list(alphabet), random.integers(low, high)))

    def words(joint):
        return joint.join(random.choice(sorted(DICTIONARY), random.integers(2, 5))) + drawn(numbers, 1, 5)

    def one_of(*options):
        return str(random.choice(options))

    follow = {a: "".join(b for b in "abcdefghijklmnopqrstuvwxyz" if a + b in LETTER_PAIRS) for a in "abcdefghijklmnopqrstuvwxyz"}

    def word(low, high):
        """Letters that mostly follow each other as in words."""
        letters = drawn(follow, 1, 2)
        for _ in range(random.integers(low, high) - 1):
            letters += drawn(follow[letters[-1]] if random.random() < 0.95 and follow[letters[-1]] else follow, 1, 2)
        return letters

    def password():
        plain = word(5, 10)
        swapped = "".join({"o": "0", "a": "4", "e": "3", "i": "1", "s": "5"}.get(c, c) if random.random() < 0.5 else c for c in plain)
        return one_of(swapped, swapped.capitalize()) + one_of("", *"!@#$%&*-_") + drawn(numbers, 1, 4)

    made = []
    for _ in range(count):
        secret, public = one_of(*sorted(SECRET_WORDS)), one_of(*sorted(PUBLIC_WORDS))
        sign = one_of(' = "', ": ", "=", ' : "', " ")
        kind = random.integers(0, 16)
        if kind <= 3:
            value = [lambda: drawn(hexes, 24, 65), lambda: drawn(both, 16, 65), lambda: drawn(both + "+/", 24, 90), lambda: drawn(both + "!@#$%&*", 10, 30)][kind]()
            made.append((one_of("", "my ", "set the ", "use ") + secret + sign, value, 1))
        elif kind == 4:
            made.append((f"{public}{sign}", drawn(hexes, 24, 65), 0))
        elif kind == 5:
            made.append((one_of("see /", "in ", "https://", secret + sign), words(one_of("/", "-", "_")), 0))
        elif kind == 6:
            made.append((one_of("of ", "the ", secret + sign, public + sign), drawn(numbers, 12, 20), 0))
        elif kind == 7:
            made.append((secret + sign, one_of("x", "0", "1", "a") * int(random.integers(10, 30)) + drawn(numbers, 0, 2), 0))
        elif kind == 8:
            made.append((one_of("of ", "and ", "the "), drawn(hexes + both, 32, 65), int(random.random() < 0.7)))
        elif kind == 9:
            value = one_of("", "AKIA") + drawn(both[:26] + one_of("", "234567"), 16, 33)
            made.append((one_of("", "of ", "and ", "the ", secret + sign), value, 1))
        elif kind == 10:
            made.append((one_of("", "of ", "and ", "the ", secret + sign), drawn(both[:52], 16, 41), 1))
        elif kind == 11:
            made.append((secret + one_of("=", ": ", ' = "'), one_of(password(), drawn(both + "!@#$%&*", 8, 16)), 1))
        elif kind == 12:
            value = word(1, 16)
            made.append((one_of(secret, public, word(2, 9)) + one_of(": ", "=", ":\n"), one_of(value, value.capitalize(), value.upper()), 0))
        elif kind == 13:
            value = word(12, 24)
            made.append((one_of("", "of ", "the ", ". "), one_of(value.capitalize(), value.upper()), 0))
        elif kind == 14:
            parts = [word(2, 10) for _ in range(random.integers(2, 5))]
            value = one_of("".join(w.capitalize() for w in parts), parts[0] + "".join(w.capitalize() for w in parts[1:]), "_".join(parts).upper(), "-".join(parts), "/".join(parts).title())
            made.append((one_of("", "of ", "the ", word(2, 9) + "=", word(2, 9) + ": "), value, 0))
        else:
            value = one_of(drawn(numbers, 1, 9), drawn(numbers, 1, 4) + one_of("%", "px", ".0", ":00"), "#" + drawn(hexes, 6, 7), password())
            made.append((one_of(public, word(2, 9)) + one_of(": ", "=", ":"), value, 0))
    return pd.DataFrame(made, columns=["before", "value", "is_secret"])


def train(findings: pd.DataFrame | None = None) -> Forest:
    """A forest from labelled findings, a table of bounded size with before, value and is_secret."""
    rows = example_findings() if findings is None else findings
    x = np.array([describe(b or "", v) for b, v in zip(rows["before"], rows["value"], strict=True)], float)
    return Forest(x, rows["is_secret"].to_numpy(float))


def _judged(texts: list[str], forest: Forest) -> list[tuple[int, int, int, float]]:
    found = [(i, a, b) for i, text in enumerate(texts) for a, b in candidates(text)]
    if not found:
        return []
    scores = forest.scores(np.array([describe(texts[i][max(0, a - CONTEXT) : a], texts[i][a:b]) for i, a, b in found], float))
    return [(*at, float(p)) for at, p in zip(found, scores, strict=True)]


def scan(docs: DataFrame, forest: Forest, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per candidate: its id, span in code points (end exclusive), SHA-256, score.

    NULL and empty texts have no candidates; repeated rows are scanned each for itself.
    """
    common.prepare(docs.sparkSession)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(1).to_pylist()
        found = _judged(texts, forest)
        ids = batch.column(0).take(pa.array([i for i, *_ in found], pa.int64()))
        columns = [[a for _, a, _, _ in found], [b for _, _, b, _ in found]]
        values = pa.array([texts[i][a:b] for i, a, b, _ in found], pa.string())
        return pa.RecordBatch.from_arrays(
            [ids, *(pa.array(c, pa.int64()) for c in columns), values, pa.array([p for *_, p in found], pa.float64())],
            ["id", "start", "end", "value", "score"],
        )

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, start bigint, end bigint, value string, score double"
    found = common.map_batches(common.texts(docs, text_col, F.col(id_col).alias("id")), work, schema)
    return found.select("id", "start", "end", F.sha2("value", 256).alias("value_sha256"), "score")


def redact(docs: DataFrame, forest: Forest, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` with each secret in ``text_col`` replaced by a fixed mark; NULL stays NULL."""
    common.prepare(docs.sparkSession)
    at = docs.columns.index(text_col)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(at).to_pylist()
        for i, a, b, p in reversed(_judged([t or "" for t in texts], forest)):
            if p >= threshold:
                texts[i] = texts[i][:a] + REDACTED + texts[i][b:]
        columns = list(batch.columns)
        columns[at] = pa.array(texts, pa.string())
        return pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return common.map_batches(docs, work, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate in the documents, with the forest's score and verdict."""
    found = scan(common.read(spark, data_dir, "documents"), train())
    return found.select(F.col("id").alias("doc_id"), "start", "end", "value_sha256", "score", (F.col("score") >= 0.5).alias("is_secret"))
