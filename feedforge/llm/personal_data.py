"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find what is written in full. A skip-chain conditional random field adds what
is written another way: its nodes are the number-like and address-like expressions of a
document, in a chain, and repeated or similar expressions are all linked to one shared node,
however far apart they are. Loopy message passing over chain and links makes their labels agree,
so a phone number given in full once is also found wherever its country code is missing.

The field is trained by pseudo-likelihood on labelled documents: yours, or those made here.
"""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm import common

KINDS = ["email", "ip", "card", "phone"]
CERTAIN = 0.9  # marginal probability from which an added span counts
SETTLED = 1e-5  # largest change of a log message that counts as none

_AFTER_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# A run of digits is tried at its start only: from later digits it would fail alike.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![0-9A-Za-z])\(?[0-9][0-9().\x20-]{5,}[0-9](?![0-9A-Za-z])")
_SPELLED = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}\s?[\[(]at[\])]\s?[\w-]+(?:(?:\s?[\[(]dot[\])]\s?|\.)[\w-]+)+", re.ASCII | re.IGNORECASE)
_MARK = re.compile(r"[\[(]at[\])]", re.IGNORECASE)
_BRACKETED = re.compile(r"\s?[\[(](at|dot)[\])]\s?", re.IGNORECASE)
_DIGITS = re.compile("[0-9]+")
_WORD = re.compile(r"[^\W\d_]+")
# Words before an expression that tell what it is, by kind; the last list speaks against all.
_CUES = [
    {"email", "mail", "write", "contact"},
    {"ip", "host", "server", "address", "client"},
    {"card", "visa", "mastercard", "credit", "debit", "paid"},
    {"phone", "tel", "telephone", "call", "mobile", "fax", "cell"},
    {"order", "invoice", "id", "isbn", "version", "serial", "ref", "reference", "total", "item", "release", "ticket"},
]


def _luhn(digits: str) -> bool:
    doubled = sum(int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for i, d in enumerate(reversed(digits)))
    return doubled % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found by their at sign so that long runs without one cost nothing."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = last + len(text[last:at].rstrip(_LOCAL))
        match = _AFTER_AT.match(text, at) if start < at else None
        last = match.end() if match else at + 1
        if match:
            found.append((start, last))
        at = text.find("@", last)
    return found


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of what the fixed patterns find, in order; end is exclusive."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    if _DIGITS.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                spans.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            if 14 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
                spans.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _features(text: str, start: int, end: int) -> list[float]:
    value = text[start:end]
    digits = _digits(value)
    cues = {w.lower() for w in _WORD.findall(text[max(0, start - 40) : start])[-2:]}
    n = len(digits)
    return [
        1.0, n < 7, 7 <= n < 10, 10 <= n < 14, 14 <= n < 20, n >= 20, 14 <= n < 20 and _luhn(digits), value.count(".") == 3,
        "(" in value, value.count("-") + value.count(" ") > 0, bool(_BRACKETED.search(value)) or "@" in value, value.startswith("+"), *(bool(cues & words) for words in _CUES),
    ]


def _key(value: str) -> str:
    """What makes two expressions alike: their last seven digits, or the spelled-out address."""
    if "@" in value or _BRACKETED.search(value):
        return "@" + _BRACKETED.sub(lambda m: "@" if m[1].lower() == "at" else ".", value).lower()
    return _digits(value)[-7:]


def _nodes(text: str, known: list[tuple[int, int, int]]) -> tuple[list[tuple[int, int, int]], list[list[int]]]:
    """Expressions ``(start, label, end)`` with label 0 where unknown, and the groups of alike ones."""
    others = [m.span() for p, sign in ((_NUMBER, _DIGITS), (_SPELLED, _MARK)) if sign.search(text) for m in p.finditer(text)]
    nodes = [(a, k + 1, b) for a, k, b in known]
    taken = sorted((a, b) for a, _, b in known)
    starts = [a for a, _ in taken]
    for a, b in others:
        i = int(np.searchsorted(starts, b))
        if not any(y > a for _, y in taken[max(0, i - 4) : i]):
            nodes.append((a, 0, b))
    nodes.sort()
    alike: dict[str, list[int]] = {}
    for i, (a, _, b) in enumerate(nodes):
        alike.setdefault(_key(text[a:b]), []).append(i)
    return nodes, [group for group in alike.values() if len(group) > 1]


class SkipChainField:
    """Weights of the field: expression features, neighbours in the chain, and alike expressions."""

    def __init__(self, x: np.ndarray, y: np.ndarray, chain: np.ndarray, skip: np.ndarray, steps: int = 600):
        labels = len(KINDS) + 1
        seen = np.eye(labels)[y]
        near, alike = np.zeros_like(seen), np.zeros_like(seen)
        for edges, sums in ((chain, near), (skip, alike)):
            for a, b in (edges.T, edges.T[::-1]):
                np.add.at(sums, a, seen[b])
        inputs = np.hstack([x, near, alike])
        weights = np.zeros((inputs.shape[1], labels))
        speed = np.zeros_like(weights)
        for _ in range(steps):
            logits = inputs @ weights
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            speed = 0.9 * speed - 0.3 * (inputs.T @ (p - seen) / len(x) + 1e-3 * weights)
            weights += speed
        n = x.shape[1]
        self.features = weights[:n]
        self.chain, self.skip = ((w + w.T) / 2 for w in (weights[n : n + labels], weights[n + labels :]))

    def marginals(self, x: np.ndarray, known: np.ndarray, chain: np.ndarray, alike: np.ndarray) -> np.ndarray:
        """Label probabilities by loopy belief propagation; ``known`` labels above 0 are evidence.

        Each group of ``alike``, rows ``(expression, group)``, has a node of its own, so evidence
        reaches any number of repeats in two steps. Messages pass until they stop changing."""
        labels = self.features.shape[1]
        own = x @ self.features
        own[known > 0] = np.where(np.eye(labels)[known[known > 0]] > 0, 0.0, -50.0)
        groups = int(alike[:, 1].max()) + 1 if len(alike) else 0
        # Evidence settles the node of its group, however many repeats lack it.
        sure = alike[known[alike[:, 0]] > 0]
        given = np.zeros((groups, labels), bool)
        given[sure[:, 1], known[sure[:, 0]]] = True
        own = np.concatenate([own, np.where(given.any(1, keepdims=True) & ~given, -1e9, 0.0)])
        edges = np.concatenate([chain, alike + [0, len(x)]])
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        pair = np.concatenate([np.repeat([self.chain], len(chain), 0), np.repeat([self.skip], len(alike), 0)])
        pair = np.concatenate([pair, pair])
        back = np.roll(np.arange(len(source)), len(edges))
        messages = np.zeros((len(source), labels))
        step, change = 0.5, np.inf
        while change > SETTLED:
            belief = own.copy()
            np.add.at(belief, target, messages)
            fresh = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + pair, axis=1)
            moved = step * (fresh - fresh.max(1, keepdims=True) - messages)  # damped
            messages += moved
            change = np.abs(moved).max(initial=0.0)
            step *= 0.99  # loops can make messages swing for ever; smaller steps settle them
        belief = own[: len(x)].copy()
        inward = target < len(x)
        np.add.at(belief, target[inward], messages[inward])
        belief = np.exp(belief - belief.max(1, keepdims=True))
        return belief / belief.sum(1, keepdims=True)


def _graph(texts: list[str], known: list[list[tuple[int, int, int]]]):
    """All documents' expressions as one graph: owners, spans, features, known labels, chain edges,
    and ``(expression, group)`` of alike ones."""
    owners, spans, chain, alike, count = [], [], [], [], 0
    for i, (text, spans_known) in enumerate(zip(texts, known, strict=True)):
        nodes, groups = _nodes(text, spans_known)
        first = len(spans)
        spans += nodes
        owners += [i] * len(nodes)
        chain += pairwise(range(first, len(spans)))
        alike += [(a + first, count + g) for g, group in enumerate(groups) for a in group]
        count += len(groups)
    x = np.array([_features(texts[i], a, b) for i, (a, _, b) in zip(owners, spans, strict=True)], float)
    return owners, spans, x, np.array([k for _, k, _ in spans], int), np.array(chain, int).reshape(-1, 2), np.array(alike, int).reshape(-1, 2)


def example_documents(count: int = 1200, seed: int = 3) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Made-up texts with all their personal data as ``(start, kind, end)``: expressions in several
    notations, some repeated in another one, among other numbers."""
    random = np.random.default_rng(seed)

    def digits(n):
        return "".join(map(str, random.integers(0, 10, n)))

    def written(kind, value):
        if kind == 0:
            return value if random.random() < 0.5 else value.replace("@", " (at) ").replace(".", " (dot) ")
        if kind == 3:
            area, rest = value[:3], f"{value[3:6]}-{value[6:]}"
            return [f"+1 ({area}) {rest}", f"({area}) {rest}", f"{area}-{rest}"][random.integers(0, 3)]
        return value

    def card():
        body = "4" + digits(14)
        return next(body + str(d) for d in range(10) if _luhn(body + str(d)))

    made = []
    for _ in range(count):
        text, spans, given = "", [], []
        for _ in range(random.integers(1, 7)):
            if given and random.random() < 0.5:
                kind, value = given[random.integers(0, len(given))]
            else:
                kind = int(random.integers(0, 6))
                value = [
                    lambda: f"user{digits(2)}@mail.example.com",
                    lambda: ".".join(str(n) for n in random.integers(0, 256, 4)),
                    card,
                    lambda: digits(10),
                    lambda: digits(random.integers(8, 20)),
                    lambda: f"{digits(4)}-{digits(2)}-{digits(2)} {digits(2)}",
                ][kind]()
                given.append((kind, value))
            words = sorted(_CUES[min(kind, 4)])
            text += str(random.choice(["so the ", "and ", f"{random.choice(words)} ", f"{random.choice(words)} "]))
            start = len(text)
            text += written(kind, value)
            if kind < 4:
                spans.append((start, kind, len(text)))
            text += " then "
        made.append((text, spans))
    return made


def train(documents: list[tuple[str, list[tuple[int, int, int]]]] | None = None) -> SkipChainField:
    """The field fitted on labelled texts, a list of bounded size."""
    texts, spans = zip(*(documents or example_documents()), strict=True)
    _, _, x, y, chain, alike = _graph(list(texts), list(spans))
    same = alike[1:, 1] == alike[:-1, 1]  # learned from neighbours in a group
    return SkipChainField(x, y, chain, np.stack([alike[:-1, 0][same], alike[1:, 0][same]], axis=1))


def find(texts: list[str], field: SkipChainField) -> list[tuple[list, list]]:
    """Per text, the spans of the fixed patterns, and all spans with those that the field adds."""
    base = [base_spans(t) for t in texts]
    owners, spans, x, known, chain, alike = _graph(texts, base)
    every = [list(b) for b in base]
    if len(spans):
        belief = field.marginals(x, known, chain, alike)
        label = belief.argmax(1)
        for i in np.flatnonzero((known == 0) & (label > 0) & (belief.max(1) >= CERTAIN)):
            every[owners[i]].append((spans[i][0], int(label[i]) - 1, spans[i][2]))
    return [(b, sorted(e)) for b, e in zip(base, every, strict=True)]


def scan(docs: DataFrame, field: SkipChainField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, base, spans)`` per document: lists of ``(start, kind, end)`` in code points, end
    exclusive, in order. NULL and empty texts have none."""
    common.prepare(docs.sparkSession)
    span = "array<struct<start: bigint, kind: string, end: bigint>>"

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = find(batch.column(1).to_pylist(), field)
        item = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
        lists = [pa.array([[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in f[i]] for f in found], item) for i in (0, 1)]
        return pa.RecordBatch.from_arrays([batch.column(0), *lists], ["id", "base", "spans"])

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, base {span}, spans {span}"
    return common.map_batches(common.texts(docs, text_col, F.col(id_col).alias("id")), work, schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of personal data in every document, and where it is."""
    found = scan(common.read(spark, data_dir, "documents"), train())

    def joined(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def counted(kind: str):
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(F.col("id").alias("doc_id"), *map(counted, KINDS), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
