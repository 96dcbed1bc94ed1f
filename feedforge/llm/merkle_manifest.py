"""Merkle manifest of a dataset: one root for all rows, and a version of it for each changed row.

Each row is a leaf. The leaves of each source form a tree of three-way runs, and the roots of
these trees form the top tree in the same way. The tree is persistent: a changed leaf creates
a version that shares all nodes but the leaf's own ancestors, which are copied.

Trees are cut into aligned blocks, of 729 neighbouring nodes by default, so that every run
lies in one block. A block is built in one task. Its top node is a leaf of the next, much
smaller layer, until one node is left. The way back down gives each block the path from
its top to the root, which all versions of its leaves continue on.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.llm import common

ARITY = 3
BLOCK_LEVELS = 6


def digest(*parts: str) -> str:
    """Lower-case hex SHA-256 of the parts, concatenated."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def height(nodes: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while nodes > 1:
        nodes = -(-nodes // ARITY)
        levels += 1
    return levels


def _levels(rows: pd.DataFrame, most: int) -> list[list[str]]:
    """The nodes of a block, level by level, from its leaves to its top, ``most`` levels above them."""
    found = [rows["hash"].tolist()]
    for _ in range(min(most, height(int(rows["size"].iloc[0])))):
        below = found[-1]
        found.append([digest(*below[i : i + ARITY]) for i in range(0, len(below), ARITY)])
    return found


def _path(levels: list[list[str]], place: int) -> list[str]:
    """The siblings of a leaf's branch: at each level those on its left, then those on its right."""
    path = []
    for nodes in levels[:-1]:
        first = place - place % ARITY
        path += ["".join(nodes[first:place]), "".join(nodes[place + 1 : first + ARITY])]
        place //= ARITY
    return path


def fold(leaf: str, path: list[str]) -> list[str]:
    """The copied ancestors of a changed leaf, from its parent to the root of its version."""
    copied = []
    for left, right in zip(path[::2], path[1::2], strict=True):
        leaf = digest(left, leaf, right)
        copied.append(leaf)
    return copied


def leaf_hash(*columns: Column) -> Column:
    """Hash of a row: each value as UTF-8 byte count, colon and text, or ``-`` if it is NULL."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _placed(rows: DataFrame, order: list[str], tree: str | None = None) -> DataFrame:
    """``rows`` with ``place``, their number from 0 in ``order``, and ``size``, their count; both within
    each value of ``tree``, which must be the first column of ``order``.

    Rows are sorted over all tasks, so one large tree is spread like any other. The sorted rows
    are stored, since a repeated sort could cut its ranges elsewhere.
    """
    stored = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    stored = stored.withColumn("part", F.shiftright("at", 33))
    within = F.col(tree) if tree else F.lit(0)
    parts = stored.groupBy("part", within.alias("within")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("within")
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", "within", "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(whole).alias("size"))
    r, p = stored.alias("r"), parts.alias("p")
    joined = r.join(p, (F.col("r.part") == F.col("p.part")) & within.eqNullSafe(F.col("p.within")))
    return joined.select(*[f"r.{c}" for c in rows.columns], (F.col("before") + F.col("at") - F.col("first")).alias("place"), "size")


def _block(levels: int) -> Column:
    return F.floor(F.col("place") / ARITY**levels).alias("block")


def _tops(nodes: DataFrame, most: int) -> DataFrame:
    """The top node of each block of ``nodes``, which are the nodes of the next layer."""

    def work(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        top = _levels(rows.sort_values("place"), most)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "hash": [top], "size": [-(-int(rows["size"].iloc[0]) // ARITY**most)]})

    blocks = nodes.select("tree", "place", "hash", "size").groupBy("tree", _block(most))
    return blocks.applyInPandas(work, "tree bigint, place bigint, hash string, size bigint").checkpoint()


def _in_blocks(nodes: DataFrame, above: DataFrame, most: int, work, schema: str) -> DataFrame:
    """Apply ``work(nodes in order, their block's row of above)`` to each block."""
    blocks = nodes.groupBy("tree", _block(most))
    return blocks.cogroup(above.groupBy("tree", "place")).applyInPandas(lambda rows, top: work(rows.sort_values("place"), top.iloc[0]), schema)


def _paths(nodes: DataFrame, most: int) -> DataFrame:
    """``(tree, place, path, root)``: the path from each node of a layer to the root of its tree.

    ``nodes`` has tree, place, hash and size, the number of the tree's nodes in this layer.
    """

    def work(rows: pd.DataFrame, top: pd.Series) -> pd.DataFrame:
        levels, upper = _levels(rows, most), list(top["path"])
        paths = [_path(levels, i) + upper for i in range(len(rows))]
        return pd.DataFrame({"tree": rows["tree"], "place": rows["place"], "path": paths, "root": top["root"]})

    roots = nodes.where("size = 1").select("tree", "place", F.array().cast("array<string>").alias("path"), F.col("hash").alias("root"))
    branched = nodes.where("size > 1")
    if branched.isEmpty():
        return roots
    above = _paths(_tops(branched, most), most)
    return roots.unionByName(_in_blocks(branched, above, most, work, "tree bigint, place bigint, path array<string>, root string"))


def manifest(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The tree over ``leaves`` ``(id, source, hash, changed)``, with a version for each changed leaf.

    Leaves are ordered by source (NULL first, by bytes), id and hash. Each gives one row: id, leaf,
    ``subroot`` (the source's root), ``root``, ``proof_sha256`` (hash of all siblings on the way
    up), ``changed_leaf``, ``copied`` (the new ancestors, from the parent to the version's root) and
    ``folded_root``, the version's root. A leaf whose ``changed`` is NULL is folded as it is and so
    gives ``root``. An empty table gives no rows; a single leaf is its own root. Blocks of
    ``3 ** block_levels`` nodes are built in one task each.
    """
    common.prepare(leaves.sparkSession)
    leaves = leaves.select("id", "source", "hash", "changed").checkpoint()
    sources = _placed(leaves.select("source").distinct(), ["source"]).select("source", F.col("place").alias("tree"), F.col("size").alias("sources"))
    placed = _placed(leaves, ["source", "id", "hash"], "source")
    p, s = placed.alias("p"), sources.alias("s")
    nodes = p.join(s, F.col("p.source").eqNullSafe(F.col("s.source"))).select("s.tree", "p.place", "p.size", "p.id", "p.hash", "p.changed")

    to_subroot = _paths(_tops(nodes, block_levels), block_levels)
    subroots = to_subroot.where("place = 0").join(sources, "tree")
    top_tree = subroots.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"), F.col("root").alias("hash"), F.col("sources").alias("size"))
    to_root = _paths(top_tree.checkpoint(), block_levels).select(F.col("place").alias("tree"), F.col("path").alias("upper"), F.col("root").alias("top"))
    above = to_subroot.join(to_root, "tree").select(
        "tree", "place", F.concat("path", "upper").alias("path"), F.col("root").alias("subroot"), F.col("top").alias("root")
    )

    def work(rows: pd.DataFrame, top: pd.Series) -> pd.DataFrame:
        levels, upper = _levels(rows, block_levels), list(top["path"])
        upper_proof = "".join(upper)
        proofs, copies = [], []
        for i, (leaf, changed) in enumerate(zip(rows["hash"], rows["changed"], strict=True)):
            own = _path(levels, i)
            proofs.append(digest(*own, upper_proof))
            start = leaf if changed is None else changed
            copies.append(fold(start, own + upper) or [start])
        return pd.DataFrame(
            {
                "id": rows["id"], "leaf": rows["hash"], "subroot": top["subroot"], "root": top["root"], "proof_sha256": proofs,
                "changed_leaf": rows["changed"], "copied": copies, "folded_root": [c[-1] for c in copies],
            }
        )

    texts = "leaf string, subroot string, root string, proof_sha256 string, changed_leaf string, copied array<string>, folded_root string"
    return _in_blocks(nodes, above, block_levels, work, f"id {leaves.schema['id'].dataType.simpleString()}, {texts}")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of all documents, checked against copies that lost their line breaks.

    The changed copy of a document whose id has an even CRC-32 lacks all line breaks;
    ``verified`` tells whether its version has the manifest's root.
    """
    docs = common.read(spark, data_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars"]
    changed = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    leaves = docs.select(
        F.col("doc_id").alias("id"),
        "source",
        leaf_hash(*map(F.col, columns), F.col("text")).alias("hash"),
        F.when(changed, leaf_hash(*map(F.col, columns), F.replace(F.col("text"), F.lit("\n"), F.lit("")))).alias("changed"),
    )
    found = manifest(leaves).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
