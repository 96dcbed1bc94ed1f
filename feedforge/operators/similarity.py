"""Near-duplicate search over word shingles with MinHash and banded LSH.

Documents become sets of word 3-shingles. Each set gets ``bands * rows`` MinHash values,
computed with built-in hash expressions inside the JVM (no Python per row). Two sets
share a band bucket when ``rows`` consecutive MinHash values agree; the chance of that
for Jaccard ``s`` is ``1 - (1 - s**rows) ** bands``, about 0.9996 at s = 0.8 for the
defaults (20 bands of 5). Candidate pairs are then verified with the exact Jaccard index
of the full shingle sets, so every returned pair is exact and nothing is capped.

Documents with identical shingle sets are first collapsed to one representative, so a
widely syndicated text enters the band buckets once; its copies are paired back exactly
at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.operators.components import components
from feedforge.session import work_root


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, k: int = 3) -> DataFrame:
    """``(id, shingles)``: the distinct k-word shingles of each text (tags stripped,
    lower-cased, split on white space); texts with fewer than k words are left out."""
    words = F.filter(
        F.split(F.lower(F.regexp_replace(F.col(text_col), "<[^>]*>", "")), r"\s+"),
        lambda w: w != "",
    )
    with_words = docs.select(F.col(id_col).alias("id"), words.alias("w")).where(F.size("w") >= k)
    grams = F.transform(
        F.sequence(F.lit(0), F.size("w") - k),
        lambda i: F.array_join(F.slice("w", i + 1, k), " "),
    )
    return with_words.select("id", F.array_sort(F.array_distinct(grams)).alias("shingles"))


def minhash_signatures(sets: DataFrame, n: int) -> DataFrame:
    """``(rep, mh)``: n MinHash values per shingle set.

    Shingles are exploded to rows and hashed once; the n hash functions are ``xxhash64`` of
    that hash with n different second arguments. All of it is plain codegen'd column
    arithmetic followed by one hash aggregation of n ``min`` values per set.
    """
    # Hashing is CPU-bound on few bytes: spread the sets over all shuffle partitions
    # explicitly, so adaptive coalescing does not squeeze them into one task.
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grams = sets.repartition(parts, "rep").select("rep", F.explode("shingles").alias("g")).select(
        "rep", F.xxhash64("g").alias("h")
    )
    hashed = grams.select("rep", *[F.xxhash64("h", F.lit(i)).alias(f"m{i}") for i in range(n)])
    mins = hashed.groupBy("rep").agg(*[F.min(f"m{i}").alias(f"m{i}") for i in range(n)])
    return mins.select("rep", F.array(*[F.col(f"m{i}") for i in range(n)]).alias("mh"))


def band_buckets(sets: DataFrame, bands: int, rows: int) -> DataFrame:
    """``(rep, band, bucket)``: the bucket of each set in each band."""
    values = F.array(*[F.xxhash64(F.slice("mh", b * rows + 1, rows)) for b in range(bands)])
    return minhash_signatures(sets, bands * rows).select("rep", F.posexplode(values).alias("band", "bucket"))


def verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(ra, rb)`` of ``sets`` whose exact Jaccard index reaches the threshold, with it."""
    a = sets.select(F.col("rep").alias("ra"), F.col("shingles").alias("sa"))
    b = sets.select(F.col("rep").alias("rb"), F.col("shingles").alias("sb"))
    similarity = F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))
    return pairs.join(a, "ra").join(b, "rb").select("ra", "rb", similarity.alias("similarity")).where(F.col("similarity") >= threshold)


def similar_groups(sets: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 5) -> DataFrame:
    """``(id, group)``: sets that chains of similar pairs connect share a group.

    In each bucket all sets are first compared with one of them, which groups a popular text's
    copies in one pass. Only sets of a bucket that are then in different groups are compared
    pairwise, so no link between groups is missed and a large group is never paired with itself.
    """
    work_root(sets.sparkSession)
    keyed = sets.withColumn("set_key", F.xxhash64(F.array_join("shingles", "\u0001"))).checkpoint()
    reps = keyed.groupBy("set_key", "shingles").agg(F.min("id").alias("rep")).checkpoint()
    buckets = band_buckets(reps, bands, rows).checkpoint()
    hubs = buckets.groupBy("band", "bucket").agg(F.min("rep").alias("ra"), F.count(F.lit(1)).alias("n")).where("n > 1")
    spokes = buckets.join(hubs, ["band", "bucket"]).select("ra", F.col("rep").alias("rb")).where("ra != rb").distinct()
    links = verified(spokes, reps, threshold).select(F.col("ra").alias("a"), F.col("rb").alias("b")).checkpoint()
    near = components(links)

    rooted = buckets.join(near.withColumnRenamed("node", "rep"), "rep", "left").withColumn("root", F.coalesce("root", "rep"))
    open_buckets = rooted.groupBy("band", "bucket").agg((F.min("root") != F.max("root")).alias("mixed")).where("mixed")
    mixed = rooted.join(open_buckets, ["band", "bucket"], "left_semi")
    x, y = mixed.alias("x"), mixed.alias("y")
    across = x.join(y, ["band", "bucket"]).where(F.col("x.root") < F.col("y.root"))
    rest = verified(across.select(F.col("x.rep").alias("ra"), F.col("y.rep").alias("rb")).distinct(), reps, threshold)
    groups = components(links.unionByName(rest.select(F.col("ra").alias("a"), F.col("rb").alias("b"))))
    members = keyed.join(reps, ["set_key", "shingles"]).select("id", "rep")
    return members.join(groups.withColumnRenamed("node", "rep"), "rep", "left").select("id", F.coalesce("root", "rep").alias("group"))


def similar_pairs(sets: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 5) -> DataFrame:
    """Pairs ``(id_a, id_b, similarity)`` with id_a < id_b and exact Jaccard >= threshold."""
    # Stored: the sets feed the signatures, the exact check and the expansion to ids.
    work_root(sets.sparkSession)
    keyed = sets.withColumn("set_key", F.xxhash64(F.array_join("shingles", "\u0001"))).checkpoint()
    # One representative per identical shingle set.
    reps = keyed.groupBy("set_key", "shingles").agg(F.min("id").alias("rep")).checkpoint()
    buckets = band_buckets(reps, bands, rows)
    a, b = buckets.alias("a"), buckets.alias("b")
    cand = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket")))
        .where(F.col("a.rep") < F.col("b.rep"))
        .select(F.col("a.rep").alias("ra"), F.col("b.rep").alias("rb"))
        .distinct()
    )
    scored = verified(cand, reps, threshold)
    # Expand representatives back to all ids carrying the same set.
    members = keyed.join(reps.select("set_key", "shingles", "rep"), ["set_key", "shingles"]).select("rep", "id")
    ma = members.select(F.col("rep").alias("ra"), F.col("id").alias("ia"))
    mb = members.select(F.col("rep").alias("rb"), F.col("id").alias("ib"))
    cross = scored.join(ma, "ra").join(mb, "rb").select(
        F.least("ia", "ib").alias("id_a"), F.greatest("ia", "ib").alias("id_b"), "similarity"
    )
    same = (
        ma.alias("x")
        .join(ma.alias("y"), "ra")
        .where(F.col("x.ia") < F.col("y.ia"))
        .select(F.col("x.ia").alias("id_a"), F.col("y.ia").alias("id_b"), F.lit(1.0).alias("similarity"))
    )
    return cross.unionByName(same)
