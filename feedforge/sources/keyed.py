"""Stored tables that are split by key hash, so that a merge rewrites only what it changes.

Each part is a folder that is never changed once written. A version of the table is a small
file that names the current folder of each part; writing it is the commit. Readers of an
older version keep their folders. One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.sources import store


class KeyedTable:
    """A table below ``root`` whose rows are dealt to ``parts`` folders by the hash of ``keys``."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: str, parts: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.parts = parts

    def part(self) -> Column:
        """The number of the part that a row belongs to."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")

    def folders(self) -> dict[int, str]:
        """The current folder of each part that has rows."""
        versions = store.list_children(self.spark, f"{self.root}/versions")
        if not versions:
            return {}
        text = self.spark.read.text(f"{self.root}/versions/{max(versions)}", wholetext=True).first()[0]
        return {int(part): folder for part, folder in json.loads(text).items()}

    def exists(self) -> bool:
        return bool(store.list_children(self.spark, f"{self.root}/versions"))

    def parts_of(self, rows: DataFrame) -> list[int]:
        """The parts that the keys of ``rows`` belong to; no more than the table has."""
        return [r["part"] for r in rows.select(self.part().alias("part")).distinct().collect()]

    def read(self, parts: list[int] | None = None, other_than: bool = False) -> DataFrame:
        """The rows of some parts (default: all), or with ``other_than`` those of all other parts."""
        wanted = [f for p, f in self.folders().items() if parts is None or (p in parts) != other_than]
        return self.spark.read.schema(self.schema).parquet(*wanted) if wanted else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, parts: list[int] | None = None) -> None:
        """Make ``rows`` the whole content of ``parts`` (default: of the table) and keep all other parts."""
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        columns = self.spark.createDataFrame([], self.schema).columns
        dealt = rows.select(*columns, self.part().alias("part")).hint("rebalance", F.col("part"))
        dealt.write.partitionBy("part").parquet(folder)
        kept = {} if parts is None else {p: f for p, f in self.folders().items() if p not in parts}
        new = {int(name[5:]): f"{folder}/{name}" for name in store.list_children(self.spark, folder) if name.startswith("part=")}
        number = len(store.list_children(self.spark, f"{self.root}/versions"))
        store.create_file(self.spark, f"{self.root}/versions/{number:012d}", json.dumps(kept | new))
