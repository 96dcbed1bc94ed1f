"""Versioned table storage on the shared work folder.

Parquet folders support neither MERGE nor overwriting a table that is being read, so a
job that updates a table (history, current rows, quarantine) writes each result to a new
version folder and then repoints readers: a catalog view named after the table is
replaced to select from the new folder. Old versions stay readable until removed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from feedforge.session import work_root


def table_base(spark: SparkSession, name: str, base: str | None = None) -> str:
    return (base or f"{work_root(spark)}/tables").rstrip("/") + f"/{name}"


def new_version_path(base: str) -> str:
    return f"{base.rstrip('/')}/v{int(time.time() * 1000):015d}_{uuid.uuid4().hex[:8]}"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def repoint(spark: SparkSession, view: str, path: str) -> None:
    """Point the catalog view ``view`` at the Parquet folder ``path``."""
    if "." in view:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{view.split('.')[0]}`")
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(view)} AS SELECT * FROM parquet.`{path}`")


def write_version(
    df: DataFrame,
    name: str,
    base: str | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as a new version of table ``name``, repoint the view ``name`` to it and
    return the rows read back from the written folder (which also cuts the lineage)."""
    spark = df.sparkSession
    path = new_version_path(table_base(spark, name, base))
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    repoint(spark, name, path)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)


class Release:
    """Tables that change together: each is written first, and readers see them after :meth:`publish`."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[str, str] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write a new version of table ``name`` and return its rows; its readers keep the old one."""
        self.paths[name] = new_version_path(table_base(self.spark, name))
        df.write.parquet(self.paths[name])
        return self.spark.read.schema(df.schema).parquet(self.paths[name])

    def publish(self) -> None:
        for name, path in self.paths.items():
            repoint(self.spark, name, path)


def read_current(spark: SparkSession, name: str) -> DataFrame | None:
    """The current version of table ``name``, or None if it was never written."""
    if spark.catalog.tableExists(name):
        return spark.table(name)
    return None


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as a plain path of the local (or mounted) file system, or None if it lies on another one."""
    fs, p = _fs(spark, path)
    uri = fs.makeQualified(p).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file; it is there whole or not at all. An existing one is an error."""
    fs, p = _fs(spark, path)
    hidden = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}")
    out = fs.create(hidden, False)
    out.write(text.encode())
    out.close()
    if fs.exists(p) or not fs.rename(hidden, p):
        raise FileExistsError(path)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if not s.getPath().getName().startswith(".")]
