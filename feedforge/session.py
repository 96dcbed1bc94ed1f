"""Session settings and shared storage locations.

Every job calls :func:`configure` first: payload parsing needs repeated JSON keys to be
accepted (the last value wins), integer casts must fail instead of rounding (ANSI), and
all timestamps are read and written in UTC.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2023-03-01 00:00:00"

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every feedforge job relies on."""
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def as_of_literal(as_of) -> str:
    """Normalise an ``as_of`` argument (str or datetime) to 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    if isinstance(as_of, _dt.datetime):
        return as_of.isoformat(sep=" ")
    return str(as_of)


def as_of_column(as_of=None) -> Column:
    """The load stamp of a run: the given time, or the query start time when ``as_of`` is None.

    Both forms are constant within one query, so every row of a run carries the same stamp.
    """
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of_literal(as_of)).cast("timestamp")


def as_of_sql(as_of=None) -> str:
    """SQL text of :func:`as_of_column`, for model definitions kept as SQL."""
    if as_of is None:
        return "current_timestamp()"
    return f"CAST('{as_of_literal(as_of)}' AS TIMESTAMP)"


def load_stamp(as_of) -> Column:
    """``as_of`` as load-time text, 'YYYY-MM-DD HH:MM:SS.ffffff'."""
    return F.date_format(F.lit(as_of_literal(as_of)).cast("timestamp_ntz"), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state: checkpoints, published tables and history versions.

    The cluster names it in ``spark.checkpoint.dir``. A local session without that setting gets a
    private folder; on a cluster no machine's own folder would do, so it is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="feedforge-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work root for one run of a job."""
    return os.path.join(work_root(spark), name, uuid.uuid4().hex)
