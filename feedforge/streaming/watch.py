"""Watch over the downloads: which requests were not answered in time.

Requests and landed files are read as two streams. Each stream's rows are kept by micro-batch, so
a batch that is replayed after a failure writes the same rows again. A request is judged once its
deadline has passed, against all files known by then, and each report is kept, so that no
request is reported twice. The deadline is compared with a given time rather than with
a watermark: the last requests are due even if no later row ever moves a watermark on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.plans.downloads import FIRST_DAY, LAST_DAY, ticker_requests
from feedforge.session import DEFAULT_AS_OF, as_of_literal, run_folder
from feedforge.sources import store
from feedforge.streaming.jobs import run_available, stream_table

REQUEST_SCHEMA = "feed STRING, entity STRING, ds DATE, next_ds DATE, due_at TIMESTAMP_NTZ"


def _kept(stream: DataFrame, root: str, name: str, reduce=lambda batch: batch) -> None:
    """Keep the rows of each micro-batch of ``stream`` below ``root``."""

    def keep(batch: DataFrame, number: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{root}/{name}/batch={number}")

    run_available(stream, f"{root}/progress/{name}", keep)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    known = store.path_exists(spark, path)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path) if known else spark.createDataFrame([], schema)


def unanswered_requests(
    spark: SparkSession, data_dir: str, delay: str = "1 day", as_of=DEFAULT_AS_OF, root: str | None = None, start: str = FIRST_DAY, end: str = LAST_DAY
) -> DataFrame:
    """All bar and news requests reported so far because no version of their file was written by
    ``due_at``, which is ``delay`` after the end of the requested window.

    Each run reads the new rows of both tables and reports the requests due by ``as_of``. What a file
    holds does not matter, and a file written after ``due_at`` takes no report back. ``root`` keeps
    the streams' progress, the open requests and the reports; without it each call starts afresh.
    """
    root = root or run_folder(spark, "unanswered_requests")
    requests = ticker_requests(stream_table(spark, data_dir, "tickers"), start, end)
    _kept(requests.withColumn("due_at", F.col("next_ds").cast("timestamp_ntz") + F.expr(f"INTERVAL {delay}")), root, "requests")
    files = stream_table(spark, data_dir, "landing_files").select("path", "modified_at")
    _kept(files, root, "files", lambda batch: batch.groupBy("path").agg(F.min("modified_at").alias("modified_at")))

    reported = _read(spark, f"{root}/reports", REQUEST_SCHEMA)
    due = _read(spark, f"{root}/requests", REQUEST_SCHEMA).where(F.col("due_at") <= F.lit(as_of_literal(as_of)).cast("timestamp_ntz")).distinct()
    path = F.concat_ws("/", "feed", "entity", F.concat(F.date_format("ds", "yyyy-MM-dd"), F.lit(".json")))
    first = _read(spark, f"{root}/files", "path STRING, modified_at TIMESTAMP_NTZ").groupBy("path").agg(F.min("modified_at").alias("first"))
    late = due.withColumn("path", path).join(first, "path", "left").where("first IS NULL OR first > due_at").drop("path", "first")
    late.join(reported, ["feed", "entity", "ds"], "left_anti").write.mode("append").parquet(f"{root}/reports")
    return _read(spark, f"{root}/reports", REQUEST_SCHEMA)
