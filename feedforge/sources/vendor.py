"""Parallel extraction of vendor payloads for a table of request windows.

The caller supplies ``fetcher(request: dict) -> iterable of payload texts``; a request
may yield several pages. Requests are spread over ``parallelism`` partitions, which is
also the limit of concurrent calls towards the vendor. Task retries repeat calls, so
extracted payloads should be landed (written) before they are reused.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def extract(
    requests: DataFrame, fetcher: Callable[[dict], Iterable[str]], parallelism: int = 8, keep: list[str] | None = None
) -> DataFrame:
    """One row per fetched page: the request's columns (or those in ``keep``), ``page`` (from 0) and ``payload``."""
    cols = keep or requests.columns
    schema = requests.select(*cols).schema.simpleString()[len("struct<"):-1]

    def fetch_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for req in batch.to_dict("records"):  # only the pages of one request are held at a time
                rows = [[*(req[c] for c in cols), page, payload] for page, payload in enumerate(fetcher(req))]
                if rows:
                    yield pd.DataFrame(rows, columns=[*cols, "page", "payload"])

    return requests.repartition(parallelism).mapInPandas(fetch_all, f"{schema}, page INT, payload STRING")
