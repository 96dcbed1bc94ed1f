"""Text normalisation helpers that Spark has no built-in for."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF so Python workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACE_RUN = re.compile(r"\s+")


def _normalise(s: str | None) -> str | None:
    if s is None:
        return None
    folded = unicodedata.normalize("NFKC", s).casefold()
    return _SPACE_RUN.sub(" ", folded).strip()


@F.pandas_udf(T.StringType())
def normalize_title(titles: pd.Series) -> pd.Series:
    """Unicode NFKC form, case-folded, white-space runs (no-break spaces included) made one
    space and the ends trimmed. Arrow-batched; Spark has no NFKC or case-fold built-in."""
    return titles.map(_normalise)
