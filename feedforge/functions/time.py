"""Time parsing for load stamps, RFC 822 publication times and offset date-times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Load stamps are written 'YYYY-MM-DD HH:MM:SS' with an optional fraction of up to 6 digits.
LOAD_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

# RFC 822 times as news feeds write them, e.g. 'Mon, 01 Mar 2021 08:00:00 GMT'.
RFC822_PATTERN = r"^[A-Z][a-z]{2}, \d{2} [A-Z][a-z]{2} \d{4} \d{2}:\d{2}:\d{2} GMT$"

# ISO date-times with a numeric offset, e.g. '2021-03-01T23:30:00-0800'.
OFFSET_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})([+-])(\d{2})(\d{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def loaded_timestamp(c) -> Column:
    """Load-time text as a zoneless timestamp; anything not in the load-stamp form is NULL."""
    c = _col(c)
    return F.when(c.rlike(LOAD_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def rfc822_timestamp(c) -> Column:
    """'Dow, DD Mon YYYY HH:MM:SS GMT' as a zoneless UTC timestamp; other text is NULL."""
    c = _col(c)
    return F.when(
        c.rlike(RFC822_PATTERN),
        F.try_to_timestamp(F.substring(c, 6, 20), F.lit("dd MMM yyyy HH:mm:ss")).cast("timestamp_ntz"),
    )


def offset_instant(c) -> Column:
    """'YYYY-MM-DDTHH:MM:SS+HHMM' as the UTC instant it denotes (zoneless); else NULL."""
    c = _col(c)
    local = F.regexp_extract(c, OFFSET_PATTERN, 1).try_cast("timestamp_ntz")
    sign = F.when(F.regexp_extract(c, OFFSET_PATTERN, 2) == "-", F.lit(1)).otherwise(F.lit(-1))
    minutes = (
        F.regexp_extract(c, OFFSET_PATTERN, 3).try_cast("int") * 60
        + F.regexp_extract(c, OFFSET_PATTERN, 4).try_cast("int")
    )
    shifted = F.timestamp_add("MINUTE", sign * minutes, local)
    return F.when(c.rlike(OFFSET_PATTERN), shifted)


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` (zoneless timestamps), exact to the microsecond."""
    return F.unix_micros(_col(end).cast("timestamp")) - F.unix_micros(_col(start).cast("timestamp"))
