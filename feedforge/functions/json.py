"""JSON access on payload text, built on Spark's variant type.

A payload is parsed once with :func:`parse_payload`; fields are then read from the
variant without re-parsing. Semantics follow the operators of the staged models:

* ``json_subtree`` (``->``): the value under a key as JSON text. A missing key is SQL
  NULL, while a JSON ``null`` stays the text ``null``.
* ``json_text`` (``->>``): the value as unquoted text. A missing key and JSON ``null``
  both give SQL NULL; booleans give ``true``/``false``; objects and arrays give JSON text.
* ``json_date``: the calendar date written at the start of a date-time text; the time
  and any offset are ignored.
* ``json_int``: an integer read from text; under ANSI casting ``1.5`` or ``"abc"`` fail
  the query instead of rounding or giving NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIMPLE_KEY = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_path(*keys: str) -> str:
    """A variant path for nested object keys, quoting keys that are not identifiers."""
    parts = []
    for key in keys:
        if _SIMPLE_KEY.match(key):
            parts.append(f".{key}")
        else:
            parts.append("['" + key.replace("'", "\\'") + "']")
    return "$" + "".join(parts)


def parse_payload(c) -> Column:
    """Parse JSON text into a variant. Malformed text fails the query; a repeated key keeps
    its last value (``spark.sql.variant.allowDuplicateKeys``, set by ``configure``)."""
    return F.parse_json(_col(c))


def try_parse_payload(c) -> Column:
    """Like :func:`parse_payload`, but malformed or empty text gives NULL."""
    return F.try_parse_json(_col(c))


def json_field(v, *keys: str) -> Column:
    """The variant under a key path; SQL NULL when a key is missing."""
    return F.variant_get(_col(v), json_path(*keys), "variant")


def json_subtree(v, *keys: str) -> Column:
    """The value under a key path as canonical JSON text (``->``)."""
    return F.to_json(json_field(v, *keys))


def json_text(v, *keys: str) -> Column:
    """The value under a key path as unquoted text (``->>``)."""
    return F.variant_get(_col(v), json_path(*keys), "string")


def json_date(v, *keys: str) -> Column:
    """The date written in the first ten characters of a date-time text; offsets are not
    applied, so '2021-03-01T23:30:00-0800' is 2021-03-01."""
    return F.substring(json_text(v, *keys), 1, 10).try_cast("date")


def json_int(v, *keys: str) -> Column:
    """An integer field. Integral text converts; anything else raises under ANSI casting."""
    return json_text(v, *keys).cast("int")


def surrogate_key(*cols) -> Column:
    """MD5 hex of the columns as text, NULL read as '', joined by '-'."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def payload_uid(parsed, *extra) -> Column:
    """Content key of a parsed payload: the surrogate key of its canonical JSON text and any
    extra columns. Variant objects keep their keys sorted and numbers normalised, so
    white space and key order do not change the key."""
    return surrogate_key(F.to_json(_col(parsed)), *extra)
