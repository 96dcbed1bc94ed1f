"""Column expressions shared by the staged models and the jobs."""

from feedforge.functions.json import (
    json_date,
    json_int,
    json_path,
    json_subtree,
    json_text,
    parse_payload,
    payload_uid,
    surrogate_key,
    try_parse_payload,
)
from feedforge.functions.time import loaded_timestamp, rfc822_timestamp, offset_instant

__all__ = [
    "json_date",
    "json_int",
    "json_path",
    "json_subtree",
    "json_text",
    "parse_payload",
    "payload_uid",
    "surrogate_key",
    "try_parse_payload",
    "loaded_timestamp",
    "rfc822_timestamp",
    "offset_instant",
]
