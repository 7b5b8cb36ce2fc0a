"""Byte-body decoding: UTF-8 with replacement, validity and JSON checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.functions.json import parse_payload

_REPLACEMENT = "�"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _raw(body) -> Column:
    # Reinterpret the bytes as a string without validation.
    return _c(body).cast("string")


def decode_utf8(body) -> Column:
    """Decode bytes as UTF-8, replacing each maximal invalid subsequence by U+FFFD.

    NULL stays NULL and empty bytes give ''.
    """
    return F.make_valid_utf8(_raw(body))


def is_valid_utf8(body) -> Column:
    """True when the bytes are valid UTF-8; NULL for NULL."""
    return F.is_valid_utf8(_raw(body))


def _count_replacement_bytes(s: Column) -> Column:
    return (F.octet_length(s) - F.octet_length(F.replace(s, F.lit(_REPLACEMENT), F.lit("")))) / 3


def replaced_count(body) -> Column:
    """Number of U+FFFD characters that decoding added (0 for NULL).

    U+FFFD characters already present as valid bytes are not counted.
    """
    raw = _raw(body)
    added = _count_replacement_bytes(F.make_valid_utf8(raw)) - _count_replacement_bytes(raw)
    return F.coalesce(added.cast("int"), F.lit(0))


def is_json_text(text) -> Column:
    """True when the text is exactly one JSON value (blank space around allowed).

    False for '' and for NULL.
    """
    return F.coalesce(parse_payload(text).isNotNull(), F.lit(False))
