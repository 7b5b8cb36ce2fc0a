"""JSON payload access on Spark's VARIANT type, with strict JSON typing.

Payloads are stored as text.  ``parse_payload`` parses the text once into a
VARIANT; the field readers then check the JSON type of a value before casting,
so the quoted number ``"50.50"`` is never read as a number and ``7.5`` is never
read as an integer.

Spark's JSON parser stops after the first value and ignores what follows
(``{"a":1} x`` parses).  A payload counts as JSON only when the whole text is
one value, so the text is parsed inside a two-element array whose second
element is a fixed marker: trailing text breaks the array or the marker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Second element of the wrapper array; only a text that itself closes the
#: array and repeats this marker could pass without being one JSON value.
_MARKER = "\u0001rivulet-end-of-value\u0001"

#: JSON kinds reported for a payload text.
KINDS = ("object", "array", "string", "number", "boolean", "null", "invalid", "missing")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def wrap_for_parse(text) -> Column:
    """Parse ``[text, marker]``; the first step of :func:`parse_payload`."""
    return F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit('\n,"' + _MARKER.replace("\u0001", "\\u0001") + '"]')))


def unwrap_parsed(wrapped: Column) -> Column:
    """The payload VARIANT from :func:`wrap_for_parse`; NULL unless the text was one JSON value."""
    ok = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_MARKER)) & \
        F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))


def parse_payload(text) -> Column:
    """Strictly parse JSON text into a VARIANT; NULL unless it is one JSON value."""
    return unwrap_parsed(wrap_for_parse(text))


def json_kind(text, parsed: Column | None = None, missing: str | None = "missing") -> Column:
    """JSON kind of a text: object, array, string, number, boolean, null or invalid.

    A NULL text gives ``missing`` (or whatever ``missing`` is set to).  The kind
    of a valid value is decided by its first non-blank character, which the
    strict parse has already vetted.
    """
    text = _c(text)
    parsed = parse_payload(text) if parsed is None else parsed
    first = F.regexp_extract(text, r"^[ \t\n\r]*(.)", 1)
    kind = (
        F.when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .otherwise("number")
    )
    out = F.when(parsed.isNull(), F.lit("invalid")).otherwise(kind)
    return F.when(text.isNull(), F.lit(missing)).otherwise(out)


def variant_type(v: Column) -> Column:
    """Spark type name of a scalar VARIANT value (``STRING``, ``BIGINT``, ...)."""
    return F.schema_of_variant(v)


def _field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _is_number(t: Column) -> Column:
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _is_integer(t: Column) -> Column:
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT")


def get_string(v: Column, path: str) -> Column:
    """Value at ``path`` when it is a JSON string, else NULL."""
    f = _field(v, path)
    return F.when(variant_type(f) == "STRING", F.variant_get(f, "$", "string"))


def get_number(v: Column, path: str) -> Column:
    """Value at ``path`` as a double when it is a JSON number, else NULL."""
    f = _field(v, path)
    return F.when(_is_number(variant_type(f)), F.variant_get(f, "$", "double"))


def get_integer(v: Column, path: str) -> Column:
    """Value at ``path`` as a bigint when it is a JSON integer, else NULL."""
    f = _field(v, path)
    return F.when(_is_integer(variant_type(f)), F.variant_get(f, "$", "bigint"))


def get_array_length(v: Column, path: str) -> Column:
    """Length of the array at ``path``; NULL when absent or not an array."""
    f = _field(v, path)
    return F.when(variant_type(f).startswith("ARRAY"), F.size(F.variant_get(f, "$", "array<variant>")))


def is_object(v: Column) -> Column:
    return variant_type(v).startswith("OBJECT")


def json_string(text) -> Column:
    """Text encoded as a JSON string literal (quotes and escapes added)."""
    return F.regexp_extract(F.to_json(F.array(_c(text))), r"^\[(.*)\]$", 1)
