"""Stream-name glob patterns: ``*`` is any run, ``?`` is one character.

Every other character, including ``%``, ``_`` and ``.``, matches only itself,
and the whole name must match.  Patterns become SQL LIKE patterns, which
Spark evaluates JVM-side and can push into a Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ESCAPE = "\\"


def glob_to_like(pattern: str) -> str:
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in ("%", "_", _ESCAPE):
            out.append(_ESCAPE + ch)
        else:
            out.append(ch)
    return "".join(out)


def glob_match(col, pattern: str) -> Column:
    """Column predicate: ``col`` matches the glob ``pattern`` case-sensitively."""
    col = F.col(col) if isinstance(col, str) else col
    return col.like(glob_to_like(pattern))
