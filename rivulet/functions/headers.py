"""Header (property) lookup on ``ARRAY<STRUCT<key, value>>`` lists.

Properties stay in list form, so their order, empty values and the
difference between a NULL list and an empty one survive every job.
Lookups match keys exactly and case-sensitively; when a key repeats, the
first entry wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def header(props, key: str | Column, key_field: str = "key") -> Column:
    """Value of the first property whose key equals ``key``; NULL when absent."""
    props = _c(props)
    key = F.lit(key) if isinstance(key, str) else key
    hit = F.filter(props, lambda p: p[key_field] == key)
    return F.try_element_at(hit, F.lit(1))["value"]


def header_ci(props, key_lower: str, key_field: str = "name") -> Column:
    """First value whose name equals ``key_lower`` after ASCII lower-casing."""
    props = _c(props)
    hit = F.filter(props, lambda p: F.lower(p[key_field]) == F.lit(key_lower))
    return F.try_element_at(hit, F.lit(1))


def property_count(props) -> Column:
    """Number of properties; NULL for a NULL list, 0 for an empty one."""
    props = _c(props)
    return F.when(props.isNotNull(), F.size(props))
