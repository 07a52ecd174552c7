"""Delimited item lists as arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_list(c, sep: str = "#") -> Column:
    """Delimited text to an array; ``sep`` is literal text, not a pattern.  Empty pieces stay."""
    return F.split(_c(c), _quote_regex(sep), -1)


def last_element(c) -> Column:
    """Last element of an array, null for an empty or null array."""
    return F.try_element_at(_c(c), F.lit(-1))


def join_list(c, sep: str = "#") -> Column:
    """Array to delimited text."""
    return F.array_join(_c(c), sep)


def list_overlap(items, history) -> Column:
    """Elements of ``items`` that also occur in ``history``, in the order of ``items``."""
    return F.filter(_c(items), lambda x: F.array_contains(_c(history), x))


def _quote_regex(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
