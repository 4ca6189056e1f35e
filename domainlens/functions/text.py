"""Small text expressions shared by the DNS and web jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_quotes(c) -> Column:
    """Remove every leading and trailing '"' (inner quotes of a multi-part
    TXT record stay)."""
    return F.regexp_replace(_col(c), r'^"+|"+\z', "")


def join_present(arr) -> Column:
    """``', '``-joined non-NULL elements; NULL when the array is NULL or
    holds no usable element."""
    a = _col(arr)
    return F.when(F.exists(a, lambda x: x.isNotNull()), F.array_join(a, ", "))


def join_or(arr, text: str) -> Column:
    """:func:`join_present`, or the placeholder ``text`` when it is NULL (a
    failed or absent lookup, or one without a usable record)."""
    return F.coalesce(join_present(arr), F.lit(text))


def first_item(arr) -> Column:
    """First element of an array, NULL for NULL or empty arrays."""
    return F.try_element_at(_col(arr), F.lit(1))


def last_item(arr) -> Column:
    """Last element of an array, NULL for NULL or empty arrays."""
    return F.try_element_at(_col(arr), F.lit(-1))
