"""Percentage shares as the reports state them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_of(part: str | Column, whole: str | Column) -> Column:
    """``(part / whole) * 100``, unrounded, in that order of operations.

    The result is null when either side is null or ``whole`` is 0, so a
    zero-total category gives null rather than an error or NaN.
    """
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)


def share_within_category(n: str | Column = "n", sum_count: str | Column = "sum_count") -> Column:
    """A row's count as a percentage of its category total."""
    return percent_of(n, sum_count)


def category_share_of_total(sum_count: str | Column = "sum_count", total_count: str | Column = "total_count") -> Column:
    """A category total as a percentage of the grand total."""
    return percent_of(sum_count, total_count)
