"""Null-safe arithmetic on engagement counters.

Spark 4 runs with ANSI arithmetic: integer overflow and division by zero
raise. Counters are widened to ``bigint`` before they are added, and every
ratio goes through ``try_divide`` so a zero or NULL denominator yields NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def total_reactions(likes="likes", dislikes="dislikes") -> Column:
    """likes + dislikes as bigint; NULL when either part is NULL."""
    return _col(likes).cast("bigint") + _col(dislikes).cast("bigint")


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator as double; NULL on a zero or NULL denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def exceeds(value, limit) -> Column:
    """Strict ``value > limit``; a NULL on either side is not flagged (NULL -> false)."""
    return F.coalesce(_col(value) > _col(limit), F.lit(False))


def nan_to_null(c) -> Column:
    """Treat floating NaN as a missing value so it cannot poison statistics."""
    c = _col(c)
    return F.when(~F.isnan(c), c)
