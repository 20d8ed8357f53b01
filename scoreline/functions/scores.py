"""Score validity rules.

A usable score is a probability: not null, not NaN and within [0, 1], bounds
included.  Audits report the other values instead of dropping them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_score(score: str | Column = "score", lo: float = 0.0, hi: float = 1.0) -> Column:
    """True for a non-null, non-NaN score within [lo, hi]; false otherwise (never null)."""
    s = _col(score)
    return F.coalesce(s.isNotNull() & ~F.isnan(s) & (s >= F.lit(lo)) & (s <= F.lit(hi)), F.lit(False))


def is_out_of_range(score: str | Column = "score", lo: float = 0.0, hi: float = 1.0) -> Column:
    """True for a non-null score that is NaN or outside [lo, hi]."""
    s = _col(score)
    return F.coalesce(s.isNotNull() & (F.isnan(s) | (s < F.lit(lo)) | (s > F.lit(hi))), F.lit(False))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as a bigint (0 for no rows)."""
    return F.count(F.when(cond, F.lit(1)))
