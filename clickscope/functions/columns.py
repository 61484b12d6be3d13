"""Reusable column expressions.

Everything here builds Catalyst expressions from ``pyspark.sql.functions`` so
that it runs inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layouts accepted by the cleaner: exactly these, zero-padded.
TIMESTAMP_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z"
DATE_LAYOUT = r"^\d{4}-\d{2}-\d{2}\z"
# Genre lists are stored as names joined by comma and space.
GENRE_SEPARATOR = ", "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp_ntz(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` into a naive timestamp, else null.

    The layout is checked first.  The cast, which alone would accept more
    layouts, then returns null for impossible calendar values (day 30 of
    February, hour 25, month 0).  No time zone is involved.
    """
    s = _col(c)
    return F.when(s.rlike(TIMESTAMP_LAYOUT), s.try_cast("timestamp_ntz"))


def strict_date(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` into a date, else null (``NOT AVAILABLE`` too)."""
    s = _col(c)
    return F.when(s.rlike(DATE_LAYOUT), s.try_cast("date"))


def split_genres(c: str | Column) -> Column:
    """Split a genre text on the two characters comma and space, untrimmed."""
    return F.split(_col(c), GENRE_SEPARATOR, -1)


def jaccard(a: str | Column, b: str | Column) -> Column:
    """Intersection size over union size of two arrays taken as sets."""
    a, b = _col(a), _col(b)
    return F.try_divide(
        F.size(F.array_intersect(a, b)).cast("double"),
        F.size(F.array_union(a, b)).cast("double"),
    )


def squared_distance(xs: Sequence[Column], center: Sequence[float | Column]) -> Column:
    """Squared Euclidean distance, unrolled over a fixed number of dimensions."""
    terms = [(x - (F.lit(c) if not isinstance(c, Column) else c)) ** 2 for x, c in zip(xs, center)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def argmin_index(values: Sequence[Column]) -> Column:
    """Index of the smallest value, ties to the smaller index.

    The minimum is taken once with ``least``; the index is the first
    position equal to it.  The expression grows linearly with the number
    of values, and repeated sub-expressions are computed once by code
    generation.
    """
    if len(values) == 1:
        return F.lit(0)
    smallest = F.least(*values)
    idx = F.when(values[0] == smallest, F.lit(0))
    for i, v in enumerate(values[1:], start=1):
        idx = idx.when(v == smallest, F.lit(i))
    return idx


def uniform_hash(seed: int, *cols: str | Column) -> Column:
    """A value in [0, 1) derived from ``seed`` and the key columns.

    ``xxhash64`` of the seed and the key is deterministic for a given row, so
    random choices do not depend on partitioning or on task retries.
    """
    h = F.xxhash64(F.lit(seed), *[_col(c) for c in cols])
    # Keep 53 bits so the double is exact, then scale into [0, 1).
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
