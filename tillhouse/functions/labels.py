"""Label normalisation shared by dimensions, reports and quality checks.

All of these are native column expressions, so they stay inside whole-stage code
generation. ``trim`` removes ASCII spaces only, as in the source databases.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Label of the group that collects facts with no known region, and its code.
UNKNOWN_REGION_NAME = "Non défini"
UNKNOWN_REGION_CODE = "N/A"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_trim(c: str | Column) -> Column:
    """Dimension label: trimmed and upper-cased with full Unicode case mapping."""
    return F.upper(F.trim(col(c)))


def lower_rtrim(c: str | Column) -> Column:
    """Status or method label as the store groups it: lower case, trailing spaces ignored.

    ``'Completed'`` and ``'completed '`` share a label while ``' pending'`` keeps its
    leading space, as a case-insensitive, trailing-space-insensitive collation does.
    """
    return F.lower(F.rtrim(col(c)))


def full_name(first: str | Column, last: str | Column) -> Column:
    """``FIRST LAST`` upper-cased; null when either part is null (``concat`` semantics)."""
    return F.concat(upper_trim(first), F.lit(" "), upper_trim(last))


def is_blank(c: str | Column) -> Column:
    """True for null or for text that is empty after trimming spaces."""
    c = col(c)
    return c.isNull() | (F.trim(c.cast("string")) == "")
