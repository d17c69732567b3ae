"""Typing the payment feed's text: ids, mixed-format dates and amounts.

Every parser is a native column expression built on ``rlike``, ``regexp_extract``,
``try_cast`` and ``try_make_timestamp_ntz``: bad text gives null (or a reason),
never an error, whether or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.labels import col

# A time of day after a date: a space or 'T', then H:m, H:m:s or H:m:s.fraction.
_TIME = r"(?:[ T]([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2})(?:\.[0-9]+)?)?)?"
#: Day-first slash dates (d/M/yyyy), optionally with a time.
DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + _TIME + r"$"
#: Year-first dash dates (yyyy-M-d), optionally with a time.
YEAR_FIRST = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + _TIME + r"$"

#: One unsigned decimal number: digits with at most one point.
_UNSIGNED = r"^(?:[0-9]+\.?[0-9]*|\.[0-9]+)$"
#: The same with an optional leading minus sign.
_SIGNED = r"^-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)$"

#: What most values look like, and a plain cast reads: ``yyyy-MM-dd HH:mm:ss`` and an amount with cents.
_PLAIN_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_PLAIN_AMOUNT = r"^-?[0-9]{1,8}\.[0-9]{2}$"

_WIDE = "decimal(38,18)"


def strip_blanks(c: str | Column) -> Column:
    """Trim spaces and tabs at both ends (``trim`` alone leaves tabs)."""
    return F.regexp_replace(col(c), r"^[ \t]+|[ \t]+$", "")


def parse_id(c: str | Column) -> Column:
    """An id is its space-trimmed text when that is only digits (leading zeros allowed)."""
    t = F.trim(col(c))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def parse_timestamp(c: str | Column) -> Column:
    """Mixed-format wall-clock timestamp.

    After trimming spaces and tabs, ``d/M/yyyy`` is day-first and ``yyyy-M-d`` is
    year-first; either may carry a time ``H:m``, ``H:m:s`` or ``H:m:s.fraction``
    after a space or ``T`` (the fraction is dropped, a missing time is midnight and
    missing seconds are zero). Any other shape, or an impossible date or time such
    as 31/02 or hour 24, gives null.

    The shape is checked once: a day-first value is rewritten year-first, any
    other shape becomes null, a fraction of a second is cut off, and the text is
    cast to ``timestamp_ntz`` (no time zone is involved; an impossible date or time
    gives null). Text that is already in this form is cast at once. The rest is one linear
    chain, so even where Spark cannot share sub-expressions (a pushed-down filter) each
    pattern runs once per value.
    """
    t = F.btrim(col(c), F.lit(" \t"))
    canonical = F.when(
        t.rlike(DAY_FIRST), F.regexp_replace(t, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "$3-$2-$1")
    ).when(t.rlike(YEAR_FIRST), t)
    return F.when(col(c).rlike(_PLAIN_TIME), col(c).try_cast("timestamp_ntz")).otherwise(
        F.regexp_replace(canonical, r"\.[0-9]+$", "").try_cast("timestamp_ntz"))


def clean_amount(c: str | Column) -> Column:
    """Payment-file amount: keep digits, commas and points, commas become points.

    The rest must read as one unsigned number, rounded half away from zero to cents.
    So ``-5,00`` gives 5.00, ``3,998`` gives 4.00 and ``1.234,56`` gives null.
    """
    kept = F.translate(F.regexp_replace(col(c), r"[^0-9.,]", ""), ",", ".")
    return F.when(kept.rlike(_UNSIGNED), F.round(kept.try_cast(_WIDE), 2).try_cast("decimal(10,2)"))


def parse_amount(c: str | Column) -> Column:
    """Warehouse-load amount: drop ASCII spaces, commas become points, sign kept.

    Null for null or blank text, more than one point, any other character (a
    no-break space, a currency sign, letters), or a value beyond ``decimal(10,2)``.
    ``9 998`` gives 9998.00 and ``-5,00`` gives -5.00.
    """
    kept = F.translate(F.regexp_replace(col(c), " ", ""), ",", ".")
    return F.when(col(c).rlike(_PLAIN_AMOUNT), col(c).try_cast("decimal(10,2)")).when(
        kept.rlike(_SIGNED), F.round(kept.try_cast(_WIDE), 2).try_cast("decimal(10,2)"))


def amount_is_valid(c: str | Column) -> Column:
    """True when :func:`clean_amount` reads a number from the text."""
    return clean_amount(c).isNotNull()
