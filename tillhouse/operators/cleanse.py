"""Typing whole columns of text, with bad values either raised or returned as rejects.

Each operator takes a DataFrame and column names and returns the typed table. With
``on_error='raise'`` any value that does not parse fails the job (one aggregate
counts them first); with ``on_error='reject'`` it returns ``(kept, rejected)``,
where ``rejected`` holds the original rows with the first failing column as
``reason``. Kept plus rejected rows always equal the input rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import is_blank, upper_trim
from tillhouse.functions.parsing import parse_amount, parse_timestamp


class CleansingError(ValueError):
    """Values that could not be typed, with a count per column."""


def _apply(df: DataFrame, cols: Sequence[str], parse: Callable[[str], Column], on_error: str):
    parsed = {c: parse(c) for c in cols}
    bad = {c: F.col(c).isNotNull() & ~is_blank(c) & parsed[c].isNull() for c in cols}
    typed = df.select(*[parsed[c].alias(c) if c in parsed else F.col(c) for c in df.columns])
    if on_error == "raise":
        counts = df.agg(*[F.count_if(bad[c]).alias(c) for c in cols]).first()
        failing = {c: counts[c] for c in cols if counts[c]}
        if failing:
            raise CleansingError(", ".join(f"{c}: {n} values" for c, n in failing.items()))
        return typed
    if on_error != "reject":
        raise ValueError("on_error must be 'raise' or 'reject'")
    reason = F.lit(None).cast("string")
    for c in reversed(list(cols)):
        reason = F.when(bad[c], F.lit(c)).otherwise(reason)
    flagged = df.withColumn("reason", reason)
    rejected = flagged.filter(F.col("reason").isNotNull())
    kept_rows = flagged.filter(F.col("reason").isNull()).drop("reason")
    kept = kept_rows.select(*[parsed[c].alias(c) if c in parsed else F.col(c) for c in df.columns])
    return kept, rejected


def normalize_timestamps(df: DataFrame, cols: Sequence[str], on_error: str = "raise"):
    """Type mixed-format date columns (day-first slashes, year-first dashes); blank is null."""
    return _apply(df, cols, parse_timestamp, on_error)


def normalize_amounts(df: DataFrame, cols: Sequence[str], on_error: str = "raise"):
    """Type amount columns: spaces dropped, decimal comma to point, sign kept, two decimals."""
    return _apply(df, cols, parse_amount, on_error)


def normalize_fields(df: DataFrame, text_cols: Sequence[str] = (), int_cols: Sequence[str] = (),
                     on_error: str = "raise"):
    """Trim and upper-case labels; trim and type ids and counts (blank is null)."""
    def as_int(c: str) -> Column:
        t = F.trim(F.col(c))
        return F.when(t.rlike(r"^-?[0-9]+$"), t.try_cast("bigint"))

    labelled = df.select(*[upper_trim(c).alias(c) if c in text_cols else F.col(c) for c in df.columns])
    return _apply(labelled, int_cols, as_int, on_error)
