"""Helpers shared by the job modules: store resolution and exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.store import Store


def store_of(spark: SparkSession, base: str | Store) -> Store:
    """Accept a folder of store tables or an already built :class:`Store`."""
    return base if isinstance(base, Store) else Store(spark, base)


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(num: str | Column, den: str | Column, scale: int, out_type: str, factor: int = 1) -> Column:
    """``num * factor / den`` rounded half away from zero to ``scale`` places, exactly.

    ``num`` and ``den`` are exact (decimal or integer) values with at most two
    decimal places. The quotient is taken with integral division on exact decimals,
    so a value sitting on a half is never moved by an intermediate rounding.
    Null when ``den`` is zero or null.
    """
    n = F.abs(_c(num)) * F.lit(factor * 10 ** scale)
    d = F.abs(_c(den))
    q = F.call_function("div", n * 2 + d, d * 2)
    negative = (_c(num) < 0) != (_c(den) < 0)
    signed = F.when(negative, -q).otherwise(q)
    return F.when(_c(den) != 0, (signed.cast("decimal(38,0)") / F.lit(10 ** scale)).cast(out_type))


def floor_ratio(num: str | Column, den: str | Column, factor: int = 1) -> Column:
    """``floor(num * factor / den)`` computed exactly for a positive ``den``."""
    n = _c(num) * F.lit(factor)
    q = F.call_function("div", n, _c(den))
    # ``div`` truncates toward zero; step down for a negative, inexact quotient.
    return F.when(_c(den) > 0, F.when((n < 0) & (q * _c(den) != n), q - 1).otherwise(q))


def one_row_join(*frames: DataFrame) -> DataFrame:
    """Put several one-row aggregates side by side (each side holds exactly one row)."""
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(F.broadcast(f.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The one-row side is broadcast, so ``df`` is neither shuffled nor gathered.
    """
    one = scalars.withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one), "_one").drop("_one")
