"""Surrogate keys and global ranks without a single-partition window.

``row_number() OVER (ORDER BY k)`` with no partition moves every row into one task.
Here rows are split into ordered buckets by approximate quantiles of the ordering
column; each bucket numbers its rows in its own task, and a running sum over the
per-bucket counts (one row per bucket, so its size is bounded by the bucket count)
gives each bucket its offset. The result equals the global window exactly, because
the bucket is a monotone function of the ordering value: equal values always share
a bucket and every earlier bucket holds only smaller (or, descending, larger) values.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _bucket_count(df: DataFrame) -> int:
    """One bucket per shuffle partition."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def _as_number(df: DataFrame, column: str) -> Column | None:
    """A number that never decreases as the column's values ascend; None for other types."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, _NUMERIC):
        return F.col(column).cast("double")
    if isinstance(dtype, T.StringType):
        # Text sorts by its bytes, and a double holds the first six of them exactly.
        first = F.rpad(F.hex(F.substring(F.col(column).cast("binary"), 1, 6)), 12, "0")
        return F.conv(first, 16, 10).cast("double")
    return None


def _with_bucket(df: DataFrame, column: str, buckets: int, descending: bool) -> DataFrame:
    """Add ``_bucket``: an index that never decreases along the requested order.

    Boundaries are approximate quantiles of ``column``; the lookup is Spark ML's
    ``Bucketizer``, a binary search over the boundaries inside the JVM, so the
    per-row cost and the plan size stay small however many buckets there are.
    """
    value = _as_number(df, column)
    if buckets <= 1 or value is None:
        return df.withColumn("_bucket", F.lit(0))
    valued = df.withColumn("_bucket_value", value)
    probs = [i / buckets for i in range(1, buckets)]
    # A quarter of a bucket's share as the error keeps neighbouring boundaries apart.
    bounds = sorted(set(b for b in valued.approxQuantile("_bucket_value", probs, 1 / (4 * buckets))
                        if b is not None and not math.isnan(b) and not math.isinf(b)))
    if not bounds:
        return df.withColumn("_bucket", F.lit(0))
    splits = [float("-inf")] + bounds + [float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_bucket_value", outputCol="_bucket_index",
                            handleInvalid="keep")
    keyed = bucketizer.transform(valued)
    ascending = F.col("_bucket_index").cast("int")
    index = (F.lit(len(bounds)) - ascending) if descending else ascending
    return keyed.withColumn("_bucket", index).drop("_bucket_value", "_bucket_index")


def number_rows(
    df: DataFrame,
    order_col: str | list[str],
    out_col: str,
    *,
    descending: bool = False,
    ties: str = "row_number",
    start: int | Column = 1,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out_col``: a global ``row_number`` or ``rank`` along ``order_col``.

    ``order_col`` is one column or a list (buckets follow the first, rows within a
    bucket are ordered by all of them). ``ties='row_number'`` numbers rows 1..n (the
    ordering should be unique, as natural keys are); ``ties='rank'`` gives tied rows
    the same rank and leaves gaps. ``start`` is the first number. Null ordering
    values sort last.
    """
    cols = [order_col] if isinstance(order_col, str) else list(order_col)
    lead = cols[0]
    buckets = buckets or _bucket_count(df)
    keyed = _with_bucket(df, lead, buckets, descending)
    keyed = keyed.withColumn("_bucket", F.when(F.col(lead).isNull(), F.lit(buckets + 1)).otherwise(F.col("_bucket")))
    order = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last() for c in cols]
    within = Window.partitionBy("_bucket").orderBy(*order)
    numbering = F.row_number() if ties == "row_number" else F.rank()
    local = keyed.withColumn("_local", numbering.over(within))
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket and about as many buckets as shuffle partitions, so the offsets are small enough to broadcast.
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        local.join(F.broadcast(offsets), "_bucket")
        .withColumn(out_col, (F.col("_local") + F.col("_offset") + start_col - 1).cast("bigint"))
        .drop("_bucket", "_local", "_offset")
    )


def assign_surrogate_keys(
    incoming: DataFrame,
    natural_key: str,
    key_col: str,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Number new members by ascending natural key, continuing after existing keys.

    With no ``existing`` table the keys run from 1 in natural-key order, which equals
    ``row_number() OVER (ORDER BY natural_key)``. With one, members whose natural key
    is already present are skipped and the rest continue from its largest key, so an
    existing key never changes. ``incoming`` must hold one row per natural key.
    """
    if existing is None:
        return number_rows(incoming, natural_key, key_col)
    fresh = incoming.join(existing.select(natural_key), natural_key, "left_anti")
    top = existing.agg(F.max(key_col)).first()[0] or 0
    return number_rows(fresh, natural_key, key_col, start=int(top) + 1)


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                       buckets: int | None = None) -> DataFrame:
    """Add ``out_col``: the maximum of ``value_col`` over all rows earlier in ``order_col``.

    Equals ``max(value) OVER (ORDER BY order_col ROWS BETWEEN UNBOUNDED PRECEDING AND
    1 PRECEDING)`` without moving every row into one task: each quantile bucket takes
    its own running maximum, and a running maximum over the per-bucket maxima (one
    row per bucket, broadcast) carries in what earlier buckets saw. ``order_col``
    should be unique and non-null.
    """
    buckets = buckets or _bucket_count(df)
    keyed = _with_bucket(df, order_col, buckets, False)
    within = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumn("_local", F.max(value_col).over(within))
    tops = keyed.groupBy("_bucket").agg(F.max(value_col).alias("_top"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select("_bucket", F.max("_top").over(earlier).alias("_carried"))
    return (
        local.join(F.broadcast(carried), "_bucket")
        .withColumn(out_col, F.greatest("_local", "_carried"))
        .drop("_bucket", "_local", "_carried")
    )
