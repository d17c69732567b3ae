"""Lay a table out in files so that a filter on any of several columns reads few of them.

Sorting helps filters on one column only. Here each column is cut into ranges of about equally
many rows, and the bits of the range numbers are interleaved. Rows ordered by that number
follow a curve through all columns at once, so that each file covers a small part of each.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.operators.keys import number_rows

#: Each column is cut into 2 to this power ranges.
BITS = 5


def _numbers(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` with each column's value as a double that keeps its order."""
    kinds = df.select(*[F.expr(c).alias(name) for name, c in columns.items()]).schema
    as_number = lambda name, c: F.unix_date(c) if isinstance(kinds[name].dataType, T.DateType) else c
    return df.select("*", *[as_number(name, F.expr(c)).cast("double").alias(f"_{name}") for name, c in columns.items()])


def along_curve(df: DataFrame, columns: dict[str, str], key: str, files: int) -> DataFrame:
    """``df`` dealt over ``files`` partitions of about equal size along a curve through ``columns``.

    ``columns`` has a name and an SQL expression, a date or a number, for each. Rows in the same place of the curve are ordered by
    ``key``, so that even a place with very many rows spreads over several files.
    """
    numbered = _numbers(df, columns)
    names, shares = [f"_{name}" for name in columns], [i / 2**BITS for i in range(1, 2**BITS)]
    place = F.lit(0)
    for at, (name, cuts) in enumerate(zip(names, numbered.approxQuantile(names, shares, 1 / 2 ** (BITS + 2)), strict=True)):
        bounds = sorted({c for c in cuts if math.isfinite(c)})
        if not bounds:
            continue
        splits = [-math.inf, *bounds, math.inf]
        numbered = Bucketizer(splits=splits, inputCol=name, outputCol=f"{name}_range", handleInvalid="keep").transform(numbered)
        # A frequent value ends several ranges at once; what follows it keeps its place among all rows.
        ranges = F.array(*[F.lit(sum(c < split for c in cuts)) for split in splits[1:]], F.lit(0))
        number = F.element_at(ranges, F.col(f"{name}_range").cast("int") + 1)
        for bit in range(BITS):
            place = place + F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), bit * len(names) + at)
    return numbered.withColumn("_place", place).repartitionByRange(files, "_place", key).sortWithinPartitions("_place", key).select(*df.columns)


def read_shares(table: DataFrame, columns: dict[str, str]) -> DataFrame:
    """How much of a stored table a filter on one value of each column has to read.

    Returns ``filter_column``, ``facts`` (rows), ``files`` and ``read_share``: the share of
    all rows in files whose smallest to largest value include the one sought, averaged over
    the column's distinct values.
    """
    parts = []
    for name, column in columns.items():
        rows = table.select(F.expr(column).alias("value"), F.col("_metadata.file_path").alias("file"))
        places = number_rows(rows.select("value").dropna().distinct(), "value", "place").select("value", "place")
        files = rows.groupBy("file").agg(F.count(F.lit(1)).alias("rows"), F.min("value").alias("low"), F.max("value").alias("high"))
        # The distinct values in a file's range are counted by their places, not by comparing each with each file.
        held = files.join(places.toDF("low", "first"), "low").join(places.toDF("high", "last"), "high")
        parts.append(held.agg(
            F.sum("rows").alias("facts"), F.count(F.lit(1)).alias("files"), F.sum(F.col("rows") * (F.col("last") - F.col("first") + 1)).alias("met"),
        ).join(places.agg(F.count(F.lit(1)).alias("values"))).select(
            F.lit(name).alias("filter_column"), F.coalesce("facts", F.lit(0)).alias("facts"), "files", F.try_divide(F.col("met"), F.col("facts") * F.col("values")).cast("double").alias("read_share")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
