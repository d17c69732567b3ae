"""Spark helpers shared by the corpus operators: settled tables and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillhouse.session import run_folder

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder in the shared checkpoint folder and read back.

    Later steps then neither repeat its work nor lose it with an executor.
    """
    folder = run_folder(df.sparkSession, "step")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def word_count(text: str | Column) -> Column:
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_total(df: DataFrame, group: str, shard: Column, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the total of ``value`` over the earlier rows of the same group.

    Rows are ordered by shard and within a shard by ``order``. Each shard is summed in
    its own task and then moved up by the total of the shards before it, so a group of
    any size spreads over as many tasks as it has shards. ``df`` is read twice and
    should be settled. A null group is a group like any other.
    """
    cut = df.withColumn("_shard", shard).withColumn("_value", value)
    shards = cut.groupBy(group, "_shard").agg(F.sum("_value").alias("_total"))
    earlier = W.partitionBy(group).orderBy("_shard").rowsBetween(W.unboundedPreceding, -1)
    starts = shards.select(
        F.col(group).alias("_group"), F.col("_shard").alias("_at"),
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"),
    )
    within = W.partitionBy(group, "_shard").orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    summed = cut.withColumn("_inner", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    joined = summed.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_shard") == F.col("_at")))
    return joined.select(*df.columns, (F.col("_start") + F.col("_inner")).alias(name))
