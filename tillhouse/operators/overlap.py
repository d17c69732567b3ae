"""Pairs of sets with many common members, without comparing every two sets.

Each set leaves out its busiest members, those that are in most sets, at most one fewer than a
pair must have in common. Two sets that have enough in common still share one of the rest, so
candidates come from the rest alone: a member of nearly all sets never creates a pair.
Only the busiest members of all are ever left out. Each set carries a bit for every one of
them that it has, so a pair is counted in full where it is found, and only pairs with enough
in common go further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.tables import TableStore

#: Members that sets may leave out: as many as a long has bits, without its sign.
BUSIEST = 63


def overlapping_sets(members: DataFrame, name: str, member: str, least: int, out: TableStore) -> DataFrame:
    """``a``, ``b`` and ``common`` for every two sets ``a < b`` with at least ``least`` common members.

    ``members`` holds set names and their members; repeated rows count once and nulls
    never. Steps in between are written to ``out``, the sets without repeats as ``set_members``.
    """
    sets = out.write("set_members", members.select(F.col(name).alias("a"), F.col(member).alias("m")).dropna().distinct())
    spread = sets.groupBy("m").agg(F.count(F.lit(1)).alias("sets")).orderBy(F.desc("sets"), "m").limit(BUSIEST)
    busiest = out.write("busiest_members", spread.select("m", (F.row_number().over(Window.orderBy(F.desc("sets"), "m")) - 1).alias("place")))
    placed = sets.join(F.broadcast(busiest), "m", "left")
    held = placed.dropna().groupBy("a").agg(F.expr("bit_or(shiftleft(1L, place))").alias("held"))
    # A best-selling product can have a tenth of all rows: a hash join need not sort them in one task.
    marked = placed.join(held.hint("shuffle_hash"), "a", "left").withColumn("held", F.coalesce("held", F.lit(0).cast("bigint")))
    busier = F.expr("bit_count(held & (shiftleft(1L, place) - 1))")
    rest = out.write("other_members", marked.filter(F.col("place").isNull() | (busier >= least - 1)).select(
        "a", "m", "held", F.col("place").isNull().cast("int").alias("counts")))
    pairs = rest.join(rest.select(F.col("a").alias("b"), "m", F.col("held").alias("held_b")), "m").filter("a < b")
    common = F.sum("counts") + F.max(F.expr("bit_count(held & held_b)"))
    return pairs.groupBy("a", "b").agg(common.alias("common")).filter(F.col("common") >= least)
