"""Days on which the revenue level of a region or category changed lastingly.

Each series has one value a day, so the calendar bounds it: Spark adds the sales up and deals
the series over its tasks, and each is searched where it lies. The search compares the ranks of
the days before and after a date, not their revenue, so that no single large sale can pass for
a change. After a break both sides are searched again.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.labels import UNKNOWN_REGION_NAME, upper_trim
from tillhouse.plans.common import store_of, with_scalars
from tillhouse.plans.facts import label_regions, sales_facts
from tillhouse.sources.store import Store

#: A level must last this many days on both sides of a break.
LEAST_DAYS = 30
#: Standard errors by which the ranks of two levels differ at least. In series without any break
#: the largest of all days exceeds this about once in a hundred.
CERTAINTY = 4.2
FOUND = "dimension string, label string, first date, day int, level_before double, level_after double"
# The search travels to the executors with the job, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def level_changes(values: np.ndarray) -> list[int]:
    """Places at which a new level begins, in order."""
    n = len(values)
    if n < 2 * LEAST_DAYS:
        return []
    order, places = np.unique(values, return_inverse=True)
    counts = np.bincount(places, minlength=len(order))
    # Equal values share the mean of their ranks, and the spread shrinks accordingly.
    ranks = (np.cumsum(counts) - (counts - 1) / 2)[places]
    spread = (n + 1 - (counts.astype(float) ** 3 - counts).sum() / (n * (n - 1))) / 12
    if spread <= 0:
        return []
    before = np.arange(LEAST_DAYS, n - LEAST_DAYS + 1)
    excess = np.cumsum(ranks)[before - 1] - before * (n + 1) / 2
    score = np.abs(excess) / np.sqrt(before * (n - before) * spread)
    if score.max() < CERTAINTY:
        return []
    at = int(before[score.argmax()])
    return [*level_changes(values[:at]), at, *(at + x for x in level_changes(values[at:]))]


def _breaks(series: pd.DataFrame) -> pd.DataFrame:
    days = int(series["days"].iloc[0])
    values = np.zeros(days)
    values[series["day"].to_numpy()] = series["revenue"]
    starts = level_changes(values)
    edges = [0, *starts, days]
    levels = [values[a:b].mean() for a, b in zip(edges[:-1], edges[1:], strict=True)]
    found = pd.DataFrame({"day": np.array(starts, dtype=np.int32), "level_before": levels[:-1], "level_after": levels[1:]})
    return found.assign(**series[["dimension", "label", "first"]].iloc[0])[["dimension", "label", "first", "day", "level_before", "level_after"]]


def revenue_breaks(spark: SparkSession, base: str | Store) -> DataFrame:
    """Lasting changes in the daily revenue of each region and each category.

    One row per change with its first day and the mean daily revenue of the levels before and
    after it. Days without sales count as 0, from the first to the last day of all sales.
    """
    store = store_of(spark, base)
    daily = sales_facts(store).groupBy("region_id", "product_id", F.col("sale_date_time").cast("date").alias("date")).agg(F.sum("total_amount").alias("revenue"))
    categories = store.product_categories.select("category_id", upper_trim("name").alias("label"))
    products = store.catalog_products.select("product_id", "category_id").join(categories, "category_id", "left").select(
        "product_id", F.coalesce("label", F.lit(UNKNOWN_REGION_NAME)).alias("label"))
    by_region = label_regions(daily.groupBy("region_id", "date").agg(F.sum("revenue").alias("revenue")), store).select(
        F.lit("region").alias("dimension"), F.col("region_name").alias("label"), "date", "revenue")
    by_category = daily.groupBy("product_id", "date").agg(F.sum("revenue").alias("revenue")).join(products, "product_id").select(
        F.lit("category").alias("dimension"), "label", "date", "revenue")
    series = by_region.union(by_category).groupBy("dimension", "label", "date").agg(F.sum("revenue").cast("double").alias("revenue"))
    span = daily.agg(F.min("date").alias("first"), (F.datediff(F.max("date"), F.min("date")) + 1).alias("days"))
    placed = with_scalars(series, span).select("dimension", "label", F.datediff("date", "first").alias("day"), "revenue", "first", "days")
    found = placed.groupBy("dimension", "label").applyInPandas(_breaks, FOUND)
    return found.select("dimension", "label", F.date_add("first", "day").alias("break_date"), "level_before", "level_after")
