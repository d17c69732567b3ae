"""Basket sizes and customer movement from small stored summaries that can be merged.

Medians and distinct customers can't be added up, but sketches of them can: a sketch of a month
is merged from those of its days, and two months are compared without a look at their sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.plans.analytics import WITH_FACTS
from tillhouse.plans.common import store_of
from tillhouse.plans.facts import label_regions, sales_facts
from tillhouse.session import run_folder
from tillhouse.sources.store import Store
from tillhouse.sources.warehouse import Warehouse

BASKETS, DAYS = "basket_sketches", "days"
BUYERS, MONTHS = "buyer_sketches", "months"
#: Size of a quantile sketch; ranks are then right within about 0.3%.
QUANTILE_SIZE = 1_000
#: Power of two of the customers that a sketch holds before it estimates; the error is then below 1%.
BUYER_BITS = 14


def _regional(store: Store) -> DataFrame:
    """Facts with their region's name; the region table is small and fixed."""
    return label_regions(sales_facts(store).select("region_id", "client_id", "sale_date_time", "total_amount"), store).withColumn(
        "sale_date", F.col("sale_date_time").cast("date"))


def add_baskets(warehouse: Warehouse, store: Store) -> None:
    """Add the store's sales to the stored basket summary of each region and day.

    The caller passes each sale once. Only days with new sales change, and only the files
    that hold them are written anew.
    """
    load = warehouse.new_load(BASKETS)
    cents = (F.col("total_amount") * 100).cast("bigint")
    fresh = load.write("new_days", _regional(store).groupBy("region_name", "sale_date").agg(
        F.count(F.lit(1)).alias("sales"), F.kll_sketch_agg_bigint(cents, F.lit(QUANTILE_SIZE)).alias("amounts")
    ).withColumn("day_key", F.concat_ws(" ", "sale_date", "region_name")))
    known = warehouse.tables(BASKETS)
    if not known:
        load.write(DAYS, fresh.repartitionByRange("sale_date").sortWithinPartitions("sale_date"))
        warehouse.publish(BASKETS, load, [DAYS])
        return
    before = known[DAYS].join(fresh.select("day_key"), "day_key", "left_semi")
    merged = load.write("changed_days", before.unionByName(fresh).groupBy("region_name", "sale_date", "day_key").agg(
        F.sum("sales").alias("sales"), F.call_function("kll_merge_agg_bigint", "amounts", F.lit(QUANTILE_SIZE)).alias("amounts")))
    warehouse.publish_all({BASKETS: {DAYS: warehouse.rewritten(BASKETS, DAYS, merged, "day_key", load, ["sale_date"])}})


def monthly_baskets(warehouse: Warehouse) -> DataFrame:
    """Sales, median and 95th percentile of the amount per region and month, from the stored days alone."""
    months = warehouse.tables(BASKETS)[DAYS].groupBy("region_name", month_start("sale_date").alias("month")).agg(
        F.sum("sales").alias("sales"), F.call_function("kll_merge_agg_bigint", "amounts", F.lit(QUANTILE_SIZE)).alias("amounts"))
    amount = lambda share: (F.kll_sketch_get_quantile_bigint("amounts", F.lit(share)).cast("decimal(18,0)") / 100).cast("decimal(10,2)")
    return months.select("region_name", "month", "sales", amount(0.5).alias("median_amount"), amount(0.95).alias("p95_amount"))


def basket_spread(spark: SparkSession, base: str | Store) -> DataFrame:
    """Typical and large baskets per region and month, by way of stored daily summaries."""
    warehouse = Warehouse(spark, run_folder(spark, "baskets"))
    add_baskets(warehouse, store_of(spark, base))
    return monthly_baskets(warehouse)


def store_buyers(warehouse: Warehouse, store: Store) -> None:
    """Store who bought in each region and month, as one sketch each."""
    load = warehouse.new_load(BUYERS)
    load.write(MONTHS, _regional(store).groupBy("region_name", month_start("sale_date").alias("month")).agg(
        F.theta_sketch_agg("client_id", F.lit(BUYER_BITS)).alias("buyers")))
    warehouse.publish(BUYERS, load, [MONTHS])


def compared_months(warehouse: Warehouse) -> DataFrame:
    """Customers kept, lost and won between any two months of a region, from the stored months alone."""
    months = warehouse.tables(BUYERS)[MONTHS]
    later = months.toDF("region_name", "month_to", "buyers_to")
    # The calendar bounds the pairs of a region.
    pairs = months.toDF("region_name", "month_from", "buyers_from").join(later, "region_name").filter("month_from < month_to")
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("bigint")
    return pairs.select(
        "region_name", "month_from", "month_to", size(F.theta_intersection("buyers_from", "buyers_to")).alias("kept"),
        size(F.theta_difference("buyers_from", "buyers_to")).alias("lost"), size(F.theta_difference("buyers_to", "buyers_from")).alias("won"))


def buyer_movement(spark: SparkSession, base: str | Store) -> DataFrame:
    """Customers kept, lost and won between any two months in each region, by way of stored monthly summaries."""
    warehouse = Warehouse(spark, run_folder(spark, "buyers"))
    store_buyers(warehouse, store_of(spark, base))
    return compared_months(warehouse)


#: Exact figures; estimates equal them while a region has fewer than 16,384 buyers a month.
BUYER_MOVEMENT_SQL = WITH_FACTS + """, b AS (SELECT DISTINCT region_name, date_trunc('month', sale_date_time)::DATE AS month, client_id FROM grouped),
n AS (SELECT region_name, month, count(*) AS buyers FROM b GROUP BY 1, 2),
k AS (SELECT x.region_name, x.month AS month_from, y.month AS month_to, count(*) AS kept
      FROM b x JOIN b y ON x.region_name = y.region_name AND x.client_id = y.client_id AND x.month < y.month GROUP BY 1, 2, 3)
SELECT x.region_name, x.month AS month_from, y.month AS month_to, coalesce(kept, 0) AS kept, x.buyers - coalesce(kept, 0) AS lost, y.buyers - coalesce(kept, 0) AS won
FROM n x JOIN n y ON x.region_name = y.region_name AND x.month < y.month
LEFT JOIN k ON k.region_name = x.region_name AND k.month_from = x.month AND k.month_to = y.month"""
