"""How many more sales promotions brought than their products would have had anyway."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.common import store_of, with_scalars
from tillhouse.plans.pricing import bridge_pairs, facts_by_product_day
from tillhouse.session import run_folder
from tillhouse.sources.store import Store
from tillhouse.sources.tables import TableStore

#: Standard errors on each side of a 90% interval.
NINETY_PERCENT = 1.645


def promotion_uplift(spark: SparkSession, base: str | Store) -> DataFrame:
    """Sales of each promotion against what its products and all others sold on its days and on other days.

    The expected sales are those of the promoted products on other days, times the ratio in
    which all other products sold on the promotion's days and on the others. So neither a
    popular product nor a busy season counts as uplift. The interval treats the four counts
    as independent events. Without sales on other days there is nothing to compare with, and
    the figures are null.
    """
    store = store_of(spark, base)
    out = TableStore(spark, run_folder(spark, "uplift"))
    days = out.write("product_days", facts_by_product_day(store).select("product_id", "sale_date", "sales"))
    dates = store.promotions.select("promotion_id", "start_date", "end_date")
    pairs = bridge_pairs(store.promotion_links, store.catalog_products, store.promotions).select("product_id", "promotion_id").join(dates, "promotion_id")
    running = (F.col("sale_date") >= F.col("start_date")) & (F.col("end_date").isNull() | (F.col("sale_date") <= F.col("end_date")))
    own = days.join(pairs, "product_id").groupBy("promotion_id").agg(
        F.sum(F.when(running, F.col("sales")).otherwise(0)).alias("sales"), F.sum("sales").alias("own"))

    daily = out.write("daily_sales", days.groupBy("sale_date").agg(F.sum("sales").alias("sold")))
    span = daily.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"), F.sum("sold").alias("all"))
    clipped = with_scalars(dates, span).select(
        "promotion_id", "all", F.greatest("start_date", "first").alias("from"), F.least(F.coalesce("end_date", "last"), F.col("last")).alias("to")).filter("from <= to")
    # A row for each day of a promotion, which the calendar bounds.
    shop = clipped.select("promotion_id", "all", F.explode(F.sequence("from", "to")).alias("sale_date")).join(daily, "sale_date").groupBy(
        "promotion_id", "all").agg(F.sum("sold").alias("on_days"))

    counts = own.filter("sales > 0").join(shop, "promotion_id").select(
        "promotion_id", "sales", (F.col("own") - F.col("sales")).alias("elsewhen"),
        # Half a sale keeps the ratio defined where a promotion covers all products.
        (F.col("on_days") - F.col("sales") + 0.5).alias("others"), (F.col("all") - F.col("on_days") - F.col("own") + F.col("sales") + 0.5).alias("others_elsewhen"))
    one_over = lambda name: F.try_divide(F.lit(1.0), F.col(name))
    ratio = F.log(F.try_divide(F.col("sales") * F.col("others_elsewhen"), F.col("elsewhen") * F.col("others")))
    error = F.sqrt(one_over("sales") + one_over("elsewhen") + one_over("others") + one_over("others_elsewhen"))
    percent = lambda log: (F.exp(log) - 1) * 100
    return counts.select(
        "promotion_id", F.col("sales").cast("bigint").alias("sales"), percent(ratio).alias("uplift_pct"),
        percent(ratio - NINETY_PERCENT * error).alias("low_pct"), percent(ratio + NINETY_PERCENT * error).alias("high_pct"))
