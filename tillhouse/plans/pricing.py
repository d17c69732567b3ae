"""Prices and promotions: the price mini-dimension, type 2 price history, and the
product/promotion bridge with revenue attribution.

Facts are reduced to one row per (product, sale date) before they meet the price
history or the promotion bridge, so the range conditions (a date inside
``[start_date, end_date]``) are checked on a table bounded by products times days,
joined on ``product_id`` with the range as a residual condition: no cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.pricing import TIER_UNKNOWN, price_tier
from tillhouse.operators.keys import number_rows
from tillhouse.operators.merge import latest_per_key
from tillhouse.plans.common import round_ratio, store_of
from tillhouse.plans.facts import sales_facts, sum_money
from tillhouse.session import run_folder
from tillhouse.sources.store import Store
from tillhouse.sources.tables import TableStore

#: First day of the price history: every product opens at its catalog price.
HISTORY_START = dt.date(2023, 1, 1)
#: Date at which the current price tiers are taken.
DEFAULT_AS_OF = dt.date(2026, 1, 1)


def price_tiers(products: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One open, current row per product with its price tier as of ``as_of``."""
    keyed = number_rows(products.select("product_id", "price"), "product_id", "price_key")
    return keyed.select(
        "price_key",
        F.col("price_key").alias("product_key"),
        "price",
        price_tier("price").alias("price_tier"),
        F.lit(as_of).alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("current_flag"),
    )


def product_price_tiers(spark: SparkSession, base: str | Store) -> DataFrame:
    """Price mini-dimension as of 2026-01-01 (the product key is the product-id rank)."""
    return price_tiers(store_of(spark, base).catalog_products)


PRODUCT_PRICE_TIERS_SQL = """
SELECT row_number() OVER (ORDER BY product_id)::BIGINT AS price_key,
       row_number() OVER (ORDER BY product_id)::BIGINT AS product_key, price,
       CASE WHEN price < 20 THEN 'Low' WHEN price < 100 THEN 'Medium' ELSE 'High' END AS price_tier,
       DATE '2026-01-01' AS start_date, NULL::DATE AS end_date, true AS current_flag
FROM catalog_products"""


def price_history(products: DataFrame, changes: DataFrame, start: dt.date = HISTORY_START) -> DataFrame:
    """Type 2 price rows per product: the catalog price from ``start``, then each change.

    Only the last change of a product per effective date counts (latest
    ``recorded_at``, then highest ``change_id``); a change on ``start`` replaces the
    opening price. Each row ends the day before the next one starts.
    """
    known = changes.join(products.select("product_id"), "product_id", "left_semi")
    per_day = latest_per_key(
        known.select("product_id", F.col("effective_date").alias("start_date"), "recorded_at", "change_id",
                     F.col("new_price").alias("price")),
        ["product_id", "start_date"], ["recorded_at", "change_id"],
    ).select("product_id", "start_date", "price")
    opening = products.select("product_id", F.lit(start).alias("start_date"), "price").join(
        per_day.select("product_id", "start_date"), ["product_id", "start_date"], "left_anti"
    )
    rows = opening.unionByName(per_day)
    following = F.lead("start_date").over(Window.partitionBy("product_id").orderBy("start_date"))
    dated = rows.withColumn("end_date", F.date_sub(following, 1))
    keyed = number_rows(dated, ["product_id", "start_date"], "price_key")
    return keyed.select(
        "price_key", "product_id", "price", price_tier("price").alias("price_tier"), "start_date", "end_date",
        F.col("end_date").isNull().alias("current_flag"),
    )


def product_price_history(spark: SparkSession, base: str | Store) -> DataFrame:
    """Type 2 price history from the dated price changes."""
    store = store_of(spark, base)
    return price_history(store.catalog_products, store.price_changes)


PRICE_HISTORY_CTE = """known AS (
    SELECT * FROM price_changes WHERE product_id IN (SELECT product_id FROM catalog_products)),
per_day AS (
    SELECT product_id, effective_date AS start_date, new_price AS price FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, effective_date
                                     ORDER BY recorded_at DESC, change_id DESC) AS rn FROM known) WHERE rn = 1),
opening AS (
    SELECT product_id, DATE '2023-01-01' AS start_date, price FROM catalog_products p
    WHERE NOT EXISTS (SELECT 1 FROM per_day d WHERE d.product_id = p.product_id AND d.start_date = DATE '2023-01-01')),
hist_rows AS (SELECT * FROM opening UNION ALL SELECT * FROM per_day),
history AS (
    SELECT row_number() OVER (ORDER BY product_id, start_date)::BIGINT AS price_key, product_id, price,
           CASE WHEN price < 20 THEN 'Low' WHEN price < 100 THEN 'Medium' ELSE 'High' END AS price_tier,
           start_date,
           (lead(start_date) OVER (PARTITION BY product_id ORDER BY start_date) - 1)::DATE AS end_date
    FROM hist_rows)"""

PRODUCT_PRICE_HISTORY_SQL = f"""WITH {PRICE_HISTORY_CTE}
SELECT price_key, product_id, price, price_tier, start_date, end_date, end_date IS NULL AS current_flag
FROM history"""


def facts_by_product_day(store: Store) -> DataFrame:
    return sales_facts(store).groupBy("product_id", F.col("sale_date_time").cast("date").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units"), F.sum("total_amount").alias("revenue")
    )


def revenue_by_price_tier(spark: SparkSession, base: str | Store) -> DataFrame:
    """Revenue per price tier, each sale taking the tier its product had on the sale date."""
    store = store_of(spark, base)
    days = facts_by_product_day(store)
    history = price_history(store.catalog_products, store.price_changes).select(
        F.col("product_id").alias("h_product"), "start_date", "end_date", "price_tier"
    )
    inside = (
        (days["product_id"] == history["h_product"])
        & (days["sale_date"] >= history["start_date"])
        & (history["end_date"].isNull() | (days["sale_date"] <= history["end_date"]))
        & (days["sale_date"] >= F.lit(HISTORY_START))
    )
    tiered = days.join(history, inside, "left").withColumn("price_tier", F.coalesce("price_tier", F.lit(TIER_UNKNOWN)))
    return tiered.groupBy("price_tier").agg(
        F.sum("sales").cast("bigint").alias("sales"), F.sum("units").cast("bigint").alias("units"),
        sum_money("revenue").alias("revenue"),
    ).orderBy("price_tier")


REVENUE_BY_PRICE_TIER_SQL = f"""WITH {PRICE_HISTORY_CTE},
facts AS (
    SELECT s.* FROM store_sales s
    WHERE s.client_id IN (SELECT client_id FROM shop_customers)
      AND s.product_id IN (SELECT product_id FROM catalog_products))
SELECT coalesce(h.price_tier, 'Unknown') AS price_tier, count(*) AS sales, sum(f.quantity)::BIGINT AS units,
       sum(f.total_amount)::DECIMAL(20,2) AS revenue
FROM facts f LEFT JOIN history h ON h.product_id = f.product_id AND f.sale_date_time::DATE >= h.start_date
     AND (h.end_date IS NULL OR f.sale_date_time::DATE <= h.end_date) AND f.sale_date_time::DATE >= DATE '2023-01-01'
GROUP BY 1"""


# --------------------------------------------------------------------------- promotions

def promotion_dimension(promotions: DataFrame) -> DataFrame:
    """Promotions keyed by ``promotion_id`` rank."""
    keyed = number_rows(promotions.select("promotion_id", "promotion_name", "start_date", "end_date"),
                        "promotion_id", "promotion_key")
    return keyed.select("promotion_key", "promotion_id", "promotion_name", "start_date", "end_date")


def bridge_pairs(links: DataFrame, products: DataFrame, promotions: DataFrame) -> DataFrame:
    """Known (product, promotion) pairs, one per pair with the largest listed share."""
    known = links.join(products.select("product_id"), "product_id", "left_semi").join(
        promotions.select("promotion_id"), "promotion_id", "left_semi")
    return known.groupBy("product_id", "promotion_id").agg(F.max("allocation_pct").alias("allocation_pct"))


def promotion_bridge_table(links: DataFrame, products: DataFrame, promotions: DataFrame) -> DataFrame:
    """The bridge keyed by dimension keys: ``product_key``, ``promotion_key``, ``allocation_pct``."""
    pairs = bridge_pairs(links, products, promotions)
    product_keys = number_rows(products.select("product_id"), "product_id", "product_key")
    promotion_keys = promotion_dimension(promotions).select("promotion_id", "promotion_key")
    return pairs.join(product_keys, "product_id").join(promotion_keys, "promotion_id").select(
        "product_key", "promotion_key", "allocation_pct"
    )


def promotion_bridge(spark: SparkSession, base: str | Store) -> DataFrame:
    """Write ``dim_promotion`` and the product/promotion bridge; check pair uniqueness."""
    store = store_of(spark, base)
    out = TableStore(spark, run_folder(spark, "promotions"))
    out.write("dim_promotion", promotion_dimension(store.promotions))
    bridge = out.write("bridge_product_promotion",
                       promotion_bridge_table(store.promotion_links, store.catalog_products, store.promotions))
    repeated = bridge.groupBy("product_key", "promotion_key").count().filter("count > 1").limit(1).count()
    if repeated:
        raise ValueError("bridge_product_promotion holds a repeated (product, promotion) pair")
    return bridge


PROMOTION_BRIDGE_SQL = """
WITH pairs AS (
    SELECT product_id, promotion_id, max(allocation_pct) AS allocation_pct FROM promotion_links
    WHERE product_id IN (SELECT product_id FROM catalog_products)
      AND promotion_id IN (SELECT promotion_id FROM promotions) GROUP BY 1, 2),
pk AS (SELECT product_id, row_number() OVER (ORDER BY product_id)::BIGINT AS product_key FROM catalog_products),
mk AS (SELECT promotion_id, row_number() OVER (ORDER BY promotion_id)::BIGINT AS promotion_key FROM promotions)
SELECT pk.product_key, mk.promotion_key, pairs.allocation_pct
FROM pairs JOIN pk ON pairs.product_id = pk.product_id JOIN mk ON pairs.promotion_id = mk.promotion_id"""


def promotion_sales_attribution(spark: SparkSession, base: str | Store) -> DataFrame:
    """Sales, revenue and share-weighted revenue per promotion while it runs."""
    store = store_of(spark, base)
    days = facts_by_product_day(store)
    pairs = bridge_pairs(store.promotion_links, store.catalog_products, store.promotions).join(
        store.promotions.select("promotion_id", "promotion_name", "start_date", "end_date"), "promotion_id"
    )
    running = (F.col("sale_date") >= F.col("start_date")) & (
        F.col("end_date").isNull() | (F.col("sale_date") <= F.col("end_date")))
    hits = days.join(pairs, "product_id").filter(running)
    per_promo = hits.groupBy("promotion_id", "promotion_name").agg(
        F.sum("sales").cast("bigint").alias("sales"),
        sum_money("revenue").alias("revenue"),
        F.sum(F.col("revenue") * F.col("allocation_pct")).alias("weighted"),
    )
    return per_promo.select(
        "promotion_id", "promotion_name", "sales", "revenue",
        round_ratio("weighted", F.lit(100), 2, "decimal(20,2)").alias("attributed_revenue"),
    ).orderBy("promotion_id")


PROMOTION_SALES_ATTRIBUTION_SQL = """
WITH facts AS (
    SELECT s.* FROM store_sales s
    WHERE s.client_id IN (SELECT client_id FROM shop_customers)
      AND s.product_id IN (SELECT product_id FROM catalog_products)),
pairs AS (
    SELECT product_id, promotion_id, max(allocation_pct) AS allocation_pct FROM promotion_links
    WHERE product_id IN (SELECT product_id FROM catalog_products)
      AND promotion_id IN (SELECT promotion_id FROM promotions) GROUP BY 1, 2)
SELECT m.promotion_id, m.promotion_name, count(*) AS sales, sum(f.total_amount)::DECIMAL(20,2) AS revenue,
       ((((sum(f.total_amount * pairs.allocation_pct) * 10000)::HUGEINT * 2 + 10000) // 20000)::DECIMAL(38,0) / 100)
         ::DECIMAL(20,2) AS attributed_revenue
FROM facts f JOIN pairs ON f.product_id = pairs.product_id JOIN promotions m ON m.promotion_id = pairs.promotion_id
WHERE f.sale_date_time::DATE >= m.start_date AND (m.end_date IS NULL OR f.sale_date_time::DATE <= m.end_date)
GROUP BY m.promotion_id, m.promotion_name"""
