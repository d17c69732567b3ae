"""A stored daily sales summary per region and category that grows with new sales.

The summary keeps a second table beside it: who has bought in each of its rows. A
refresh reads the new sales and, of that table, only the dates they fall on. So
distinct buyers stay exact without another look at the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import UNKNOWN_REGION_NAME, upper_trim
from tillhouse.plans.analytics import WITH_FACTS
from tillhouse.plans.facts import label_regions, sales_facts, sum_money
from tillhouse.sources.store import Store
from tillhouse.sources.warehouse import Warehouse

KEYS = ["sale_date", "region_name", "category_name"]
SUMMARY, ROWS, BUYERS = "sales_summary", "daily_sales", "daily_buyers"


def _per_buyer(store: Store) -> DataFrame:
    """Sales, units and revenue per summary row and buyer."""
    small = sales_facts(store).groupBy(F.col("sale_date_time").cast("date").alias("sale_date"), "region_id", "product_id", "client_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units"), F.sum("total_amount").alias("revenue"))
    categories = store.product_categories.select("category_id", upper_trim("name").alias("category_name"))
    products = store.catalog_products.select("product_id", "category_id").join(categories, "category_id", "left")
    # A best-selling product can have a tenth of all rows: a hash join need not sort them in one task.
    labelled = label_regions(small, store).join(products.hint("shuffle_hash"), "product_id").withColumn(
        "category_name", F.coalesce("category_name", F.lit(UNKNOWN_REGION_NAME)))
    return labelled.groupBy(*KEYS, "client_id").agg(
        F.sum("sales").alias("sales"), F.sum("units").alias("units"), sum_money("revenue").alias("revenue"))


def refresh_summary(warehouse: Warehouse, store: Store, new_sales: DataFrame) -> DataFrame:
    """Add sales that the summary has not seen yet, publish it and return it.

    ``store`` supplies customers, products, categories and regions. ``refreshed`` marks the
    rows that the last refresh with new sales has changed. Without new facts nothing is
    written. The caller passes each sale once, for example by its id after the last refresh.
    """
    load = warehouse.new_load(SUMMARY)
    known = warehouse.tables(SUMMARY)
    fresh = load.write("new_sales", _per_buyer(store.with_table("store_sales", new_sales)))
    first, last = fresh.agg(F.min("sale_date"), F.max("sale_date")).first()
    if first is None and known:
        return known[ROWS]
    buyers = fresh.select(*KEYS, "client_id")
    if known:
        seen = known[BUYERS].filter(F.col("sale_date").between(F.lit(first), F.lit(last)))
        buyers = buyers.join(seen, [*KEYS, "client_id"], "left_anti")
    buyers = load.write(BUYERS, buyers.sortWithinPartitions("sale_date"))
    added = fresh.groupBy(*KEYS).agg(F.sum("sales").alias("sales"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    added = added.join(buyers.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("buyers")), KEYS, "left").fillna(0, ["buyers"]).withColumn(
        "refreshed", F.lit(True))
    if known:
        added = known[ROWS].withColumn("refreshed", F.lit(False)).unionByName(added)
    rows = added.groupBy(*KEYS).agg(
        F.sum("sales").cast("bigint").alias("sales"), F.sum("units").cast("bigint").alias("units"), sum_money("revenue").alias("revenue"),
        F.sum("buyers").cast("bigint").alias("buyers"), F.max("refreshed").alias("refreshed"))
    load.write(ROWS, rows)
    warehouse.publish(SUMMARY, load, [ROWS, BUYERS], added=[BUYERS] if known else [])
    return warehouse.tables(SUMMARY)[ROWS]


#: The summary after a refresh in which the tenth of the sales with the largest ids was new.
SALES_SUMMARY_REFRESH_SQL = WITH_FACTS + """, n AS (
    SELECT sale_id, row_number() OVER (ORDER BY sale_id DESC) <= (SELECT count(*) // 10 FROM store_sales) AS new FROM store_sales)
SELECT g.sale_date_time::DATE AS sale_date, g.region_name, coalesce(upper(trim(c.name)), 'Non défini') AS category_name,
       count(*) AS sales, sum(g.quantity)::BIGINT AS units, sum(g.total_amount)::DECIMAL(20,2) AS revenue,
       count(DISTINCT g.client_id) AS buyers, bool_or(n.new) AS refreshed
FROM grouped g JOIN n ON g.sale_id = n.sale_id JOIN catalog_products p ON g.product_id = p.product_id
LEFT JOIN product_categories c ON p.category_id = c.category_id GROUP BY 1, 2, 3"""
