"""Customer retention by signup cohort, and products to recommend to each customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.operators.keys import number_rows
from tillhouse.plans.analytics import WITH_FACTS
from tillhouse.plans.common import store_of
from tillhouse.plans.facts import join_clients, sales_facts
from tillhouse.sources.store import Store

RECOMMEND_AS_OF = dt.date(2025, 10, 1)


def cohort_retention(spark: SparkSession, base: str | Store) -> DataFrame:
    """How many customers of each signup month buy in each month, counted from their signup month.

    Sales before the signup month give a negative ``months_since``. Months in which
    nobody of a cohort buys are absent.
    """
    store = store_of(spark, base)
    signup = store.shop_customers.select("client_id", month_start(F.col("created_at").cast("date")).alias("signup_month"))
    sizes = signup.groupBy("signup_month").agg(F.count(F.lit(1)).alias("customers"))
    months = sales_facts(store).select("client_id", month_start(F.col("sale_date_time").cast("date")).alias("month")).distinct()
    since = (F.year("month") - F.year("signup_month")) * 12 + F.month("month") - F.month("signup_month")
    active = join_clients(months, signup).groupBy("signup_month", since.cast("int").alias("months_since")).agg(
        F.count_distinct("client_id").alias("active"))
    return active.join(sizes, "signup_month").select(
        "signup_month", "months_since", "customers", "active",
        (F.col("active") / F.col("customers") * 100).alias("retention_pct"),
    ).orderBy("signup_month", "months_since")


COHORT_RETENTION_SQL = WITH_FACTS + """, c AS (
    SELECT client_id, date_trunc('month', created_at)::DATE AS signup_month FROM shop_customers),
s AS (SELECT signup_month, count(*) AS customers FROM c GROUP BY 1),
a AS (SELECT c.signup_month, date_diff('month', c.signup_month, date_trunc('month', f.sale_date_time)::DATE)::INTEGER AS months_since,
             count(DISTINCT f.client_id) AS active
      FROM facts f JOIN c ON f.client_id = c.client_id GROUP BY 1, 2)
SELECT a.signup_month, months_since, customers, active, active::DOUBLE / customers * 100 AS retention_pct
FROM a JOIN s ON a.signup_month IS NOT DISTINCT FROM s.signup_month"""


def product_recommendations(spark: SparkSession, base: str | Store, as_of: dt.date = RECOMMEND_AS_OF, size: int = 10) -> DataFrame:
    """The ``size`` products with most buyers that each customer has not bought, by sales before ``as_of``.

    Equally popular products come by id. A customer who has bought nearly everything gets
    what is left. Products are numbered by popularity; a customer's list then fills the
    gaps between the numbers already bought, so no list of candidates is ever built.
    """
    store = store_of(spark, base)
    past = sales_facts(store).filter(F.col("sale_date_time") < F.lit(as_of.isoformat()).cast("timestamp_ntz"))
    bought = past.select("client_id", "product_id").distinct()
    buyers = bought.groupBy("product_id").agg((-F.count(F.lit(1))).alias("order"))
    catalog = store.catalog_products.select("product_id").distinct().join(buyers, "product_id", "left").fillna(0, ["order"])
    places = number_rows(catalog, ["order", "product_id"], "place").select("product_id", "place")
    taken = bought.join(places, "product_id").select("client_id", "place")
    # Place 0 stands for the start of the list.
    marks = taken.unionByName(bought.select("client_id", F.lit(0).cast("bigint").alias("place")).distinct())
    in_order = Window.partitionBy("client_id").orderBy("place")
    end = places.count() + 1
    gaps = marks.select(
        "client_id", "place",
        (F.col("place") - F.row_number().over(in_order) + 1).alias("before"),
        (F.lead("place", 1, end).over(in_order) - F.col("place") - 1).alias("free"),
    ).filter((F.col("before") < size) & (F.col("free") > 0))
    steps = F.sequence(F.lit(1), F.least(F.lit(size) - F.col("before"), F.col("free")).cast("int"))
    chosen = gaps.select("client_id", "place", "before", F.explode(steps).alias("step")).select(
        "client_id", (F.col("before") + F.col("step")).cast("int").alias("rank"), (F.col("place") + F.col("step")).alias("place"))
    return chosen.join(places, "place").select("client_id", "rank", "product_id")


PRODUCT_RECOMMENDATIONS_SQL = WITH_FACTS + """, b AS (
    SELECT DISTINCT client_id, product_id FROM facts WHERE sale_date_time < TIMESTAMP '2025-10-01'),
p AS (SELECT c.product_id, count(b.client_id) AS buyers
      FROM (SELECT DISTINCT product_id FROM catalog_products) c LEFT JOIN b ON c.product_id = b.product_id GROUP BY 1),
r AS (SELECT c.client_id, p.product_id,
             row_number() OVER (PARTITION BY c.client_id ORDER BY p.buyers DESC, p.product_id)::INTEGER AS rank
      FROM (SELECT DISTINCT client_id FROM b) c CROSS JOIN p ANTI JOIN b ON b.client_id = c.client_id AND b.product_id = p.product_id)
SELECT client_id, rank, product_id FROM r WHERE rank <= 10"""
