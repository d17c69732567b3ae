"""Further sales analyses: a revenue cube, approximate distinct buyers, RFM segments,
a daily revenue forecast and an A/B comparison of customer groups.

Each one pre-aggregates facts by small keys before anything else. Cut points and
test statistics are computed from bounded inputs (quantile boundaries, one row
per group), never by collecting facts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.labels import UNKNOWN_REGION_NAME, upper_trim
from tillhouse.plans.common import store_of, with_scalars
from tillhouse.plans.facts import join_clients, label_regions, sales_facts, sum_money
from tillhouse.sources.store import Store


# --------------------------------------------------------------------------- cube

def sales_cube(spark: SparkSession, base: str | Store) -> DataFrame:
    """Revenue over region, category and year with every subtotal and the grand total.

    Facts are first reduced to one row per (region id, product, year); the cube's
    expansion then runs on that small table. ``grouping_id`` sets bit 4 for region,
    2 for category and 1 for year when that dimension is rolled up.
    """
    store = store_of(spark, base)
    base_rows = sales_facts(store).groupBy(
        "region_id", "product_id", F.year("sale_date_time").cast("int").alias("year")
    ).agg(F.count(F.lit(1)).alias("sales"), F.sum("total_amount").alias("revenue"))
    categories = store.product_categories.select("category_id", upper_trim("name").alias("category_name"))
    products = store.catalog_products.select("product_id", "category_id").join(categories, "category_id", "left")
    rows = label_regions(base_rows, store, keep_unknown=True).join(products, "product_id").withColumn(
        "category_name", F.coalesce("category_name", F.lit(UNKNOWN_REGION_NAME)))
    return rows.cube("region_name", "category_name", "year").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("sales").cast("bigint").alias("sales"),
        sum_money("revenue").alias("revenue"),
    ).select("region_name", "category_name", "year", "grouping_id", "sales", "revenue")


SALES_CUBE_SQL = """
WITH f AS (
    SELECT s.* FROM store_sales s
    WHERE s.client_id IN (SELECT client_id FROM shop_customers)
      AND s.product_id IN (SELECT product_id FROM catalog_products)),
x AS (
    SELECT coalesce(upper(r.region_name), 'Non défini') AS region_name,
           coalesce(upper(trim(c.name)), 'Non défini') AS category_name,
           year(f.sale_date_time)::INTEGER AS year, f.total_amount
    FROM f JOIN catalog_products p ON f.product_id = p.product_id
    LEFT JOIN product_categories c ON p.category_id = c.category_id
    LEFT JOIN sales_regions r ON f.region_id = r.region_id)
SELECT region_name, category_name, year, grouping_id(region_name, category_name, year)::INTEGER AS grouping_id,
       count(*) AS sales, sum(total_amount)::DECIMAL(20,2) AS revenue
FROM x GROUP BY CUBE (region_name, category_name, year)"""


# --------------------------------------------------------------------------- approximate distinct buyers

def approx_distinct_buyers(spark: SparkSession, base: str | Store, lg_config_k: int = 14) -> DataFrame:
    """Exact sales and approximate distinct buyers per region group and sale month.

    Buyers are counted with HyperLogLog sketches: one sketch per (region id, month)
    built map-side, then sketches of ids in the same group are merged, so no task
    ever holds a group's client ids. ``lg_config_k=14`` gives about 0.8% relative
    error; the estimate is capped by the exact sale count.
    """
    store = store_of(spark, base)
    per_id = sales_facts(store).groupBy(
        "region_id", F.trunc(F.col("sale_date_time").cast("date"), "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("sales"), F.hll_sketch_agg("client_id", lg_config_k).alias("sketch"))
    labelled = label_regions(per_id, store, keep_unknown=True)
    merged = labelled.groupBy("region_name", "month").agg(
        F.sum("sales").cast("bigint").alias("sales"), F.hll_union_agg("sketch").alias("sketch")
    )
    return merged.select(
        "region_name", "month", "sales",
        F.least(F.hll_sketch_estimate("sketch"), F.col("sales")).cast("bigint").alias("buyers_approx"),
    ).orderBy("region_name", "month")


def exact_distinct_buyers(spark: SparkSession, base: str | Store) -> DataFrame:
    """The exact counterpart of :func:`approx_distinct_buyers` (for checks)."""
    store = store_of(spark, base)
    facts = sales_facts(store).select("region_id", "client_id", "sale_date_time")
    labelled = label_regions(facts, store, keep_unknown=True)
    return labelled.groupBy("region_name", F.trunc(F.col("sale_date_time").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"), F.countDistinct("client_id").alias("buyers"))


# --------------------------------------------------------------------------- RFM

#: RFM segments by recency and frequency score (1 to 5), checked in this order.
RFM_SEGMENTS = [
    ("Champions", "r >= 4 AND f >= 4"),
    ("Loyal", "r >= 3 AND f >= 4"),
    ("New", "r = 5 AND f = 1"),
    ("Potential loyalist", "r >= 4 AND f >= 2"),
    ("At risk", "r <= 2 AND f >= 3"),
    ("Hibernating", "r <= 2 AND f <= 2"),
    ("Needs attention", "true"),
]


def _score(value: Column, bounds: list[float], higher_is_better: bool = True) -> Column:
    """Quintile score 1-5 from four cut points (values above the k-th cut score k+1)."""
    above = sum((F.when(value > F.lit(b), 1).otherwise(0) for b in bounds), F.lit(0))
    score = above + 1
    return (score if higher_is_better else (F.lit(len(bounds) + 2) - score)).cast("int")


def customer_sales(store: Store) -> DataFrame:
    """Sales of known customers, whatever they bought."""
    return join_clients(store.store_sales, store.shop_customers.select("client_id"), "left_semi")


def rfm_segments(spark: SparkSession, base: str | Store, rel_error: float = 0.001) -> DataFrame:
    """Recency, frequency and monetary value per buying customer, scored 1-5 and segmented.

    Recency is counted in days from the customer's last purchase to the day after
    the latest sale. Scores are quintiles: cut points come from ``approxQuantile``
    (four numbers per measure reach the driver), then scoring is a column expression.
    """
    store = store_of(spark, base)
    per_client = customer_sales(store).groupBy("client_id").agg(
        F.max(F.col("sale_date_time").cast("date")).alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        sum_money("total_amount").alias("monetary"),
    )
    as_of = per_client.agg(F.date_add(F.max("last_purchase"), 1).alias("as_of"))
    measured = with_scalars(per_client, as_of).select(
        "client_id", "last_purchase", "frequency", "monetary",
        F.datediff("as_of", "last_purchase").alias("recency_days"))
    probs = [0.2, 0.4, 0.6, 0.8]
    r_b, f_b, m_b = measured.select(
        "recency_days", "frequency", F.col("monetary").cast("double").alias("monetary")
    ).approxQuantile(["recency_days", "frequency", "monetary"], probs, rel_error)
    scored = measured.select(
        "client_id", "recency_days", "frequency", "monetary",
        _score(F.col("recency_days"), r_b, higher_is_better=False).alias("r"),
        _score(F.col("frequency"), f_b).alias("f"),
        _score(F.col("monetary").cast("double"), m_b).alias("m"),
    )
    segment = F.lit(None).cast("string")
    for name, cond in reversed(RFM_SEGMENTS):
        segment = F.when(F.expr(cond), F.lit(name)).otherwise(segment)
    return scored.select(
        "client_id", "recency_days", "frequency", "monetary",
        F.col("r").alias("r_score"), F.col("f").alias("f_score"), F.col("m").alias("m_score"),
        F.concat(F.col("r").cast("string"), F.col("f").cast("string"), F.col("m").cast("string")).alias("rfm_score"),
        segment.alias("segment"),
    )


# --------------------------------------------------------------------------- forecast

def daily_revenue_forecast(spark: SparkSession, base: str | Store, horizon_days: int = 28, half_life_weeks: int = 8
                           ) -> DataFrame:
    """Daily revenue forecast per region group for the ``horizon_days`` after the last sale.

    A seasonal mean: each future day gets the weighted mean revenue of the same weekday
    over the region's whole history, days without sales included. A day's weight halves
    every ``half_life_weeks`` weeks, so a region that stopped selling still has a
    forecast, a low one. The band is 1.96 weighted standard deviations.
    """
    store = store_of(spark, base)
    daily = store.store_sales.groupBy("region_id", F.col("sale_date_time").cast("date").alias("day")).agg(
        F.sum("total_amount").alias("revenue"))
    labelled = label_regions(daily, store, keep_unknown=True).groupBy("region_name", "day").agg(
        F.sum("revenue").alias("revenue")).filter(F.col("day").isNotNull())
    spans = with_scalars(labelled.groupBy("region_name").agg(F.min("day").alias("from_day")),
                         labelled.agg(F.max("day").alias("last_day")))
    calendar = spans.select("region_name", "last_day", F.explode(F.sequence("from_day", "last_day")).alias("day"))
    weight = F.pow(F.lit(0.5), F.datediff("last_day", "day") / F.lit(7.0 * half_life_weeks))
    filled = calendar.join(labelled, ["region_name", "day"], "left").select(
        "region_name", "last_day", "day", weight.alias("w"), F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("revenue"))
    sums = filled.groupBy("region_name", F.weekday("day").alias("wd"), "last_day").agg(
        F.sum("w").alias("w"), F.sum(F.col("w") * F.col("revenue")).alias("wx"),
        F.sum(F.col("w") * F.col("revenue") ** 2).alias("wxx"), F.count(F.lit(1)).alias("history_days"))
    by_weekday = sums.withColumn("mean", F.col("wx") / F.col("w")).withColumn(
        "sd", F.sqrt(F.greatest(F.col("wxx") / F.col("w") - F.col("mean") ** 2, F.lit(0.0))))
    future = by_weekday.select("*", F.explode(F.sequence(F.date_add("last_day", 1),
                                                         F.date_add("last_day", horizon_days))).alias("forecast_date"))
    future = future.filter(F.weekday("forecast_date") == F.col("wd"))
    band = F.coalesce(F.col("sd"), F.lit(0.0)) * 1.96
    return future.select(
        "region_name", "forecast_date",
        F.col("mean").alias("forecast_revenue"),
        F.greatest(F.col("mean") - band, F.lit(0.0)).alias("lower"),
        (F.col("mean") + band).alias("upper"),
        "history_days",
    ).orderBy("region_name", "forecast_date")


# --------------------------------------------------------------------------- A/B comparison

def _normal_sf(z: Column) -> Column:
    """Upper tail of the standard normal, two-sided (Zelen and Severo approximation)."""
    x = F.abs(z)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.2316419) * x)
    poly = t * (F.lit(0.319381530) + t * (F.lit(-0.356563782) + t * (F.lit(1.781477937)
                + t * (F.lit(-1.821255978) + t * F.lit(1.330274429)))))
    tail = F.exp(-x * x / 2) / F.lit(math.sqrt(2 * math.pi)) * poly
    return F.least(F.lit(1.0), tail * 2)


def ab_groups(customers: DataFrame, experiment: str) -> DataFrame:
    """Stable assignment of every customer to group ``A`` or ``B`` by a salted hash."""
    bucket = F.pmod(F.xxhash64(F.lit(experiment), F.col("client_id")), F.lit(2))
    return customers.select("client_id", F.when(bucket == 0, F.lit("A")).otherwise(F.lit("B")).alias("grp"))


def ab_test_comparison(spark: SparkSession, base: str | Store, experiment: str = "basket-2025") -> DataFrame:
    """Compare conversion, basket and revenue per customer between two customer groups.

    Every customer is assigned to A or B by a salted hash of its id. One row per
    metric with both groups' values, the difference B - A, a test statistic
    (two-proportion z for conversion, Welch z for means) and its two-sided p-value.
    """
    store = store_of(spark, base)
    facts = customer_sales(store)
    per_client = facts.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("total_amount").cast("double")).alias("rev"),
        F.sum(F.col("total_amount").cast("double") ** 2).alias("rev_sq"))
    joined = ab_groups(store.shop_customers, experiment).join(per_client, "client_id", "left").fillna(
        0, ["n", "rev", "rev_sq"])
    g = joined.groupBy("grp").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("n") > 0).alias("buyers"),
        F.sum("n").alias("sales"), F.sum("rev").alias("revenue"), F.sum("rev_sq").alias("sale_sq"),
        F.sum(F.col("rev") ** 2).alias("cust_sq"))
    wide = g.agg(*[F.first(F.when(F.col("grp") == grp, F.col(c)), ignorenulls=True).alias(f"{c}_{grp}")
                   for grp in ("A", "B") for c in ("customers", "buyers", "sales", "revenue", "sale_sq", "cust_sq")])

    def mean_var(total, sq, n):
        mean = F.try_divide(total, n)
        var = F.try_divide(F.col(sq) - F.col(n) * mean * mean, F.col(n) - 1)
        return mean, var

    rows = []
    # Groups without customers, sales or variation have a null statistic.
    pa, pb = F.try_divide("buyers_A", "customers_A"), F.try_divide("buyers_B", "customers_B")
    pooled = F.try_divide(F.col("buyers_A") + F.col("buyers_B"), F.col("customers_A") + F.col("customers_B"))
    se = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), F.col("customers_A")) + F.try_divide(F.lit(1), F.col("customers_B"))))
    rows.append(("conversion", pa, pb, F.try_divide(pb - pa, se)))
    for metric, total, sq, n in (("basket", "revenue", "sale_sq", "sales"),
                                 ("revenue_per_customer", "revenue", "cust_sq", "customers")):
        ma, va = mean_var(f"{total}_A", f"{sq}_A", f"{n}_A")
        mb, vb = mean_var(f"{total}_B", f"{sq}_B", f"{n}_B")
        rows.append((metric, ma, mb, F.try_divide(mb - ma, F.sqrt(F.try_divide(va, F.col(f"{n}_A")) + F.try_divide(vb, F.col(f"{n}_B"))))))
    parts = [wide.select(F.lit(m).alias("metric"), a.alias("value_a"), b.alias("value_b"),
                         (b - a).alias("difference"), z.alias("statistic"), _normal_sf(z).alias("p_value"))
             for m, a, b, z in rows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------- stock cover

def stock_cover_days(spark: SparkSession, base: str | Store, window_days: int = 28) -> DataFrame:
    """Days of stock left per stocked product at its recent selling rate.

    The rate is the product's units over the last ``window_days`` days of sales
    (ending on the latest sale date), divided by ``window_days``. cover_days is
    stock over that rate; null when the product sold nothing in the window.
    """
    store = store_of(spark, base)
    facts = sales_facts(store).select("product_id", "sale_date_time", "quantity")
    # A literal first day reaches the scan, which then skips all older sales.
    start = facts.agg(F.date_sub(F.max("sale_date_time").cast("date"), window_days - 1).cast("string")).first()[0]
    recent = facts.filter(F.col("sale_date_time") >= F.lit(start).cast("timestamp_ntz"))
    rate = recent.groupBy("product_id").agg((F.sum("quantity") / F.lit(float(window_days))).alias("daily_units"))
    stock = store.stock_levels.select("product_id", "stock_quantity").join(
        store.catalog_products.select("product_id", "name"), "product_id")
    return stock.join(rate, "product_id", "left").select(
        "product_id", "name", "stock_quantity",
        F.coalesce(F.col("daily_units"), F.lit(0.0)).alias("daily_units"),
        (F.col("stock_quantity") / F.col("daily_units")).alias("cover_days"),
    ).orderBy(F.col("cover_days").asc_nulls_last(), "product_id")


STOCK_COVER_DAYS_SQL = """
WITH f AS (
    SELECT s.product_id, s.sale_date_time::DATE AS d, s.quantity FROM store_sales s
    WHERE s.client_id IN (SELECT client_id FROM shop_customers)
      AND s.product_id IN (SELECT product_id FROM catalog_products)),
r AS (SELECT product_id, sum(quantity) / 28.0 AS daily_units FROM f
      WHERE d >= (SELECT max(d) FROM f) - 27 GROUP BY 1)
SELECT k.product_id, p.name, k.stock_quantity, coalesce(r.daily_units, 0.0) AS daily_units,
       k.stock_quantity / r.daily_units AS cover_days
FROM stock_levels k JOIN catalog_products p ON k.product_id = p.product_id
LEFT JOIN r ON r.product_id = k.product_id"""
