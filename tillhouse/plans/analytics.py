"""Sales reports over the warehouse fact: totals by region, product, customer and time.

Every report aggregates the fact by a small key before joining labels, so fact rows
cross the network once, already combined map-side. Windows run only over those
aggregates; a window with no partition is used only where its input is bounded by
the calendar (months, days, seconds of the day) or by the fixed region table.

Each report has a DuckDB statement of the same result (``*_SQL``) over the store
tables registered as views under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import (
    decode_time_key,
    daypart,
    day_name,
    iso_weekday,
    month_start,
    time_key_int,
    time_text,
    week_start,
)
from tillhouse.functions.labels import full_name, upper_trim
from tillhouse.operators.keys import number_rows
from tillhouse.plans.common import one_row_join, round_ratio, store_of
from tillhouse.plans.facts import basket, label_regions, money, sales_facts, sum_money
from tillhouse.session import run_folder
from tillhouse.sources.store import Store
from tillhouse.sources.tables import TableStore

# The fact as SQL: sales whose client and product exist.
FACTS_CTE = """facts AS (
    SELECT s.* FROM store_sales s
    WHERE s.client_id IN (SELECT client_id FROM shop_customers)
      AND s.product_id IN (SELECT product_id FROM catalog_products))"""

# Upper-cased regions, and the fact with its region group ('Non défini' for unknown ids).
REGION_CTE = """regions AS (
    SELECT region_id, upper(region_name) AS region_name, upper(region_code) AS region_code
    FROM sales_regions),
grouped AS (
    SELECT f.*, coalesce(r.region_name, 'Non défini') AS region_name,
           coalesce(r.region_code, 'N/A') AS region_code
    FROM facts f LEFT JOIN regions r ON f.region_id = r.region_id),
known AS (
    SELECT f.*, r.region_name, r.region_code FROM facts f JOIN regions r ON f.region_id = r.region_id)"""

WITH_FACTS = "WITH " + FACTS_CTE + ",\n" + REGION_CTE + "\n"


# --------------------------------------------------------------------------- by region

def _region_totals(store: Store, keep_unknown: bool) -> DataFrame:
    """Per region group: sales, revenue, units and first/last sale date."""
    per_id = sales_facts(store).groupBy("region_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("total_amount").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.min("sale_date_time").alias("first_ts"),
        F.max("sale_date_time").alias("last_ts"),
    )
    labelled = label_regions(per_id, store, keep_unknown)
    return labelled.groupBy("region_name", "region_code").agg(
        F.sum("sales").cast("bigint").alias("sales"),
        sum_money("revenue").alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.min("first_ts").cast("date").alias("first_date"),
        F.max("last_ts").cast("date").alias("last_date"),
    )


def sales_by_region(spark: SparkSession, base: str | Store) -> DataFrame:
    """Sales, revenue, basket, units and first/last sale date per region.

    Facts with a null or unknown region form one ``Non défini`` group. Highest
    revenue first.
    """
    totals = _region_totals(store_of(spark, base), keep_unknown=True)
    return totals.select(
        "region_name", "region_code", "sales", "revenue", basket().alias("basket"), "units", "first_date", "last_date"
    ).orderBy(F.col("revenue").desc(), "region_name")


SALES_BY_REGION_SQL = WITH_FACTS + """
SELECT region_name, region_code, count(*) AS sales, sum(total_amount)::DECIMAL(20,2) AS revenue,
       sum(total_amount)::DOUBLE / count(*) AS basket, sum(quantity)::BIGINT AS units,
       min(sale_date_time)::DATE AS first_date, max(sale_date_time)::DATE AS last_date
FROM grouped GROUP BY region_name, region_code
ORDER BY revenue DESC, region_name"""


def region_chart_data(spark: SparkSession, base: str | Store) -> DataFrame:
    """Per region group: sales, revenue and their shares of the listed totals (chart data).

    The run also writes the other chart inputs beside it: the daily series per
    region and the STAR against OLAP comparison per region.
    """
    from tillhouse.plans.regions import compare_models

    store = store_of(spark, base)
    TableStore(spark, run_folder(spark, "region-charts")).write_all({
        "region_daily_sales": lambda: region_daily_sales(spark, store),
        "model_comparison": lambda: compare_models(spark, store),
    })
    totals = _region_totals(store, keep_unknown=True)
    everything = Window.partitionBy()
    return totals.select(
        "region_name",
        "region_code",
        "sales",
        "revenue",
        _share(F.col("revenue"), F.sum("revenue").over(everything)).alias("revenue_pct"),
        _share(F.col("sales"), F.sum("sales").over(everything)).alias("sales_pct"),
    ).orderBy(F.col("revenue").desc(), "region_name")


def _share(part, whole):
    return F.when(whole != 0, part.cast("double") / whole.cast("double") * 100).otherwise(F.lit(0.0))


REGION_CHART_DATA_SQL = WITH_FACTS + """, t AS (
    SELECT region_name, region_code, count(*) AS sales, sum(total_amount) AS revenue
    FROM grouped GROUP BY region_name, region_code)
SELECT region_name, region_code, sales, revenue::DECIMAL(20,2) AS revenue,
       CASE WHEN sum(revenue) OVER () <> 0 THEN revenue::DOUBLE / (sum(revenue) OVER ())::DOUBLE * 100 ELSE 0 END
         AS revenue_pct,
       CASE WHEN sum(sales) OVER () <> 0 THEN sales::DOUBLE / (sum(sales) OVER ())::DOUBLE * 100 ELSE 0 END
         AS sales_pct
FROM t"""


def region_shares(spark: SparkSession, base: str | Store) -> DataFrame:
    """Each known region's share of all revenue and sales, rounded half away to 0.1%.

    The denominators are all facts, known region or not, so shares can sum below 100.
    """
    store = store_of(spark, base)
    per_id = sales_facts(store).groupBy("region_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("total_amount").alias("revenue")
    )
    everything = Window.partitionBy()
    with_totals = per_id.select(
        "*", F.sum("revenue").over(everything).alias("all_revenue"), F.sum("sales").over(everything).alias("all_sales")
    )
    known = label_regions(with_totals, store, keep_unknown=False)
    out = known.groupBy("region_name").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("sales").alias("sales"),
        F.first("all_revenue").alias("all_revenue"),
        F.first("all_sales").alias("all_sales"),
    )
    return out.select(
        "region_name",
        money("revenue").alias("revenue"),
        F.col("sales").cast("bigint").alias("sales"),
        F.coalesce(round_ratio("revenue", "all_revenue", 1, "decimal(5,1)", 100), F.lit(0).cast("decimal(5,1)"))
        .alias("revenue_pct"),
        F.coalesce(round_ratio("sales", "all_sales", 1, "decimal(5,1)", 100), F.lit(0).cast("decimal(5,1)"))
        .alias("sales_pct"),
    ).orderBy(F.col("revenue").desc(), "region_name")


REGION_SHARES_SQL = WITH_FACTS + """, tot AS (SELECT sum(total_amount) AS r, count(*) AS n FROM facts)
SELECT region_name, sum(total_amount)::DECIMAL(20,2) AS revenue, count(*) AS sales,
       CASE WHEN any_value(tot.r) = 0 THEN 0 ELSE
         ((sum(total_amount) * 100)::HUGEINT * 2000 + (any_value(tot.r) * 100)::HUGEINT)
           // ((any_value(tot.r) * 100)::HUGEINT * 2) / 10 END::DECIMAL(5,1) AS revenue_pct,
       CASE WHEN any_value(tot.n) = 0 THEN 0 ELSE
         (count(*)::HUGEINT * 2000 + any_value(tot.n)) // (any_value(tot.n)::HUGEINT * 2) / 10 END::DECIMAL(5,1)
         AS sales_pct
FROM known, tot GROUP BY region_name"""


def region_daily_sales(spark: SparkSession, base: str | Store) -> DataFrame:
    """Revenue and sales per day and region group; days without sales are absent."""
    store = store_of(spark, base)
    per_day = sales_facts(store).groupBy(F.col("sale_date_time").cast("date").alias("sale_date"), "region_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("total_amount").alias("revenue")
    )
    labelled = label_regions(per_day, store, keep_unknown=True)
    return labelled.groupBy("sale_date", "region_name").agg(
        F.sum("sales").cast("bigint").alias("sales"), sum_money("revenue").alias("revenue")
    ).orderBy("sale_date", "region_name")


REGION_DAILY_SALES_SQL = WITH_FACTS + """
SELECT sale_date_time::DATE AS sale_date, region_name, count(*) AS sales,
       sum(total_amount)::DECIMAL(20,2) AS revenue
FROM grouped GROUP BY 1, 2"""


def _product_labels(store: Store) -> DataFrame:
    categories = store.product_categories.select("category_id", upper_trim("name").alias("category_name"))
    return store.catalog_products.select(
        "product_id", upper_trim("name").alias("product_name"), "category_id"
    ).join(categories, "category_id", "left")


def region_product_sales(spark: SparkSession, base: str | Store) -> DataFrame:
    """Sales, units, revenue and basket per known region and product, with its category."""
    store = store_of(spark, base)
    per_pair = sales_facts(store).groupBy("region_id", "product_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units"), F.sum("total_amount").alias("revenue")
    )
    known = label_regions(per_pair, store, keep_unknown=False)
    out = known.join(_product_labels(store), "product_id", "left")
    return out.select(
        "region_name",
        "product_id",
        "product_name",
        "category_name",
        F.col("sales").cast("bigint").alias("sales"),
        F.col("units").cast("bigint").alias("units"),
        money("revenue").alias("revenue"),
        basket().alias("basket"),
    )


REGION_PRODUCT_SALES_SQL = WITH_FACTS + """
SELECT k.region_name, k.product_id, upper(trim(p.name)) AS product_name, upper(trim(c.name)) AS category_name,
       count(*) AS sales, sum(k.quantity)::BIGINT AS units, sum(k.total_amount)::DECIMAL(20,2) AS revenue,
       sum(k.total_amount)::DOUBLE / count(*) AS basket
FROM known k JOIN catalog_products p ON k.product_id = p.product_id
LEFT JOIN product_categories c ON p.category_id = c.category_id
GROUP BY k.region_name, k.product_id, p.name, c.name"""


def region_cohorts(spark: SparkSession, base: str | Store) -> DataFrame:
    """Distinct buyers and revenue per known region and buyer signup month."""
    store = store_of(spark, base)
    per_buyer = sales_facts(store).groupBy("region_id", "client_id").agg(F.sum("total_amount").alias("revenue"))
    known = label_regions(per_buyer, store, keep_unknown=False)
    signup = store.shop_customers.select("client_id", month_start(F.col("created_at").cast("date")).alias("signup_month"))
    return known.join(signup, "client_id").groupBy("region_name", "signup_month").agg(
        F.count(F.lit(1)).alias("buyers"), sum_money("revenue").alias("revenue")
    ).orderBy("region_name", "signup_month")


REGION_COHORTS_SQL = WITH_FACTS + """
SELECT k.region_name, date_trunc('month', c.created_at)::DATE AS signup_month,
       count(DISTINCT k.client_id) AS buyers, sum(k.total_amount)::DECIMAL(20,2) AS revenue
FROM known k JOIN shop_customers c ON k.client_id = c.client_id GROUP BY 1, 2"""


def sales_with_region(spark: SparkSession, base: str | Store) -> DataFrame:
    """Every fact with a known region: sale id, region name and amount, by sale id."""
    store = store_of(spark, base)
    known = label_regions(sales_facts(store).select("sale_id", "region_id", "total_amount"), store, keep_unknown=False)
    return known.select("sale_id", "region_name", "total_amount").orderBy("sale_id")


SALES_WITH_REGION_SQL = WITH_FACTS + """
SELECT sale_id, region_name, total_amount FROM known ORDER BY sale_id"""


def _known_region_totals(store: Store) -> DataFrame:
    per_id = sales_facts(store).groupBy("region_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("total_amount").alias("revenue")
    )
    known = label_regions(per_id, store, keep_unknown=False)
    return known.groupBy("region_name").agg(
        sum_money("revenue").alias("revenue"), F.sum("sales").cast("bigint").alias("sales")
    )


def _performance(store: Store) -> DataFrame:
    # One row per known region: the window below sees at most the fixed region table.
    totals = _known_region_totals(store)
    everything = Window.partitionBy()
    ranked = Window.orderBy(F.col("revenue").desc(), F.col("region_name").asc())
    all_rev = F.sum("revenue").over(everything)
    all_sales = F.sum("sales").over(everything)
    # Baskets compared as exact products, so that one right on a limit is on the same side every time.
    own, overall = F.col("revenue") * all_sales, all_rev * F.col("sales")
    return totals.select(
        "region_name",
        F.row_number().over(ranked).cast("int").alias("position"),
        "revenue",
        "sales",
        basket().alias("basket"),
        F.when(all_rev != 0, F.col("revenue").cast("double") / all_rev.cast("double") * 100).alias("revenue_pct"),
        F.when(F.col("revenue") * 10 > all_rev * 4, F.lit("Région leader"))
        .when(F.col("revenue") * 100 > all_rev * 25, F.lit("Région performante"))
        .otherwise(F.lit("Région à développer"))
        .alias("tier"),
        F.when(own * 10 > overall * 11, F.lit("Panier premium"))
        .when(own * 10 < overall * 9, F.lit("Potentiel d'upselling"))
        .otherwise(F.lit("Panier équilibré"))
        .alias("basket_class"),
        F.max("revenue").over(everything).alias("_top"),
    )


def region_performance(spark: SparkSession, base: str | Store) -> DataFrame:
    """Rank known regions by revenue; class each by revenue share and by basket.

    Tier: leader above 40% of revenue, performing above 25%, else to develop.
    Basket: premium above 1.1 times the overall basket, upsell below 0.9 times.
    """
    return _performance(store_of(spark, base)).drop("_top").orderBy("position")


_PERF_SQL = WITH_FACTS + """, t AS (
    SELECT region_name, sum(total_amount) AS revenue, count(*) AS sales FROM known GROUP BY region_name),
p AS (SELECT *, sum(revenue) OVER () AS tr, sum(sales) OVER () AS ts, max(revenue) OVER () AS top FROM t)
SELECT region_name, row_number() OVER (ORDER BY revenue DESC, region_name)::INTEGER AS position,
       revenue::DECIMAL(20,2) AS revenue, sales, revenue::DOUBLE / sales AS basket,
       revenue::DOUBLE / tr::DOUBLE * 100 AS revenue_pct,
       CASE WHEN revenue > tr * 0.4 THEN 'Région leader' WHEN revenue > tr * 0.25 THEN 'Région performante'
            ELSE 'Région à développer' END AS tier,
       CASE WHEN revenue * ts * 10 > tr * sales * 11 THEN 'Panier premium'
            WHEN revenue * ts * 10 < tr * sales * 9 THEN 'Potentiel d''upselling'
            ELSE 'Panier équilibré' END AS basket_class"""

REGION_PERFORMANCE_SQL = _PERF_SQL + "\nFROM p"


def region_analysis_report(spark: SparkSession, base: str | Store) -> DataFrame:
    """Regional report: rank, share, tier, basket class and a 50-point revenue index.

    The run also writes the report's other sections: the top three products of each
    region and the gap between the best and the worst region.
    """
    from tillhouse.plans.common import floor_ratio

    store = store_of(spark, base)
    TableStore(spark, run_folder(spark, "region-report")).write_all({
        "top_products_per_region": lambda: top_products_per_region(spark, store),
        "region_gap": lambda: region_gap(spark, store),
    })
    perf = _performance(store)
    return perf.withColumn("revenue_index", floor_ratio("revenue", "_top", 50).cast("int")).drop("_top").orderBy(
        "position"
    )


REGION_ANALYSIS_REPORT_SQL = _PERF_SQL + """,
       floor(revenue * 50 / top)::INTEGER AS revenue_index
FROM p"""


def region_gap(spark: SparkSession, base: str | Store) -> DataFrame:
    """Best and worst known region by revenue, their baskets and the gap in percent.

    Best breaks ties by the smaller name, worst by the larger. Needs two regions;
    a zero worst revenue gives a null gap.
    """
    totals = _known_region_totals(store_of(spark, base)).withColumn("basket", basket())
    # Best: highest revenue, then smallest name; worst: lowest revenue, then largest name.
    ordered = Window.orderBy(F.col("revenue").desc(), F.col("region_name").asc())
    ranked = totals.select("*", F.row_number().over(ordered).alias("r"), F.count(F.lit(1)).over(Window.partitionBy()).alias("n"))
    b = ranked.filter("r = 1").select(
        F.col("region_name").alias("best_region"), F.col("revenue").alias("best_revenue"),
        F.col("basket").alias("best_basket"), "n"
    )
    w = ranked.filter("r = n").select(
        F.col("region_name").alias("worst_region"), F.col("revenue").alias("worst_revenue"),
        F.col("basket").alias("worst_basket")
    )
    out = one_row_join(b, w).filter("n >= 2")
    return out.select(
        "best_region", "best_revenue", "best_basket", "worst_region", "worst_revenue", "worst_basket",
        F.when(F.col("worst_revenue") != 0,
               (F.col("best_revenue").cast("double") / F.col("worst_revenue").cast("double") - 1) * 100).alias("gap_pct"),
    )


REGION_GAP_SQL = WITH_FACTS + """, t AS (
    SELECT region_name, sum(total_amount) AS revenue, sum(total_amount)::DOUBLE / count(*) AS basket
    FROM known GROUP BY region_name),
b AS (SELECT * FROM t ORDER BY revenue DESC, region_name ASC LIMIT 1),
w AS (SELECT * FROM t ORDER BY revenue ASC, region_name DESC LIMIT 1)
SELECT b.region_name AS best_region, b.revenue::DECIMAL(20,2) AS best_revenue, b.basket AS best_basket,
       w.region_name AS worst_region, w.revenue::DECIMAL(20,2) AS worst_revenue, w.basket AS worst_basket,
       CASE WHEN w.revenue <> 0 THEN (b.revenue::DOUBLE / w.revenue::DOUBLE - 1) * 100 END AS gap_pct
FROM b, w WHERE (SELECT count(*) FROM t) >= 2"""


def region_revenue_index(spark: SparkSession, base: str | Store) -> DataFrame:
    """Revenue per region group scaled so the top group scores 50, truncated."""
    from tillhouse.plans.common import floor_ratio

    totals = _region_totals(store_of(spark, base), keep_unknown=True)
    top = F.max("revenue").over(Window.partitionBy())
    return totals.select(
        "region_name", "revenue", floor_ratio(F.col("revenue"), top, 50).cast("int").alias("revenue_index")
    ).orderBy(F.col("revenue").desc(), "region_name")


REGION_REVENUE_INDEX_SQL = WITH_FACTS + """, t AS (
    SELECT region_name, sum(total_amount) AS revenue FROM grouped GROUP BY region_name)
SELECT region_name, revenue::DECIMAL(20,2) AS revenue,
       CASE WHEN max(revenue) OVER () > 0 THEN floor(revenue * 50 / max(revenue) OVER ())::INTEGER END
         AS revenue_index
FROM t"""


def source_sales_by_region(spark: SparkSession, base: str | Store) -> DataFrame:
    """Sales and revenue per stored region id over every sale, orphans included."""
    store = store_of(spark, base)
    per_id = store.store_sales.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("sales"), sum_money("total_amount").alias("revenue")
    )
    names = store.sales_regions.select("region_id", "region_name")
    return per_id.join(names, "region_id", "left").select("region_id", "region_name", "sales", "revenue").orderBy(
        F.col("region_id").asc_nulls_last()
    )


SOURCE_SALES_BY_REGION_SQL = """
SELECT s.region_id, any_value(r.region_name) AS region_name, count(*) AS sales,
       sum(s.total_amount)::DECIMAL(20,2) AS revenue
FROM store_sales s LEFT JOIN sales_regions r ON s.region_id = r.region_id GROUP BY s.region_id"""


def top_products_per_region(spark: SparkSession, base: str | Store, k: int = 3) -> DataFrame:
    """Top ``k`` products by revenue per known region, with their share of its revenue.

    ``row_number() <= k`` lets Spark keep only the top rows of each region in every
    task before the shuffle, so the per-region sort sees at most ``k`` rows per task.
    """
    store = store_of(spark, base)
    per_pair = sales_facts(store).groupBy("region_id", "product_id").agg(F.sum("total_amount").alias("revenue"))
    known = label_regions(per_pair, store, keep_unknown=False)
    region_total = known.groupBy("region_name").agg(F.sum("revenue").alias("region_revenue"))
    ranked = known.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("region_name").orderBy(F.col("revenue").desc(), F.col("product_id"))),
    ).filter(F.col("rank") <= k)
    names = store.catalog_products.select("product_id", upper_trim("name").alias("product_name"))
    out = ranked.join(region_total, "region_name").join(names, "product_id", "left")
    return out.select(
        "region_name",
        F.col("rank").cast("int").alias("rank"),
        "product_id",
        "product_name",
        money("revenue").alias("revenue"),
        F.when(F.col("region_revenue") != 0,
               F.col("revenue").cast("double") / F.col("region_revenue").cast("double") * 100).alias("share_pct"),
    ).orderBy("region_name", "rank")


TOP_PRODUCTS_PER_REGION_SQL = WITH_FACTS + """, t AS (
    SELECT region_name, product_id, sum(total_amount) AS revenue FROM known GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY region_name ORDER BY revenue DESC, product_id) AS rank,
             sum(revenue) OVER (PARTITION BY region_name) AS rt FROM t)
SELECT r.region_name, rank::INTEGER AS rank, r.product_id, upper(trim(p.name)) AS product_name,
       revenue::DECIMAL(20,2) AS revenue,
       CASE WHEN rt <> 0 THEN revenue::DOUBLE / rt::DOUBLE * 100 END AS share_pct
FROM r JOIN catalog_products p ON r.product_id = p.product_id WHERE rank <= 3"""


# --------------------------------------------------------------------------- headline figures

def warehouse_kpis(spark: SparkSession, base: str | Store) -> DataFrame:
    """Revenue, basket, distinct customers and products, date and time ranges (one row).

    Facts are reduced to one row per customer first, and to the distinct products beside it:
    counting both distinctly in one step would copy every fact.
    """
    facts = sales_facts(store_of(spark, base))
    time = time_key_int("sale_date_time")
    per_client = facts.groupBy("client_id").agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("sales"),
        F.min("sale_date_time").alias("first"), F.max("sale_date_time").alias("last"),
        F.min(time).alias("earliest"), F.max(time).alias("latest"))
    head = per_client.agg(
        F.sum("revenue").alias("revenue"), F.sum("sales").alias("sales"), F.count("client_id").alias("customers"),
        F.min("first").alias("first"), F.max("last").alias("last"), F.min("earliest").alias("earliest"), F.max("latest").alias("latest"))
    products = facts.select("product_id").distinct().agg(F.count("product_id").alias("products"))
    return one_row_join(head, products).select(
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.coalesce(basket(), F.lit(0.0)).alias("basket"), "customers", "products",
        F.concat(F.col("first").cast("date").cast("string"), F.lit(" - "), F.col("last").cast("date").cast("string")).alias("date_range"),
        F.when(F.col("earliest").isNotNull(), F.concat(decode_time_key("earliest"), F.lit(" - "), decode_time_key("latest"))).alias("time_range"),
    )


WAREHOUSE_KPIS_SQL = WITH_FACTS + """
SELECT coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS revenue,
       coalesce(sum(total_amount)::DOUBLE / nullif(count(*), 0), 0) AS basket,
       count(DISTINCT client_id) AS customers, count(DISTINCT product_id) AS products,
       strftime(min(sale_date_time), '%Y-%m-%d') || ' - ' || strftime(max(sale_date_time), '%Y-%m-%d') AS date_range,
       min(sale_date_time::TIME)::VARCHAR || ' - ' || max(sale_date_time::TIME)::VARCHAR AS time_range
FROM facts"""


def source_summary(spark: SparkSession, base: str | Store) -> DataFrame:
    """Source-side revenue, active clients, top product by units and top payment method: always one row."""
    from tillhouse.functions.labels import lower_rtrim

    store = store_of(spark, base)
    sales = store.store_sales
    head = sales.agg(sum_money("total_amount").alias("revenue"), F.countDistinct("client_id").alias("active_clients"))
    units = sales.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"))
    methods = store.payment_records.groupBy(lower_rtrim("method").alias("m")).agg(F.count(F.lit(1)).alias("n"))
    # The smallest of (-count, label) is the largest count and, of equal ones, the smallest label.
    top_product = units.agg(F.min(F.struct(-F.col("units"), "product_id", "units")).alias("top_product"))
    top_method = methods.agg(F.min(F.struct(-F.col("n"), "m", "n")).alias("top_method"))
    return one_row_join(head, top_product, top_method).select(
        "revenue", "active_clients", F.col("top_product.product_id").alias("top_product_id"), F.col("top_product.units").alias("top_product_units"),
        F.col("top_method.m").alias("top_method"), F.col("top_method.n").alias("top_method_payments"),
    )


SOURCE_SUMMARY_SQL = """
WITH p AS (SELECT product_id, sum(quantity) AS units FROM store_sales GROUP BY 1 ORDER BY units DESC, product_id LIMIT 1),
m AS (SELECT lower(rtrim(method)) AS m, count(*) AS n FROM payment_records GROUP BY 1 ORDER BY n DESC, m LIMIT 1)
SELECT (SELECT sum(total_amount)::DECIMAL(20,2) FROM store_sales) AS revenue,
       (SELECT count(DISTINCT client_id) FROM store_sales) AS active_clients,
       p.product_id AS top_product_id, p.units::BIGINT AS top_product_units, m.m AS top_method, m.n AS top_method_payments
FROM p, m"""


# --------------------------------------------------------------------------- customers and products

def sales_by_customer(spark: SparkSession, base: str | Store) -> DataFrame:
    """Sales and revenue per customer, highest revenue first; namesakes stay apart."""
    store = store_of(spark, base)
    per_client = sales_facts(store).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("sales"), sum_money("total_amount").alias("revenue")
    )
    names = store.shop_customers.select("client_id", full_name("first_name", "last_name").alias("full_name"))
    return per_client.join(names, "client_id").select("client_id", "full_name", "sales", "revenue").orderBy(
        F.col("revenue").desc(), "client_id"
    )


SALES_BY_CUSTOMER_SQL = WITH_FACTS + """
SELECT f.client_id, upper(trim(any_value(c.first_name))) || ' ' || upper(trim(any_value(c.last_name))) AS full_name,
       count(*) AS sales, sum(f.total_amount)::DECIMAL(20,2) AS revenue
FROM facts f JOIN shop_customers c ON f.client_id = c.client_id GROUP BY f.client_id"""


def sales_by_product(spark: SparkSession, base: str | Store) -> DataFrame:
    """Sales, units and revenue per product with its category, highest revenue first."""
    store = store_of(spark, base)
    per_product = sales_facts(store).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").cast("bigint").alias("units"),
        sum_money("total_amount").alias("revenue"),
    )
    return per_product.join(_product_labels(store), "product_id").select(
        "product_id", "product_name", "category_name", "sales", "units", "revenue"
    ).orderBy(F.col("revenue").desc(), "product_id")


SALES_BY_PRODUCT_SQL = WITH_FACTS + """
SELECT f.product_id, upper(trim(any_value(p.name))) AS product_name, upper(trim(any_value(c.name))) AS category_name,
       count(*) AS sales, sum(f.quantity)::BIGINT AS units, sum(f.total_amount)::DECIMAL(20,2) AS revenue
FROM facts f JOIN catalog_products p ON f.product_id = p.product_id
LEFT JOIN product_categories c ON p.category_id = c.category_id GROUP BY f.product_id"""


def top_products(spark: SparkSession, base: str | Store, n: int = 5) -> DataFrame:
    """The ``n`` best-selling product names by units; namesakes merge."""
    store = store_of(spark, base)
    per_product = sales_facts(store).groupBy("product_id").agg(F.sum("quantity").alias("units"))
    names = store.catalog_products.select("product_id", upper_trim("name").alias("product_name"))
    per_name = per_product.join(names, "product_id").groupBy("product_name").agg(
        F.sum("units").cast("bigint").alias("units")
    )
    best = per_name.orderBy(F.col("units").desc(), "product_name").limit(n)
    return best.select(
        F.row_number().over(Window.orderBy(F.col("units").desc(), "product_name")).cast("int").alias("rank"),
        "product_name",
        "units",
    )


TOP_PRODUCTS_SQL = WITH_FACTS + """, t AS (
    SELECT upper(trim(p.name)) AS product_name, sum(f.quantity)::BIGINT AS units
    FROM facts f JOIN catalog_products p ON f.product_id = p.product_id GROUP BY 1)
SELECT row_number() OVER (ORDER BY units DESC, product_name)::INTEGER AS rank, product_name, units
FROM t ORDER BY units DESC, product_name LIMIT 5"""


def customer_rank(spark: SparkSession, base: str | Store) -> DataFrame:
    """Purchases, revenue and revenue rank per buying customer (ties share, then skip).

    The rank is computed bucket by bucket (see :func:`number_rows`), never in one task.
    """
    per_client = sales_facts(store_of(spark, base)).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("purchases"), sum_money("total_amount").alias("revenue")
    )
    return number_rows(per_client, "revenue", "revenue_rank", descending=True, ties="rank").select(
        "client_id", "purchases", "revenue", "revenue_rank"
    )


CUSTOMER_RANK_SQL = WITH_FACTS + """
SELECT client_id, count(*) AS purchases, sum(total_amount)::DECIMAL(20,2) AS revenue,
       rank() OVER (ORDER BY sum(total_amount) DESC)::BIGINT AS revenue_rank
FROM facts GROUP BY client_id"""


def signup_cohorts(spark: SparkSession, base: str | Store) -> DataFrame:
    """Distinct buyers and their revenue per signup month."""
    store = store_of(spark, base)
    per_buyer = sales_facts(store).groupBy("client_id").agg(F.sum("total_amount").alias("revenue"))
    signup = store.shop_customers.select("client_id", month_start(F.col("created_at").cast("date")).alias("signup_month"))
    return per_buyer.join(signup, "client_id").groupBy("signup_month").agg(
        F.count(F.lit(1)).alias("buyers"), sum_money("revenue").alias("revenue")
    ).orderBy("signup_month")


SIGNUP_COHORTS_SQL = WITH_FACTS + """
SELECT date_trunc('month', c.created_at)::DATE AS signup_month, count(DISTINCT f.client_id) AS buyers,
       sum(f.total_amount)::DECIMAL(20,2) AS revenue
FROM facts f JOIN shop_customers c ON f.client_id = c.client_id GROUP BY 1"""


# --------------------------------------------------------------------------- time

def _by_date(store: Store) -> DataFrame:
    return sales_facts(store).groupBy(F.col("sale_date_time").cast("date").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("total_amount").alias("revenue")
    )


def sales_by_weekday(spark: SparkSession, base: str | Store) -> DataFrame:
    """Sales, revenue and basket per day of the week."""
    per_day = _by_date(store_of(spark, base))
    return per_day.groupBy(day_name("sale_date").alias("day_of_week"), iso_weekday("sale_date").alias("day_of_week_num")).agg(
        F.sum("sales").cast("bigint").alias("sales"), sum_money("revenue").alias("revenue")
    ).withColumn("basket", basket()).orderBy("day_of_week_num")


SALES_BY_WEEKDAY_SQL = WITH_FACTS + """
SELECT dayname(sale_date_time) AS day_of_week, isodow(sale_date_time)::INTEGER AS day_of_week_num, count(*) AS sales,
       sum(total_amount)::DECIMAL(20,2) AS revenue, sum(total_amount)::DOUBLE / count(*) AS basket
FROM facts GROUP BY 1, 2"""


def weekday_seasonality(spark: SparkSession, base: str | Store) -> DataFrame:
    """Basket and sales per ISO weekday, the day name padded to nine characters."""
    per_day = _by_date(store_of(spark, base))
    return per_day.groupBy(
        iso_weekday("sale_date").alias("weekday_num"), F.rpad(day_name("sale_date"), 9, " ").alias("day_name")
    ).agg(F.sum("sales").cast("bigint").alias("sales"), F.sum("revenue").alias("revenue")).select(
        "weekday_num", "day_name", "sales", basket().alias("basket")
    ).orderBy("weekday_num")


WEEKDAY_SEASONALITY_SQL = WITH_FACTS + """
SELECT isodow(sale_date_time)::INTEGER AS weekday_num, rpad(dayname(sale_date_time), 9, ' ') AS day_name,
       count(*) AS sales, sum(total_amount)::DOUBLE / count(*) AS basket
FROM facts GROUP BY 1, 2"""


def monthly_revenue(spark: SparkSession, base: str | Store) -> DataFrame:
    """Revenue per calendar year and month; months without facts are absent."""
    facts = sales_facts(store_of(spark, base))
    return facts.groupBy(
        F.year("sale_date_time").cast("int").alias("year"), F.month("sale_date_time").cast("int").alias("month")
    ).agg(sum_money("total_amount").alias("revenue")).orderBy("year", "month")


MONTHLY_REVENUE_SQL = WITH_FACTS + """
SELECT year(sale_date_time)::INTEGER AS year, month(sale_date_time)::INTEGER AS month,
       sum(total_amount)::DECIMAL(20,2) AS revenue FROM facts GROUP BY 1, 2"""


def weekly_sales(spark: SparkSession, base: str | Store) -> DataFrame:
    """Sales and revenue per week starting Monday."""
    per_day = _by_date(store_of(spark, base))
    return per_day.groupBy(week_start("sale_date").alias("week_start")).agg(
        F.sum("sales").cast("bigint").alias("sales"), sum_money("revenue").alias("revenue")
    ).orderBy("week_start")


WEEKLY_SALES_SQL = WITH_FACTS + """
SELECT date_trunc('week', sale_date_time)::DATE AS week_start, count(*) AS sales,
       sum(total_amount)::DECIMAL(20,2) AS revenue FROM facts GROUP BY 1"""


def hourly_sales(spark: SparkSession, base: str | Store) -> DataFrame:
    """Sales, revenue and basket (rounded half away to cents) per hour of the day."""
    facts = sales_facts(store_of(spark, base))
    per_hour = facts.groupBy(F.hour("sale_date_time").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("sales"), sum_money("total_amount").alias("revenue")
    )
    return per_hour.withColumn("basket", round_ratio("revenue", "sales", 2, "decimal(20,2)")).orderBy("hour")


HOURLY_SALES_SQL = WITH_FACTS + """
SELECT hour(sale_date_time)::INTEGER AS hour, count(*) AS sales, sum(total_amount)::DECIMAL(20,2) AS revenue,
       round(sum(total_amount)::DECIMAL(38,10) / count(*), 2)::DECIMAL(20,2) AS basket
FROM facts GROUP BY 1"""


def sales_by_daypart(spark: SparkSession, base: str | Store) -> DataFrame:
    """Sales, revenue and basket per part of the day (Matin, Après-midi, Soirée, Nuit)."""
    facts = sales_facts(store_of(spark, base))
    return facts.groupBy(daypart(F.hour("sale_date_time")).alias("daypart")).agg(
        F.count(F.lit(1)).alias("sales"), sum_money("total_amount").alias("revenue")
    ).withColumn("basket", basket()).orderBy("daypart")


_DAYPART_SQL = """CASE WHEN hour(sale_date_time) BETWEEN 6 AND 11 THEN 'Matin'
            WHEN hour(sale_date_time) BETWEEN 12 AND 17 THEN 'Après-midi'
            WHEN hour(sale_date_time) BETWEEN 18 AND 22 THEN 'Soirée' ELSE 'Nuit' END"""

SALES_BY_DAYPART_SQL = WITH_FACTS + f"""
SELECT {_DAYPART_SQL} AS daypart, count(*) AS sales, sum(total_amount)::DECIMAL(20,2) AS revenue,
       sum(total_amount)::DOUBLE / count(*) AS basket FROM facts GROUP BY 1"""


def products_by_daypart(spark: SparkSession, base: str | Store) -> DataFrame:
    """Sales per part of day and product name (namesakes merge), with no limit."""
    store = store_of(spark, base)
    per_pair = sales_facts(store).groupBy(daypart(F.hour("sale_date_time")).alias("daypart"), "product_id").agg(
        F.count(F.lit(1)).alias("sales")
    )
    names = store.catalog_products.select("product_id", upper_trim("name").alias("product_name"))
    return per_pair.join(names, "product_id").groupBy("daypart", "product_name").agg(
        F.sum("sales").cast("bigint").alias("sales")
    ).orderBy("daypart", F.col("sales").desc(), "product_name")


PRODUCTS_BY_DAYPART_SQL = WITH_FACTS + f"""
SELECT {_DAYPART_SQL} AS daypart, upper(trim(p.name)) AS product_name, count(*) AS sales
FROM facts f JOIN catalog_products p ON f.product_id = p.product_id GROUP BY 1, 2
ORDER BY daypart, sales DESC, product_name"""


def monthly_revenue_lag(spark: SparkSession, base: str | Store) -> DataFrame:
    """Monthly revenue beside that of the latest earlier month that had sales."""
    per_month = sales_facts(store_of(spark, base)).groupBy(
        month_start(F.col("sale_date_time").cast("date")).alias("month")
    ).agg(sum_money("total_amount").alias("revenue"))
    # At most one row per calendar month: a single ordered window is cheap.
    return per_month.withColumn("prev_revenue", F.lag("revenue").over(Window.orderBy("month"))).orderBy("month")


MONTHLY_REVENUE_LAG_SQL = WITH_FACTS + """, t AS (
    SELECT date_trunc('month', sale_date_time)::DATE AS month, sum(total_amount)::DECIMAL(20,2) AS revenue
    FROM facts GROUP BY 1)
SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS prev_revenue FROM t"""


def time_moving_average(spark: SparkSession, base: str | Store) -> DataFrame:
    """Sales per second of the day with a centred five-row moving average."""
    per_time = sales_facts(store_of(spark, base)).groupBy(time_text("sale_date_time").alias("time_of_day")).agg(
        F.count(F.lit(1)).alias("sales")
    )
    # At most 86,400 rows (one per second of the day).
    centred = Window.orderBy("time_of_day").rowsBetween(-2, 2)
    return per_time.withColumn("moving_avg", F.avg(F.col("sales").cast("double")).over(centred)).orderBy("time_of_day")


TIME_MOVING_AVERAGE_SQL = WITH_FACTS + """, t AS (
    SELECT strftime(sale_date_time, '%H:%M:%S') AS time_of_day, count(*) AS sales FROM facts GROUP BY 1)
SELECT time_of_day, sales,
       avg(sales::DOUBLE) OVER (ORDER BY time_of_day ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS moving_avg
FROM t"""


def daily_moving_average(spark: SparkSession, base: str | Store) -> DataFrame:
    """Daily revenue with a trailing mean over the last seven rows (days with sales)."""
    per_day = _by_date(store_of(spark, base)).select("sale_date", money("revenue").alias("revenue"))
    # One row per calendar day with sales.
    trailing = Window.orderBy("sale_date").rowsBetween(-6, 0)
    return per_day.withColumn("moving_avg", F.avg(F.col("revenue").cast("double")).over(trailing)).orderBy("sale_date")


DAILY_MOVING_AVERAGE_SQL = WITH_FACTS + """, t AS (
    SELECT sale_date_time::DATE AS sale_date, sum(total_amount)::DECIMAL(20,2) AS revenue FROM facts GROUP BY 1)
SELECT sale_date, revenue,
       avg(revenue::DOUBLE) OVER (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg
FROM t"""


def cumulative_sales(spark: SparkSession, base: str | Store) -> DataFrame:
    """Daily number of sales and its running total."""
    per_day = _by_date(store_of(spark, base)).select("sale_date", "sales")
    running = Window.orderBy("sale_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("running_sales", F.sum("sales").over(running).cast("bigint")).orderBy("sale_date")


CUMULATIVE_SALES_SQL = WITH_FACTS + """, t AS (SELECT sale_date_time::DATE AS sale_date, count(*) AS sales FROM facts GROUP BY 1)
SELECT sale_date, sales, sum(sales) OVER (ORDER BY sale_date)::BIGINT AS running_sales FROM t"""
