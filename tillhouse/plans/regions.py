"""Region rollout and region maintenance on the warehouse.

Regions are a fixed-size reference table, so every region lookup here joins a
table of a few rows; facts are aggregated by ``region_id`` before any label is
attached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.keys import number_rows
from tillhouse.operators.merge import add_column, backfill_from_mapping, relabel_members, upsert
from tillhouse.plans.common import store_of
from tillhouse.plans.facts import sales_facts, sum_money
from tillhouse.plans.model import OLAP, STAR, build_dim_region, load_model, stage_typed, typed_from_raw
from tillhouse.plans.quality import reconcile_revenue
from tillhouse.session import run_folder
from tillhouse.sources.raw import raw_layer
from tillhouse.sources.store import Store
from tillhouse.sources.tables import TableStore, run_concurrently

#: Region that sales without a mapped region fall back to.
DEFAULT_REGION_ID = 1


def _model_region_totals(tables: dict[str, DataFrame], model: str) -> DataFrame:
    """Per region name: sales and revenue of a loaded model's facts with a known region."""
    per_key = tables["fact_sales"].groupBy("region_key").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("total_amount").alias("revenue"))
    return per_key.join(tables["dim_region"].select("region_key", "region_name"), "region_key").groupBy("region_name").agg(
        F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue")
    ).withColumn("model", F.lit(model))


def compare_loaded(star: dict[str, DataFrame], olap: dict[str, DataFrame]) -> DataFrame:
    """Revenue and sales per region in two loaded models side by side (0 for gaps)."""
    both = _model_region_totals(star, STAR).unionByName(_model_region_totals(olap, OLAP))
    wide = both.groupBy("region_name").pivot("model", [STAR, OLAP]).agg(
        F.first("sales").alias("sales"), F.first("revenue").alias("revenue")
    )
    return wide.select(
        "region_name",
        F.coalesce(F.col(f"{STAR}_sales"), F.lit(0)).cast("bigint").alias("star_sales"),
        F.coalesce(F.col(f"{STAR}_revenue"), F.lit(0)).cast("decimal(20,2)").alias("star_revenue"),
        F.coalesce(F.col(f"{OLAP}_sales"), F.lit(0)).cast("bigint").alias("olap_sales"),
        F.coalesce(F.col(f"{OLAP}_revenue"), F.lit(0)).cast("decimal(20,2)").alias("olap_revenue"),
    ).orderBy("region_name")


def compare_models(spark: SparkSession, base: str | Store) -> DataFrame:
    """Load both models as their daily loads do and compare the written facts per region."""
    out = TableStore(spark, run_folder(spark, "compare-models"))
    t = stage_typed(typed_from_raw(raw_layer(store_of(spark, base))), out)
    star, olap = run_concurrently(*[
        lambda m=m: load_model(t, m, TableStore(spark, f"{out.root}/{m}")) for m in (STAR, OLAP)])
    return compare_loaded(star, olap)


COMPARE_MODELS_SQL = """
WITH f AS (
    SELECT s.* FROM store_sales s
    WHERE s.client_id IN (SELECT client_id FROM shop_customers)
      AND s.product_id IN (SELECT product_id FROM catalog_products)),
t AS (SELECT upper(r.region_name) AS region_name, count(*) AS sales, sum(f.total_amount) AS revenue
      FROM f JOIN sales_regions r ON f.region_id = r.region_id GROUP BY 1)
SELECT region_name, sales AS star_sales, revenue::DECIMAL(20,2) AS star_revenue,
       sales AS olap_sales, revenue::DECIMAL(20,2) AS olap_revenue FROM t"""


def region_column_rollout(spark: SparkSession, base: str | Store) -> DataFrame:
    """Add regions to the model and attach region keys to facts, keeping sale keys.

    Steps: add the region column if absent; back-fill null region ids with the
    default region; load the region dimension; update the already loaded facts with
    their region key (sale keys are preserved); reconcile source and warehouse
    revenue. Returns ``sale_key, sale_id, region_id, region_key`` per fact.
    """
    store = store_of(spark, base)
    out = TableStore(spark, run_folder(spark, "region-rollout"))
    sales = add_column(store.store_sales, "region_id", "int")
    sales = backfill_from_mapping(sales, "sale_id", "region_id", None, DEFAULT_REGION_ID)
    dim_region = out.write("dim_region", build_dim_region(store.sales_regions))
    facts = sales_facts(store.with_table("store_sales", sales)).select("sale_id", "region_id")
    # The facts as loaded before regions existed: keyed by sale id, no region key yet.
    before = out.write("fact_sales_before", number_rows(facts, "sale_id", "sale_key").select(
        "sale_key", "sale_id", "region_id", F.lit(None).cast("bigint").alias("region_key")))
    with_region = facts.join(dim_region.select("region_id", "region_key"), "region_id", "left").select(
        F.lit(None).cast("bigint").alias("sale_key"), "sale_id", "region_id", "region_key")
    after = out.write("fact_sales", upsert(before, with_region, "sale_id", [F.lit(1)], preserve=["sale_key"]))
    out.write("reconcile_revenue", reconcile_revenue(spark, store.with_table("store_sales", sales)))
    return after


REGION_COLUMN_ROLLOUT_SQL = """
WITH f AS (
    SELECT sale_id, coalesce(region_id, 1) AS region_id FROM store_sales s
    WHERE s.client_id IN (SELECT client_id FROM shop_customers)
      AND s.product_id IN (SELECT product_id FROM catalog_products)),
dr AS (SELECT row_number() OVER (ORDER BY region_id)::BIGINT AS region_key, region_id FROM sales_regions)
SELECT row_number() OVER (ORDER BY f.sale_id)::BIGINT AS sale_key, f.sale_id, f.region_id::INTEGER AS region_id,
       dr.region_key
FROM f LEFT JOIN dr ON f.region_id = dr.region_id"""


def rename_and_reload(spark: SparkSession, base: str | Store, relabels: DataFrame) -> DataFrame:
    """Relabel listed regions, replace the region dimension with fresh keys, rebuild facts.

    ``relabels`` holds ``region_id, region_name, region_code``; listed source rows
    take the new name and code, ids absent from the source are ignored. Both the
    STAR and OLAP facts are rebuilt against the new dimension, then revenue is
    reconciled and per-region totals are written. Returns the new region dimension.
    """
    store = store_of(spark, base)
    relabelled = relabel_members(store.sales_regions, "region_id", relabels)
    renamed = store.with_table("sales_regions", relabelled)
    out = TableStore(spark, run_folder(spark, "region-reload"))
    out.write("sales_regions", relabelled)
    t = stage_typed(typed_from_raw(raw_layer(renamed)), out)
    star = load_model(t, STAR, TableStore(spark, f"{out.root}/star"))
    load_model(t, OLAP, TableStore(spark, f"{out.root}/olap"))
    out.write("reconcile_revenue", reconcile_revenue(spark, renamed))
    totals = star["fact_sales"].groupBy("region_key").agg(
        F.count(F.lit(1)).alias("sales"), sum_money("total_amount").alias("revenue"))
    out.write("region_totals", totals.join(star["dim_region"], "region_key", "left"))
    return star["dim_region"].orderBy("region_id")


def region_relabels(spark: SparkSession, rows: list[tuple[int, str, str]]) -> DataFrame:
    """A relabel list as a DataFrame of ``region_id, region_name, region_code``."""
    return spark.createDataFrame(rows, "region_id int, region_name string, region_code string")


def relabel_sql(rows: list[tuple[int, str, str]]) -> str:
    """DuckDB statement of the reloaded region dimension for a relabel list."""
    values = ", ".join(f"({i}, '{n.replace(chr(39), chr(39) * 2)}', '{c}')" for i, n, c in rows)
    return f"""
WITH m(region_id, region_name, region_code) AS (VALUES {values})
SELECT row_number() OVER (ORDER BY r.region_id)::BIGINT AS region_key, r.region_id,
       upper(coalesce(m.region_name, r.region_name)) AS region_name,
       upper(coalesce(m.region_code, r.region_code)) AS region_code
FROM sales_regions r LEFT JOIN m ON m.region_id = r.region_id"""
