"""The nightly run: payments, RAW layer, both models, and the report that reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.labels import UNKNOWN_REGION_NAME
from tillhouse.plans.analytics import WITH_FACTS
from tillhouse.plans.erasure import apply_erasures
from tillhouse.plans.facts import sum_money
from tillhouse.plans.model import DIMENSIONS, OLAP, STAR, checked_load, stage_typed, typed_from_raw
from tillhouse.plans.payments import PAYMENT_COLUMNS, PAYMENT_CSV_LOAD_SQL, load_payment_feed
from tillhouse.plans.staging import extract_to_raw
from tillhouse.sources.csv_files import load_csv_by_header
from tillhouse.sources.store import STORE_TABLES, Store
from tillhouse.sources.tables import SnapshotStore, TableStore
from tillhouse.sources.warehouse import Warehouse

RAW = "raw"


def revenue_by_method(tables: dict[str, DataFrame]) -> DataFrame:
    """Sales and revenue per region and payment method of a loaded model; unpaid sales have a null method."""
    per_key = tables["fact_sales"].groupBy("region_key", "payment_method_key").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("total_amount").alias("revenue"))
    labelled = (per_key.join(tables["dim_region"].select("region_key", "region_name"), "region_key", "left")
                .join(tables["dim_payment_method"].select("payment_method_key", "method"), "payment_method_key", "left"))
    return labelled.groupBy(F.coalesce("region_name", F.lit(UNKNOWN_REGION_NAME)).alias("region_name"), "method").agg(
        F.sum("sales").cast("bigint").alias("sales"), sum_money("revenue").alias("revenue")).orderBy("region_name", "method")


def load_layers(spark: SparkSession, store: Store, warehouse: Warehouse, load: TableStore) -> None:
    """Rebuild RAW, STAR and OLAP from a store and publish them together, if the checks of both models pass.

    Orphans found in RAW are reported in its ``raw_checks``.
    """
    store = store.with_table("shop_customers", apply_erasures(warehouse, store.shop_customers))
    typed = stage_typed(typed_from_raw(extract_to_raw(spark, store, load)), load)
    changes = {RAW: {f"{name}_raw": [warehouse.place(load, f"{name}_raw")] for name in STORE_TABLES}}
    star = None
    for model in (STAR, OLAP):
        out = checked_load(warehouse, typed, model, star=star)
        star = {name: out.read(name) for name in [*DIMENSIONS, "fact_sales"]}
        changes[model] = {name: [warehouse.place(out, name)] for name in star}
    warehouse.publish_all(changes)


def nightly_run(spark: SparkSession, store: Store, payment_files: str, warehouse: Warehouse, snapshots: SnapshotStore) -> DataFrame:
    """Load payment files, rebuild and publish all layers, and report revenue from the published OLAP tables.

    The store is only read, so a second run over the same files gives the same rows.
    """
    load = warehouse.new_load(RAW)
    feed = load_csv_by_header(spark, payment_files, PAYMENT_COLUMNS)
    payments = load_payment_feed(spark, store, feed, load, snapshots)["payment_records"]
    load_layers(spark, store.with_table("payment_records", payments), warehouse, load)
    return revenue_by_method(warehouse.tables(OLAP))


NIGHTLY_REVENUE_SQL = WITH_FACTS + f""", p AS ({PAYMENT_CSV_LOAD_SQL}),
m AS (SELECT sale_id, nullif(upper(trim(method)), '') AS method FROM p
      QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY payment_date DESC, payment_id DESC) = 1)
SELECT g.region_name, m.method, count(*) AS sales, sum(g.total_amount)::DECIMAL(20,2) AS revenue
FROM grouped g LEFT JOIN m ON g.sale_id = m.sale_id GROUP BY 1, 2"""
