"""Corrected payments and region ids carried into a loaded warehouse, without rebuilding it.

A correction first replaces the changed rows of the RAW layer. For the sales they touch, and
only for those, it works out region and payment method again. Facts whose keys differ then
become signed changes of the stored summary: the old values are taken out, the new ones put
in. Stored files without a corrected row stay as they are, and all layers are published together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import UNKNOWN_REGION_NAME
from tillhouse.functions.parsing import parse_id
from tillhouse.plans.analytics import WITH_FACTS
from tillhouse.plans.facts import sum_money
from tillhouse.plans.model import OLAP, STAR, build_dim_payment_method, latest_payment_method, typed_from_raw
from tillhouse.plans.nightly import RAW
from tillhouse.plans.payments import PAYMENT_COLUMNS, PAYMENT_CSV_LOAD_SQL
from tillhouse.sources.raw import stage_as_text
from tillhouse.sources.store import STORE_TABLES
from tillhouse.sources.warehouse import Warehouse

SUMMARY, ROWS = "payment_summary", "daily_payments"
LABELS = ["sale_date", "region_name", "method"]


def _differ(columns: list[str], left: str, right: str):
    return reduce(lambda a, b: a | b, [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


def _changed_rows(table: DataFrame, new: DataFrame, key: str, before: str) -> DataFrame:
    """Rows of ``new`` that ``table`` doesn't hold in the same form, and as ``_before`` what ``table`` holds in that column."""
    values = [c for c in table.columns if c != key]
    joined = new.alias("new").join(table.alias("old"), F.col(f"new.{key}") == F.col(f"old.{key}"), "left")
    return joined.filter(F.col(f"old.{key}").isNull() | _differ(values, "new", "old")).select(*[f"new.{c}" for c in table.columns], F.col(f"old.{before}").alias("_before"))


def _labelled(facts: DataFrame, tables: dict[str, DataFrame], region: str = "region_key", method: str = "payment_method_key") -> DataFrame:
    """OLAP facts with the labels of the given keys as the summary shows them."""
    regions = tables["dim_region"].select(F.col("region_key").alias(region), "region_name")
    methods = tables["dim_payment_method"].select(F.col("payment_method_key").alias(method), "method")
    return facts.join(regions, region, "left").join(methods, method, "left").select(
        "sale_id", F.col("date_key").alias("sale_date"), F.coalesce("region_name", F.lit(UNKNOWN_REGION_NAME)).alias("region_name"), "method", "total_amount")


def _totals(rows: DataFrame, corrected) -> DataFrame:
    return rows.groupBy(*LABELS).agg(F.sum("sales").cast("bigint").alias("sales"), sum_money("revenue").alias("revenue"), corrected.alias("corrected"))


def stored_summary(warehouse: Warehouse) -> DataFrame:
    """The warehouse's stored summary per day, region and payment method; built from the OLAP facts the first time."""
    if not warehouse.tables(SUMMARY):
        olap = warehouse.tables(OLAP)
        per_key = olap["fact_sales"].groupBy("date_key", "region_key", "payment_method_key").agg(
            F.count(F.lit(1)).alias("sales"), F.sum("total_amount").alias("total_amount")).withColumn("sale_id", F.col("sales"))
        rows = _labelled(per_key, olap).select(*LABELS, F.col("sale_id").alias("sales"), F.col("total_amount").alias("revenue"))
        load = warehouse.new_load(SUMMARY)
        load.write(ROWS, _totals(rows, F.lit(False)))
        warehouse.publish(SUMMARY, load, [ROWS])
    return warehouse.tables(SUMMARY)[ROWS]


def correct_warehouse(warehouse: Warehouse, payments: DataFrame, regions: DataFrame) -> DataFrame:
    """Carry payments and sales' region ids into RAW, both models and the summary; return the summary.

    ``payments`` has the payment columns, one row per ``payment_id``, new or known;
    ``regions`` has ``sale_id`` and ``region_id``. Rows that the warehouse already holds in
    this form change nothing, so the same corrections can be applied again. ``corrected``
    marks summary rows that the latest corrections moved a fact into or out of.
    """
    summary = stored_summary(warehouse)
    load = warehouse.new_load("corrections")
    stored = warehouse.tables(RAW)
    raw = {name: stored[f"{name}_raw"] for name in STORE_TABLES}
    sales, known = raw["store_sales"], raw["payment_records"]
    changed = load.write("changed_payments", _changed_rows(known, stage_as_text(payments.select(*PAYMENT_COLUMNS)), "payment_id", "sale_id"))
    new = {
        "payment_records": changed.drop("_before"),
        # Only the region can differ, so the sales are read and moved once.
        "store_sales": load.write("changed_sales", sales.join(
            stage_as_text(regions.select("sale_id", F.col("region_id").alias("_region"))), "sale_id").filter(
            ~F.col("region_id").eqNullSafe(F.col("_region"))).withColumn("region_id", F.col("_region")).select(*sales.columns)),
    }
    if new["payment_records"].isEmpty() and new["store_sales"].isEmpty():
        return summary

    # A changed payment touches the sale it named before and the one it names now.
    before = changed.select(F.col("_before").alias("sale_id")).dropna()
    touched = load.write("touched_sales", reduce(DataFrame.union, [df.select("sale_id") for df in (before, *new.values())]).distinct())
    # The rows of touched sales are taken first: they are few, and only they are moved again.
    of_touched = lambda rows: rows.join(touched, "sale_id", "left_semi")
    current = {name: of_touched(raw[name]).select(*new[name].columns).join(new[name].select(key), key, "left_anti").select(*new[name].columns).union(
        of_touched(new[name]).select(*new[name].columns)) for name, key in (("payment_records", "payment_id"), ("store_sales", "sale_id"))}
    typed = typed_from_raw(raw | current)
    methods = load.write("touched_methods", latest_payment_method(typed["payment_records"]))
    region_of = load.write("touched_regions", typed["store_sales"].select("sale_id", "region_id"))
    labels = typed_from_raw(raw | new)["payment_records"]

    changes = {RAW: {f"{name}_raw": warehouse.rewritten(RAW, f"{name}_raw", new[name], key, load)
                     for name, key in (("payment_records", "payment_id"), ("store_sales", "sale_id"))}}
    sale_ids = touched.select(parse_id("sale_id").alias("sale_id"))
    for model in (STAR, OLAP):
        tables = warehouse.tables(model)
        tables["dim_payment_method"] = load.write(f"{model}_dim_payment_method", build_dim_payment_method(labels, tables["dim_payment_method"]))
        keys = (region_of.join(tables["dim_region"].select("region_id", F.col("region_key").alias("new_region_key")), "region_id", "left")
                .join(methods, "sale_id", "left").join(tables["dim_payment_method"].select("method", F.col("payment_method_key").alias("new_method_key")), "method", "left"))
        facts = tables["fact_sales"].join(sale_ids, "sale_id", "left_semi").join(keys.select("sale_id", "new_region_key", "new_method_key"), "sale_id")
        moved = load.write(f"{model}_moved_facts", facts.filter(
            ~F.col("region_key").eqNullSafe(F.col("new_region_key")) | ~F.col("payment_method_key").eqNullSafe(F.col("new_method_key"))))
        fixed = moved.withColumn("region_key", F.col("new_region_key")).withColumn("payment_method_key", F.col("new_method_key"))
        changes[model] = {
            "dim_payment_method": [warehouse.place(load, f"{model}_dim_payment_method")],
            "fact_sales": warehouse.rewritten(model, "fact_sales", fixed, "sale_id", load, ["date_key", "product_key"]),
        }

    # The tables of the OLAP model, handled last, have the labels of the summary.
    old, now = _labelled(moved, tables), _labelled(fixed, tables)
    gone = old.alias("old").join(now.alias("new"), "sale_id").filter(_differ(LABELS, "old", "new"))
    signed = [gone.select(*[F.col(f"{side}.{c}").alias(c) for c in LABELS], F.lit(sign).alias("sales"), (F.col(f"{side}.total_amount") * sign).alias("revenue"), F.lit(True).alias("corrected"))
              for side, sign in (("old", -1), ("new", 1))]
    # A row per day, region and method: the calendar bounds the summary, however many sales there are.
    rows = _totals(reduce(DataFrame.unionByName, [summary.withColumn("corrected", F.lit(False)), *signed]), F.max("corrected"))
    load.write(ROWS, rows.filter("sales > 0"))
    warehouse.publish_all(changes | {SUMMARY: {ROWS: [warehouse.place(load, ROWS)]}})
    return warehouse.tables(SUMMARY)[ROWS]


#: The summary after the payment feed was merged into the payments and sales without a region went to region 1.
WAREHOUSE_CORRECTIONS_SQL = WITH_FACTS + f""", p AS ({PAYMENT_CSV_LOAD_SQL}),
m0 AS (SELECT sale_id, nullif(upper(trim(method)), '') AS method FROM payment_records
       QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY payment_date DESC, payment_id DESC) = 1),
m1 AS (SELECT sale_id, nullif(upper(trim(method)), '') AS method FROM p
       QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY payment_date DESC, payment_id DESC) = 1),
f AS (SELECT g.sale_date_time::DATE AS sale_date, g.total_amount, g.region_name AS r0, m0.method AS p0, m1.method AS p1,
             CASE WHEN g.region_id IS NULL THEN coalesce((SELECT region_name FROM regions WHERE region_id = 1), 'Non défini') ELSE g.region_name END AS r1
      FROM grouped g LEFT JOIN m0 ON g.sale_id = m0.sale_id LEFT JOIN m1 ON g.sale_id = m1.sale_id),
s AS (SELECT sale_date, r1 AS region_name, p1 AS method, 1 AS sales, total_amount AS revenue, r0 <> r1 OR p0 IS DISTINCT FROM p1 AS corrected FROM f
      UNION ALL SELECT sale_date, r0, p0, 0, 0, true FROM f WHERE r0 <> r1 OR p0 IS DISTINCT FROM p1)
SELECT sale_date, region_name, method, sum(sales)::BIGINT AS sales, sum(revenue)::DECIMAL(20,2) AS revenue, bool_or(corrected) AS corrected
FROM s GROUP BY 1, 2, 3 HAVING sum(sales) > 0"""
