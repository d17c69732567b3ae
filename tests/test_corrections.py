"""Corrections of a loaded warehouse, against SQL, a rebuild and the files that were there before."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tillhouse.plans import corrections as C
from tillhouse.plans import model as M
from tillhouse.plans.nightly import RAW, load_layers
from tillhouse.session import run_folder
from tillhouse.sources.store import Store
from tillhouse.sources.warehouse import Warehouse


def loaded(spark, store) -> Warehouse:
    warehouse = Warehouse(spark, run_folder(spark, "corrections"))
    load_layers(spark, store, warehouse, warehouse.new_load(RAW))
    return warehouse


def natural_facts(tables, date_key="date_key"):
    """Facts without surrogate keys."""
    return sorted(map(tuple, tables["fact_sales"].join(tables["dim_region"], "region_key", "left").join(tables["dim_payment_method"], "payment_method_key", "left")
                      .select("sale_id", F.col("date_key").cast("string"), F.col("time_key").cast("string"), "quantity", "total_amount", "region_id", "method").collect()), key=repr)


def test_files_without_corrected_rows_stay(spark, sf_small):
    store = Store(spark, sf_small)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        # Small tables would otherwise be written as one file each.
        warehouse = loaded(spark, store.with_table("store_sales", store.store_sales.repartition(4)))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = lambda model, name: set(warehouse.tables(model)[name].inputFiles())
    before = {(m, n): files(m, n) for m, n in ((M.STAR, "fact_sales"), (M.OLAP, "fact_sales"), (RAW, "store_sales_raw"), (RAW, "payment_records_raw"))}
    assert all(len(old) > 1 for (_, name), old in before.items() if name != "payment_records_raw")
    sale = warehouse.tables(M.OLAP)["fact_sales"].filter("region_key = 2").agg(F.min("sale_id")).first()[0]
    summary = C.correct_warehouse(warehouse, store.payment_records.limit(0), spark.createDataFrame([(sale, 3)], "sale_id long, region_id int"))
    assert summary.filter("corrected").count() in (1, 2)
    for (model, name), old in before.items():
        kept = old & files(model, name)
        assert len(kept) == len(old) - (name != "payment_records_raw")
