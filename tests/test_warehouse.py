"""Loads into a lasting warehouse: publication, increments and reports on what was loaded."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillhouse.plans import analytics as A
from tillhouse.plans import model as M
from tillhouse.plans.nightly import RAW, load_layers
from tillhouse.plans.quality import ValidationError
from tillhouse.plans.regions import compare_loaded
from tillhouse.session import run_folder
from tillhouse.sources.store import Store
from tillhouse.sources.warehouse import Warehouse


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_an_increment_writes_only_unseen_sales_and_keeps_keys(spark, sf_small):
    t = M.typed_store(Store(spark, sf_small))
    warehouse = Warehouse(spark, run_folder(spark, "warehouse"))
    assert warehouse.tables(M.STAR) == {}
    first = M.load_warehouse(warehouse, t | {"store_sales": t["store_sales"].filter("sale_id % 3 > 0")}, M.STAR)["fact_sales"]
    keys = {r["sale_id"]: r["sale_key"] for r in first.collect()}
    second = M.load_warehouse(warehouse, t, M.STAR, increment=True)["fact_sales"]
    got = {r["sale_id"]: r["sale_key"] for r in second.collect()}
    assert {s: got[s] for s in keys} == keys and len(got) == second.count()
    assert sorted(got.values()) == list(range(1, len(got) + 1))
    folders = warehouse._latest(M.STAR)[1]["fact_sales"]
    assert len(folders) == 2 and spark.read.parquet(f"{warehouse.root}/{folders[1]}").count() == len(got) - len(keys)
    M.load_warehouse(warehouse, t, M.STAR, increment=True)
    folders = warehouse._latest(M.STAR)[1]["fact_sales"]
    assert len(folders) == 3 and spark.read.parquet(f"{warehouse.root}/{folders[2]}").count() == 0


def test_facts_of_both_models_are_joined_once_and_equal_a_load_of_their_own(spark):
    # A shop made up for the test: its last sale is of an unknown client, one has no region, and one is paid twice.
    at = lambda day, hour=9: dt.datetime(2025, 3, day, hour, 5, 7)
    cents = Decimal("5.00")
    rows = {
        "product_categories": ([(1, "Tea")], "category_id long, name string"),
        "catalog_products": ([(1, "Green", 1, cents), (2, "Black", None, cents)], "product_id long, name string, category_id long, price decimal(10,2)"),
        "shop_customers": ([(7, "Ann", "Lee", "a@b.c", at(1)), (8, "Bo", "Ray", "b@b.c", at(2))], "client_id long, first_name string, last_name string, email string, created_at timestamp_ntz"),
        "store_sales": ([(1, 7, 1, at(3, 0), 2, cents, 1), (2, 8, 2, at(4, 23), 1, cents, None), (3, 7, 2, at(3), 1, cents, 9), (4, 9, 1, at(5), 1, cents, 1)],
                        "sale_id long, client_id long, product_id long, sale_date_time timestamp_ntz, quantity int, total_amount decimal(10,2), region_id int"),
        "stock_levels": ([(1, 5, 2, at(6))], "product_id long, stock_quantity int, reorder_threshold int, updated_at timestamp_ntz"),
        "payment_records": ([(1, 1, 7, at(3), cents, "card", "failed"), (2, 1, 7, at(4), cents, "cash", "completed"), (3, 2, 8, at(4), cents, " ", "completed")],
                            "payment_id long, sale_id long, client_id long, payment_date timestamp_ntz, amount decimal(10,2), method string, status string"),
        "sales_regions": ([(1, "Nord", "nrd", at(1))], "region_id int, region_name string, region_code string, created_at timestamp_ntz"),
    }
    store = Store(spark, "", {name: spark.createDataFrame(data, schema) for name, (data, schema) in rows.items()})
    warehouse = Warehouse(spark, run_folder(spark, "warehouse"))
    load_layers(spark, store, warehouse, warehouse.new_load(RAW))
    assert len(warehouse.stored(["fact_sales_unkeyed"])) == 1
    alone = M.load_warehouse(Warehouse(spark, run_folder(spark, "warehouse")), M.typed_store(store), M.OLAP)
    beside = warehouse.tables(M.OLAP)
    assert beside["fact_sales"].count() == 3
    assert all(beside[name].dtypes == alone[name].dtypes and _rows(beside[name]) == _rows(alone[name]) for name in alone)


@pytest.mark.parametrize("model", [M.STAR, M.OLAP])
def test_reports_read_a_published_warehouse(spark, odd_dir, model):
    store = Store(spark, odd_dir)
    root = run_folder(spark, "warehouse")
    M.load_warehouse(Warehouse(spark, root), M.typed_store(store), model)
    loaded = M.loaded_store(spark, Warehouse(spark, root).tables(model), model)
    for report in (A.sales_by_region, A.region_daily_sales, A.hourly_sales, A.signup_cohorts, A.warehouse_kpis, A.customer_rank):
        got = report(spark, loaded)
        assert_same_rows(got.collect(), [tuple(r) for r in report(spark, store).collect()], got.columns)


def test_a_failed_load_leaves_the_published_model(spark, sf_small):
    t = M.typed_store(Store(spark, sf_small))
    warehouse = Warehouse(spark, run_folder(spark, "warehouse"))
    before = _rows(M.load_warehouse(warehouse, t, M.STAR)["dim_region"])
    with pytest.raises(ValidationError):
        M.load_warehouse(warehouse, {name: df.limit(0) for name, df in t.items()}, M.STAR)
    assert _rows(warehouse.tables(M.STAR)["dim_region"]) == before


def test_comparison_shows_a_difference_between_written_models(spark, sf_small):
    t = M.typed_store(Store(spark, sf_small))
    warehouse = Warehouse(spark, run_folder(spark, "warehouse"))
    star, olap = (M.load_warehouse(warehouse, t, m) for m in (M.STAR, M.OLAP))
    same = compare_loaded(star, olap)
    assert same.count() > 0 and same.filter("star_revenue != olap_revenue OR star_sales != olap_sales").count() == 0
    lost = olap["fact_sales"].agg(F.min(F.when(F.col("region_key").isNotNull(), F.col("sale_key")))).first()[0]
    cut = compare_loaded(star, olap | {"fact_sales": olap["fact_sales"].filter(F.col("sale_key") != lost)})
    assert cut.filter("star_sales = olap_sales + 1 AND star_revenue > olap_revenue").count() == 1
