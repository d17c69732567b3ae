"""Dimensions and facts against DuckDB statements, plus load properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for
from tillhouse.functions.calendar import decode_date_key, decode_time_key
from tillhouse.plans import model as M
from tillhouse.sources.raw import raw_layer
from tillhouse.session import run_folder
from tillhouse.sources.store import Store
from tillhouse.sources.tables import TableStore

DIMS = [
    (M.dim_date_star, M.DIM_DATE_STAR_SQL),
    (M.dim_time_star, M.DIM_TIME_STAR_SQL),
    (M.dim_date_olap, M.DIM_DATE_OLAP_SQL),
    (M.dim_time_olap, M.DIM_TIME_OLAP_SQL),
    (M.dim_customer, M.DIM_CUSTOMER_SQL),
    (M.dim_product, M.DIM_PRODUCT_SQL),
    (M.dim_payment_method, M.DIM_PAYMENT_METHOD_SQL),
    (M.dim_region, M.DIM_REGION_SQL),
    (M.raw_to_star_daily, M.RAW_TO_STAR_DAILY_SQL),
    (M.raw_to_olap_daily, M.RAW_TO_OLAP_DAILY_SQL),
    (M.star_to_olap_copy, M.STAR_TO_OLAP_COPY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", DIMS, ids=[f.__name__ for f, _ in DIMS])
def test_model_matches_sql(spark, job, sql, folder):
    path = f"{data_root()}/{folder}"
    got = job(spark, path)
    want = duck_for(path).execute(sql)
    assert got.columns == [d[0] for d in want.description]
    assert_same_rows(got.collect(), want.fetchall(), got.columns)


def test_incremental_load_keeps_keys_and_adds_nothing_twice(spark, sf_small):
    store = Store(spark, sf_small)
    full = M.typed_from_raw(raw_layer(store))
    first = dict(full)
    first["store_sales"] = full["store_sales"].filter(F.col("sale_date_time") < F.lit("2025-01-01").cast("timestamp_ntz"))
    loaded = M.incremental_star_load(spark, first, full)
    fact = loaded["fact_sales"]
    want = duck_for(sf_small).execute(M.RAW_TO_STAR_INCREMENTAL_SQL)
    assert_same_rows(fact.collect(), want.fetchall(), fact.columns)
    again = M.load_model(full, M.STAR, TableStore(spark, run_folder(spark, "star-again")), existing=loaded)
    assert again["fact_sales"].count() == fact.count()
    assert again["dim_customer"].count() == loaded["dim_customer"].count()
    joined = again["fact_sales"].join(fact.select("sale_id", F.col("sale_key").alias("k0")), "sale_id")
    assert joined.filter("sale_key != k0").count() == 0


def test_load_checks_count_written_tables_and_find_a_broken_key(spark, sf_small):
    got = {r["check"]: (r["count"], r["passed"]) for r in M.star_load_checks(spark, sf_small).collect()}
    assert len(got) == 11 and all(passed for _, passed in got.values())
    con = duck_for(sf_small)
    for name, sql in (("dim_date", M.DIM_DATE_STAR_SQL), ("dim_customer", M.DIM_CUSTOMER_SQL), ("fact_sales", M.RAW_TO_STAR_DAILY_SQL)):
        assert got[name][0] == len(con.execute(sql).fetchall())
    tables = {f"dim_{k}": spark.createDataFrame([(1,)], f"{k}_key int") for k in ("date", "time", "customer", "product")}
    tables["fact_sales"] = spark.createDataFrame([(1, 1, 1, 1), (1, 1, None, 2)], "date_key int, time_key int, customer_key int, product_key int")
    broken = {r["check"]: (r["count"], r["passed"]) for r in M.written_checks(tables).collect()}
    assert broken["Facts-Customer"] == (1, False) and broken["Facts-Product"] == (1, False) and broken["Facts-Date"] == (0, True)


def test_facts_without_a_member_are_counted_per_key_first(spark):
    fact = spark.createDataFrame([(1,), (1,), (2,), (2,), (2,), (None,)], "customer_key long")
    missing = M.facts_without(fact, spark.createDataFrame([(1,), (1,), (3,)], "customer_key long"), "customer_key")
    assert [tuple(r) for r in missing.collect()] == [(4,)]
    assert M.facts_without(fact.limit(0), fact, "customer_key").first()["count"] == 0
    plan = missing._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate [customer_key") > plan.index("LeftAnti")


def test_kpis_give_the_same_ranges_for_both_models(spark):
    columns = "date_key {}, time_key {}, customer_key long, product_key long, total_amount decimal(10,2)"
    star = spark.createDataFrame([(20240229, 70005, 1, 1, None), (20231231, 235959, 1, 2, None)], columns.format("int", "int"))
    olap = star.withColumn("date_key", decode_date_key("date_key")).withColumn("time_key", decode_time_key("time_key"))
    for fact, model in ((star, M.STAR), (olap, M.OLAP)):
        kpis = M.model_kpis({"fact_sales": fact}, model)
        assert tuple(kpis.first())[2:] == (1, 2, "2023-12-31 - 2024-02-29", "07:00:05 - 23:59:59")
        assert "SortAggregate" not in kpis._jdf.queryExecution().executedPlan().toString()
        assert M.model_kpis({"fact_sales": fact.limit(0)}, model).first()["time_range"] == ""
