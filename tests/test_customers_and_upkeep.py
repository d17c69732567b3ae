"""Retention, recommendations, the stored summary, snapshots and CSV files read by header."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for
from tillhouse.plans import customers as C
from tillhouse.plans.facts import join_clients
from tillhouse.plans.summary import _per_buyer, refresh_summary
from tillhouse.session import run_folder
from tillhouse.sources.csv_files import MissingColumnsError, load_csv_by_header
from tillhouse.sources.store import Store
from tillhouse.sources.tables import SnapshotStore
from tillhouse.sources.warehouse import Warehouse


@pytest.mark.parametrize("job,sql", [(C.cohort_retention, C.COHORT_RETENTION_SQL), (C.product_recommendations, C.PRODUCT_RECOMMENDATIONS_SQL)],
                         ids=["retention", "recommendations"])
def test_job_matches_sql_on_odd_rows(spark, job, sql):
    path = f"{data_root()}/odd"
    got = job(spark, path)
    assert_same_rows(got.collect(), duck_for(path).execute(sql).fetchall(), got.columns)


def test_sales_of_one_client_are_not_sorted_to_find_the_client(spark, sf_small):
    sales = Store(spark, sf_small).store_sales
    plan = join_clients(sales, sales.select("client_id").distinct(), "left_semi")._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def _shop(spark, sales):
    """A shop made up for the test: 3 products in 2 categories, 2 customers, 1 region."""
    rows = {
        "store_sales": (sales, "sale_id long, client_id long, product_id long, sale_date_time timestamp_ntz, quantity int, total_amount decimal(10,2), region_id int"),
        "shop_customers": ([(1,), (2,)], "client_id long"),
        "catalog_products": ([(1, 1), (2, 1), (3, 2)], "product_id long, category_id long"),
        "product_categories": ([(1, " Tea"), (2, "Cups")], "category_id long, name string"),
        "sales_regions": ([(1, "Nord", "nrd")], "region_id int, region_name string, region_code string"),
    }
    return Store(spark, "", {name: spark.createDataFrame(data, schema) for name, (data, schema) in rows.items()})


def _sales(*rows):
    """Sales as (id, client, product, day of March 2025, region), each of two units for 5.00."""
    return [(i, c, p, dt.datetime(2025, 3, day, 9), 2, Decimal("5.00"), r) for i, c, p, day, r in rows]


def test_recommendations_fill_the_gaps_between_bought_products(spark):
    # Product 2 has two buyers, product 1 one, product 3 none; the last sale has an unknown client.
    shop = _shop(spark, _sales((1, 1, 2, 1, 1), (2, 2, 2, 1, 1), (3, 2, 1, 1, 1), (4, 2, 2, 2, 1), (5, 9, 3, 2, 1)))
    got = sorted(map(tuple, C.product_recommendations(spark, shop).collect()))
    assert got == [(1, 1, 1), (1, 2, 3), (2, 1, 3)]
    assert sorted(map(tuple, C.product_recommendations(spark, shop, size=1).collect())) == [(1, 1, 1), (2, 1, 3)]


def test_summary_counts_returning_buyers_once(spark):
    shop = _shop(spark, [])
    schema = shop.store_sales.schema
    warehouse = Warehouse(spark, run_folder(spark, "summary"))

    def refresh(*rows):
        result = refresh_summary(warehouse, shop, spark.createDataFrame(_sales(*rows), schema))
        return {(r.sale_date.day, r.region_name, r.category_name): (r.sales, r.buyers, r.refreshed) for r in result.collect()}

    assert refresh() == {}
    first = refresh((1, 1, 1, 1, 1), (2, 1, 2, 1, 1), (3, 2, 3, 2, None))
    assert first == {(1, "NORD", "TEA"): (2, 1, True), (2, "Non défini", "CUPS"): (1, 1, True)}
    second = refresh((4, 1, 1, 1, 1), (5, 2, 1, 1, 1), (6, 9, 1, 1, 1))
    assert second == {(1, "NORD", "TEA"): (4, 2, True), (2, "Non défini", "CUPS"): (1, 1, False)}
    assert refresh((7, 9, 1, 3, 1)) == second


def test_sales_of_one_product_are_not_sorted_for_the_summary(spark, sf_small):
    plan = _per_buyer(Store(spark, sf_small))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ShuffledHashJoin [product_id") == 1


def test_the_newest_seven_snapshots_are_kept(spark):
    root = run_folder(spark, "snapshots")
    earlier = SnapshotStore(spark, root).take(spark.range(99), "payments")
    other = SnapshotStore(spark, root).take(spark.range(5), "stock")
    snapshots = SnapshotStore(spark, root)
    for n in range(8):
        snapshots.take(spark.range(n), "payments")
    assert [snapshots.restore(p).count() for p in snapshots.kept("payments")] == [7, 6, 5, 4, 3, 2, 1]
    assert snapshots.kept("stock") == [other]
    assert len(snapshots.made) == 7 and spark.read.parquet(earlier).count() == 99


def test_csv_files_are_read_by_their_headers(spark):
    root = run_folder(spark, "by-header")
    files = {"a": ["id,name", '1,"x, ""y"""', "2,"], "b": ["extra,name,id", 'e,"",3']}
    for name, lines in files.items():
        spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{root}/feed_file={name}")
    got = sorted(map(tuple, load_csv_by_header(spark, root, ["id", "name"]).collect()))
    assert got == [("a", 2, "1", 'x, "y"'), ("a", 3, "2", None), ("b", 2, "3", "")]
    with pytest.raises(MissingColumnsError):
        load_csv_by_header(spark, root, ["id", "extra"])
