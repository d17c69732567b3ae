"""Merged sales loads, basket and buyer summaries, against SQL and exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for
from tillhouse.operators.layout import read_shares
from tillhouse.plans import compaction, sketches
from tillhouse.plans.facts import sales_facts
from tillhouse.session import run_folder
from tillhouse.sources.store import Store
from tillhouse.sources.warehouse import Warehouse


def test_merged_loads_hold_every_sale_and_filters_read_little(spark, sf_small):
    facts = sales_facts(Store(spark, sf_small))
    warehouse = Warehouse(spark, run_folder(spark, "loads"))
    for part in range(3):
        load = warehouse.new_load(compaction.SALES_LOADS)
        load.write(compaction.FACTS, facts.filter(F.col("sale_id") % 3 == part))
        warehouse.publish(compaction.SALES_LOADS, load, [compaction.FACTS], added=[compaction.FACTS])
    reader = warehouse.tables(compaction.SALES_LOADS)[compaction.FACTS]
    shares = {r.filter_column: r for r in compaction.compact_sales(warehouse).collect()}
    merged = warehouse.tables(compaction.SALES_LOADS)[compaction.FACTS]
    assert_same_rows(merged.collect(), [tuple(r) for r in facts.collect()])
    assert reader.count() == merged.count()
    sizes = [r["count"] for r in merged.groupBy("_metadata.file_path").count().collect()]
    assert len(sizes) <= 80 and max(sizes) < 0.03 * sum(sizes)
    assert set(shares) == {"sale_date", "product_id", "client_id"} and all(r.read_share <= 0.5 and r.facts == sum(sizes) for r in shares.values())


def test_read_share_counts_files_whose_range_holds_a_value(spark):
    root = run_folder(spark, "files")
    for values in ([1, 2, 2, 3], [3, 9], [None, 5]):
        spark.createDataFrame([(v,) for v in values], "v int").coalesce(1).write.mode("append").parquet(root)
    # Rows to read: 4 for 1 and for 2, 6 for 3, 4 for 5 (files 3 to 9 and 5 to 5), 2 for 9.
    [row] = read_shares(spark.read.parquet(root), {"v": "v"}).collect()
    assert (row.facts, row.files, row.read_share) == (8, 3, pytest.approx((4 + 4 + 6 + 4 + 2) / 5 / 8))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_buyer_movement_matches_sql(spark, folder):
    path = f"{data_root()}/{folder}"
    got = sketches.buyer_movement(spark, path)
    assert_same_rows(got.collect(), duck_for(path).execute(sketches.BUYER_MOVEMENT_SQL).fetchall(), got.columns)


def test_many_buyers_are_estimated_closely(spark):
    # Customers made up for the test: 60,000 in one month, a third of them and 20,000 others in the next.
    ids = lambda a, b, month: spark.range(a, b).select(F.lit("North").alias("region_name"), F.lit(month).cast("date").alias("month"), "id")
    months = ids(0, 60_000, "2024-01-01").union(ids(40_000, 80_000, "2024-02-01")).groupBy("region_name", "month").agg(
        F.theta_sketch_agg("id", F.lit(sketches.BUYER_BITS)).alias("buyers"))
    warehouse = Warehouse(spark, run_folder(spark, "buyers"))
    load = warehouse.new_load(sketches.BUYERS)
    load.write(sketches.MONTHS, months)
    warehouse.publish(sketches.BUYERS, load, [sketches.MONTHS])
    [row] = sketches.compared_months(warehouse).collect()
    assert all(abs(a - b) <= 0.05 * 80_000 for a, b in ((row.kept, 20_000), (row.lost, 40_000), (row.won, 20_000)))


def test_baskets_stay_right_when_sales_come_in_parts(spark, sf_small):
    store = Store(spark, sf_small)
    warehouse = Warehouse(spark, run_folder(spark, "baskets"))
    is_late = (F.col("sale_id") % 50 == 0) & (F.col("sale_date_time") >= "2025-06-01")
    sketches.add_baskets(warehouse, store.with_table("store_sales", store.store_sales.filter(~is_late)))
    before = set(warehouse.tables(sketches.BASKETS)[sketches.DAYS].inputFiles())
    sketches.add_baskets(warehouse, store.with_table("store_sales", store.store_sales.filter(is_late)))
    days = warehouse.tables(sketches.BASKETS)[sketches.DAYS]
    assert days.count() == days.select("region_name", "sale_date").distinct().count()
    assert len(before) == 1 or before & set(days.inputFiles())
    exact = duck_for(sf_small).execute(sketches.WITH_FACTS + """
        SELECT region_name, date_trunc('month', sale_date_time)::DATE, list(total_amount) FROM grouped GROUP BY 1, 2""").fetchall()
    got = {(r.region_name, r.month): r for r in sketches.monthly_baskets(warehouse).collect()}
    assert len(got) == len(exact)
    for region, month, amounts in exact:
        row = got[region, month]
        assert row.sales == len(amounts) and row.median_amount <= row.p95_amount
        for share, amount in ((0.5, row.median_amount), (0.95, row.p95_amount)):
            assert amount in amounts
            assert sum(a < amount for a in amounts) <= (share + 0.01) * len(amounts) and sum(a <= amount for a in amounts) >= (share - 0.01) * len(amounts)
