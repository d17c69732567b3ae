"""Region rollout and reload, RAW extracts and stock housekeeping."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for
from tillhouse.plans import regions as R
from tillhouse.plans import staging as S
from tillhouse.session import run_folder
from tillhouse.sources.csv_files import write_feed_files
from tillhouse.sources.store import Store

JOBS = [
    (R.compare_models, R.COMPARE_MODELS_SQL),
    (R.region_column_rollout, R.REGION_COLUMN_ROLLOUT_SQL),
    (S.oltp_to_raw_daily, S.OLTP_TO_RAW_DAILY_SQL),
    (S.touch_stale_inventory, S.TOUCH_STALE_INVENTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[f.__name__ for f, _ in JOBS])
def test_job_matches_sql(spark, job, sql, folder):
    path = f"{data_root()}/{folder}"
    got = job(spark, path)
    want = duck_for(path).execute(sql)
    assert got.columns == [d[0] for d in want.description]
    assert_same_rows(got.collect(), want.fetchall(), got.columns)


def test_rename_and_reload(spark, sf_small):
    # Relabels invented for the test: one known id, one id the source lacks.
    rows = [(3, "Estuaire Nord", "esn"), (99, "Nowhere", "now")]
    got = R.rename_and_reload(spark, sf_small, R.region_relabels(spark, rows))
    want = duck_for(sf_small).execute(R.relabel_sql(rows))
    assert_same_rows(got.collect(), want.fetchall(), got.columns)


def test_csv_round_trip_keeps_both_empties(spark, odd_dir):
    feed = spark.read.parquet(f"{odd_dir}/payment_feed.parquet")
    folder = run_folder(spark, "feed-files")
    write_feed_files(feed, folder, S.PAYMENT_TEXT_COLUMNS)
    raw = S.incremental_raw_load(spark, Store(spark, odd_dir), folder)
    want = duck_for(odd_dir).execute(S.OLTP_TO_RAW_INCREMENTAL_SQL)
    got = raw["payment_records"]
    assert_same_rows(got.collect(), want.fetchall(), got.columns)
    assert raw["store_sales"].filter("region_id IS NULL").count() == \
        spark.read.parquet(f"{odd_dir}/store_sales.parquet").filter("region_id IS NULL").count()
