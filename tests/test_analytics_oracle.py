"""Every report against its DuckDB statement, on the sf0.001 and odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from tillhouse.plans import analytics as A

REPORTS = [
    (A.sales_by_region, A.SALES_BY_REGION_SQL),
    (A.region_chart_data, A.REGION_CHART_DATA_SQL),
    (A.region_shares, A.REGION_SHARES_SQL),
    (A.region_daily_sales, A.REGION_DAILY_SALES_SQL),
    (A.region_product_sales, A.REGION_PRODUCT_SALES_SQL),
    (A.region_cohorts, A.REGION_COHORTS_SQL),
    (A.sales_with_region, A.SALES_WITH_REGION_SQL),
    (A.region_performance, A.REGION_PERFORMANCE_SQL),
    (A.region_analysis_report, A.REGION_ANALYSIS_REPORT_SQL),
    (A.region_gap, A.REGION_GAP_SQL),
    (A.region_revenue_index, A.REGION_REVENUE_INDEX_SQL),
    (A.source_sales_by_region, A.SOURCE_SALES_BY_REGION_SQL),
    (A.top_products_per_region, A.TOP_PRODUCTS_PER_REGION_SQL),
    (A.warehouse_kpis, A.WAREHOUSE_KPIS_SQL),
    (A.source_summary, A.SOURCE_SUMMARY_SQL),
    (A.sales_by_customer, A.SALES_BY_CUSTOMER_SQL),
    (A.sales_by_product, A.SALES_BY_PRODUCT_SQL),
    (A.top_products, A.TOP_PRODUCTS_SQL),
    (A.customer_rank, A.CUSTOMER_RANK_SQL),
    (A.signup_cohorts, A.SIGNUP_COHORTS_SQL),
    (A.sales_by_weekday, A.SALES_BY_WEEKDAY_SQL),
    (A.weekday_seasonality, A.WEEKDAY_SEASONALITY_SQL),
    (A.monthly_revenue, A.MONTHLY_REVENUE_SQL),
    (A.weekly_sales, A.WEEKLY_SALES_SQL),
    (A.hourly_sales, A.HOURLY_SALES_SQL),
    (A.sales_by_daypart, A.SALES_BY_DAYPART_SQL),
    (A.products_by_daypart, A.PRODUCTS_BY_DAYPART_SQL),
    (A.monthly_revenue_lag, A.MONTHLY_REVENUE_LAG_SQL),
    (A.time_moving_average, A.TIME_MOVING_AVERAGE_SQL),
    (A.daily_moving_average, A.DAILY_MOVING_AVERAGE_SQL),
    (A.cumulative_sales, A.CUMULATIVE_SALES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", REPORTS, ids=[f.__name__ for f, _ in REPORTS])
def test_report_matches_sql(spark, job, sql, folder):
    from tests.conftest import data_root

    path = f"{data_root()}/{folder}"
    got = job(spark, path)
    want = duck_for(path).execute(sql)
    assert got.columns == [d[0] for d in want.description]
    assert_same_rows(got.collect(), want.fetchall(), got.columns)
