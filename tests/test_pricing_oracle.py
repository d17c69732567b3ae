"""Price history, tiers and promotions against DuckDB statements, plus history rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for
from tillhouse.plans import pricing as PR

JOBS = [
    (PR.product_price_tiers, PR.PRODUCT_PRICE_TIERS_SQL),
    (PR.product_price_history, PR.PRODUCT_PRICE_HISTORY_SQL),
    (PR.revenue_by_price_tier, PR.REVENUE_BY_PRICE_TIER_SQL),
    (PR.promotion_bridge, PR.PROMOTION_BRIDGE_SQL),
    (PR.promotion_sales_attribution, PR.PROMOTION_SALES_ATTRIBUTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[f.__name__ for f, _ in JOBS])
def test_pricing_matches_sql(spark, job, sql, folder):
    path = f"{data_root()}/{folder}"
    got = job(spark, path)
    want = duck_for(path).execute(sql)
    assert got.columns == [d[0] for d in want.description]
    assert_same_rows(got.collect(), want.fetchall(), got.columns)


def test_history_rules_on_built_rows(spark):
    products = spark.createDataFrame(
        [(1, Decimal("19.99")), (2, Decimal("100.00"))], "product_id bigint, price decimal(10,2)")
    # Price changes made up for the test: two on one day (the later recorded wins), one on the
    # opening day, one for an unknown product.
    changes = spark.createDataFrame([
        (10, 1, Decimal("20.00"), dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 9)),
        (11, 1, Decimal("25.00"), dt.date(2024, 3, 1), dt.datetime(2024, 3, 2, 9)),
        (12, 2, Decimal("99.99"), dt.date(2023, 1, 1), dt.datetime(2023, 1, 1, 9)),
        (13, 9, Decimal("5.00"), dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 9)),
    ], "change_id bigint, product_id bigint, new_price decimal(10,2), effective_date date, recorded_at timestamp_ntz")
    rows = [tuple(r) for r in PR.price_history(products, changes).orderBy("price_key").collect()]
    assert rows == [
        (1, 1, Decimal("19.99"), "Low", dt.date(2023, 1, 1), dt.date(2024, 2, 29), False),
        (2, 1, Decimal("25.00"), "Medium", dt.date(2024, 3, 1), None, True),
        (3, 2, Decimal("99.99"), "Medium", dt.date(2023, 1, 1), None, True),
    ]
