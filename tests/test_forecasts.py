"""Promotion uplift and customer forecasts: held-out sales, shuffled dates and doubled sales."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_root, duck_for
from tillhouse.plans import customer_value as V
from tillhouse.plans.analytics import WITH_FACTS
from tillhouse.plans.pricing import PROMOTION_SALES_ATTRIBUTION_SQL
from tillhouse.plans.uplift import promotion_uplift
from tillhouse.sources.store import Store


def test_rates_are_recovered_from_counts():
    rng = np.random.default_rng(2)
    counts = rng.poisson(rng.gamma(0.8, 1 / 100, 60_000) * 900)
    purchases, customers = np.unique(counts[counts > 0], return_counts=True)
    shape, scale = V.fit_rates(purchases.astype(float), customers.astype(float), 900)
    assert shape == pytest.approx(0.8, rel=0.05) and scale == pytest.approx(100, rel=0.08)
    assert all(map(math.isfinite, V.fit_rates(np.array([1.0]), np.array([5.0]), 10)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_purchases_are_forecast_better_than_by_past_averages(spark, folder):
    path = f"{data_root()}/{folder}"
    facts = duck_for(path).execute(WITH_FACTS + "SELECT client_id, sale_date_time::DATE, total_amount::DOUBLE FROM facts").fetchall()
    start, end = V.FORECAST_AS_OF, V.FORECAST_AS_OF + dt.timedelta(days=V.FORECAST_DAYS)
    bought, spent, past = {}, {}, {}
    for client, day, amount in facts:
        if start <= day < end:
            bought[client], spent[client] = bought.get(client, 0) + 1, spent.get(client, 0) + amount
        elif day < start:
            past[client] = past.get(client, 0) + 1
    rows = V.customer_value_forecast(spark, path).collect()
    assert {r.client_id: r.purchases for r in rows} == past and all(r.expected_purchases > 0 for r in rows)
    days = (start - min(d for _, d, _ in facts)).days
    loss = lambda expected: sum(expected(r) - bought.get(r.client_id, 0) * math.log(expected(r)) for r in rows)
    assert loss(lambda r: r.expected_purchases) < loss(lambda r: r.purchases * V.FORECAST_DAYS / days)
    top = lambda value: sum(spent.get(r.client_id, 0) for r in sorted(rows, key=value, reverse=True)[: len(rows) // 10])
    assert top(lambda r: r.expected_revenue) >= top(lambda r: r.revenue)


def test_no_past_customers_have_no_forecast(spark, sf_small):
    assert V.customer_value_forecast(spark, sf_small, as_of=dt.date(2000, 1, 1)).count() == 0


def test_uplift_counts_the_promotions_own_sales(spark, odd_dir):
    want = {r[0]: r[2] for r in duck_for(odd_dir).execute(PROMOTION_SALES_ATTRIBUTION_SQL).fetchall()}
    got = promotion_uplift(spark, odd_dir).collect()
    assert {r.promotion_id: r.sales for r in got} == want
    assert all(r.low_pct <= r.uplift_pct <= r.high_pct for r in got if r.uplift_pct is not None)


def test_uplift_is_seen_when_it_is_there(spark, sf_mid):
    store = Store(spark, sf_mid)
    sales = store.store_sales
    # Dates dealt anew among all sales: nothing is left to find.
    place = Window.orderBy("deal")
    dates = sales.select("sale_date_time", F.xxhash64("sale_id", F.lit(7)).alias("deal")).select("sale_date_time", F.row_number().over(place).alias("n"))
    shuffled = sales.drop("sale_date_time").withColumn("n", F.row_number().over(Window.orderBy("sale_id"))).join(dates, "n").select(*sales.columns)
    none = promotion_uplift(spark, store.with_table("store_sales", shuffled)).dropna().collect()
    assert np.mean([r.low_pct <= 0 <= r.high_pct for r in none]) >= 0.75
    # Every sale of the busiest promotions entered twice.
    for promotion in [r.promotion_id for r in sorted(promotion_uplift(spark, sf_mid).dropna().collect(), key=lambda r: -r.sales)[:3]]:
        dates = store.promotions.filter(F.col("promotion_id") == promotion).first()
        end = dates.end_date or dt.date(2100, 1, 1)
        own = sales.join(store.promotion_links.filter(F.col("promotion_id") == promotion).select("product_id").distinct(), "product_id", "left_semi").filter(
            F.col("sale_date_time").cast("date").between(F.lit(dates.start_date), F.lit(end)))
        twice = sales.unionByName(own.withColumn("sale_id", F.col("sale_id") + 10**12))
        found = {r.promotion_id: r for r in promotion_uplift(spark, store.with_table("store_sales", twice)).collect()}[promotion]
        assert found.sales < 200 or found.low_pct > 0
