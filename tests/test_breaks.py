"""Breaks in revenue: planted ones are found near their day, shuffled days show hardly any."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_for
from tillhouse.plans.analytics import WITH_FACTS
from tillhouse.plans.breaks import level_changes, revenue_breaks
from tillhouse.sources.store import Store


def test_changes_of_made_up_series():
    rng = np.random.default_rng(1)
    noise = lambda n: rng.lognormal(0, 0.6, n)
    assert level_changes(np.zeros(500)) == level_changes(noise(40)) == level_changes(np.array([])) == []
    spike = noise(600)
    spike[300] = 1e6
    assert level_changes(spike) == []
    found = level_changes(np.concatenate([noise(200), 3 * noise(300), 0.5 * noise(150)]))
    assert len(found) == 2 and abs(found[0] - 200) <= 7 and abs(found[1] - 500) <= 7
    assert sum(bool(level_changes(rng.permutation(noise(1096)))) for _ in range(200)) <= 10


def test_doubled_amounts_are_found_within_a_week(spark, sf_mid):
    store = Store(spark, sf_mid)
    day = dt.date(2024, 5, 10)
    after = F.col("sale_date_time").cast("date") >= F.lit(day)
    # All in one region, which then has some 18 sales a day.
    one = store.store_sales.withColumn("region_id", F.lit(1))
    changed = one.withColumn("total_amount", (F.col("total_amount") * F.when(after, 4).otherwise(1)).cast("decimal(12,2)"))
    found = [r for r in revenue_breaks(spark, store.with_table("store_sales", changed)).collect() if r.dimension == "region"]
    assert any(abs((r.break_date - day).days) <= 7 and r.level_after > 2 * r.level_before for r in found)


def test_levels_are_means_of_all_days(spark, sf_mid):
    store = Store(spark, sf_mid)
    rows = sorted(revenue_breaks(spark, store.with_table("store_sales", store.store_sales.withColumn("region_id", F.lit(1)))).filter("dimension = 'region'").collect(), key=lambda r: r.break_date)
    assert all(a.level_after == b.level_before for a, b in zip(rows, rows[1:]))
    if rows:
        sales = duck_for(sf_mid).execute(WITH_FACTS + "SELECT sale_date_time::DATE, total_amount::DOUBLE FROM facts").fetchall()
        first, at = min(d for d, _ in sales), rows[0].break_date
        assert rows[0].level_before == pytest.approx(sum(a for d, a in sales if d < at) / (at - first).days)
    assert revenue_breaks(spark, store.with_table("store_sales", store.store_sales.limit(0))).count() == 0
