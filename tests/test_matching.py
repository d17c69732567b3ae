"""Cross-selling pairs, matches of stray payments, and reports on small stores made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for
from tillhouse.__main__ import main
from tillhouse.operators.overlap import overlapping_sets
from tillhouse.plans import analytics, cross_selling, insights, payment_matching, quality
from tillhouse.session import run_folder
from tillhouse.sources.store import Store
from tillhouse.sources.tables import TableStore

SALES = "sale_id long, client_id long, product_id long, sale_date_time timestamp_ntz, quantity int, total_amount decimal(10,2), region_id int"
PAYMENTS = "payment_id long, sale_id long, client_id long, payment_date timestamp_ntz, amount decimal(10,2), method string, status string"
START = dt.datetime(2024, 3, 30, 12)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_cross_sell_pairs_match_sql(spark, folder):
    path = f"{data_root()}/{folder}"
    got = cross_selling.cross_sell_pairs(spark, path)
    assert_same_rows(got.collect(), duck_for(path).execute(cross_selling.CROSS_SELL_PAIRS_SQL).fetchall(), got.columns)


@pytest.mark.parametrize("least", [1, 2, 4])
def test_overlaps_equal_those_of_all_pairs(spark, least):
    rng = random.Random(least)
    rows = [(s, m) for s in range(25) for m in range(40) if rng.random() < 1 / (1 + m / 4)] + [(1, None), (None, 3), (99, 0)]
    out = TableStore(spark, run_folder(spark, "overlap"))
    got = overlapping_sets(spark.createDataFrame(rows + rows[:9], "s int, m int"), "s", "m", least, out).collect()
    sets = {s: {m for x, m in rows if x == s and m is not None} for s, _ in rows if s is not None}
    want = [(a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2) if len(sets[a] & sets[b]) >= least]
    assert sorted(map(tuple, got)) == want
    # Member 0 is in every set, so it is left out of all of them unless one common member is enough.
    assert (out.read("other_members").filter("m = 0").count() == 0) == (least > 1)


def test_overlaps_store_no_pairs_with_too_little_in_common(spark):
    rows = [(s, m) for m in range(20) for s in range(m, m + 30)] + [(s, 100 + m) for s in range(50) for m in range(70)]
    out = TableStore(spark, run_folder(spark, "overlap"))
    members = spark.createDataFrame(rows, "s int, m int")
    got = {(r["a"], r["b"]): r["common"] for r in overlapping_sets(members, "s", "m", 72, out).collect()}
    sets = {s: {m for x, m in rows if x == s} for s, _ in rows}
    assert got == {(a, b): len(sets[a] & sets[b]) for a, b in combinations(sorted(sets), 2) if len(sets[a] & sets[b]) >= 72}
    assert max(df.count() for df in out.tables().values()) <= len(rows)


def one_at_a_time(stray, unpaid):
    """Take possible pairs in order, as a clerk would."""
    pairs = sorted(
        (paid - sold, sale, payment) for payment, client, paid, amount in stray for sale, buyer, sold, total in unpaid
        if client == buyer and abs(amount - total) <= Decimal("0.01") and dt.timedelta(0) <= paid - sold <= dt.timedelta(hours=48))
    taken, used = {}, set()
    for gap, sale, payment in pairs:
        if sale not in used and payment not in taken:
            taken[payment] = (sale, int(gap.total_seconds()))
            used.add(sale)
    return taken


def test_stray_payments_take_each_sale_once(spark):
    rng = random.Random(5)
    moment = lambda: START + dt.timedelta(hours=rng.randint(0, 90), microseconds=rng.choice([0, 0, 999_999]))
    money = lambda: Decimal(rng.randint(998, 1002)) / 100
    sales = [(i, rng.randint(1, 3), 1, moment(), 1, money(), None) for i in range(60)] + [(900, 1, 1, START, 1, Decimal("10.00"), 1)]
    stray = [(100 + i, 5000 + i, rng.randint(1, 4), moment(), money(), "card", None) for i in range(50)]
    # A chain in which every payment prefers the sale that the next one takes, and both ends of the 48 hours.
    sales += [(200 + i, 9, 1, START + dt.timedelta(minutes=10 * i * i), 1, Decimal("5.00"), 1) for i in range(6)]
    stray += [(300 + i, 7000 + i, 9, START + dt.timedelta(minutes=10 * i * i + 5 + i), Decimal("5.00"), "card", "failed") for i in range(6)]
    sales += [(400, 8, 1, START, 1, Decimal("7.00"), 1), (401, 7, 1, START, 1, Decimal("7.00"), 1)]
    stray += [(500, 8000, 8, START + dt.timedelta(hours=48), Decimal("7.01"), "card", "x"), (501, 8001, 7, START + dt.timedelta(hours=48, seconds=1), Decimal("7.00"), "card", "x")]
    known = [(600, 900, 2, START, Decimal("1.00"), "card", "pending")]
    store = Store(spark, "", {"store_sales": spark.createDataFrame(sales, SALES), "payment_records": spark.createDataFrame(stray + known, PAYMENTS)})
    got = payment_matching.stray_payment_matches(spark, store).collect()
    want = one_at_a_time([(p, c, d, a) for p, _, c, d, a, _, _ in stray], [(s, c, d, a) for s, c, _, d, _, a, _ in sales if s != 900])
    assert {r.payment_id: (r.sale_id, r.gap_seconds) for r in got} == {p[0]: want.get(p[0], (None, None)) for p in stray}
    assert max(Counter(r.sale_id for r in got if r.sale_id is not None).values()) == 1 and want[500] == (400, 172_800) and 501 not in want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stray_payments_of_the_store(spark, folder):
    path = f"{data_root()}/{folder}"
    con = duck_for(path)
    stray = con.execute("SELECT payment_id, client_id, payment_date, amount FROM payment_records WHERE sale_id NOT IN (SELECT sale_id FROM store_sales)").fetchall()
    unpaid = con.execute("SELECT sale_id, client_id, sale_date_time, total_amount FROM store_sales WHERE sale_id NOT IN (SELECT sale_id FROM payment_records)").fetchall()
    want = one_at_a_time(stray, unpaid)
    got = payment_matching.stray_payment_matches(spark, path).collect()
    assert sorted((r.payment_id, r.sale_id, r.gap_seconds) for r in got) == sorted((p[0], *want.get(p[0], (None, None))) for p in stray)


def small_store(spark, sales, payments):
    customers = [(i, "A", "B", f"{i}@x", START) for i in (1, 2, 3, 4)]
    return Store(spark, "", {
        "store_sales": spark.createDataFrame(sales, SALES), "payment_records": spark.createDataFrame(payments, PAYMENTS),
        "shop_customers": spark.createDataFrame(customers, "client_id long, first_name string, last_name string, email string, created_at timestamp_ntz"),
        "catalog_products": spark.createDataFrame([(1, "P", 1, Decimal("2.00"))], "product_id long, name string, category_id long, price decimal(10,2)"),
        "product_categories": spark.createDataFrame([(1, "C")], "category_id long, name string"),
        "stock_levels": spark.createDataFrame([], "product_id long, stock_quantity int, reorder_threshold int, updated_at timestamp_ntz"),
        "sales_regions": spark.createDataFrame([(1, "North", "12345678901", START)], "region_id int, region_name string, region_code string, created_at timestamp_ntz"),
    })


def test_source_summary_is_one_row_without_payments(spark):
    sales = [(i, 1 + i % 2, 7 + i % 2, START, 3, Decimal("1.50"), 1) for i in range(4)]
    assert [tuple(r) for r in analytics.source_summary(spark, small_store(spark, sales, [])).collect()] == [(Decimal("6.00"), 2, 7, 6, None, None)]
    assert [tuple(r) for r in analytics.source_summary(spark, small_store(spark, [], [])).collect()] == [(None, 0, None, None, None, None)]


def test_long_region_codes_are_violations(spark):
    got = {r.rule: r.violations for r in quality.constraint_violations(spark, small_store(spark, [], [])).collect()}
    assert got["sales_regions.region_code.length"] == 1 and got["sales_regions.region_name.length"] == 0


def test_comparison_when_every_customer_buys(spark):
    sales = [(i, i, 1, START, 1, Decimal("2.00"), 1) for i in (1, 2, 3, 4)]
    got = {r.metric: r for r in insights.ab_test_comparison(spark, small_store(spark, sales, [])).collect()}
    assert set(got) == {"conversion", "basket", "revenue_per_customer"} and got["conversion"].statistic is None


def test_a_failed_check_fails_the_command(sf_small):
    with pytest.raises(quality.ValidationError):
        main(["demo_end_to_end", sf_small, "--master", "local[4]"])
