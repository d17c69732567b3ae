"""Every quality check against its DuckDB statement, on the sf0.001 and odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for
from tillhouse.plans import quality as Q

CHECKS = [
    (Q.table_counts, Q.TABLE_COUNTS_SQL),
    (Q.payments_by_status, Q.PAYMENTS_BY_STATUS_SQL),
    (Q.orphan_counts, Q.ORPHAN_COUNTS_SQL),
    (Q.validate_layer, Q.VALIDATE_LAYER_SQL),
    (Q.constraint_violations, Q.CONSTRAINT_VIOLATIONS_SQL),
    (Q.payment_integrity, Q.PAYMENT_INTEGRITY_SQL),
    (Q.products_without_stock, Q.PRODUCTS_WITHOUT_STOCK_SQL),
    (Q.sales_without_payment, Q.SALES_WITHOUT_PAYMENT_SQL),
    (Q.amount_mismatches, Q.AMOUNT_MISMATCHES_SQL),
    (Q.low_stock_products, Q.LOW_STOCK_PRODUCTS_SQL),
    (Q.oltp_sync_checks, Q.OLTP_SYNC_CHECKS_SQL),
    (Q.demo_end_to_end, Q.DEMO_END_TO_END_SQL),
    (Q.reconcile_revenue, Q.RECONCILE_REVENUE_SQL),
    (Q.region_coverage, Q.REGION_COVERAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CHECKS, ids=[f.__name__ for f, _ in CHECKS])
def test_check_matches_sql(spark, job, sql, folder):
    path = f"{data_root()}/{folder}"
    got = job(spark, path)
    want = duck_for(path).execute(sql)
    assert got.columns == [d[0] for d in want.description]
    assert_same_rows(got.collect(), want.fetchall(), got.columns)


def test_raise_on_failure_reports_every_failing_check(spark, sf_small):
    report = Q.validate_layer(spark, sf_small)
    failing = [r["check"] for r in report.collect() if not r["passed"]]
    if failing:
        with pytest.raises(Q.ValidationError) as err:
            Q.raise_on_failure(report)
        for name in failing:
            assert name in str(err.value)
    else:
        assert Q.raise_on_failure(report) is report


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_late_entered_sales_matches_sql(spark, folder):
    path = f"{data_root()}/{folder}"
    got = Q.late_entered_sales(spark, path)
    want = duck_for(path).execute(Q.LATE_ENTERED_SALES_SQL)
    assert_same_rows(got.collect(), want.fetchall(), got.columns)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_payment_retry_chains_matches_sql(spark, folder):
    path = f"{data_root()}/{folder}"
    got = Q.payment_retry_chains(spark, path)
    want = duck_for(path).execute(Q.PAYMENT_RETRY_CHAINS_SQL)
    assert_same_rows(got.collect(), want.fetchall(), got.columns)


def test_payment_retry_chains_on_built_rows(spark, tmp_path):
    # Made-up payment rows: a failed then completed try, a lone payment, a pending
    # try never settled, mixed-case labels, a null sale and a null status.
    import datetime as dt
    from decimal import Decimal

    t = dt.datetime(2024, 3, 1, 10, 0, 0)
    rows = [
        (1, 10, 7, t, Decimal("5.00"), "card", "Failed "),
        (2, 10, 7, t + dt.timedelta(hours=2), Decimal("5.00"), "card", "completed"),
        (3, 11, 7, t, Decimal("1.00"), "card", "completed"),
        (4, 12, 8, t, Decimal("2.00"), "card", "pending"),
        (5, 12, 8, t + dt.timedelta(minutes=30), Decimal("2.00"), "card", None),
        (6, None, 8, t, Decimal("2.00"), "card", "failed"),
        (7, None, 8, t, Decimal("2.00"), "card", "completed"),
    ]
    schema = ("payment_id bigint, sale_id bigint, client_id bigint, payment_date timestamp, "
              "amount decimal(10,2), method string, status string")
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "payment_records.parquet"))
    got = {r.sale_id: r for r in Q.payment_retry_chains(spark, str(tmp_path)).collect()}
    assert set(got) == {10, 12}
    assert (got[10].tries, got[10].failed_tries, got[10].completed_tries) == (2, 1, 1)
    assert (got[10].first_status, got[10].last_status, got[10].settled) == ("failed", "completed", True)
    assert got[10].span_hours == 2.0
    assert (got[12].pending_tries, got[12].last_status, got[12].settled) == (1, None, False)
    assert got[12].span_hours == 0.5
