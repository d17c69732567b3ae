"""Plan checks: no Python in the jobs, pruned scans, and no single-task numbering."""

from __future__ import annotations

import pytest

from tillhouse.jobs import JOBS

# Jobs whose plan is built lazily (the loads write while they run, so they are skipped here).
LAZY = [n for n in JOBS if not any(w in n for w in ("raw_to_", "star_to_", "csv_load", "rejects", "rollout",
                                                         "oltp_to_raw", "touch_stale", "promotion_bridge",
                                                         "oltp_sync"))]


MARKERS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in LAZY if n != "revenue_breaks"])
def test_no_python_udf(spark, sf_small, name):
    plan = _plan(JOBS[name](spark, sf_small))
    for marker in MARKERS:
        assert marker not in plan


def test_breaks_are_searched_in_daily_totals_only(spark, sf_small):
    # Splitting a series again and again has no form in SQL; the sales themselves never reach Python.
    lines = _plan(JOBS["revenue_breaks"](spark, sf_small)).splitlines()
    steps = [i for i, line in enumerate(lines) if any(marker in line for marker in MARKERS)]
    assert len(steps) == 1 and "FlatMapGroupsInPandas" in lines[steps[0]]
    assert any("HashAggregate" in line and "date" in line for line in lines[steps[0]:])


def test_sales_by_region_scan_is_pruned(spark, sf_small):
    plan = _plan(JOBS["sales_by_region"](spark, sf_small))
    scans = [line for line in plan.splitlines() if "store_sales.parquet" in line]
    assert scans
    for line in scans:
        assert "sale_id" not in line.split("ReadSchema")[-1]


def test_customer_rank_windows_per_bucket(spark, sf_small):
    plan = _plan(JOBS["customer_rank"](spark, sf_small))
    windows = [line for line in plan.splitlines() if "Window [" in line and "rank(" in line]
    assert windows and all("_bucket" in line for line in windows)


def test_payment_retry_chains_combines_before_shuffle(spark, sf_small):
    plan = _plan(JOBS["payment_retry_chains"](spark, sf_small))
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(sale_id" in line)
    assert any("partial_count" in line for line in lines[exchange + 1:])
    scan = next(line for line in lines if "payment_records.parquet" in line)
    for unused in ("amount", "method", "client_id"):
        assert unused not in scan.split("ReadSchema")[-1]
