"""Cube, approximate buyers, RFM, forecast and A/B comparison.

The cube has a DuckDB statement; the others are checked against brute-force
pandas computations over the same facts, or against an exact count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for
from tillhouse.plans import insights as I

SALES_SQL = """
SELECT s.*, coalesce(upper(r.region_name), 'Non défini') AS region_name FROM store_sales s
LEFT JOIN sales_regions r ON s.region_id = r.region_id"""


def sales_frame(folder: str, where: str = "") -> pd.DataFrame:
    df = duck_for(folder).execute(SALES_SQL + where).df()
    df["amount"] = df["total_amount"].astype(float)
    df["day"] = pd.to_datetime(df["sale_date_time"]).dt.normalize()
    return df


def customer_sales_frame(folder: str) -> pd.DataFrame:
    return sales_frame(folder, " WHERE s.client_id IN (SELECT client_id FROM shop_customers)")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sales_cube_matches_sql(spark, folder):
    path = f"{data_root()}/{folder}"
    got = I.sales_cube(spark, path)
    want = duck_for(path).execute(I.SALES_CUBE_SQL)
    assert_same_rows(got.collect(), want.fetchall(), got.columns)


def test_approx_buyers_within_five_percent(spark, sf_mid):
    approx = {(r.region_name, r.month): (r.sales, r.buyers_approx) for r in I.approx_distinct_buyers(spark, sf_mid).collect()}
    exact = {(r.region_name, r.month): (r.sales, r.buyers) for r in I.exact_distinct_buyers(spark, sf_mid).collect()}
    assert approx.keys() == exact.keys()
    for key, (sales, est) in approx.items():
        assert sales == exact[key][0]
        assert est <= sales
        assert abs(est - exact[key][1]) <= 0.05 * exact[key][1], key


def test_rfm_matches_brute_force(spark, sf_small):
    got = I.rfm_segments(spark, sf_small, rel_error=0.0).toPandas().set_index("client_id").sort_index()
    f = customer_sales_frame(sf_small)
    per = f.groupby("client_id").agg(last=("day", "max"), frequency=("sale_id", "size"), monetary=("amount", "sum"))
    as_of = per["last"].max() + pd.Timedelta(days=1)
    per["recency_days"] = (as_of - per["last"]).dt.days
    assert (got["recency_days"] == per.loc[got.index, "recency_days"]).all()
    assert (got["frequency"] == per.loc[got.index, "frequency"]).all()
    assert np.allclose(got["monetary"].astype(float), per.loc[got.index, "monetary"])

    def cuts(values):
        # Exact quantiles as Spark defines them: the smallest value whose rank reaches p * n.
        ordered = np.sort(values.to_numpy())
        n = len(ordered)
        return [ordered[max(0, int(np.ceil(p * n)) - 1)] for p in (0.2, 0.4, 0.6, 0.8)]

    def score(values, bounds, higher=True):
        s = sum((values > b).astype(int) for b in bounds) + 1
        return s if higher else 6 - s

    r = score(per["recency_days"], cuts(per["recency_days"]), higher=False)
    fq = score(per["frequency"], cuts(per["frequency"]))
    m = score(per["monetary"], cuts(per["monetary"]))
    assert (got["r_score"] == r.loc[got.index]).all()
    assert (got["f_score"] == fq.loc[got.index]).all()
    assert (got["m_score"] == m.loc[got.index]).all()
    assert set(got["segment"]) <= {name for name, _ in I.RFM_SEGMENTS}


def test_forecast_matches_brute_force(spark, sf_small):
    got = I.daily_revenue_forecast(spark, sf_small).toPandas()
    f = sales_frame(sf_small)
    last = f["day"].max()
    rows = []
    for region, g in f.groupby("region_name"):
        daily = g.groupby("day")["amount"].sum().reindex(pd.date_range(g["day"].min(), last), fill_value=0.0)
        for k in range(1, 29):
            d = last + pd.Timedelta(days=k)
            same = daily[daily.index.weekday == d.weekday()]
            if len(same):
                rows.append((region, d.date(), np.average(same, weights=0.5 ** ((last - same.index).days / 56))))
    want = pd.DataFrame(rows, columns=["region_name", "forecast_date", "mean"]).sort_values(["region_name", "forecast_date"])
    got = got.sort_values(["region_name", "forecast_date"])
    assert list(got["forecast_date"]) == list(want["forecast_date"])
    assert np.allclose(got["forecast_revenue"].to_numpy(), want["mean"].to_numpy())
    assert (got["lower"] <= got["forecast_revenue"]).all() and (got["forecast_revenue"] <= got["upper"]).all()


def test_forecast_of_a_region_that_stopped_selling(spark, tmp_path):
    day = pd.Timestamp("2024-01-01")
    sales = [(i, 1, day + pd.Timedelta(days=i), 10.0) for i in range(30)] + [(99, 2, day + pd.Timedelta(days=400), 5.0)]
    spark.createDataFrame([(i, r, str(d), a) for i, r, d, a in sales], "sale_id long, region_id int, d string, total_amount double").selectExpr(
        "sale_id", "region_id", "cast(d as timestamp_ntz) sale_date_time", "total_amount").write.parquet(f"{tmp_path}/store_sales.parquet")
    spark.createDataFrame([(1, "old", "OLD"), (2, "new", "NEW")], "region_id int, region_name string, region_code string").write.parquet(
        f"{tmp_path}/sales_regions.parquet")
    got = I.daily_revenue_forecast(spark, str(tmp_path)).filter("region_name = 'OLD'").collect()
    assert len(got) == 28 and all(r.forecast_revenue > 0 for r in got)


def test_ab_comparison_matches_brute_force(spark, sf_small):
    got = I.ab_test_comparison(spark, sf_small).toPandas().set_index("metric")
    customers = spark.read.parquet(f"{sf_small}/shop_customers.parquet")
    groups = I.ab_groups(customers, "basket-2025").toPandas()
    f = customer_sales_frame(sf_small)
    per = f.groupby("client_id")["amount"].agg(["size", "sum"])
    g = groups.set_index("client_id").join(per).fillna(0)
    a, b = g[g.grp == "A"], g[g.grp == "B"]
    conv_a, conv_b = (a["size"] > 0).mean(), (b["size"] > 0).mean()
    assert np.isclose(got.loc["conversion", "value_a"], conv_a)
    assert np.isclose(got.loc["conversion", "value_b"], conv_b)
    assert np.isclose(got.loc["basket", "value_a"], a["sum"].sum() / a["size"].sum())
    rpc = b["sum"].mean() - a["sum"].mean()
    assert np.isclose(got.loc["revenue_per_customer", "difference"], rpc)
    z = rpc / np.sqrt(a["sum"].var(ddof=1) / len(a) + b["sum"].var(ddof=1) / len(b))
    assert np.isclose(got.loc["revenue_per_customer", "statistic"], z)
    assert ((got["p_value"] >= 0) & (got["p_value"] <= 1)).all()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stock_cover_matches_sql(spark, folder):
    path = f"{data_root()}/{folder}"
    got = I.stock_cover_days(spark, path)
    want = duck_for(path).execute(I.STOCK_COVER_DAYS_SQL)
    assert_same_rows(got.collect(), want.fetchall(), got.columns)
