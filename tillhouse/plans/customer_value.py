"""What each customer will buy and spend in the coming months.

Customers buy at rates of their own, and these rates follow a gamma distribution. Its two
parameters are fitted by maximum likelihood to a small histogram: how many customers made how
many purchases. A customer's forecast then lies between their own past rate and that of
everybody, the closer to their own the more they have bought.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.common import store_of, with_scalars
from tillhouse.plans.facts import sales_facts, sum_money
from tillhouse.session import run_folder
from tillhouse.sources.store import Store
from tillhouse.sources.tables import TableStore

FORECAST_AS_OF = dt.date(2025, 7, 1)
FORECAST_DAYS = 184
#: Average purchases that count beside a customer's own when their basket is forecast: single baskets vary widely.
PRIOR_PURCHASES = 20


def fit_rates(purchases: np.ndarray, customers: np.ndarray, days: float) -> tuple[float, float]:
    """Shape and scale (in days) of the customers' purchase rates, from a histogram of purchases over ``days``.

    Customers who never bought are unknown, so the likelihood is that of counts above zero.
    The search narrows a grid around the best shape and mean rate.
    """
    log_gamma = np.vectorize(math.lgamma, otypes=[float])

    def likelihood(shape: float, mean: float) -> float:
        quiet = shape / (shape + mean)
        chance = log_gamma(shape + purchases) - math.lgamma(shape) + shape * math.log(quiet) + purchases * math.log1p(-quiet)
        return float((customers * (chance - math.log(-math.expm1(shape * math.log(quiet))))).sum())

    average = float((purchases * customers).sum() / customers.sum())
    centre, width = np.array([0.0, math.log(average)]), np.array([math.log(100), math.log(20)])
    for _ in range(12):
        grid = [np.exp(centre + width * (i, j)) for i in np.linspace(-1, 1, 7) for j in np.linspace(-1, 1, 7)]
        centre, width = np.log(max(grid, key=lambda x: likelihood(*x))), width / 2
    shape, mean = np.exp(centre)
    return float(shape), float(shape / mean * days)


def customer_value_forecast(spark: SparkSession, base: str | Store, as_of: dt.date = FORECAST_AS_OF, days: int = FORECAST_DAYS) -> DataFrame:
    """Purchases and spending expected of each past customer in the ``days`` from ``as_of``, by sales before it alone."""
    out = TableStore(spark, run_folder(spark, "customer-value"))
    past = sales_facts(store_of(spark, base)).filter(F.col("sale_date_time") < F.lit(as_of.isoformat()).cast("timestamp_ntz"))
    customers = out.write("past_customers", past.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("purchases"), sum_money("total_amount").alias("revenue"), F.min("sale_date_time").cast("date").alias("first")))
    # One row for each number of purchases that occurs; their sum is that of all sales, so there are few.
    histogram = customers.groupBy("purchases").agg(F.count(F.lit(1)).alias("customers"), F.min("first").alias("first")).toPandas()
    shape, scale, observed = 1.0, 1.0, 1
    if len(histogram):
        observed = (as_of - histogram["first"].min()).days
        shape, scale = fit_rates(histogram["purchases"].to_numpy(float), histogram["customers"].to_numpy(float), observed)
    average = customers.agg(F.try_divide(F.sum("revenue").cast("double"), F.sum("purchases")).alias("average"))
    expected = (F.col("purchases") + shape) * days / (scale + observed)
    basket = (F.col("revenue").cast("double") + PRIOR_PURCHASES * F.col("average")) / (F.col("purchases") + PRIOR_PURCHASES)
    return with_scalars(customers, average).select(
        "client_id", "purchases", "revenue", expected.alias("expected_purchases"), (expected * basket).alias("expected_revenue"))
