"""Payments that name no known sale, matched to the unpaid sales they most likely belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.common import store_of
from tillhouse.session import run_folder
from tillhouse.sources.store import Store
from tillhouse.sources.tables import TableStore

WITHIN_HOURS = 48


def _cents(amount: str):
    return (F.col(amount) * 100).cast("bigint")


def possible_pairs(stray: DataFrame, unpaid: DataFrame) -> DataFrame:
    """Every stray payment with each unpaid sale of its client, near in amount and at most 48 hours before it.

    Sales are looked up by client, day and amount in cents, so that even the sales of a very
    busy client are compared with few payments each.
    """
    days = F.sequence(F.lit(0), F.lit(WITHIN_HOURS // 24))
    wanted = (
        stray.select("payment_id", "client_id", "payment_date", F.explode(F.array(*[_cents("amount") + n for n in (-1, 0, 1)])).alias("cents"))
        .select("*", F.explode(F.transform(days, lambda n: F.date_sub(F.col("payment_date").cast("date"), n))).alias("day"))
    )
    sales = unpaid.select("sale_id", "client_id", "sale_date_time", _cents("total_amount").alias("cents"), F.col("sale_date_time").cast("date").alias("day"))
    # Subtracting wall-clock times never passes through a time zone.
    gap = F.col("payment_date") - F.col("sale_date_time")
    near = F.expr(f"payment_date BETWEEN sale_date_time AND sale_date_time + INTERVAL '{WITHIN_HOURS}' HOUR")
    return wanted.join(sales, ["client_id", "cents", "day"]).filter(near).select("payment_id", "sale_id", gap.alias("gap"))


def match_in_rounds(pairs: DataFrame, out: TableStore) -> DataFrame:
    """Take pairs by smallest gap, then sale, then payment, using no sale and no payment twice.

    In each round, every pair that is the best one left for its sale and for its payment is
    taken. No better pair can ever claim either, so all these are taken side by side and
    the outcome is that of taking pairs one at a time.
    """
    order = F.struct("gap", "sale_id", "payment_id")
    left, taken, number = out.write("possible_pairs", pairs), [], 0
    while not left.isEmpty():
        best = [left.groupBy(key).agg(F.min(order).alias(f"best_{key}")) for key in ("sale_id", "payment_id")]
        mutual = left.join(best[0], "sale_id").join(best[1], "payment_id").filter(F.col("best_sale_id") == F.col("best_payment_id"))
        found = out.write(f"matches_{number}", mutual.filter(F.col("best_sale_id") == order).select(*pairs.columns))
        rest = left.join(found.select("sale_id"), "sale_id", "left_anti").join(found.select("payment_id"), "payment_id", "left_anti")
        taken.append(found)
        number += 1
        left = out.write(f"pairs_left_{number}", rest.select(*pairs.columns))
    return out.spark.read.schema(left.schema).parquet(*[out.path(f"matches_{n}") for n in range(number)]) if taken else left


def stray_payment_matches(spark: SparkSession, base: str | Store) -> DataFrame:
    """Each payment whose sale is unknown, with the unpaid sale it most likely belongs to, if any."""
    store = store_of(spark, base)
    out = TableStore(spark, run_folder(spark, "stray-payments"))
    payments, sales = store.payment_records, store.store_sales
    stray = out.write("stray_payments", payments.join(sales.select("sale_id"), "sale_id", "left_anti").select("payment_id", "client_id", "payment_date", "amount"))
    unpaid = sales.join(payments.select("sale_id"), "sale_id", "left_anti")
    matches = match_in_rounds(possible_pairs(stray, unpaid), out)
    seconds = F.expr("extract(DAY FROM gap) * 86400L + extract(HOUR FROM gap) * 3600L + extract(MINUTE FROM gap) * 60L + floor(extract(SECOND FROM gap))")
    return stray.join(matches, "payment_id", "left").select("payment_id", "client_id", "amount", "sale_id", seconds.cast("bigint").alias("gap_seconds"))
