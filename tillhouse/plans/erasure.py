"""Erase customers' names and emails from everything that a warehouse stores about them.

Requests are remembered in the warehouse, and every load applies them, so the store's next
copy doesn't bring a name back. Keys, dates and sales stay, so no figure changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_id
from tillhouse.plans.facts import sum_money
from tillhouse.sources.tables import SnapshotStore
from tillhouse.sources.warehouse import Warehouse

ERASURES, REQUESTS = "erasures", "requests"
CUSTOMERS = "shop_customers"
#: Tables that loads write with a row per customer: the RAW copy, its typed form and the dimension.
CUSTOMER_TABLES = [f"{CUSTOMERS}_raw", f"stage_{CUSTOMERS}", "dim_customer"]
PERSONAL = ["first_name", "last_name", "full_name", "email"]


def _asked(customers: DataFrame, requests: DataFrame, how: str) -> DataFrame:
    return customers.join(requests.select(F.col("client_id").alias("_asked")), parse_id(F.col("client_id").cast("string")) == F.col("_asked"), how)


def _without_names(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """``customers`` without the names and emails of those in ``requests``: null, or '' where ids are text too, as in RAW."""
    gone = F.lit("" if dict(customers.dtypes)["client_id"] == "string" else None)
    return _asked(customers, requests, "left").select(
        *[F.when(F.col("_asked").isNull(), F.col(c)).otherwise(gone).alias(c) if c in PERSONAL else c for c in customers.columns])


def _holds_names(customers: DataFrame, requests: DataFrame) -> bool:
    filled = reduce(lambda a, b: a | b, [F.coalesce(F.trim(c) != "", F.lit(False)) for c in customers.columns if c in PERSONAL])
    return not _asked(customers.filter(filled), requests, "left_semi").isEmpty()


def apply_erasures(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """``customers`` as a load into this warehouse may store them."""
    known = warehouse.tables(ERASURES)
    return _without_names(customers, known[REQUESTS]) if known else customers


def erase_customers(warehouse: Warehouse, snapshots: SnapshotStore, requests: DataFrame) -> list[str]:
    """Erase the customers whose ``client_id`` is in ``requests`` from all layers, their older versions and snapshots.

    The published tables are replaced together. Older versions and snapshots that still hold
    an erased name are then removed if this ``warehouse`` or ``snapshots`` object wrote them.
    Paths of those that earlier runs wrote are returned: they have to be deleted by whoever
    looks after the storage. A call that was cut short can be repeated, and a request that
    was carried out before changes nothing.
    """
    spark, load = warehouse.spark, warehouse.new_load(ERASURES)
    asked = requests.select(F.col("client_id").cast("bigint").alias("client_id")).dropna().distinct()
    known = warehouse.tables(ERASURES)
    new = load.write(REQUESTS, asked.join(known[REQUESTS], "client_id", "left_anti") if known else asked)
    if not new.isEmpty():
        warehouse.publish(ERASURES, load, [REQUESTS], added=[REQUESTS])
    elif not known:
        return []
    everyone = warehouse.tables(ERASURES)[REQUESTS]

    changes = {}
    for model in warehouse.models():
        cleaned = warehouse.new_load(model)
        for name, table in warehouse.tables(model).items():
            if name in CUSTOMER_TABLES and _holds_names(table, everyone):
                cleaned.write(name, _without_names(table, everyone))
                changes.setdefault(model, {})[name] = [warehouse.place(cleaned, name)]
    if changes:
        warehouse.publish_all(changes)

    left = [path for path in warehouse.stored(CUSTOMER_TABLES) if _holds_names(spark.read.parquet(path), everyone) and not warehouse.remove(path)]
    for path in snapshots.stored(CUSTOMERS):
        copy = snapshots.restore(path)
        if _holds_names(copy, everyone) and not snapshots.replace(path, _without_names(copy, everyone)):
            left.append(path)
    return left


def customers_with_sales(tables: dict[str, DataFrame]) -> DataFrame:
    """The customers of a loaded model with the number and total of their sales."""
    sales = tables["fact_sales"].groupBy("customer_key").agg(F.count(F.lit(1)).alias("sales"), sum_money("total_amount").alias("revenue"))
    return tables["dim_customer"].join(sales, "customer_key", "left").select(
        "customer_key", "client_id", "full_name", "email", "signup_date",
        F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"), F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"))
