"""The sales fact and the region grouping that most reports share.

A fact is a sale whose client and product both exist; other sales are orphans and
stay out of the warehouse. Reports aggregate facts by a small key first (region id,
product id, date...) and only then join the small result to labels, so the fact
rows are shuffled once, already reduced by map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import UNKNOWN_REGION_CODE, UNKNOWN_REGION_NAME
from tillhouse.sources.store import Store

MONEY_SUM = "decimal(20,2)"


def join_clients(sales: DataFrame, clients: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows of any number per client to ``clients`` by ``client_id``, without sorting them.

    A guest account can hold a tenth of all sales, which then meet in one task. Sorting them
    there would take memory that grows with the sales; a hash join holds that task's share
    of the clients and lets the sales stream past.
    """
    return sales.join(clients.hint("shuffle_hash"), "client_id", how)


def sales_facts(store: Store) -> DataFrame:
    """Store sales whose client and product are known (semi-joins keep sale columns only)."""
    return (
        join_clients(store.store_sales, store.shop_customers.select("client_id"), "left_semi")
        .join(store.catalog_products.select("product_id"), "product_id", "left_semi")
    )


def region_labels(store: Store) -> DataFrame:
    """``region_id`` with upper-cased name and code (a fixed-size reference table)."""
    return store.sales_regions.select(
        "region_id",
        F.upper("region_name").alias("region_name"),
        F.upper("region_code").alias("region_code"),
    )


def label_regions(agg: DataFrame, store: Store, keep_unknown: bool = True) -> DataFrame:
    """Attach region labels to rows keyed by ``region_id``.

    With ``keep_unknown`` a null or unknown id is labelled ``Non défini`` / ``N/A``;
    otherwise such rows are dropped (the inner form).
    """
    labels = region_labels(store)
    if not keep_unknown:
        return agg.join(labels, "region_id", "inner")
    out = agg.join(labels, "region_id", "left")
    return out.withColumn("region_name", F.coalesce("region_name", F.lit(UNKNOWN_REGION_NAME))).withColumn(
        "region_code", F.coalesce("region_code", F.lit(UNKNOWN_REGION_CODE))
    )


def money(c: str | Column) -> Column:
    """An exact money total, typed as ``decimal(20,2)``."""
    return (F.col(c) if isinstance(c, str) else c).cast(MONEY_SUM)


def basket(revenue: str = "revenue", sales: str = "sales") -> Column:
    """Average sale amount as a double (null when there are no sales)."""
    return F.col(revenue).cast("double") / F.when(F.col(sales) != 0, F.col(sales))


def sum_money(c: str) -> Column:
    return F.sum(c).cast(MONEY_SUM)
