"""Store operations: RAW extracts, stock housekeeping and the older incremental load.

The daily extract copies the seven store tables into an all-text RAW layer in a
fresh run folder (so the previous contents are replaced for readers at once),
then validates row counts and orphan keys on the written copies.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.common import one_row_join, store_of
from tillhouse.plans.quality import raise_on_failure, raw_checks
from tillhouse.session import run_folder, snapshot_folder
from tillhouse.sources.csv_files import load_csv_raw
from tillhouse.sources.raw import stage_as_text
from tillhouse.sources.store import STORE_TABLES, Store
from tillhouse.sources.tables import SnapshotStore, TableStore

#: The moment stock rows are stamped with when they are touched.
DEFAULT_AS_OF = dt.datetime(2026, 1, 1)
#: Store tables the older incremental load copies as text.
INCREMENTAL_TABLES = ("product_categories", "catalog_products", "shop_customers", "store_sales", "stock_levels")
PAYMENT_TEXT_COLUMNS = ["payment_id", "sale_id", "client_id", "payment_date", "amount", "method", "status"]


def extract_to_raw(spark: SparkSession, store: Store, out: TableStore, strict: bool = False) -> dict[str, DataFrame]:
    """Write every store table as text (null as ''), then validate the written copies.

    Validation compares each RAW table's row count with its source and counts
    orphan keys; the report is written as ``raw_checks``. With ``strict`` a failing
    report raises after every check has been reported.
    """
    written = out.write_all({f"{name}_raw": stage_as_text(store.table(name)) for name in STORE_TABLES})
    raw = {name: written[f"{name}_raw"] for name in STORE_TABLES}
    counts = reduce(DataFrame.unionByName, [
        one_row_join(store.table(n).agg(F.count(F.lit(1)).alias("source")),
                     raw[n].agg(F.count(F.lit(1)).alias("raw"))).select(
            F.lit(f"rows_{n}").alias("check"), F.lit("error").alias("severity"),
            F.abs(F.col("source") - F.col("raw")).alias("count"), (F.col("source") == F.col("raw")).alias("passed"))
        for n in STORE_TABLES
    ])
    report = out.write("raw_checks", counts.unionByName(raw_checks(raw)))
    if strict:
        raise_on_failure(report)
    return raw


def oltp_to_raw_daily(spark: SparkSession, base: str | Store) -> DataFrame:
    """Daily full extract of the store into the RAW layer; returns the RAW sales table."""
    out = TableStore(spark, run_folder(spark, "raw-daily"))
    return extract_to_raw(spark, store_of(spark, base), out)["store_sales"]


OLTP_TO_RAW_DAILY_SQL = """
SELECT coalesce(sale_id::VARCHAR, '') AS sale_id, coalesce(client_id::VARCHAR, '') AS client_id,
       coalesce(product_id::VARCHAR, '') AS product_id,
       coalesce(strftime(sale_date_time, '%Y-%m-%d %H:%M:%S'), '') AS sale_date_time,
       coalesce(quantity::VARCHAR, '') AS quantity, coalesce(total_amount::VARCHAR, '') AS total_amount,
       coalesce(region_id::VARCHAR, '') AS region_id
FROM store_sales"""


def incremental_raw_load(spark: SparkSession, store: Store, payment_files: str) -> dict[str, DataFrame]:
    """The older RAW load: five store tables as text with nulls kept, plus payment CSV lines.

    Every target starts empty in a fresh run folder. Payment files are loaded
    verbatim by position after their header: an unquoted empty field is null and a
    quoted empty field is ''.
    """
    out = TableStore(spark, run_folder(spark, "raw-incremental"))
    tables = {}
    for name in INCREMENTAL_TABLES:
        source = store.table(name)
        out.empty(f"{name}_raw", stage_as_text(source, null_as=None))
        tables[name] = out.write(f"{name}_raw", stage_as_text(source, null_as=None))
    lines = load_csv_raw(spark, payment_files, PAYMENT_TEXT_COLUMNS).select(*PAYMENT_TEXT_COLUMNS)
    out.empty("payment_records_raw", lines)
    tables["payment_records"] = out.write("payment_records_raw", lines)
    return tables


OLTP_TO_RAW_INCREMENTAL_SQL = """
SELECT payment_id, sale_id, client_id, payment_date, amount, method, status FROM payment_feed"""


def touch_stale(stock: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stamp ``as_of`` on stock rows last updated strictly more than a day before it."""
    def wall_clock(moment: dt.datetime):
        # A zone-free literal: a Python datetime would become a zoned timestamp.
        return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")

    stale = F.col("updated_at") < wall_clock(as_of - dt.timedelta(days=1))
    return stock.withColumn("updated_at", F.when(stale, wall_clock(as_of)).otherwise(F.col("updated_at")))


def touch_stale_inventory(spark: SparkSession, base: str | Store) -> DataFrame:
    """Snapshot the stock table, then mark rows not updated for over a day as checked now."""
    store = store_of(spark, base)
    root = run_folder(spark, "stock-touch")
    SnapshotStore(spark, snapshot_folder(spark)).take(store.stock_levels, "stock_levels")
    return TableStore(spark, root).write("stock_levels", touch_stale(store.stock_levels))


TOUCH_STALE_INVENTORY_SQL = """
SELECT product_id, stock_quantity, reorder_threshold,
       CASE WHEN updated_at < TIMESTAMP '2025-12-31 00:00:00' THEN TIMESTAMP '2026-01-01 00:00:00'
            ELSE updated_at END AS updated_at
FROM stock_levels"""
