"""Reading the shop's operational tables.

Every table is one Parquet dataset named ``<table>.parquet`` under a base folder.
Reads are lazy: a job that projects two columns scans only those two columns, and
filters reach the Parquet reader as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The seven store tables that the RAW layer copies, in load order.
STORE_TABLES = (
    "product_categories",
    "catalog_products",
    "shop_customers",
    "store_sales",
    "stock_levels",
    "payment_records",
    "sales_regions",
)

#: Inputs that feed payments, prices and promotions.
FEED_TABLES = ("payment_feed", "price_changes", "promotion_links", "promotions")


class Store:
    """Lazy access to the store tables under ``base_dir``.

    ``Store(spark, path).store_sales`` returns a DataFrame; each table is read once
    per ``Store`` and shared by every plan built from it.
    """

    def __init__(self, spark: SparkSession, base_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self._tables: dict[str, DataFrame] = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(f"{self.base_dir}/{name}.parquet")
        return self._tables[name]

    def with_table(self, name: str, df: DataFrame) -> "Store":
        """A copy of this store where ``name`` is replaced by ``df`` (used for what-if runs)."""
        tables = dict(self._tables)
        tables[name] = df
        return Store(self.spark, self.base_dir, tables)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def tables(self, names=STORE_TABLES) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in names}
