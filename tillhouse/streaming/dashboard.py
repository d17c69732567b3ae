"""Live sales figures per hour and region, kept current by a stream of sales and one of payments.

A sale adds to its hour once when it arrives, and once more to the paid revenue as soon as
both the sale and a completed payment of it are there, in either order. Since either may be
arbitrarily late, every unpaid sale and every paid sale id is remembered. They are kept in
Parquet tables beside the figures and joined a batch at a time, so no executor has to hold
them in memory.

Each batch writes the whole dashboard, a row per hour and region, into a new folder named
after the batch. A repeated batch starts again from the batch before it, so nothing counts
twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.labels import lower_rtrim
from tillhouse.plans.analytics import WITH_FACTS
from tillhouse.plans.facts import label_regions, sales_facts, sum_money
from tillhouse.sources.store import Store
from tillhouse.sources.tables import finished_folders

COLUMNS = "hour_start timestamp_ntz, region_id int, sales bigint, revenue decimal(20,2), paid_revenue decimal(20,2)"


#: Sales that were unpaid before a batch or came with it; ``is_paid`` is null for those that still are.
SALES = "sale_id bigint, hour_start timestamp_ntz, region_id int, total_amount decimal(10,2), is_paid boolean"


class Dashboard:
    """The figures under ``root``, as the last finished batch left them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _finished(self, batch: int | None = None) -> list[str]:
        """Names of the finished batches, or of those before the given one, last first. Of a repeated batch one run counts."""
        runs = {int(n.split("-")[1]): n.removeprefix("batch-") for n in finished_folders(self.spark, self.root, "batch-")}
        return [name for number, name in runs.items() if batch is None or number < batch]

    def _read(self, kind: str, names: list[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{kind}-{n}" for n in names]) if names else self.spark.createDataFrame([], schema)

    def _write(self, kind: str, name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{self.root}/{kind}-{name}")
        return self.spark.read.schema(rows.schema).parquet(f"{self.root}/{kind}-{name}")

    def add(self, arrived: DataFrame, batch: int) -> None:
        """Add a batch of facts and completed payments to the figures; payments have ``is_payment`` and only their ``sale_id``."""
        name, before = f"{batch:012d}-{uuid.uuid4().hex[:8]}", self._finished(batch)
        new = self._write("arrived", name, arrived)
        sales = new.filter(~F.col("is_payment")).drop("is_payment")
        # Paid ids stay known for good: a sale may arrive long after its payment.
        paid = self._write("paid", name, new.filter("is_payment and sale_id is not null").select("sale_id").distinct())
        paid = self._read("paid", before, "sale_id bigint").union(paid).distinct().withColumn("is_paid", F.lit(True))
        unpaid = self._read("sales", before[:1], SALES).filter("is_paid is null").drop("is_paid")
        told = self._write("sales", name, unpaid.unionByName(sales).join(paid, "sale_id", "left"))
        none = F.lit(0).cast("decimal(10,2)")
        sold = sales.select("hour_start", "region_id", F.lit(1).cast("bigint").alias("sales"), F.col("total_amount").alias("revenue"), none.alias("paid_revenue"))
        settled = told.filter("is_paid").select(
            "hour_start", "region_id", F.lit(0).cast("bigint").alias("sales"), none.alias("revenue"), F.col("total_amount").alias("paid_revenue"))
        both = self._read("batch", before[:1], COLUMNS).unionByName(sold).unionByName(settled)
        # Written last: a batch without its figures is not finished.
        self._write("batch", name, both.groupBy("hour_start", "region_id").agg(
            F.sum("sales").alias("sales"), sum_money("revenue").alias("revenue"), sum_money("paid_revenue").alias("paid_revenue")))

    def figures(self, store: Store) -> DataFrame:
        """Sales, revenue and paid revenue per hour and region name."""
        return label_regions(self._read("batch", self._finished()[:1], COLUMNS), store).groupBy("hour_start", "region_name").agg(
            F.sum("sales").cast("bigint").alias("sales"), sum_money("revenue").alias("revenue"),
            sum_money("paid_revenue").alias("paid_revenue")).orderBy("hour_start", "region_name")


def start_dashboard(store: Store, sales: DataFrame, payments: DataFrame, dashboard: Dashboard, checkpoint: str) -> StreamingQuery:
    """Bring the dashboard up to date with all sales and payments that have arrived, then stop.

    ``sales`` and ``payments`` are streams with the columns of ``store_sales`` and
    ``payment_records``; ``store`` supplies the known customers and products.
    """
    facts = sales_facts(store.with_table("store_sales", sales)).select(
        F.col("sale_id").cast("bigint").alias("sale_id"),
        # Cut as text: truncating a wall-clock time would pass through the session's time zone.
        F.concat(F.substring(F.col("sale_date_time").cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz").alias("hour_start"),
        F.col("region_id").cast("int").alias("region_id"), F.col("total_amount").cast("decimal(10,2)").alias("total_amount"), F.lit(False).alias("is_payment"))
    paid = payments.filter(lower_rtrim("status") == "completed").select(
        F.col("sale_id").cast("bigint").alias("sale_id"), F.lit(None).cast("timestamp_ntz").alias("hour_start"), F.lit(None).cast("int").alias("region_id"),
        F.lit(None).cast("decimal(10,2)").alias("total_amount"), F.lit(True).alias("is_payment"))
    return (facts.unionByName(paid).writeStream.foreachBatch(dashboard.add).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


LIVE_SALES_DASHBOARD_SQL = WITH_FACTS + """
SELECT date_trunc('hour', g.sale_date_time)::TIMESTAMP AS hour_start, g.region_name, count(*) AS sales,
       sum(g.total_amount)::DECIMAL(20,2) AS revenue,
       coalesce(sum(g.total_amount) FILTER (WHERE g.sale_id IN (
           SELECT sale_id FROM payment_records WHERE lower(rtrim(status)) = 'completed')), 0)::DECIMAL(20,2) AS paid_revenue
FROM grouped g GROUP BY 1, 2"""
