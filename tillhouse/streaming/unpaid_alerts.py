"""Alerts on sales that nobody has paid in time, raised while sales and payments stream in.

Sales and completed payments meet in a stream-to-stream join bounded in time. Both may arrive
late, so a sale counts as unpaid once the watermark, the latest time seen less the longest
delay, has passed its due time: from then on no payment in time can still arrive. The join
then lets go of both, so its memory holds two months of rows, not all that ever came.

When business is slow the watermark would stand still. A third, tiny stream of clock times
keeps it moving.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.labels import lower_rtrim

HOURS_TO_PAY = 48
#: The longest delay with which a row may arrive.
LATE_DAYS = 60
NO_SALE = -(1 << 63)
CLOCK = "moment timestamp_ntz"
ALERTS = "sale_id bigint, client_id bigint, total_amount decimal(10,2), sale_date_time timestamp_ntz, due_at timestamp_ntz"


def _instant(wall_clock: str) -> Column:
    """A wall-clock time as an instant, whatever the session's zone: watermarks take no other type."""
    return F.concat(F.col(wall_clock).cast("string"), F.lit("Z")).cast("timestamp")


def pass_time(spark: SparkSession, clock: str, until: dt.datetime) -> None:
    """Let the clock stream say that all rows up to ``until`` have arrived, so that alerts due before it can be raised."""
    moment = until + dt.timedelta(days=LATE_DAYS + 1)
    spark.createDataFrame([(moment,)], CLOCK).coalesce(1).write.mode("append").parquet(clock)


def unpaid_sales(sales: DataFrame, payments: DataFrame, clock: DataFrame) -> DataFrame:
    """A stream of the sales without a completed payment within 48 hours, each once.

    The inputs are streams with the columns of ``store_sales`` and ``payment_records``, and
    one of clock times (``moment``).
    """
    # A row that is exactly as late as the watermark allows would be dropped, hence one day more.
    delay = f"{LATE_DAYS + 1} days"
    sold = sales.select("sale_id", "client_id", "total_amount", "sale_date_time", _instant("sale_date_time").alias("sold_at"))
    paid = payments.filter(lower_rtrim("status") == "completed").select(F.col("sale_id").alias("paid_id"), _instant("payment_date").alias("paid_at"))
    # Spark drops rows that can't join before it looks at their time, so clock times have an id and settle themselves.
    sold = sold.unionByName(clock.select(F.lit(NO_SALE).alias("sale_id"), _instant("moment").alias("sold_at")), allowMissingColumns=True).withWatermark("sold_at", delay)
    paid = paid.unionByName(clock.select(F.lit(NO_SALE).alias("paid_id"), _instant("moment").alias("paid_at"))).withWatermark("paid_at", delay)
    in_time = F.expr(f"sale_id = paid_id AND paid_at >= sold_at AND paid_at <= sold_at + INTERVAL {HOURS_TO_PAY} HOURS")
    due = F.expr(f"sale_date_time + INTERVAL '{HOURS_TO_PAY}' HOUR").alias("due_at")
    return sold.join(paid, in_time, "left_outer").filter("paid_id IS NULL").select(
        "sale_id", "client_id", "total_amount", "sale_date_time", due)


def start_alerts(sales: DataFrame, payments: DataFrame, clock: DataFrame, alerts: str, checkpoint: str) -> StreamingQuery:
    """Raise all alerts that have become certain into the folder ``alerts``, then stop.

    Started again with the same checkpoint it goes on where it stopped. Spark's file sink
    lists what each finished batch wrote, so a batch that is repeated adds nothing twice.
    """
    return (unpaid_sales(sales, payments, clock).writeStream.format("parquet").option("path", alerts)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def raised_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(ALERTS).parquet(alerts)


#: Alerts due before 2026.
UNPAID_SALE_ALERTS_SQL = """
SELECT s.sale_id, s.client_id, s.total_amount, s.sale_date_time, s.sale_date_time + INTERVAL 48 HOUR AS due_at
FROM store_sales s
WHERE s.sale_date_time + INTERVAL 48 HOUR < TIMESTAMP '2026-01-01' AND s.sale_id NOT IN (
    SELECT p.sale_id FROM payment_records p JOIN store_sales x ON p.sale_id = x.sale_id
    WHERE lower(rtrim(p.status)) = 'completed' AND p.payment_date BETWEEN x.sale_date_time AND x.sale_date_time + INTERVAL 48 HOUR)"""
