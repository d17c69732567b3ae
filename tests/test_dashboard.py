"""The live dashboard: payments before and after their sale, repeated batches, and no state held in memory."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillhouse.session import run_folder
from tillhouse.sources.store import Store
from tillhouse.streaming.dashboard import Dashboard, start_dashboard

ARRIVED = "sale_id bigint, hour_start timestamp_ntz, region_id int, total_amount decimal(10,2), is_payment boolean"
HOUR = dt.datetime(2025, 3, 1, 9)


def _batch(spark, sales=(), paid=()):
    """Sales of 5.00 and payments made up for the test."""
    rows = [(i, HOUR, 1, Decimal("5.00"), False) for i in sales] + [(i, None, None, None, True) for i in paid]
    return spark.createDataFrame(rows, ARRIVED)


def test_sales_and_payments_meet_in_any_order(spark):
    root = run_folder(spark, "dashboard")
    batches = [_batch(spark, [1, 2, None], [3, 3, None]), _batch(spark, [3, 4], [1, 3]), _batch(spark, [], [1, 4])]
    want = [(3, 15, 0), (5, 25, 10), (5, 25, 15)]
    for number, (batch, figures) in enumerate(zip(batches, want, strict=True)):
        # A batch that is repeated after a stop counts once.
        for _ in range(2):
            Dashboard(spark, root).add(batch, number)
            store = Store(spark, "", {"sales_regions": spark.createDataFrame([(1, "Nord", "nrd")], "region_id int, region_name string, region_code string")})
            assert [tuple(r) for r in Dashboard(spark, root).figures(store).collect()] == [(HOUR, "NORD", *figures)]


def test_stream_keeps_no_rows_in_executors(spark):
    # A shop made up for the test: the last sale has an unknown customer, and one payment failed.
    root, sale = run_folder(spark, "dashboard"), (1, HOUR + dt.timedelta(minutes=5), 1, Decimal("5.00"))
    rows = {
        "store_sales": ([(1, 1, *sale), (2, 1, *sale), (3, 9, *sale)],
                        "sale_id long, client_id long, product_id long, sale_date_time timestamp_ntz, region_id int, total_amount decimal(10,2)"),
        "payment_records": ([(1, "Completed "), (2, "failed"), (3, "completed")], "sale_id long, status string"),
        "shop_customers": ([(1,)], "client_id long"),
        "catalog_products": ([(1,)], "product_id long"),
        "sales_regions": ([(1, "Nord", "nrd")], "region_id int, region_name string, region_code string"),
    }
    store = Store(spark, "", {name: spark.createDataFrame(data, schema) for name, (data, schema) in rows.items()})
    streams = []
    for name in ("store_sales", "payment_records"):
        store.table(name).write.parquet(f"{root}/{name}")
        streams.append(spark.readStream.schema(store.table(name).schema).parquet(f"{root}/{name}"))
    query = start_dashboard(store, *streams, Dashboard(spark, f"{root}/figures"), f"{root}/checkpoint")
    query.awaitTermination()
    assert query.lastProgress.stateOperators == []
    assert [tuple(r) for r in Dashboard(spark, f"{root}/figures").figures(store).collect()] == [(HOUR, "NORD", 2, 10, 5)]
