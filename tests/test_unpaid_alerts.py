"""Alerts on unpaid sales while rows made up for the test stream in, late and across restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillhouse.session import run_folder
from tillhouse.streaming.unpaid_alerts import CLOCK, pass_time, raised_alerts, start_alerts

SALES = "sale_id long, client_id long, product_id long, sale_date_time timestamp_ntz, quantity int, total_amount decimal(10,2), region_id int"
PAYMENTS = "payment_id long, sale_id long, client_id long, payment_date timestamp_ntz, amount decimal(10,2), method string, status string"


def test_alerts_come_once_and_as_soon_as_they_are_certain(spark):
    root = run_folder(spark, "alerts")
    day = lambda d, **more: dt.datetime(2024, 3, 1) + dt.timedelta(days=d, **more)

    def deliver(sales, payments):
        rows = [(i, 1, 1, at, 1, Decimal("2.00"), None) for i, at in sales]
        spark.createDataFrame(rows, SALES).write.mode("append").parquet(f"{root}/sales")
        spark.createDataFrame([(n, i, 5, at, Decimal("9.00"), "card", status) for n, (i, at, status) in enumerate(payments)], PAYMENTS).write.mode("append").parquet(f"{root}/payments")

    def run():
        sales, payments, clock = (spark.readStream.schema(s).parquet(f"{root}/{n}") for n, s in (("sales", SALES), ("payments", PAYMENTS), ("clock", CLOCK)))
        start_alerts(sales, payments, clock, f"{root}/alerts", f"{root}/checkpoint").awaitTermination()
        rows = raised_alerts(spark, f"{root}/alerts").collect()
        assert all(r.due_at == r.sale_date_time + dt.timedelta(hours=48) for r in rows)
        return sorted(r.sale_id for r in rows)

    pass_time(spark, f"{root}/clock", day(-10))
    # 1 is paid at the last moment, 2 a second too late, 3 not in full status, 4 before the sale, 5 twice.
    deliver([(i, day(0)) for i in (1, 2, 3, 4, 5, 6)], [
        (1, day(2), "Completed "), (2, day(2, seconds=1), "completed"), (3, day(1), "pending"), (4, day(0, seconds=-1), "completed"),
        (5, day(1), "completed"), (5, day(1), "completed")])
    assert run() == []
    # The payment of 6 arrives 60 days late; 7 is a late sale without any, 8 is not yet due.
    deliver([(7, day(1)), (8, day(61))], [(6, day(1), "completed"), (99, day(61), "completed")])
    assert run() == []
    pass_time(spark, f"{root}/clock", day(2, seconds=1))
    assert run() == [2, 3, 4]
    assert run() == [2, 3, 4]
    pass_time(spark, f"{root}/clock", day(63))
    assert run() == [2, 3, 4, 7]
    pass_time(spark, f"{root}/clock", day(63, seconds=1))
    assert run() == [2, 3, 4, 7, 8]
