"""Many small sales loads merged into one table that filters on date, product and customer read little of."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.layout import along_curve, read_shares
from tillhouse.sources.warehouse import Warehouse

SALES_LOADS, FACTS = "sales_loads", "facts"
FILTERS = {"sale_date": "CAST(sale_date_time AS DATE)", "product_id": "product_id", "client_id": "client_id"}


def compact_sales(warehouse: Warehouse, files: int = 80) -> DataFrame:
    """Merge all published sales loads into at most ``files`` files and measure what filters read of them.

    The merged table is published in one write. Until then readers see the loads, and whoever
    reads them at that moment goes on doing so, since no file is removed.
    """
    load = warehouse.new_load(SALES_LOADS)
    load.write(FACTS, along_curve(warehouse.tables(SALES_LOADS)[FACTS], FILTERS, "sale_id", files))
    warehouse.publish(SALES_LOADS, load, [FACTS])
    return read_shares(warehouse.tables(SALES_LOADS)[FACTS], FILTERS)
