"""Sources and sinks: store tables, RAW text staging, CSV files and table writes."""

from tillhouse.sources.store import FEED_TABLES, STORE_TABLES, Store

__all__ = ["FEED_TABLES", "STORE_TABLES", "Store"]
