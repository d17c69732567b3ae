"""The named jobs a user can run.

Those in ``JOBS`` are functions of ``(spark, store_folder)``. Those in ``JOBS_WITH_FOLDERS``
also take folders that outlast a run, or files to load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import (
    analytics, breaks, cross_selling, customer_value, customers, erasure, insights, model, nightly, payment_matching, payments, pricing, quality, regions, sketches, staging, uplift,
)
from tillhouse.session import snapshot_folder
from tillhouse.sources.raw import raw_layer
from tillhouse.sources.store import Store
from tillhouse.sources.tables import SnapshotStore
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.payment_files import PaymentState, start_payment_stream

#: Job name -> function of (spark, store_folder) returning a DataFrame.
JOBS = {
    name: getattr(module, name)
    for module, names in [
        (analytics, ["sales_by_region", "region_chart_data", "region_shares", "region_daily_sales",
                     "region_product_sales", "region_cohorts", "sales_with_region", "region_performance",
                     "region_analysis_report", "region_gap", "region_revenue_index", "source_sales_by_region",
                     "top_products_per_region", "warehouse_kpis", "source_summary", "sales_by_customer",
                     "sales_by_product", "top_products", "customer_rank", "signup_cohorts", "sales_by_weekday",
                     "weekday_seasonality", "monthly_revenue", "weekly_sales", "hourly_sales", "sales_by_daypart",
                     "products_by_daypart", "monthly_revenue_lag", "time_moving_average", "daily_moving_average",
                     "cumulative_sales"]),
        (quality, ["payments_by_status", "validate_layer", "reconcile_revenue", "region_coverage", "table_counts",
                   "orphan_counts", "constraint_violations", "payment_integrity", "products_without_stock",
                   "sales_without_payment", "amount_mismatches", "low_stock_products", "oltp_sync_checks",
                   "demo_end_to_end", "late_entered_sales",
                   "payment_retry_chains"]),
        (model, ["dim_date_star", "dim_time_star", "dim_date_olap", "dim_time_olap", "dim_customer", "dim_product",
                 "dim_payment_method", "dim_region", "raw_to_star_daily", "raw_to_olap_daily", "star_to_olap_copy", "star_load_checks"]),
        (payments, ["clean_payment_feed", "feed_rejects", "parse_feed_timestamps", "parse_feed_amounts",
                    "profile_payment_feed", "payment_csv_load", "payment_change_capture"]),
        (pricing, ["product_price_tiers", "product_price_history", "revenue_by_price_tier", "promotion_bridge",
                   "promotion_sales_attribution"]),
        (regions, ["compare_models", "region_column_rollout"]),
        (staging, ["oltp_to_raw_daily", "touch_stale_inventory"]),
        (insights, ["sales_cube", "approx_distinct_buyers", "rfm_segments", "daily_revenue_forecast",
                    "ab_test_comparison", "stock_cover_days"]),
        (customers, ["cohort_retention", "product_recommendations"]),
        (cross_selling, ["cross_sell_pairs"]),
        (payment_matching, ["stray_payment_matches"]),
        (sketches, ["basket_spread", "buyer_movement"]),
        (breaks, ["revenue_breaks"]),
        (uplift, ["promotion_uplift"]),
        (customer_value, ["customer_value_forecast"]),
    ]
    for name in names
}


def star_increment(spark: SparkSession, store: str, warehouse: str) -> DataFrame:
    """Add new members and sales to the STAR model of a warehouse; the first run loads everything."""
    typed = model.typed_from_raw(raw_layer(Store(spark, store)))
    return model.load_warehouse(Warehouse(spark, warehouse), typed, model.STAR, increment=True)["fact_sales"]


def raw_with_payment_files(spark: SparkSession, store: str, files: str) -> DataFrame:
    """Copy the store into the RAW layer and load payment files into its payment table."""
    return staging.incremental_raw_load(spark, Store(spark, store), files)["payment_records"]


def region_reload(spark: SparkSession, store: str, relabels: str) -> DataFrame:
    """Rename regions as listed in CSV files (``region_id,region_name,region_code``) and reload both models."""
    listed = spark.read.option("header", True).schema("region_id int, region_name string, region_code string").csv(relabels)
    return regions.rename_and_reload(spark, store, listed)


def payment_stream(spark: SparkSession, store: str, files: str, warehouse: str) -> DataFrame:
    """Merge the payment files that have arrived since the last run; return the payment table."""
    state = PaymentState(spark, f"{warehouse}/payments/state", Store(spark, store).payment_records)
    start_payment_stream(spark, files, state, f"{warehouse}/payments/checkpoint").awaitTermination()
    return state.payments()


def nightly_run(spark: SparkSession, store: str, files: str, warehouse: str) -> DataFrame:
    """The whole nightly run into a warehouse; returns revenue per region and payment method."""
    return nightly.nightly_run(spark, Store(spark, store), files, Warehouse(spark, warehouse), SnapshotStore(spark, snapshot_folder(spark)))


def customer_erasure(spark: SparkSession, store: str, requests: str, warehouse: str) -> DataFrame:
    """Erase the customers listed in CSV files (``client_id``) from a warehouse; return the older versions that are left to delete."""
    listed = spark.read.option("header", True).schema("client_id bigint").csv(requests)
    left = erasure.erase_customers(Warehouse(spark, warehouse), SnapshotStore(spark, snapshot_folder(spark)), listed)
    return spark.createDataFrame([(path,) for path in left], "left_to_delete string")


#: Job name -> function and the options it takes after (spark, store_folder).
JOBS_WITH_FOLDERS = {
    "star_increment": (star_increment, ["warehouse"]),
    "raw_with_payment_files": (raw_with_payment_files, ["files"]),
    "region_reload": (region_reload, ["relabels"]),
    "payment_stream": (payment_stream, ["files", "warehouse"]),
    "customer_erasure": (customer_erasure, ["requests", "warehouse"]),
    "nightly_run": (nightly_run, ["files", "warehouse"]),
}
