"""Data-quality checks and reconciliations over the store tables and the warehouse.

Each check is one aggregate job: counts come from ``count_if`` and anti-joins,
never from collecting rows. Checks that gate a load return a
``(check, severity, count, passed)`` table; :func:`raise_on_failure` turns a
failing table into an error after every check has been reported.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.labels import is_blank, lower_rtrim
from tillhouse.plans.common import one_row_join, store_of
from tillhouse.plans.facts import sales_facts, sum_money
from tillhouse.sources.raw import stage_as_text
from tillhouse.sources.store import STORE_TABLES, Store


class ValidationError(RuntimeError):
    """Raised when a gating check fails; the message lists every failing check."""


def raise_on_failure(report: DataFrame) -> DataFrame:
    """Raise :class:`ValidationError` if any row of a check table has ``passed`` false.

    Warnings never fail; without a ``severity`` every check is an error. The check table is
    small (one row per check), so it is collected.
    """
    failed = [r for r in report.collect() if not r["passed"] and r.asDict().get("severity", "error") == "error"]
    if failed:
        raise ValidationError("; ".join(f"{r['check']}={r['count']}" for r in failed))
    return report


def _unioned(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# --------------------------------------------------------------------------- counts

def _count_rows(name: str, df: DataFrame, label: str = "table_name") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")


def table_counts(spark: SparkSession, base: str | Store, names=STORE_TABLES) -> DataFrame:
    """Row count of each store table and a ``TOTAL`` row."""
    store = store_of(spark, base)
    counts = _unioned([_count_rows(n, store.table(n)) for n in names])
    total = counts.agg(F.sum("row_count").cast("bigint").alias("row_count")).select(
        F.lit("TOTAL").alias("table_name"), "row_count"
    )
    return counts.unionByName(total)


TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in STORE_TABLES]
    + ["SELECT 'TOTAL', (" + " + ".join(f"(SELECT count(*) FROM {n})" for n in STORE_TABLES) + ")::BIGINT"]
)


def payments_by_status(spark: SparkSession, base: str | Store) -> DataFrame:
    """Payment count and amount per status label (lower case, trailing spaces ignored)."""
    pay = store_of(spark, base).payment_records
    return pay.groupBy(lower_rtrim("status").alias("status")).agg(
        F.count(F.lit(1)).alias("payments"), sum_money("amount").alias("amount")
    ).orderBy("status")


PAYMENTS_BY_STATUS_SQL = """
SELECT lower(rtrim(status)) AS status, count(*) AS payments, sum(amount)::DECIMAL(20,2) AS amount
FROM payment_records GROUP BY 1"""


# --------------------------------------------------------------------------- orphans

def _orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows with no parent; a null key counts as an orphan."""
    parents = parent.select(F.col(parent_key).alias(child_key)).filter(F.col(child_key).isNotNull())
    return child.join(parents, child_key, "left_anti")


def orphan_counts(spark: SparkSession, base: str | Store) -> DataFrame:
    """Child rows whose parent is missing, for each relation of the store layer."""
    s = store_of(spark, base)
    sales = s.store_sales.select("client_id", "product_id")
    parts = [
        _orphans(sales.select("client_id"), s.shop_customers, "client_id", "client_id"),
        _orphans(sales.select("product_id"), s.catalog_products, "product_id", "product_id"),
        _orphans(s.payment_records.select("sale_id"), s.store_sales, "sale_id", "sale_id"),
        _orphans(s.catalog_products.select("product_id"), s.stock_levels, "product_id", "product_id"),
    ]
    names = ["sales_client", "sales_product", "payments_sale", "products_stock"]
    return _unioned([
        p.agg(F.count(F.lit(1)).alias("orphans")).select(F.lit(n).alias("relation"), "orphans")
        for n, p in zip(names, parts)
    ])


ORPHAN_COUNTS_SQL = """
SELECT 'sales_client' AS relation, count(*) AS orphans FROM store_sales s
  WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.client_id = s.client_id)
UNION ALL SELECT 'sales_product', count(*) FROM store_sales s
  WHERE NOT EXISTS (SELECT 1 FROM catalog_products p WHERE p.product_id = s.product_id)
UNION ALL SELECT 'payments_sale', count(*) FROM payment_records p
  WHERE NOT EXISTS (SELECT 1 FROM store_sales s WHERE s.sale_id = p.sale_id)
UNION ALL SELECT 'products_stock', count(*) FROM catalog_products p
  WHERE NOT EXISTS (SELECT 1 FROM stock_levels k WHERE k.product_id = p.product_id)"""


def _text_orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """RAW orphans: untrimmed text keys, blank child keys ignored."""
    keys = parent.select(F.col(parent_key).alias(child_key))
    return child.filter(~is_blank(child_key)).join(keys, child_key, "left_anti")


def raw_checks(raw: dict[str, DataFrame]) -> DataFrame:
    """Checks of a RAW layer: empty tables and orphan text keys (all errors)."""
    empties = _unioned([
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n") for name, df in raw.items()
    ]).agg(F.count_if(F.col("n") == 0).alias("count"))
    n_tables = len(raw)
    checks = [
        empties.select(F.lit("all_empty").alias("check"), F.lit("error").alias("severity"),
                       F.col("count").cast("bigint").alias("count"),
                       (F.col("count") < n_tables).alias("passed")),
    ]
    relations = [
        ("sales_client", raw["store_sales"], raw["shop_customers"], "client_id", "client_id"),
        ("sales_product", raw["store_sales"], raw["catalog_products"], "product_id", "product_id"),
        ("payments_sale", raw["payment_records"], raw["store_sales"], "sale_id", "sale_id"),
    ]
    for name, child, parent, ck, pk in relations:
        orphans = _text_orphans(child.select(ck), parent, ck, pk)
        checks.append(orphans.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(name).alias("check"), F.lit("error").alias("severity"), "count", (F.col("count") == 0).alias("passed")
        ))
    return _unioned(checks)


def validate_layer(spark: SparkSession, base: str | Store) -> DataFrame:
    """Validate the RAW text copies of the seven store tables (see :func:`raw_checks`).

    Returns every check; :func:`raise_on_failure` raises after reporting them all.
    """
    store = store_of(spark, base)
    raw = {name: stage_as_text(store.table(name)) for name in STORE_TABLES}
    return raw_checks(raw)


VALIDATE_LAYER_SQL = """
WITH e AS (SELECT (
    (SELECT count(*) = 0 FROM product_categories)::INT + (SELECT count(*) = 0 FROM catalog_products)::INT +
    (SELECT count(*) = 0 FROM shop_customers)::INT + (SELECT count(*) = 0 FROM store_sales)::INT +
    (SELECT count(*) = 0 FROM stock_levels)::INT + (SELECT count(*) = 0 FROM payment_records)::INT +
    (SELECT count(*) = 0 FROM sales_regions)::INT)::BIGINT AS n)
SELECT 'all_empty' AS "check", 'error' AS severity, n AS count, n < 7 AS passed FROM e
UNION ALL SELECT 'sales_client', 'error', count(*), count(*) = 0 FROM store_sales s
  WHERE coalesce(trim(s.client_id::VARCHAR), '') <> ''
    AND s.client_id::VARCHAR NOT IN (SELECT client_id::VARCHAR FROM shop_customers WHERE client_id IS NOT NULL)
UNION ALL SELECT 'sales_product', 'error', count(*), count(*) = 0 FROM store_sales s
  WHERE coalesce(trim(s.product_id::VARCHAR), '') <> ''
    AND s.product_id::VARCHAR NOT IN (SELECT product_id::VARCHAR FROM catalog_products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'payments_sale', 'error', count(*), count(*) = 0 FROM payment_records p
  WHERE coalesce(trim(p.sale_id::VARCHAR), '') <> ''
    AND p.sale_id::VARCHAR NOT IN (SELECT sale_id::VARCHAR FROM store_sales WHERE sale_id IS NOT NULL)"""


# --------------------------------------------------------------------------- declared constraints

#: Declared text lengths of the store database: column -> maximum characters.
LENGTH_LIMITS = {
    ("product_categories", "name"): 100,
    ("catalog_products", "name"): 100,
    ("shop_customers", "first_name"): 50,
    ("shop_customers", "last_name"): 50,
    ("shop_customers", "email"): 100,
    ("payment_records", "method"): 50,
    ("payment_records", "status"): 20,
    ("sales_regions", "region_name"): 100,
    ("sales_regions", "region_code"): 10,
}

#: Declared references: (table, column) -> (parent table, parent column).
FOREIGN_KEYS = {
    ("catalog_products", "category_id"): ("product_categories", "category_id"),
    ("store_sales", "client_id"): ("shop_customers", "client_id"),
    ("store_sales", "product_id"): ("catalog_products", "product_id"),
    ("store_sales", "region_id"): ("sales_regions", "region_id"),
    ("stock_levels", "product_id"): ("catalog_products", "product_id"),
    ("payment_records", "sale_id"): ("store_sales", "sale_id"),
    ("payment_records", "client_id"): ("shop_customers", "client_id"),
}


def constraint_violations(spark: SparkSession, base: str | Store) -> DataFrame:
    """Violations of the store's primary keys, not-null, unique, reference and length rules.

    One row per rule, named ``table.column.kind``; rules without violations are
    listed with 0. Each table is scanned by one aggregate for its pk, not-null,
    unique and length rules; each reference is one anti-join.
    """
    store = store_of(spark, base)
    parts = []
    for name in STORE_TABLES:
        df = store.table(name)
        first = df.columns[0]
        exprs = [(F.count(F.lit(1)) - F.countDistinct(first)).alias(f"{name}.{first}.pk")]
        exprs += [(F.count(F.lit(1)) - F.count(c)).alias(f"{name}.{c}.not_null") for c in df.columns]
        if name == "shop_customers":
            exprs.append((F.count("email") - F.countDistinct(lower_rtrim("email"))).alias(f"{name}.email.unique"))
        exprs += [
            F.count_if(F.length(c) > limit).alias(f"{t}.{c}.length")
            for (t, c), limit in LENGTH_LIMITS.items() if t == name
        ]
        row = df.agg(*exprs)
        stack = ", ".join(f"'{c}', cast(`{c}` as bigint)" for c in row.columns)
        parts.append(row.selectExpr(f"stack({len(row.columns)}, {stack}) as (rule, violations)"))
    for (t, c), (pt, pc) in FOREIGN_KEYS.items():
        child = store.table(t).select(c).filter(F.col(c).isNotNull())
        missing = child.join(store.table(pt).select(F.col(pc).alias(c)), c, "left_anti")
        parts.append(missing.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(f"{t}.{c}.fk").alias("rule"), "violations"
        ))
    return _unioned(parts)


def _constraints_sql_text() -> str:
    columns = {
        "product_categories": ["category_id", "name"],
        "catalog_products": ["product_id", "name", "category_id", "price"],
        "shop_customers": ["client_id", "first_name", "last_name", "email", "created_at"],
        "store_sales": ["sale_id", "client_id", "product_id", "sale_date_time", "quantity", "total_amount", "region_id"],
        "stock_levels": ["product_id", "stock_quantity", "reorder_threshold", "updated_at"],
        "payment_records": ["payment_id", "sale_id", "client_id", "payment_date", "amount", "method", "status"],
        "sales_regions": ["region_id", "region_name", "region_code", "created_at"],
    }
    parts = []
    for t, cols in columns.items():
        parts.append(f"SELECT '{t}.{cols[0]}.pk' AS rule, (count(*) - count(DISTINCT {cols[0]}))::BIGINT AS violations FROM {t}")
        parts += [f"SELECT '{t}.{c}.not_null', (count(*) - count({c}))::BIGINT FROM {t}" for c in cols]
        if t == "shop_customers":
            parts.append(f"SELECT '{t}.email.unique', (count(email) - count(DISTINCT lower(rtrim(email))))::BIGINT FROM {t}")
        parts += [
            f"SELECT '{t}.{c}.length', count(*) FILTER (WHERE length({c}) > {n})::BIGINT FROM {t}"
            for (tt, c), n in LENGTH_LIMITS.items() if tt == t
        ]
    for (t, c), (pt, pc) in FOREIGN_KEYS.items():
        parts.append(
            f"SELECT '{t}.{c}.fk', count(*)::BIGINT FROM {t} x WHERE x.{c} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {pt} y WHERE y.{pc} = x.{c})"
        )
    return "\nUNION ALL ".join(parts)


CONSTRAINT_VIOLATIONS_SQL = _constraints_sql_text()


# --------------------------------------------------------------------------- payments and stock

def payment_integrity(spark: SparkSession, base: str | Store) -> DataFrame:
    """Stored payments against sales and customers; a report that never fails a run."""
    s = store_of(spark, base)
    pay = s.payment_records
    known_sale = s.store_sales.select("sale_id", F.lit(True).alias("_sale"))
    known_client = s.shop_customers.select("client_id", F.lit(True).alias("_client"))
    flagged = pay.join(known_sale, "sale_id", "left").join(known_client, "client_id", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("payments"),
        sum_money("amount").alias("total_amount"),
        F.count_if(F.col("_sale").isNull()).alias("unknown_sales"),
        F.count_if(F.col("_client").isNull()).alias("unknown_clients"),
        F.count_if(F.col("amount") < 0).alias("negative_amounts"),
    )


PAYMENT_INTEGRITY_SQL = """
SELECT count(*) AS payments, sum(amount)::DECIMAL(20,2) AS total_amount,
       count(*) FILTER (WHERE sale_id NOT IN (SELECT sale_id FROM store_sales WHERE sale_id IS NOT NULL)
                          OR sale_id IS NULL) AS unknown_sales,
       count(*) FILTER (WHERE client_id NOT IN (SELECT client_id FROM shop_customers WHERE client_id IS NOT NULL)
                          OR client_id IS NULL) AS unknown_clients,
       count(*) FILTER (WHERE amount < 0) AS negative_amounts
FROM payment_records"""


def products_without_stock(spark: SparkSession, base: str | Store) -> DataFrame:
    """Products with no stock row or with zero stock."""
    s = store_of(spark, base)
    stock = s.stock_levels.select("product_id", "stock_quantity", F.lit(True).alias("_has_row"))
    joined = s.catalog_products.select("product_id", "name").join(stock, "product_id", "left")
    return joined.filter(F.col("_has_row").isNull() | (F.col("stock_quantity") == 0)).select(
        "product_id", "name", "stock_quantity"
    ).orderBy("product_id")


PRODUCTS_WITHOUT_STOCK_SQL = """
SELECT p.product_id, p.name, k.stock_quantity
FROM catalog_products p LEFT JOIN stock_levels k ON p.product_id = k.product_id
WHERE k.product_id IS NULL OR k.stock_quantity = 0"""


def sales_without_payment(spark: SparkSession, base: str | Store) -> DataFrame:
    """Sales with no payment of any status."""
    s = store_of(spark, base)
    return s.store_sales.select("sale_id", "client_id", "total_amount", "sale_date_time").join(
        s.payment_records.select("sale_id"), "sale_id", "left_anti"
    ).orderBy("sale_id")


SALES_WITHOUT_PAYMENT_SQL = """
SELECT sale_id, client_id, total_amount, sale_date_time FROM store_sales s
WHERE NOT EXISTS (SELECT 1 FROM payment_records p WHERE p.sale_id = s.sale_id)"""


def amount_mismatches(spark: SparkSession, base: str | Store, tolerance: str = "0.01") -> DataFrame:
    """Sale/payment pairs whose amounts differ by strictly more than ``tolerance``."""
    s = store_of(spark, base)
    sales = s.store_sales.select("sale_id", F.col("total_amount").alias("sale_amount"))
    pay = s.payment_records.select("payment_id", "sale_id", F.col("amount").alias("payment_amount"))
    pairs = pay.join(sales, "sale_id").withColumn(
        "difference", F.abs(F.col("sale_amount") - F.col("payment_amount")).cast("decimal(11,2)")
    )
    return pairs.filter(F.col("difference") > F.lit(tolerance).cast("decimal(11,2)")).select(
        "payment_id", "sale_id", "sale_amount", "payment_amount", "difference"
    ).orderBy("payment_id")


AMOUNT_MISMATCHES_SQL = """
SELECT p.payment_id, p.sale_id, s.total_amount AS sale_amount, p.amount AS payment_amount,
       abs(s.total_amount - p.amount)::DECIMAL(11,2) AS difference
FROM payment_records p JOIN store_sales s ON p.sale_id = s.sale_id
WHERE abs(s.total_amount - p.amount) > 0.01"""


def low_stock_products(spark: SparkSession, base: str | Store) -> DataFrame:
    """Known products whose stock is at or below the reorder threshold."""
    s = store_of(spark, base)
    low = s.stock_levels.filter(F.col("stock_quantity") <= F.col("reorder_threshold"))
    return low.join(s.catalog_products.select("product_id", "name"), "product_id").select(
        "product_id", "name", "stock_quantity", "reorder_threshold"
    ).orderBy("product_id")


LOW_STOCK_PRODUCTS_SQL = """
SELECT k.product_id, p.name, k.stock_quantity, k.reorder_threshold
FROM stock_levels k JOIN catalog_products p ON k.product_id = p.product_id
WHERE k.stock_quantity <= k.reorder_threshold"""


# --------------------------------------------------------------------------- scorecards

def _metric(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("value")).select(F.lit(name).alias("metric"), "value")


def oltp_sync_checks(spark: SparkSession, base: str | Store) -> DataFrame:
    """Store health: table counts and six quality counters; two of them raise alerts.

    Alerts (sales without payment, amount mismatches) are reported, never raised.
    The run also snapshots the stock table, touches stale stock rows and
    recomputes statistics of the touched table (see :func:`sync_stock`).
    """
    s = store_of(spark, base)
    sync_stock(spark, s)
    names = [n for n in STORE_TABLES if n != "sales_regions"]
    parts = [_metric(s.table(n), f"rows_{n}") for n in names]
    parts += [
        _metric(products_without_stock(spark, s), "products_without_stock"),
        _metric(sales_without_payment(spark, s), "sales_without_payment"),
        _metric(amount_mismatches(spark, s), "amount_mismatches"),
        _metric(low_stock_products(spark, s), "low_stock"),
    ]
    status = s.payment_records.agg(
        F.count_if(lower_rtrim("status") == "failed").cast("bigint").alias("failed"),
        F.count_if(lower_rtrim("status") == "pending").cast("bigint").alias("pending"),
    ).selectExpr("stack(2, 'failed_payments', failed, 'pending_payments', pending) as (metric, value)")
    out = _unioned(parts).unionByName(status)
    alerting = F.col("metric").isin("sales_without_payment", "amount_mismatches") & (F.col("value") > 0)
    return out.withColumn("alert", alerting)


OLTP_SYNC_CHECKS_SQL = (
    "WITH m AS (\n"
    + "\nUNION ALL ".join(
        f"SELECT 'rows_{n}' AS metric, count(*)::BIGINT AS value FROM {n}" for n in STORE_TABLES if n != "sales_regions"
    )
    + f"\nUNION ALL SELECT 'products_without_stock', count(*) FROM ({PRODUCTS_WITHOUT_STOCK_SQL})"
    + f"\nUNION ALL SELECT 'sales_without_payment', count(*) FROM ({SALES_WITHOUT_PAYMENT_SQL})"
    + f"\nUNION ALL SELECT 'amount_mismatches', count(*) FROM ({AMOUNT_MISMATCHES_SQL})"
    + f"\nUNION ALL SELECT 'low_stock', count(*) FROM ({LOW_STOCK_PRODUCTS_SQL})"
    + "\nUNION ALL SELECT 'failed_payments', count(*) FILTER (WHERE lower(rtrim(status)) = 'failed') FROM payment_records"
    + "\nUNION ALL SELECT 'pending_payments', count(*) FILTER (WHERE lower(rtrim(status)) = 'pending') FROM payment_records"
    + ")\nSELECT metric, value, metric IN ('sales_without_payment', 'amount_mismatches') AND value > 0 AS alert FROM m"
)


def sync_stock(spark: SparkSession, store: Store) -> DataFrame:
    """Snapshot the stock table, stamp stale rows as checked, write it and analyse it."""
    from tillhouse.plans.staging import touch_stale
    from tillhouse.session import run_folder, snapshot_folder
    from tillhouse.sources.tables import SnapshotStore, TableStore, analyze_path

    root = run_folder(spark, "stock-sync")
    SnapshotStore(spark, snapshot_folder(spark)).take(store.stock_levels, "stock_levels")
    touched = TableStore(spark, root).write("stock_levels", touch_stale(store.stock_levels))
    analyze_path(spark, f"{root}/stock_levels", "stock_levels")
    return touched


def demo_end_to_end(spark: SparkSession, base: str | Store) -> DataFrame:
    """Validation of the demonstration run: orphans and mismatches are errors.

    Products without a stock row are a warning. The run also writes the table
    counts and the source summary beside the checks; :func:`raise_on_failure` on
    the returned table fails a run whose error checks do not pass.
    """
    from tillhouse.plans.analytics import source_summary
    from tillhouse.session import run_folder
    from tillhouse.sources.tables import TableStore

    s = store_of(spark, base)
    TableStore(spark, run_folder(spark, "demo")).write_all({
        "table_counts": lambda: table_counts(spark, s, [n for n in STORE_TABLES if n != "sales_regions"]),
        "source_summary": lambda: source_summary(spark, s),
    })
    names = [n for n in STORE_TABLES if n != "sales_regions"]
    empties = _unioned([_metric(s.table(n), n) for n in names]).agg(
        F.count_if(F.col("value") == 0).cast("bigint").alias("count")
    )
    sales = s.store_sales
    checks = [
        empties.select(F.lit("empty_tables").alias("check"), F.lit("error").alias("severity"), "count",
                       (F.col("count") < len(names)).alias("passed")),
    ]

    def counted(name, df, severity="error"):
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("count")).select(
            F.lit(name).alias("check"), F.lit(severity).alias("severity"), "count", (F.col("count") == 0).alias("passed")
        )

    checks += [
        counted("sales_unknown_client", _orphans(sales.select("client_id"), s.shop_customers, "client_id", "client_id")),
        counted("sales_unknown_product",
                _orphans(sales.select("product_id"), s.catalog_products, "product_id", "product_id")),
        counted("payments_unknown_sale",
                _orphans(s.payment_records.select("sale_id"), s.store_sales, "sale_id", "sale_id")),
        counted("amount_mismatches", amount_mismatches(spark, s)),
        counted("products_without_stock_row",
                _orphans(s.catalog_products.select("product_id"), s.stock_levels, "product_id", "product_id"),
                "warning"),
    ]
    return _unioned(checks)


DEMO_END_TO_END_SQL = f"""
WITH e AS (SELECT (
    (SELECT count(*) = 0 FROM product_categories)::INT + (SELECT count(*) = 0 FROM catalog_products)::INT +
    (SELECT count(*) = 0 FROM shop_customers)::INT + (SELECT count(*) = 0 FROM store_sales)::INT +
    (SELECT count(*) = 0 FROM stock_levels)::INT + (SELECT count(*) = 0 FROM payment_records)::INT)::BIGINT AS n),
o AS ({ORPHAN_COUNTS_SQL})
SELECT 'empty_tables' AS "check", 'error' AS severity, n AS count, n < 6 AS passed FROM e
UNION ALL SELECT 'sales_unknown_client', 'error', orphans, orphans = 0 FROM o WHERE relation = 'sales_client'
UNION ALL SELECT 'sales_unknown_product', 'error', orphans, orphans = 0 FROM o WHERE relation = 'sales_product'
UNION ALL SELECT 'payments_unknown_sale', 'error', orphans, orphans = 0 FROM o WHERE relation = 'payments_sale'
UNION ALL SELECT 'amount_mismatches', 'error', count(*), count(*) = 0 FROM ({AMOUNT_MISMATCHES_SQL})
UNION ALL SELECT 'products_without_stock_row', 'warning', orphans, orphans = 0 FROM o WHERE relation = 'products_stock'"""


# --------------------------------------------------------------------------- reconciliation

def reconcile_revenue(spark: SparkSession, base: str | Store) -> DataFrame:
    """Source revenue against warehouse revenue on known regions (agree below one cent)."""
    s = store_of(spark, base)
    source = s.store_sales.agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("source_revenue"))
    known = sales_facts(s).join(s.sales_regions.select("region_id"), "region_id", "left_semi")
    warehouse = known.agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("warehouse_revenue"))
    both = one_row_join(source, warehouse)
    diff = (F.col("source_revenue") - F.col("warehouse_revenue")).cast("decimal(21,2)")
    return both.select(
        "source_revenue", "warehouse_revenue", diff.alias("difference"),
        (F.abs(diff) < F.lit("0.01").cast("decimal(21,2)")).alias("matched"),
    )


RECONCILE_REVENUE_SQL = """
WITH a AS (SELECT coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS source_revenue FROM store_sales),
b AS (SELECT coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS warehouse_revenue FROM store_sales s
      WHERE s.client_id IN (SELECT client_id FROM shop_customers)
        AND s.product_id IN (SELECT product_id FROM catalog_products)
        AND s.region_id IN (SELECT region_id FROM sales_regions))
SELECT source_revenue, warehouse_revenue, (source_revenue - warehouse_revenue)::DECIMAL(21,2) AS difference,
       abs(source_revenue - warehouse_revenue) < 0.01 AS matched FROM a, b"""


def region_coverage(spark: SparkSession, base: str | Store) -> DataFrame:
    """Sales that carry a region id, and facts without a known region."""
    s = store_of(spark, base)
    with_region = s.store_sales.agg(F.count("region_id").cast("bigint").alias("sales_with_region"))
    regions = s.sales_regions.select("region_id", F.lit(True).alias("_known"))
    facts = sales_facts(s).select("region_id").join(regions, "region_id", "left")
    without = facts.agg(F.count_if(F.col("_known").isNull()).cast("bigint").alias("facts_without_region"))
    return one_row_join(with_region, without)


REGION_COVERAGE_SQL = """
SELECT (SELECT count(region_id) FROM store_sales) AS sales_with_region,
       (SELECT count(*) FROM store_sales s
        WHERE s.client_id IN (SELECT client_id FROM shop_customers)
          AND s.product_id IN (SELECT product_id FROM catalog_products)
          AND (s.region_id IS NULL OR s.region_id NOT IN (SELECT region_id FROM sales_regions))) AS facts_without_region"""


# --------------------------------------------------------------------------- entry order

def late_entered_sales(spark: SparkSession, base: str | Store) -> DataFrame:
    """Sales keyed in after a sale with a later date (sale ids follow entry order), per month.

    A sale is late when an earlier-entered sale (smaller id) has a later
    ``sale_date_time``; its delay is the gap to the latest such time, in days. One
    row per month of the late sales' dates: late_sales, avg_days_late, max_days_late.
    The running maximum in id order is computed bucket by bucket, not in one task.
    """
    from tillhouse.operators.keys import running_max_before

    sales = store_of(spark, base).store_sales.select("sale_id", "sale_date_time").filter(
        F.col("sale_id").isNotNull() & F.col("sale_date_time").isNotNull())
    seen = running_max_before(sales, "sale_id", "sale_date_time", "latest_before")
    # Wall-clock difference, computed without any time zone.
    late = seen.filter(F.col("sale_date_time") < F.col("latest_before")).withColumn(
        "days_late", F.timestamp_diff("SECOND", F.col("sale_date_time"), F.col("latest_before")) / 86400.0)
    return late.groupBy(F.trunc(F.col("sale_date_time").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("late_sales"),
        F.avg("days_late").alias("avg_days_late"),
        F.max("days_late").alias("max_days_late"),
    ).orderBy("month")


LATE_ENTERED_SALES_SQL = """
WITH s AS (
    SELECT sale_id, sale_date_time,
           max(sale_date_time) OVER (ORDER BY sale_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM store_sales WHERE sale_id IS NOT NULL AND sale_date_time IS NOT NULL),
l AS (SELECT *, epoch(before - sale_date_time) / 86400.0 AS days_late FROM s WHERE sale_date_time < before)
SELECT date_trunc('month', sale_date_time)::DATE AS month, count(*) AS late_sales,
       avg(days_late) AS avg_days_late, max(days_late) AS max_days_late
FROM l GROUP BY 1"""


# --------------------------------------------------------------------------- payment retries

def payment_retry_chains(spark: SparkSession, base: str | Store) -> DataFrame:
    """Sales paid in several tries: how the tries went and how long settling took.

    One row per sale id with two or more payment records: the number of tries and
    of failed, pending and completed ones (labels as :func:`payments_by_status`
    groups them), the status of the first and the last try in payment-id order
    (ids follow payment time), the first and last payment time, the hours between
    them and whether the last try completed. Every column is an aggregate that
    Spark combines map-side, so a sale id holding many payments stays cheap.
    """
    pay = store_of(spark, base).payment_records.filter(F.col("sale_id").isNotNull()).select(
        "sale_id", "payment_id", "payment_date", lower_rtrim("status").alias("status"))
    tries = pay.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("tries"),
        F.count_if(F.col("status") == "failed").cast("bigint").alias("failed_tries"),
        F.count_if(F.col("status") == "pending").cast("bigint").alias("pending_tries"),
        F.count_if(F.col("status") == "completed").cast("bigint").alias("completed_tries"),
        F.min(F.struct("payment_id", "status")).alias("_first"),
        F.max(F.struct("payment_id", "status")).alias("_last"),
        F.min("payment_date").alias("first_payment_at"),
        F.max("payment_date").alias("last_payment_at"),
    ).filter(F.col("tries") >= 2)
    span = F.timestamp_diff("SECOND", F.col("first_payment_at"), F.col("last_payment_at")) / 3600.0
    return tries.select(
        "sale_id", "tries", "failed_tries", "pending_tries", "completed_tries",
        F.col("_first.status").alias("first_status"),
        F.col("_last.status").alias("last_status"),
        "first_payment_at", "last_payment_at",
        span.alias("span_hours"),
        F.coalesce(F.col("_last.status") == "completed", F.lit(False)).alias("settled"),
    )


PAYMENT_RETRY_CHAINS_SQL = """
WITH p AS (SELECT sale_id, payment_id, payment_date, lower(rtrim(status)) AS status
           FROM payment_records WHERE sale_id IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY payment_id NULLS FIRST, status NULLS FIRST) AS up,
                row_number() OVER (PARTITION BY sale_id ORDER BY payment_id DESC NULLS LAST, status DESC NULLS LAST) AS down
      FROM p),
c AS (SELECT sale_id, count(*) AS tries,
             count(*) FILTER (WHERE status = 'failed') AS failed_tries,
             count(*) FILTER (WHERE status = 'pending') AS pending_tries,
             count(*) FILTER (WHERE status = 'completed') AS completed_tries,
             any_value(status) FILTER (WHERE up = 1) AS first_status,
             any_value(status) FILTER (WHERE down = 1) AS last_status,
             min(payment_date) AS first_payment_at, max(payment_date) AS last_payment_at
      FROM o GROUP BY sale_id HAVING count(*) >= 2)
SELECT sale_id, tries, failed_tries, pending_tries, completed_tries, first_status, last_status,
       first_payment_at, last_payment_at,
       epoch(last_payment_at - first_payment_at) / 3600.0 AS span_hours,
       coalesce(last_status = 'completed', false) AS settled
FROM c"""
