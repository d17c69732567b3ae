"""The dimensional models: STAR (integer date/time keys) and OLAP (native keys).

Both models share one set of builders and differ only in how calendar keys are
encoded. Surrogate keys number members in natural-key order (see
:mod:`tillhouse.operators.keys`), so a rebuild gives the same keys whatever the
partitioning, and an incremental load continues after the largest existing key.

The daily loads read the RAW text layer, type it, write every dimension and then
the fact into one run folder, validate the written tables and return the fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import (
    am_pm,
    date_key_int,
    day_name,
    decode_date_key,
    decode_time_key,
    iso_weekday,
    time_key_int,
    time_text,
)
from tillhouse.functions.labels import full_name, is_blank, upper_trim
from tillhouse.functions.parsing import parse_amount, parse_id, parse_timestamp
from tillhouse.operators.keys import assign_surrogate_keys, number_rows
from tillhouse.operators.merge import dedupe_rows, drop_blank, insert_if_absent, latest_per_key
from tillhouse.plans.common import store_of, with_scalars
from tillhouse.plans.erasure import apply_erasures
from tillhouse.plans.facts import join_clients
from tillhouse.plans.quality import raise_on_failure
from tillhouse.session import run_folder
from tillhouse.sources.raw import raw_layer
from tillhouse.sources.store import Store
from tillhouse.sources.tables import TableStore
from tillhouse.sources.warehouse import Warehouse

STAR, OLAP = "star", "olap"

#: Columns of the OLAP tables (the STAR date dimension also has ``day_of_week_num``).
OLAP_COLUMNS = {
    "dim_date": ["date_key", "day", "month", "quarter", "year", "day_of_week"],
    "dim_time": ["time_key", "hour", "minute", "second", "am_pm"],
    "dim_product": ["product_key", "product_id", "product_name", "category_id", "category_name", "price"],
    "dim_customer": ["customer_key", "client_id", "full_name", "email", "signup_date"],
    "dim_payment_method": ["payment_method_key", "method"],
    "dim_region": ["region_key", "region_id", "region_name", "region_code"],
    "fact_sales": ["sale_key", "sale_id", "date_key", "time_key", "product_key", "customer_key", "quantity",
                   "total_amount", "payment_method_key", "region_key"],
}
DIMENSIONS = ["dim_date", "dim_time", "dim_product", "dim_customer", "dim_payment_method", "dim_region"]


# --------------------------------------------------------------------------- typing the RAW layer

def typed_from_raw(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Type the RAW text tables: ids and counts from trimmed digits, blank as null.

    Timestamps go through the mixed-format parser and amounts through the
    warehouse amount parser, exactly as text arriving from files would.
    """
    def ids(*cols):
        return [parse_id(c).alias(c) for c in cols]

    def ints(c):
        return F.when(F.trim(c).rlike(r"^-?[0-9]+$"), F.trim(c).try_cast("int")).alias(c)

    r = raw
    return {
        "product_categories": r["product_categories"].select(
            *ids("category_id"), "name", F.trim("category_id").alias("category_id_text")
        ),
        "catalog_products": r["catalog_products"].select(
            *ids("product_id"), "name", *ids("category_id"), parse_amount("price").alias("price"),
            F.trim("category_id").alias("category_id_text"),
        ),
        "shop_customers": r["shop_customers"].select(
            *ids("client_id"), "first_name", "last_name", "email", parse_timestamp("created_at").alias("created_at")
        ),
        "store_sales": r["store_sales"].select(
            *ids("sale_id", "client_id", "product_id"), parse_timestamp("sale_date_time").alias("sale_date_time"),
            ints("quantity"), parse_amount("total_amount").alias("total_amount"), ints("region_id"),
        ),
        "stock_levels": r["stock_levels"].select(
            *ids("product_id"), ints("stock_quantity"), ints("reorder_threshold"),
            parse_timestamp("updated_at").alias("updated_at"),
        ),
        "payment_records": r["payment_records"].select(
            *ids("payment_id", "sale_id", "client_id"), parse_timestamp("payment_date").alias("payment_date"),
            parse_amount("amount").alias("amount"), "method", "status",
        ),
        "sales_regions": r["sales_regions"].select(ints("region_id"), "region_name", "region_code",
                                                  parse_timestamp("created_at").alias("created_at")),
    }


def stage_typed(t: dict[str, DataFrame], out: TableStore) -> dict[str, DataFrame]:
    """Write the typed RAW tables once and read them back.

    Parsing text is the costliest per-row work of a load; staging its result means
    every dimension and the fact read typed columns, and a lost executor recomputes
    from the staged files rather than re-parsing the RAW text.
    """
    written = out.write_all({f"stage_{name}": df for name, df in t.items()})
    return {name: written[f"stage_{name}"] for name in t}


def typed_store(store: Store) -> dict[str, DataFrame]:
    """The store tables as the builders expect them (already typed)."""
    t = {n: store.table(n) for n in ("product_categories", "shop_customers", "store_sales", "stock_levels",
                                      "payment_records", "sales_regions")}
    t["catalog_products"] = store.catalog_products.withColumn(
        "category_id_text", F.col("category_id").cast("string")
    )
    return t


# --------------------------------------------------------------------------- calendar dimensions

def observed_moments(t: dict[str, DataFrame]) -> DataFrame:
    """Every sale, signup, payment and stock-update moment, orphans included."""
    cols = [
        t["store_sales"].select(F.col("sale_date_time").alias("ts")),
        t["shop_customers"].select(F.col("created_at").alias("ts")),
        t["payment_records"].select(F.col("payment_date").alias("ts")),
        t["stock_levels"].select(F.col("updated_at").alias("ts")),
    ]
    return reduce(DataFrame.unionByName, cols).filter(F.col("ts").isNotNull())


def build_dim_date(t: dict[str, DataFrame], model: str = STAR) -> DataFrame:
    """Distinct observed dates (not a full calendar) with their calendar parts."""
    dates = observed_moments(t).select(F.col("ts").cast("date").alias("d")).distinct()
    if model == STAR:
        return dates.select(
            date_key_int("d").alias("date_key"), F.dayofmonth("d").cast("int").alias("day"),
            F.month("d").cast("int").alias("month"), F.quarter("d").cast("int").alias("quarter"),
            F.year("d").cast("int").alias("year"), day_name("d").alias("day_of_week"),
            iso_weekday("d").alias("day_of_week_num"),
        )
    return dates.select(
        F.col("d").alias("date_key"), F.dayofmonth("d").cast("smallint").alias("day"),
        F.month("d").cast("smallint").alias("month"), F.quarter("d").cast("smallint").alias("quarter"),
        F.year("d").cast("smallint").alias("year"), day_name("d").alias("day_of_week"),
    )


def build_dim_time(t: dict[str, DataFrame], model: str = STAR) -> DataFrame:
    """Distinct observed times of day, to the second (at most 86,400 members)."""
    parts = observed_moments(t).select(
        F.hour("ts").alias("h"), F.minute("ts").alias("m"), F.second("ts").alias("s")
    ).distinct()
    kind = "int" if model == STAR else "smallint"
    key = (F.col("h") * 10000 + F.col("m") * 100 + F.col("s")).cast("int") if model == STAR else F.format_string(
        "%02d:%02d:%02d", "h", "m", "s")
    return parts.select(
        key.alias("time_key"), F.col("h").cast(kind).alias("hour"), F.col("m").cast(kind).alias("minute"),
        F.col("s").cast(kind).alias("second"), am_pm("h").alias("am_pm"),
    )


# --------------------------------------------------------------------------- member dimensions

def build_dim_customer(customers: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Customers keyed by ``client_id``: upper-cased name and email, signup date. Insert-only."""
    members = customers.filter(F.col("client_id").isNotNull()).select(
        "client_id", full_name("first_name", "last_name").alias("full_name"),
        upper_trim("email").alias("email"), F.col("created_at").cast("date").alias("signup_date"),
    )
    keyed = assign_surrogate_keys(members, "client_id", "customer_key", existing)
    keyed = keyed.select(*OLAP_COLUMNS["dim_customer"])
    return keyed if existing is None else existing.unionByName(keyed)


def build_dim_product(products: DataFrame, categories: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Products keyed by ``product_id`` with their category (matched on trimmed text ids).

    Insert-only: a product already present keeps its row, later price changes included.
    """
    text_id = F.col("category_id_text") if "category_id_text" in categories.columns else F.col("category_id")
    cats = categories.select(
        F.trim(text_id.cast("string")).alias("category_id_text"),
        upper_trim("name").alias("category_name"),
    )
    members = products.filter(F.col("product_id").isNotNull()).join(cats, "category_id_text", "left").select(
        "product_id", upper_trim("name").alias("product_name"), "category_id", "category_name", "price"
    )
    keyed = assign_surrogate_keys(members, "product_id", "product_key", existing)
    keyed = keyed.select(*OLAP_COLUMNS["dim_product"])
    return keyed if existing is None else existing.unionByName(keyed)


def method_label(c) -> F.Column:
    return upper_trim(c)


def build_dim_payment_method(payments: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Distinct non-blank normalised method labels, keyed in binary label order."""
    members = payments.select(method_label("method").alias("method")).filter(~is_blank("method")).distinct()
    keyed = assign_surrogate_keys(members, "method", "payment_method_key", existing)
    keyed = keyed.select(*OLAP_COLUMNS["dim_payment_method"])
    return keyed if existing is None else existing.unionByName(keyed)


def build_dim_region(regions: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Regions keyed by ``region_id``; type 1: a reload overwrites name and code, keeps the key."""
    members = regions.filter(F.col("region_id").isNotNull()).select(
        "region_id", F.upper("region_name").alias("region_name"), F.upper("region_code").alias("region_code")
    )
    if existing is None:
        return number_rows(members, "region_id", "region_key").select(*OLAP_COLUMNS["dim_region"])
    kept_keys = existing.select("region_id", "region_key")
    updated = members.join(kept_keys, "region_id", "inner")
    fresh = assign_surrogate_keys(members, "region_id", "region_key", existing)
    untouched = existing.join(members.select("region_id"), "region_id", "left_anti")
    return reduce(DataFrame.unionByName, [
        untouched.select(*OLAP_COLUMNS["dim_region"]),
        updated.select(*OLAP_COLUMNS["dim_region"]),
        fresh.select(*OLAP_COLUMNS["dim_region"]),
    ])


# --------------------------------------------------------------------------- the fact

def latest_payment_method(payments: DataFrame) -> DataFrame:
    """Per sale: the method label of its latest payment (then the highest payment id).

    ``max(struct)`` per sale combines map-side, so a sale with many payment tries
    never gathers in one task.
    """
    latest = latest_per_key(
        payments.filter(F.col("sale_id").isNotNull()).select("sale_id", "payment_date", "payment_id", "method"),
        ["sale_id"], ["payment_date", "payment_id"],
    )
    return latest.select("sale_id", F.when(~is_blank(method_label("method")), method_label("method")).alias("method"))


def unkeyed_facts(t: dict[str, DataFrame], dims: dict[str, DataFrame], model: str = STAR) -> DataFrame:
    """Fact rows with dimension keys but no ``sale_key`` yet.

    Inner joins to the customer and product dimensions drop sales of unknown
    clients or products; payment method and region are left lookups (null when
    unpaid, blank or unknown).
    """
    sales = t["store_sales"].filter(F.col("sale_id").isNotNull() & F.col("sale_date_time").isNotNull())
    customers = dims["dim_customer"].select("client_id", "customer_key")
    products = dims["dim_product"].select("product_id", "product_key")
    methods = latest_payment_method(t["payment_records"]).join(
        dims["dim_payment_method"], "method", "left").select("sale_id", "payment_method_key")
    regions = dims["dim_region"].select("region_id", "region_key")
    joined = (join_clients(sales, customers).join(products, "product_id")
              .join(methods, "sale_id", "left").join(regions, "region_id", "left"))
    ts = F.col("sale_date_time")
    date_key = date_key_int(ts) if model == STAR else ts.cast("date")
    time_key = time_key_int(ts) if model == STAR else time_text(ts)
    return joined.select(
        "sale_id", date_key.alias("date_key"), time_key.alias("time_key"), "product_key", "customer_key",
        "quantity", "total_amount", "payment_method_key", "region_key",
    )


def key_facts(facts: DataFrame, after: int = 0) -> DataFrame:
    """Give facts a ``sale_key`` in ``sale_id`` order, numbered from ``after`` + 1."""
    return number_rows(facts, "sale_id", "sale_key", start=after + 1).select(*OLAP_COLUMNS["fact_sales"])


def unseen_sales(t: dict[str, DataFrame], facts: DataFrame, out: TableStore) -> dict[str, DataFrame]:
    """``t`` with only the sales that have no fact yet, and only the payments of those sales."""
    sales = out.write("new_sales", t["store_sales"].join(facts.select("sale_id"), "sale_id", "left_anti"))
    payments = t["payment_records"].join(sales.select("sale_id"), "sale_id", "left_semi")
    return t | {"store_sales": sales, "payment_records": payments}


# --------------------------------------------------------------------------- dimension queries

def _dims_input(spark: SparkSession, base: str | Store) -> dict[str, DataFrame]:
    return typed_store(store_of(spark, base))


def dim_date_star(spark: SparkSession, base: str | Store) -> DataFrame:
    """STAR date dimension over observed dates."""
    return build_dim_date(_dims_input(spark, base), STAR)


def dim_time_star(spark: SparkSession, base: str | Store) -> DataFrame:
    """STAR time dimension over observed times of day."""
    return build_dim_time(_dims_input(spark, base), STAR)


def dim_date_olap(spark: SparkSession, base: str | Store) -> DataFrame:
    """OLAP date dimension: native date key, small-integer parts."""
    return build_dim_date(_dims_input(spark, base), OLAP)


def dim_time_olap(spark: SparkSession, base: str | Store) -> DataFrame:
    """OLAP time dimension: ``HH:mm:ss`` key, small-integer parts."""
    return build_dim_time(_dims_input(spark, base), OLAP)


def dim_customer(spark: SparkSession, base: str | Store) -> DataFrame:
    """Customer dimension keyed by client id."""
    return build_dim_customer(store_of(spark, base).shop_customers)


def dim_product(spark: SparkSession, base: str | Store) -> DataFrame:
    """Product dimension keyed by product id, with category names."""
    t = _dims_input(spark, base)
    return build_dim_product(t["catalog_products"], t["product_categories"])


def dim_payment_method(spark: SparkSession, base: str | Store) -> DataFrame:
    """Payment method dimension over normalised labels."""
    return build_dim_payment_method(store_of(spark, base).payment_records)


def dim_region(spark: SparkSession, base: str | Store) -> DataFrame:
    """Region dimension keyed by region id (type 1)."""
    return build_dim_region(store_of(spark, base).sales_regions)


# --------------------------------------------------------------------------- loads

def dimension_builders(t: dict[str, DataFrame], model: str, existing: dict[str, DataFrame] | None = None) -> dict:
    """One function per dimension that builds its next state (built lazily, so in parallel)."""
    existing = existing or {}

    def calendar(name, build, key):
        def run():
            df = build(t, model)
            return insert_if_absent(existing[name], df, key) if name in existing else df
        return run

    return {
        "dim_date": calendar("dim_date", build_dim_date, "date_key"),
        "dim_time": calendar("dim_time", build_dim_time, "time_key"),
        "dim_product": lambda: build_dim_product(t["catalog_products"], t["product_categories"],
                                                 existing.get("dim_product")),
        "dim_customer": lambda: build_dim_customer(t["shop_customers"], existing.get("dim_customer")),
        "dim_payment_method": lambda: build_dim_payment_method(t["payment_records"], existing.get("dim_payment_method")),
        "dim_region": lambda: build_dim_region(t["sales_regions"], existing.get("dim_region")),
    }


def build_dimensions(t: dict[str, DataFrame], model: str, existing: dict[str, DataFrame] | None = None
                     ) -> dict[str, DataFrame]:
    return {name: build() for name, build in dimension_builders(t, model, existing).items()}


def olap_keys(fact: DataFrame) -> DataFrame:
    """A STAR fact with the date and time keys of the OLAP model."""
    return fact.withColumn("date_key", decode_date_key("date_key")).withColumn("time_key", decode_time_key("time_key"))


def load_olap_beside(star: dict[str, DataFrame], t: dict[str, DataFrame], out: TableStore) -> dict[str, DataFrame]:
    """Write the OLAP model of the tables that ``star`` was just built from; return the written tables.

    The models differ in their calendar keys only, so members and facts are neither joined nor
    numbered a second time.
    """
    calendar = {name: build for name, build in dimension_builders(t, OLAP).items() if name in ("dim_date", "dim_time")}
    written = out.write_all({name: calendar.get(name, star[name]) for name in DIMENSIONS})
    written["fact_sales"] = out.write("fact_sales", olap_keys(star["fact_sales"]).sortWithinPartitions("date_key", "product_key"))
    return written


def load_model(t: dict[str, DataFrame], model: str, out: TableStore,
               existing: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Write the six dimensions, then the fact, into ``out``; return the written tables.

    With ``existing`` tables the load is insert-only: known members and sales keep
    their rows and keys, new ones continue after the largest key. ``out`` then gets
    only the new facts; the returned fact table holds the existing ones too.
    """
    existing = existing or {}
    known = existing.get("fact_sales")
    written = out.write_all(dimension_builders(t, model, existing))
    after = 0
    if known is not None:
        t = unseen_sales(t, known, out)
        after = known.agg(F.max("sale_key")).first()[0] or 0
    staged = out.write("fact_sales_unkeyed", unkeyed_facts(t, written, model))
    # Sorted by date, then product, inside each file: Parquet min/max statistics then
    # let date-range and product filters skip most row groups.
    new = out.write("fact_sales", key_facts(staged, after).sortWithinPartitions("date_key", "product_key"))
    written["fact_sales"] = new if known is None else known.unionByName(new)
    return written


def checked_load(warehouse: Warehouse, t: dict[str, DataFrame], model: str, existing: dict[str, DataFrame] | None = None,
                 star: dict[str, DataFrame] | None = None) -> TableStore:
    """Write a model's tables into a new load and check them, without publishing it.

    A load with empty tables only, or with a fact whose key no dimension has, raises
    ``ValidationError``. Customers whose erasure was asked for get no name. ``star`` has the
    tables of a STAR load of the same ``t``, if there is one for the OLAP model to follow.
    """
    out = warehouse.new_load(model)
    t = t | {"shop_customers": apply_erasures(warehouse, t["shop_customers"])}
    tables = load_olap_beside(star, t, out) if star else load_model(t, model, out, existing)
    raise_on_failure(out.write("load_checks", written_checks(tables)))
    return out


def load_warehouse(warehouse: Warehouse, t: dict[str, DataFrame], model: str, increment: bool = False) -> dict[str, DataFrame]:
    """Load a model into a warehouse and publish it if its checks pass; return the published tables.

    An increment adds what is new to the published model. Otherwise the model is rebuilt.
    A load that fails its checks leaves the published model as it was.
    """
    existing = warehouse.tables(model) if increment else {}
    out = checked_load(warehouse, t, model, existing)
    warehouse.publish(model, out, [*DIMENSIONS, "fact_sales"], added=["fact_sales"] if existing else [])
    return warehouse.tables(model)


def loaded_store(spark: SparkSession, tables: dict[str, DataFrame], model: str) -> Store:
    """A loaded model in the shape of the store, so that every sales report can read the warehouse.

    It has ``store_sales``, ``shop_customers``, ``catalog_products``, ``product_categories``
    and ``sales_regions``, with the labels as the dimensions hold them.
    """
    fact, customers, products, regions = (tables[n] for n in ("fact_sales", "dim_customer", "dim_product", "dim_region"))
    day, time = (decode_date_key("date_key"), decode_time_key("time_key")) if model == STAR else (F.col("date_key"), F.col("time_key"))
    moment = F.concat_ws(" ", day.cast("string"), time).cast("timestamp_ntz")
    sales = (fact.join(customers.select("customer_key", "client_id"), "customer_key")
             .join(products.select("product_key", "product_id"), "product_key")
             .join(regions.select("region_key", "region_id"), "region_key", "left")
             .select("sale_id", "client_id", "product_id", moment.alias("sale_date_time"), "quantity", "total_amount", "region_id"))
    return Store(spark, "", {
        "store_sales": sales,
        "shop_customers": customers.select("client_id", F.col("full_name").alias("first_name"), F.lit("").alias("last_name"), "email",
                                           F.col("signup_date").cast("timestamp_ntz").alias("created_at")),
        "catalog_products": products.select("product_id", F.col("product_name").alias("name"), "category_id", "price"),
        "product_categories": products.select("category_id", F.col("category_name").alias("name")).dropna().distinct(),
        "sales_regions": regions.select("region_id", "region_name", "region_code"),
    })


def facts_without(fact: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """``count``: the facts whose key is null or not among ``members``. Facts are counted per key before they are moved."""
    per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("facts"))
    return per_key.join(members.select(key), key, "left_anti").agg(F.coalesce(F.sum("facts"), F.lit(0)).alias("count"))


def model_checks(tables: dict[str, DataFrame], model: str) -> DataFrame:
    """Row counts of the written tables and facts with unknown date, time, customer or product."""
    fact = tables["fact_sales"]
    counts = [
        df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(f"rows_{n}").alias("check"), "count")
        for n, df in tables.items()
    ]
    lookups = [("date", "dim_date", "date_key"), ("customer", "dim_customer", "customer_key"),
               ("product", "dim_product", "product_key")]
    if model == OLAP:
        lookups.append(("time", "dim_time", "time_key"))
    orphans = [
        facts_without(fact, tables[dim], key).select(F.lit(f"facts_unknown_{what}").alias("check"), "count")
        for what, dim, key in lookups
    ]
    report = reduce(DataFrame.unionByName, counts + orphans)
    return report.withColumn("passed", ~F.col("check").startswith("facts_unknown_") | (F.col("count") == 0))


def model_kpis(tables: dict[str, DataFrame], model: str) -> DataFrame:
    """Headline figures of a loaded model: revenue, basket, distinct customers and
    products, and the date and time ranges its facts cover (one row)."""
    # Ranges are taken of numbers and dates: text would make Spark sort the facts instead of hashing them.
    fact = tables["fact_sales"].withColumn(
        "_time", F.col("time_key") if model == STAR else F.replace("time_key", F.lit(":"), F.lit("")).cast("int"))
    day = (lambda key: decode_date_key(key).cast("string")) if model == STAR else (lambda key: key.cast("string"))
    time = lambda key: F.when(key.isNotNull(), decode_time_key(key))
    return fact.agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.coalesce(F.sum("total_amount").cast("double") / F.count(F.lit(1)), F.lit(0.0)).alias("basket"),
        F.countDistinct("customer_key").alias("customers"),
        F.countDistinct("product_key").alias("products"),
        F.concat_ws(" - ", day(F.min("date_key")), day(F.max("date_key"))).alias("date_range"),
        F.concat_ws(" - ", time(F.min("_time")), time(F.max("_time"))).alias("time_range"),
    )


def _daily_load(spark: SparkSession, base: str | Store, model: str) -> dict[str, DataFrame]:
    store = store_of(spark, base)
    out = TableStore(spark, run_folder(spark, f"{model}-daily"))
    t = stage_typed(typed_from_raw(raw_layer(store)), out)
    if model == OLAP:
        t["store_sales"] = drop_blank(t["store_sales"], ["sale_id", "client_id", "product_id", "sale_date_time"])
    tables = load_model(t, model, out)
    out.write_all({"load_checks": model_checks(tables, model), "kpis": model_kpis(tables, model)})
    return tables


def star_load_checks(spark: SparkSession, base: str | Store) -> DataFrame:
    """Load the STAR model and report on the tables as written.

    One row per table with its number of rows, and one per key of the fact with the number
    of facts whose key is null or unknown to its dimension. ``passed`` is false for tables
    if all are empty, and for a key if there is any such fact.
    """
    return written_checks(_daily_load(spark, base, STAR))


def written_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """The report of :func:`star_load_checks` on given STAR tables."""
    counts = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(name).alias("check"), "count") for name, df in tables.items()])
    loaded = with_scalars(counts, counts.agg(F.sum("count").alias("_all"))).select(
        "check", "count", (F.col("_all") > 0).alias("passed"))
    unknown = [
        facts_without(tables["fact_sales"], tables[f"dim_{key}"], f"{key}_key").select(
            F.lit(f"Facts-{key.capitalize()}").alias("check"), "count", (F.col("count") == 0).alias("passed"))
        for key in ("date", "time", "customer", "product")
    ]
    return reduce(DataFrame.unionByName, [loaded, *unknown])


def raw_to_star_daily(spark: SparkSession, base: str | Store) -> DataFrame:
    """Daily STAR rebuild from the RAW text layer: dimensions, region, then the fact.

    The run also writes ``load_checks`` (row counts, facts with unknown keys) and
    ``kpis`` (headline figures of the loaded fact).
    """
    return _daily_load(spark, base, STAR)["fact_sales"]


def raw_to_olap_daily(spark: SparkSession, base: str | Store) -> DataFrame:
    """Daily OLAP rebuild from the RAW text layer with native date and time keys."""
    return _daily_load(spark, base, OLAP)["fact_sales"]


def incremental_star_load(spark: SparkSession, first: dict[str, DataFrame], increment: dict[str, DataFrame]
                          ) -> dict[str, DataFrame]:
    """Insert-only STAR loads: ``first``, then ``increment`` on top of it.

    Known members and sales are never updated; new ones continue after the
    largest key, so a repeated increment adds nothing.
    """
    warehouse = Warehouse(spark, run_folder(spark, "star-warehouse"))
    load_warehouse(warehouse, first, STAR)
    return load_warehouse(warehouse, increment, STAR, increment=True)


def star_to_olap(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Copy STAR tables into the OLAP shape, dimensions first, keeping surrogate keys.

    Exact duplicate rows are dropped, facts without ``sale_id`` too; integer date
    keys become dates (null when not a real date) and integer time keys become
    ``HH:mm:ss`` (midnight when null or invalid).
    """
    out = {}
    for name in DIMENSIONS + ["fact_sales"]:
        df = dedupe_rows(star[name], ("sale_id",) if name == "fact_sales" else ())
        if name in ("dim_date", "fact_sales"):
            df = df.withColumn("date_key", decode_date_key("date_key"))
        if name in ("dim_time", "fact_sales"):
            df = df.withColumn("time_key", decode_time_key("time_key"))
        if name in ("dim_date", "dim_time"):
            for part in ("day", "month", "quarter", "year", "hour", "minute", "second"):
                if part in df.columns:
                    df = df.withColumn(part, F.col(part).cast("smallint"))
        out[name] = df.select(*OLAP_COLUMNS[name])
    return out


def copy_star_to_olap(spark: SparkSession, star: dict[str, DataFrame],
                      olap_existing: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Write the OLAP copy of ``star``; insert-only on keys, so a second run changes nothing."""
    converted = star_to_olap(star)
    out = TableStore(spark, run_folder(spark, "olap-copy"))
    keys = {"dim_date": "date_key", "dim_time": "time_key", "dim_product": "product_id",
            "dim_customer": "client_id", "dim_payment_method": "method", "dim_region": "region_id",
            "fact_sales": "sale_id"}
    written = {}
    for name in DIMENSIONS + ["fact_sales"]:
        df = converted[name]
        if olap_existing and name in olap_existing:
            df = insert_if_absent(olap_existing[name], df, keys[name])
        written[name] = out.write(name, df)
    return written


def star_to_olap_copy(spark: SparkSession, base: str | Store) -> DataFrame:
    """STAR as the daily load builds it, copied into the OLAP model; returns the OLAP fact."""
    store = store_of(spark, base)
    star_out = TableStore(spark, run_folder(spark, "star-daily"))
    star = load_model(stage_typed(typed_from_raw(raw_layer(store)), star_out), STAR, star_out)
    return copy_star_to_olap(spark, star)["fact_sales"]


# --------------------------------------------------------------------------- DuckDB statements

_MOMENTS_SQL = """WITH m AS (
    SELECT sale_date_time AS ts FROM store_sales UNION ALL SELECT created_at FROM shop_customers
    UNION ALL SELECT payment_date FROM payment_records UNION ALL SELECT updated_at FROM stock_levels)"""

DIM_DATE_STAR_SQL = _MOMENTS_SQL + """, d AS (SELECT DISTINCT ts::DATE AS d FROM m WHERE ts IS NOT NULL)
SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INTEGER AS date_key, day(d)::INTEGER AS day,
       month(d)::INTEGER AS month, quarter(d)::INTEGER AS quarter, year(d)::INTEGER AS year,
       dayname(d) AS day_of_week, isodow(d)::INTEGER AS day_of_week_num FROM d"""

DIM_DATE_OLAP_SQL = _MOMENTS_SQL + """, d AS (SELECT DISTINCT ts::DATE AS d FROM m WHERE ts IS NOT NULL)
SELECT d AS date_key, day(d)::SMALLINT AS day, month(d)::SMALLINT AS month, quarter(d)::SMALLINT AS quarter,
       year(d)::SMALLINT AS year, dayname(d) AS day_of_week FROM d"""

DIM_TIME_STAR_SQL = _MOMENTS_SQL + """, t AS (SELECT DISTINCT hour(ts) AS h, minute(ts) AS mi, second(ts) AS s
    FROM m WHERE ts IS NOT NULL)
SELECT (h * 10000 + mi * 100 + s)::INTEGER AS time_key, h::INTEGER AS hour, mi::INTEGER AS minute,
       s::INTEGER AS second, CASE WHEN h < 12 THEN 'AM' ELSE 'PM' END AS am_pm FROM t"""

DIM_TIME_OLAP_SQL = _MOMENTS_SQL + """, t AS (SELECT DISTINCT hour(ts) AS h, minute(ts) AS mi, second(ts) AS s
    FROM m WHERE ts IS NOT NULL)
SELECT lpad(h::VARCHAR, 2, '0') || ':' || lpad(mi::VARCHAR, 2, '0') || ':' || lpad(s::VARCHAR, 2, '0') AS time_key,
       h::SMALLINT AS hour, mi::SMALLINT AS minute, s::SMALLINT AS second,
       CASE WHEN h < 12 THEN 'AM' ELSE 'PM' END AS am_pm FROM t"""

DIM_CUSTOMER_SQL = """
SELECT row_number() OVER (ORDER BY client_id)::BIGINT AS customer_key, client_id,
       upper(trim(first_name)) || ' ' || upper(trim(last_name)) AS full_name, upper(trim(email)) AS email,
       created_at::DATE AS signup_date
FROM shop_customers"""

DIM_PRODUCT_SQL = """
SELECT row_number() OVER (ORDER BY p.product_id)::BIGINT AS product_key, p.product_id,
       upper(trim(p.name)) AS product_name, p.category_id, upper(trim(c.name)) AS category_name, p.price
FROM catalog_products p LEFT JOIN product_categories c
  ON trim(p.category_id::VARCHAR) = trim(c.category_id::VARCHAR)"""

DIM_PAYMENT_METHOD_SQL = """
SELECT row_number() OVER (ORDER BY method)::BIGINT AS payment_method_key, method
FROM (SELECT DISTINCT upper(trim(method)) AS method FROM payment_records WHERE trim(method) <> '')"""

DIM_REGION_SQL = """
SELECT row_number() OVER (ORDER BY region_id)::BIGINT AS region_key, region_id,
       upper(region_name) AS region_name, upper(region_code) AS region_code
FROM sales_regions"""


def _fact_sql(date_key: str, time_key: str, sale_order: str = "f.sale_id") -> str:
    return f"""
WITH f AS (
    SELECT s.* FROM store_sales s
    WHERE s.client_id IN (SELECT client_id FROM shop_customers)
      AND s.product_id IN (SELECT product_id FROM catalog_products)),
dp AS ({DIM_PRODUCT_SQL}),
dc AS ({DIM_CUSTOMER_SQL}),
dm AS ({DIM_PAYMENT_METHOD_SQL}),
dr AS ({DIM_REGION_SQL}),
pay AS (
    SELECT sale_id, upper(trim(method)) AS method,
           row_number() OVER (PARTITION BY sale_id ORDER BY payment_date DESC, payment_id DESC) AS rn
    FROM payment_records)
SELECT row_number() OVER (ORDER BY {sale_order})::BIGINT AS sale_key, f.sale_id,
       {date_key} AS date_key, {time_key} AS time_key, dp.product_key, dc.customer_key, f.quantity, f.total_amount,
       dm.payment_method_key, dr.region_key
FROM f JOIN dp ON f.product_id = dp.product_id JOIN dc ON f.client_id = dc.client_id
LEFT JOIN pay ON pay.sale_id = f.sale_id AND pay.rn = 1
LEFT JOIN dm ON dm.method = pay.method
LEFT JOIN dr ON dr.region_id = f.region_id"""


RAW_TO_STAR_DAILY_SQL = _fact_sql(
    "(year(f.sale_date_time) * 10000 + month(f.sale_date_time) * 100 + day(f.sale_date_time))::INTEGER",
    "(hour(f.sale_date_time) * 10000 + minute(f.sale_date_time) * 100 + second(f.sale_date_time))::INTEGER",
)
RAW_TO_OLAP_DAILY_SQL = _fact_sql("f.sale_date_time::DATE", "strftime(f.sale_date_time, '%H:%M:%S')")
STAR_TO_OLAP_COPY_SQL = RAW_TO_OLAP_DAILY_SQL
#: The increment continues the first load's keys: sales before 2025 first, then the rest.
RAW_TO_STAR_INCREMENTAL_SQL = _fact_sql(
    "(year(f.sale_date_time) * 10000 + month(f.sale_date_time) * 100 + day(f.sale_date_time))::INTEGER",
    "(hour(f.sale_date_time) * 10000 + minute(f.sale_date_time) * 100 + second(f.sale_date_time))::INTEGER",
    "(f.sale_date_time >= TIMESTAMP '2025-01-01'), f.sale_id",
)
