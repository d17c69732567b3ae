"""Erasure of customers: no stored file keeps a name, figures stay, later loads don't bring names back."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tillhouse.plans import model as M
from tillhouse.plans.erasure import CUSTOMERS, customers_with_sales, erase_customers
from tillhouse.plans.nightly import RAW, load_layers
from tillhouse.session import run_folder
from tillhouse.sources.store import Store
from tillhouse.sources.tables import SnapshotStore
from tillhouse.sources.warehouse import Warehouse


def stored_texts(root: str) -> set[str]:
    """Every text in every Parquet file under a folder, in upper case."""
    found = set()
    for file in Path(root).rglob("*.parquet"):
        table = pq.ParquetFile(file).read()
        for column in table.columns:
            if str(column.type) == "string":
                found.update(v.upper() for v in column.to_pylist() if v)
    return found


def test_no_version_keeps_an_erased_name(spark, sf_small):
    root = run_folder(spark, "erasure")
    warehouse, snapshots = Warehouse(spark, f"{root}/warehouse"), SnapshotStore(spark, f"{root}/snapshots")
    store = Store(spark, sf_small)
    # Made-up customers: 17 and 18 are namesakes, and only 17 asks.
    people = store.shop_customers.withColumn("last_name", F.when(F.col("client_id").isin(17, 18), "Samename").otherwise(F.concat("last_name", F.col("client_id").cast("string"))))
    store = store.with_table(CUSTOMERS, people)
    local = root.removeprefix("file:")
    assert erase_customers(warehouse, snapshots, people.limit(0)) == []
    for _ in range(2):
        snapshots.take(people, CUSTOMERS)
        load_layers(spark, store, warehouse, warehouse.new_load(RAW))
    figures = ["customer_key", "client_id", "signup_date", "sales", "revenue"]
    before = {m: sorted(map(tuple, customers_with_sales(warehouse.tables(m)).select(figures).collect())) for m in (M.STAR, M.OLAP)}

    asked = people.filter("client_id % 10 = 7")
    secret = {r["email"].strip().upper() for r in asked.collect()}
    assert secret <= stored_texts(local)
    # Another run can't remove what this one wrote, so it says what is left.
    left = erase_customers(Warehouse(spark, warehouse.root), SnapshotStore(spark, snapshots.root), asked)
    assert len(left) == 2 * 4 + 2 and secret & stored_texts(local)
    assert erase_customers(warehouse, snapshots, asked) == []
    assert not secret & stored_texts(local) and len(snapshots.kept(CUSTOMERS)) == 2

    versions = [warehouse._latest(m) for m in warehouse.models()]
    assert erase_customers(warehouse, snapshots, asked.union(asked)) == []
    assert [warehouse._latest(m) for m in warehouse.models()] == versions

    load_layers(spark, store, warehouse, warehouse.new_load(RAW))
    M.load_warehouse(warehouse, M.typed_store(store), M.STAR, increment=True)
    assert not secret & stored_texts(local)
    for model in (M.STAR, M.OLAP):
        got = customers_with_sales(warehouse.tables(model))
        assert sorted(map(tuple, got.select(figures).collect())) == before[model]
        names = {r["client_id"]: (r["full_name"], r["email"]) for r in got.collect()}
        assert names[17] == (None, None) and names[18][0].endswith(" SAMENAME")
        assert {i for i, (name, email) in names.items() if name is None and email is None} == {i for i in names if i % 10 == 7}
