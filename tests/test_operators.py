"""Table operators on small rows built here, including nulls, ties and a hot key."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillhouse.operators import keys as K
from tillhouse.operators import merge as MG


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_number_rows_equals_global_row_number(spark, partitions):
    rng = random.Random(partitions)
    ids = rng.sample(range(-10_000, 10_000_000), 500)
    df = spark.createDataFrame([(i, i % 7) for i in ids], "k bigint, v int").repartition(partitions)
    got = {r.k: r.n for r in K.number_rows(df, "k", "n", buckets=5).collect()}
    want = {r.k: r.n for r in df.withColumn("n", F.row_number().over(Window.orderBy("k"))).collect()}
    assert got == want


def test_rank_with_ties_nulls_and_a_hot_value(spark):
    rng = random.Random(7)
    # A third of the rows share one value; a few rows have no value.
    values = [100] * 300 + [rng.randint(0, 1000) for _ in range(590)] + [None] * 10
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.r for r in K.number_rows(df, "v", "r", descending=True, ties="rank", buckets=6).collect()}
    want = {r.id: r.r for r in df.withColumn(
        "r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last()))).collect()}
    assert got == want


def test_surrogate_keys_continue_after_existing(spark):
    existing = spark.createDataFrame([(10, 1), (20, 2), (30, 3)], "nk bigint, key bigint")
    incoming = spark.createDataFrame([(5,), (20,), (25,), (40,)], "nk bigint")
    got = sorted(tuple(r) for r in K.assign_surrogate_keys(incoming, "nk", "key", existing).collect())
    assert got == [(5, 4), (25, 5), (40, 6)]


def test_latest_per_key_with_a_hot_key(spark):
    rows = [(1, i, f"v{i}") for i in range(300)] + [(k, i, f"w{k}-{i}") for k in range(2, 50) for i in range(3)]
    df = spark.createDataFrame(rows, "k int, o int, val string")
    got = {r.k: (r.o, r.val) for r in MG.latest_per_key(df, ["k"], ["o"]).collect()}
    want = pd.DataFrame(rows, columns=["k", "o", "val"]).sort_values("o").groupby("k").last()
    assert got == {k: (int(r.o), r.val) for k, r in want.iterrows()}


def test_upsert_last_row_wins_and_preserves(spark):
    target = spark.createDataFrame([(1, "a", 100), (2, "b", 200), (3, "c", 300)], "id int, v string, sk int")
    incoming = spark.createDataFrame(
        [(2, "b1", None, 1), (2, "b2", None, 2), (4, "d", 400, 1)], "id int, v string, sk int, seq int")
    merged = MG.upsert(target, incoming.select("id", "v", "sk"), "id", [F.col("v")], preserve=["sk"])
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "a", 100), (2, "b2", 200), (3, "c", 300), (4, "d", 400)]
    assert merged.columns == target.columns


def test_insert_if_absent_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a")], "id int, v string")
    incoming = spark.createDataFrame([(1, "z"), (2, "b"), (2, "b")], "id int, v string")
    once = MG.insert_if_absent(target, incoming, "id")
    twice = MG.insert_if_absent(once, incoming, "id")
    assert sorted(tuple(r) for r in once.collect()) == [(1, "a"), (2, "b")]
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_small_schema_operators(spark):
    df = spark.createDataFrame([(1, None, " x "), (2, 5, "  "), (2, 5, "  "), (None, 7, "y")],
                               "sale_id int, region_id int, label string")
    assert MG.add_column(df, "region_id", "int").columns == df.columns
    assert "extra" in MG.add_column(df, "extra", "int", 3).columns
    filled = MG.backfill_from_mapping(df, "sale_id", "region_id", None, 1)
    assert [r.region_id for r in filled.orderBy("sale_id", "region_id").collect()] == [7, 1, 5, 5]
    assert MG.drop_blank(df, ["label"]).count() == 2
    assert MG.dedupe_rows(df).count() == 2
    relabelled = MG.relabel_members(df, "sale_id", spark.createDataFrame([(2, "two"), (9, "nine")],
                                                                         "sale_id int, label string"))
    assert sorted(r.label for r in relabelled.collect()) == [" x ", "two", "two", "y"]
    aligned = MG.align_to_schema(df, spark.createDataFrame([], "label string, other bigint").schema)
    assert aligned.columns == ["label", "other"]


def test_running_max_before_equals_window(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 10_000)) for i in rng.sample(range(100_000), 700)]
    df = spark.createDataFrame(rows, "k int, v int").repartition(4)
    got = {r.k: r.m for r in K.running_max_before(df, "k", "v", "m", buckets=6).collect()}
    w = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    want = {r.k: r.m for r in df.withColumn("m", F.max("v").over(w)).collect()}
    assert got == want


def test_upsert_preserves_a_known_null(spark):
    target = spark.createDataFrame([(1, "a", None)], "id int, v string, sk int")
    incoming = spark.createDataFrame([(1, "b", 7), (2, "c", 8)], "id int, v string, sk int")
    merged = MG.upsert(target, incoming, "id", [F.col("v")], preserve=["sk"])
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "b", None), (2, "c", 8)]


def test_many_buckets_are_even(spark):
    keyed = K._with_bucket(spark.range(200_000).toDF("k"), "k", 500, False)
    assert keyed.groupBy("_bucket").count().agg(F.max("count")).first()[0] <= 2 * 200_000 / 500


def test_text_keys_number_in_order_over_several_buckets(spark):
    rng = random.Random(3)
    words = sorted({"".join(rng.choices("abéz ", k=rng.randint(0, 9))) for _ in range(400)})
    df = spark.createDataFrame([(w,) for w in rng.sample(words, len(words))], "k string")
    got = {r.k: r.n for r in K.number_rows(df, "k", "n", buckets=7).collect()}
    assert got == {w: i for i, w in enumerate(sorted(words, key=lambda w: w.encode()), 1)}
    assert K._with_bucket(df, "k", 7, False).select("_bucket").distinct().count() > 3


def test_backfill_takes_the_mapped_value_or_the_default(spark):
    rows = spark.createDataFrame([(1, None), (2, 9), (3, None)], "sale_id int, region_id int")
    mapping = spark.createDataFrame([(1, 4), (2, 5)], "sale_id int, region_id int")
    got = MG.backfill_from_mapping(rows, "sale_id", "region_id", mapping, 1)
    assert got.columns == rows.columns and sorted(map(tuple, got.collect())) == [(1, 4), (2, 5), (3, 1)]
    assert sorted(map(tuple, MG.backfill_from_mapping(rows, "sale_id", "region_id", None, 1).collect())) == [(1, 1), (2, 9), (3, 1)]
