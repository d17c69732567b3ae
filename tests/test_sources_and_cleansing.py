"""Sinks and sources round trips, layer initialisation, and column cleansing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillhouse.operators.cleanse import CleansingError, normalize_amounts, normalize_fields, normalize_timestamps
from tillhouse.session import run_folder
from tillhouse.sources import csv_files
from tillhouse.sources.csv_files import MissingColumnsError, export_csv, read_csv_checked
from tillhouse.sources.raw import stage_as_text
from tillhouse.sources.tables import TableStore, append_table, init_layer, replace_table


def test_export_then_checked_read(spark):
    folder = run_folder(spark, "csv")
    # A payment made up for the test.
    rows = spark.createDataFrame(
        [(1, dt.datetime(2025, 4, 1, 9, 45), Decimal("39.98"), "extra")],
        "payment_id bigint, payment_date timestamp_ntz, amount decimal(10,2), note string")
    export_csv(rows, folder)
    back = read_csv_checked(spark, folder, ["payment_id", "payment_date", "amount"])
    assert [tuple(r) for r in back.collect()] == [("1", "2025-04-01T09:45:00", "39.98", "extra")]
    with pytest.raises(MissingColumnsError):
        read_csv_checked(spark, folder, ["payment_id", "status"])


def test_replace_append_and_init(spark):
    root = run_folder(spark, "tables")
    first = replace_table(spark, spark.range(3), root, "t")
    second = replace_table(spark, spark.range(5), root, "t")
    assert first.count() == 3 and second.count() == 5
    append_table(spark.range(2), f"{root}/appended")
    append_table(spark.range(2), f"{root}/appended")
    assert spark.read.parquet(f"{root}/appended").count() == 4
    out = TableStore(spark, f"{root}/layer")
    tables = init_layer(out, {"dim_a": "k bigint", "fact_b": "k bigint, v int"})
    assert all(df.count() == 0 for df in tables.values())
    out.write("dim_a", spark.range(4).withColumnRenamed("id", "k"))
    again = init_layer(out, {"dim_a": "k bigint", "fact_b": "k bigint, v int"})
    assert again["dim_a"].count() == 4
    assert init_layer(out, {"dim_a": "k bigint"}, reset=True)["dim_a"].count() == 0


def test_cleansing_raise_and_reject(spark):
    # Dirty values made up for the test.
    df = spark.createDataFrame([
        ("1", "26/03/2023 02:30", "12,50", " paypal "),
        ("2", "31/02/2023", "1.234,56", "Card"),
        (" 7 ", "", "n/a", None),
        ("x", "2023-01-05T10:11:12.5", "-5,00", "cash"),
    ], "id string, ts string, amount string, method string")
    with pytest.raises(CleansingError):
        normalize_timestamps(df, ["ts"])
    kept, rejected = normalize_timestamps(df, ["ts"], on_error="reject")
    assert kept.count() + rejected.count() == df.count()
    assert [r.reason for r in rejected.collect()] == ["ts"]
    kept, rejected = normalize_amounts(df, ["amount"], on_error="reject")
    assert sorted(r.amount for r in kept.collect() if r.amount is not None) == [Decimal("-5.00"), Decimal("12.50")]
    assert sorted(r.id for r in rejected.collect()) == [" 7 ", "2"]
    kept, rejected = normalize_fields(df, text_cols=["method"], int_cols=["id"], on_error="reject")
    assert sorted(r.id for r in kept.collect()) == [1, 2, 7]
    assert [r.reason for r in rejected.collect()] == ["id"]
    assert kept.filter(F.col("method") == "PAYPAL").count() == 1


def test_line_numbers_are_exact_when_files_split(spark, tmp_path):
    from tillhouse.sources.csv_files import load_csv_raw

    folder = tmp_path / "files"
    # Files made up for the test: every fifth label is a quoted empty field.
    folder.mkdir()
    for name, n in (("a.csv", 400), ("b.csv", 3)):
        lines = ["id,label"] + [f"{i}," + ('""' if i % 5 == 0 else f"x{i}") for i in range(2, n + 2)]
        (folder / name).write_text("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        rows = load_csv_raw(spark, str(folder), ["id", "label"]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == 403
    assert all(int(r.id) == r.line_no for r in rows)
    assert all((r.label == "") == (r.line_no % 5 == 0) for r in rows)
    assert {r.feed_file for r in rows} == {"a.csv", "b.csv"}


def test_quotes_commas_and_backslashes_survive_a_csv_load(spark, tmp_path):
    values = ['say "hi"', 'x "q", y', "back\\slash", "", None, "plain"]
    rows = spark.createDataFrame([("f1", i + 2, v, "end") for i, v in enumerate(values)], "feed_file string, line_no int, a string, b string")
    csv_files.write_feed_files(rows, f"{tmp_path}/feed", ["a", "b"])
    got = csv_files.load_csv_raw(spark, f"{tmp_path}/feed", ["a", "b"]).orderBy("line_no").collect()
    assert [(r.a, r.b) for r in got] == [(v, "end") for v in values]


def test_raw_text_has_whole_seconds(spark):
    df = spark.sql("SELECT timestamp_ntz'2024-05-06 10:00:00.123' AS t")
    assert stage_as_text(df).first().t == "2024-05-06 10:00:00"
