"""Payment-feed jobs against DuckDB statements, and the feed parsers on edge cases."""

from __future__ import annotations

from decimal import Decimal
import datetime as dt

import pytest
from tillhouse.functions.parsing import clean_amount, parse_amount, parse_timestamp


# Amount texts made up for the test, dirty on purpose.
AMOUNTS = [
    ("3,998", Decimal("4.00"), Decimal("4.00")),
    ("1,500", Decimal("1.50"), Decimal("1.50")),
    ("9 998", Decimal("9998.00"), Decimal("9998.00")),
    ("-5,00", Decimal("5.00"), Decimal("-5.00")),
    ("1.234,56", None, None),
    ("12,50 €", Decimal("12.50"), None),
    ("12,50 ", Decimal("12.50"), None),
    ("n/a", None, None),
    ("", None, None),
    (None, None, None),
    ("99999999,995", None, None),
    ("49.90", Decimal("49.90"), Decimal("49.90")),
]


def test_amount_parsers(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in AMOUNTS], "a string")
    got = df.select(clean_amount("a"), parse_amount("a")).collect()
    assert [tuple(r) for r in got] == [(c, p) for _, c, p in AMOUNTS]


# Date texts made up for the test, including impossible ones.
STAMPS = [
    ("26/03/2023 02:30", dt.datetime(2023, 3, 26, 2, 30)),
    ("2023-01-03 10:10:00", dt.datetime(2023, 1, 3, 10, 10)),
    ("1/2/2023 3:4", dt.datetime(2023, 2, 1, 3, 4)),
    ("31/02/2023", None),
    ("2023-01-05T10:11:12.123456", dt.datetime(2023, 1, 5, 10, 11, 12)),
    ("  05/01/2023 10:00:00\t", dt.datetime(2023, 1, 5, 10, 0)),
    ("2023-01-01 24:00", None),
    ("05/01/2023 10:00:60", None),
    ("01/01/23", None),
    ("", None),
    (None, None),
]


def test_timestamp_parser(spark):
    df = spark.createDataFrame([(a,) for a, _ in STAMPS], "a string")
    assert [r[0] for r in df.select(parse_timestamp("a")).collect()] == [w for _, w in STAMPS]
