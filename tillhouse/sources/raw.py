"""The RAW layer: all-text copies of the store tables.

A RAW table keeps the store table's column names with every value as text.
Integers are plain digits, decimals keep their scale (``49.90``) and timestamps are
``yyyy-MM-dd HH:mm:ss``; text is copied unchanged, with no trimming or case change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.sources.store import STORE_TABLES, Store


def _as_text(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, T.TimestampNTZType):
        # Wall-clock text straight from the value: no session zone is involved.
        # Whole seconds only: "yyyy-MM-dd HH:mm:ss" has 19 characters.
        return F.substring(c.cast("string"), 1, 19)
    if isinstance(field.dataType, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def stage_as_text(df: DataFrame, null_as: str | None = "") -> DataFrame:
    """Every column as text; a null becomes ``null_as`` (``None`` keeps nulls).

    The daily extract writes ``''`` for null; the older incremental load keeps
    nulls so that the two kinds of empty stay apart.
    """
    cols = []
    for f in df.schema.fields:
        text = _as_text(f)
        cols.append((F.coalesce(text, F.lit(null_as)) if null_as is not None else text).alias(f.name))
    return df.select(*cols)


def raw_layer(store: Store, names=STORE_TABLES, null_as: str | None = "") -> dict[str, DataFrame]:
    """RAW text copies of the given store tables, keyed by store table name."""
    return {name: stage_as_text(store.table(name), null_as) for name in names}
