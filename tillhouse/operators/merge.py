"""Table-state operators: insert-only loads, upserts, schema evolution and tidying.

Parquet tables take no UPDATE or MERGE, so each operator returns the next state of
the table as a DataFrame; the caller writes it as a new version.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.functions.labels import is_blank


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values.

    Computed as ``max(struct(order..., values...))`` per key, an aggregate that
    combines map-side, so a key holding a large share of the rows is reduced
    before the shuffle instead of being sorted in one task.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    order = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order_by)]
    packed = F.struct(*order, *[F.col(v).alias(v) for v in values])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])


def insert_if_absent(target: DataFrame, incoming: DataFrame, key: str | Sequence[str],
                     order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Add rows whose key is not yet in ``target``; existing rows never change.

    ``incoming`` is first reduced to one row per key (the greatest ``order_by``, or
    the greatest row when no order is given) so the result stays unique on the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = list(order_by) if order_by else [c for c in incoming.columns if c not in keys]
    one_per_key = latest_per_key(incoming, keys, order) if order else incoming.dropDuplicates(keys)
    fresh = one_per_key.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def upsert(target: DataFrame, incoming: DataFrame, key: str | Sequence[str],
           order_by: Sequence[str | Column], preserve: Iterable[str] = ()) -> DataFrame:
    """Insert new keys and overwrite known ones; within ``incoming`` the last row wins.

    ``order_by`` decides which incoming row is last (Spark rows have no order).
    Columns named in ``preserve`` keep the target's value, null or not, for keys already present.
    A row absent from ``incoming`` is carried over unchanged.
    """
    keys = [key] if isinstance(key, str) else list(key)
    latest = latest_per_key(incoming.select(*target.columns), keys, order_by)
    kept = target.join(latest.select(*keys), keys, "left_anti")
    preserve = list(preserve)
    if preserve:
        old = target.select(*keys, F.lit(True).alias("_known"), *[F.col(p).alias(f"_old_{p}") for p in preserve])
        latest = latest.join(old, keys, "left")
        for p in preserve:
            latest = latest.withColumn(p, F.when(F.col("_known"), F.col(f"_old_{p}")).otherwise(F.col(p)))
        latest = latest.drop("_known", *[f"_old_{p}" for p in preserve])
    return kept.select(*target.columns).unionByName(latest.select(*target.columns))


def add_column(df: DataFrame, name: str, dtype: str | T.DataType, default=None) -> DataFrame:
    """Add a column only when absent; existing rows get ``default`` (or null)."""
    if name in df.columns:
        return df
    value = F.lit(default) if default is not None else F.lit(None)
    return df.withColumn(name, value.cast(dtype))


def backfill_from_mapping(df: DataFrame, key: str, column: str, mapping: DataFrame | None, default) -> DataFrame:
    """Set ``column`` from a ``(key, column)`` mapping; every unmapped row gets ``default``."""
    if mapping is None:
        return df.withColumn(column, F.coalesce(F.col(column), F.lit(default)) if column in df.columns else F.lit(default))
    mapped = mapping.select(F.col(key), F.col(column).alias("_mapped"))
    out = df.join(mapped, key, "left")
    return out.withColumn(column, F.coalesce(F.col("_mapped"), F.lit(default)).cast(df.schema[column].dataType
                                                                                    if column in df.columns else "int")).drop("_mapped")


def relabel_members(df: DataFrame, key: str, mapping: DataFrame) -> DataFrame:
    """Replace the mapped columns for listed keys; other rows are unchanged.

    ``mapping`` holds ``key`` and the columns to overwrite. Keys absent from ``df``
    are ignored.
    """
    cols = [c for c in mapping.columns if c != key]
    renamed = mapping.select(F.col(key), F.lit(True).alias("_hit"), *[F.col(c).alias(f"_new_{c}") for c in cols])
    out = df.join(renamed, key, "left")
    for c in cols:
        out = out.withColumn(c, F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)))
    return out.select(*df.columns)


def drop_blank(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows whose listed columns are neither null nor blank."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~is_blank(c)
    return df.filter(cond)


def dedupe_rows(df: DataFrame, required: Iterable[str] = ("sale_id",)) -> DataFrame:
    """Drop exact duplicate rows, then rows missing a required column that exists."""
    present = [c for c in required if c in df.columns]
    out = df.dropDuplicates()
    return out.dropna(subset=present) if present else out


def align_to_schema(df: DataFrame, target: T.StructType) -> DataFrame:
    """Keep only the columns the target has, cast to the target's types and order."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in target.fields
    ])
