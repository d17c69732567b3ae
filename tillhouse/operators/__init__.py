"""Table operators: surrogate keys, global ranks, merges and schema alignment."""

from tillhouse.operators.cleanse import normalize_amounts, normalize_fields, normalize_timestamps
from tillhouse.operators.keys import assign_surrogate_keys, number_rows
from tillhouse.operators.merge import (
    add_column,
    align_to_schema,
    backfill_from_mapping,
    dedupe_rows,
    drop_blank,
    insert_if_absent,
    latest_per_key,
    relabel_members,
    upsert,
)

__all__ = [
    "add_column",
    "align_to_schema",
    "assign_surrogate_keys",
    "backfill_from_mapping",
    "dedupe_rows",
    "drop_blank",
    "insert_if_absent",
    "latest_per_key",
    "normalize_amounts",
    "normalize_fields",
    "normalize_timestamps",
    "number_rows",
    "relabel_members",
    "upsert",
]
