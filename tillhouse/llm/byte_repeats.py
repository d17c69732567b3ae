"""Remove long byte strings that repeat, by hashes of half windows around chosen positions.

Spark first groups chosen positions by the hash of their next half window, and drops those
whose half window occurs once. Around the positions that are left, every window start is
compared by a pair of hashes: that of its first half and that of its last half. Equal pairs
are equal windows. See ``repeats`` for how positions are chosen and why none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.hashing import BYTE_VALUES, Rolling
from tillhouse.llm.repeats import covered, key_of, keyed, ranges_of, repeated_windows, small_batches, whole_runs

#: Pieces whose windows are sorted together; more only if all of them share a gram.
SHARD_ROWS = 1_000
#: Pieces with a common gram whose windows may be sorted together, some 100 MB.
CROWD = 5_000


def _byte_values(text: bytes) -> np.ndarray:
    return BYTE_VALUES[np.frombuffer(text, dtype=np.uint8)]


def _rank_pairs(width: int, earlier: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sort all window starts in pieces of text by the hashes of both halves; return those that repeat."""
    half = -(-width // 2)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(small_batches(batches, SHARD_ROWS), "gram"):
            pieces = table.column("piece").to_pylist()
            sizes = np.array([len(p) for p in pieces]) - width + 1
            names = Rolling(_byte_values(b"".join(pieces))).windows(half)
            row = np.repeat(np.arange(len(pieces)), sizes)
            inside = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            at = inside + np.repeat(np.cumsum(sizes + width - 1) - (sizes + width - 1), sizes)
            doc = table.column("doc").to_numpy()[row]
            front, back = names[at], names[at + width - half]
            order = np.lexsort((doc, back, front))
            front, back, doc = front[order], back[order], doc[order]
            new = np.append(True, (front[1:] != front[:-1]) | (back[1:] != back[:-1]))
            starts = np.flatnonzero(new)
            which = np.cumsum(new) - 1
            again = doc > doc[starts][which] if earlier else np.diff(np.append(starts, len(new)))[which] > 1
            row, inside = row[order][again], inside[order][again]
            yield ranges_of(doc[again], table.column("tag").to_numpy()[row], table.column("first").to_numpy()[row] + inside)

    return compare


def _repeats(docs: DataFrame, width: int, id_col: str, text_col: str, first_stays: bool) -> DataFrame:
    """``docs`` as a column ``row``, with ``cut``: the removed ``spans`` and the ``kept`` bytes of its text."""
    found = repeated_windows(
        keyed(docs, id_col, text_col), _byte_values, width, -(-width // 2), first_stays,
        lambda text, places: [text[a:b] for a, b in places], _rank_pairs(width, first_stays), CROWD)

    @F.arrow_udf("spans array<struct<start: int, end: int>>, kept binary")
    def cut(texts: pa.Array, windows: pa.Array) -> pa.Array:
        spans, kept = [], []
        for text, ranges in zip(texts, windows, strict=True):
            raw = text.as_py() or b""
            gone = covered(ranges.values, width)
            edges = [0, *(e for span in gone for e in span), len(raw)]
            spans.append([{"start": a, "end": b} for a, b in gone])
            kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(spans, span), pa.array(kept, pa.binary())], names=["spans", "kept"])

    rows = docs.select(F.struct("*").alias("row"), *key_of(id_col, text_col))
    return rows.join(found, ["doc", "tag"], "left").select("row", cut(F.col("row")[text_col].cast("binary"), F.col("windows")).alias("cut"))


def remove_repeated_bytes(docs: DataFrame, width: int = 200, id_col: str = "doc_id", text_col: str = "text", first_stays: bool = False) -> DataFrame:
    """Cut out every byte of a text that is covered by a ``width``-byte string found elsewhere.

    Elsewhere is any other place in any text, the same one included; with ``first_stays``
    only texts with a smaller id, so that one copy is left. Returns for each input row
    ``doc_id``, ``n_bytes``, ``spans`` (the removed ranges: ``start`` and ``end``,
    exclusive) and ``kept``, the remaining bytes, which may hold parts of characters.

    A null text is empty. Repeated rows repeat each other. Null ids come after all others.
    Other columns are ignored.
    """
    cut = _repeats(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), width, "doc_id", "text", first_stays)
    return cut.select("row.doc_id", F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"), "cut.spans", "cut.kept")


def without_repeats(docs: DataFrame, width: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the same columns, their texts cut down to what no document with a smaller id has.

    Parts of characters at the edges of a cut go too. Documents of which nothing but white
    space is left are dropped.
    """
    cut = _repeats(docs, width, id_col, text_col, True)
    left = F.when(F.size("cut.spans") > 0, F.replace(F.make_valid_utf8(F.col("cut.kept").cast("string")), F.lit("\ufffd"), F.lit(""))).otherwise(F.col("row")[text_col])
    texts = cut.withColumn("left", left).filter((F.size("cut.spans") == 0) | F.col("left").rlike(r"[^\x20\x09-\x0D]"))
    return texts.select(*[F.col("left").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def repeated_byte_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    cut = remove_repeated_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
