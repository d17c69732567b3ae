"""Pack documents of similar length into batches, padding as little as possible.

The histogram of lengths over all documents is small, so the driver finds by dynamic
programming the bucket boundaries that waste the fewest padding tokens. Inside a bucket
every document is padded to the boundary and batches hold as many as the token budget allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.rows import running_total, settled, word_count

ROWS_PER_SHARD = 10_000


def rounded_up(length: Column, exact: int = 512) -> Column:
    """Lengths above ``exact`` rounded up to steps of less than 1/256, which bounds the histogram by the largest magnitude."""
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)).cast("double"))) - 8, F.lit(0)))
    return F.when(length <= exact, length).otherwise((F.ceil(length / step) * step).cast("long"))


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The upper boundaries of at most ``buckets`` buckets with the least total padding.

    ``lengths`` are distinct and ascending. The largest length is always a boundary.
    """
    n = len(lengths)
    rows, tokens = np.concatenate([[0.0], np.cumsum(counts, dtype=float)]), np.concatenate([[0.0], np.cumsum(lengths * counts, dtype=float)])
    best, cuts = np.concatenate([[0.0], np.full(n, np.inf)]), []
    for _ in range(min(buckets, n)):
        now, cut = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        now[0] = 0.0
        for j in range(1, n + 1):
            padding = best[:j] + lengths[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
            cut[j] = int(np.argmin(padding))
            now[j] = padding[cut[j]]
        best = now
        cuts.append(cut)
    out, j = [], n
    for cut in reversed(cuts):
        if j:
            out.append(int(lengths[j - 1]))
            j = int(cut[j])
    return out[::-1]


def pack_batches(lengths: DataFrame, length_col: str, key: list[str], buckets: int = 16, budget: int = 32_768) -> DataFrame:
    """Add ``bucket``, ``padded_length``, ``batch`` and ``slot`` to every row of ``lengths``.

    A batch is a bucket and a number in it; it holds ``budget // padded_length`` rows, one
    at least, so only a document longer than the budget exceeds it, alone. Only the last
    batch of a bucket can be part full. ``key`` fixes the shuffled order in a bucket.
    A null length counts as 0. Repeated rows each get a place. An empty table stays empty.
    """
    named = settled(lengths.withColumn("_length", F.coalesce(F.col(length_col).cast("long"), F.lit(0))).withColumn("_bin", rounded_up(F.col("_length"))))
    bins = sorted((r["_bin"], r["count"]) for r in named.groupBy("_bin").count().collect())
    ends = best_boundaries(np.array([b for b, _ in bins]), np.array([c for _, c in bins]), buckets) if bins else [0]
    shards = 1 + sum(c for _, c in bins) // ROWS_PER_SHARD
    bounds = F.array(*[F.lit(e) for e in ends]).cast("array<long>")
    bucketed = named.withColumn("bucket", F.size(F.filter(bounds, lambda e: e < F.col("_bin"))))
    placed = running_total(
        bucketed, "bucket", F.pmod(F.xxhash64(*key), F.lit(shards)), [F.xxhash64(*key, F.lit(1)), *map(F.col, key)], F.lit(1), "_place",
    )
    padded = F.element_at(bounds, F.col("bucket") + 1)
    rows = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest(padded, F.lit(1))))
    return placed.select(
        *lengths.columns, "bucket", padded.alias("padded_length"),
        F.floor(F.col("_place") / rows).alias("batch"), F.pmod(F.col("_place"), rows).alias("slot"),
    )


def training_batches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", buckets: int = 16, budget: int = 32_768) -> DataFrame:
    """The batch of every document, by its number of words: ``doc_id``, ``n_words`` and what ``pack_batches`` adds."""
    return pack_batches(docs.select(F.col(id_col).alias("doc_id"), word_count(F.col(text_col)).alias("n_words")), "n_words", ["doc_id"], buckets, budget)


def length_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's length bucket and batch of at most 32,768 words, padding included."""
    return training_batches(spark.read.parquet(f"{sf_dir}/documents.parquet"))
