"""Mix documents from several sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end, then cut into blocks of equally
many words. A schedule of slots decides whose block comes next: slot i takes the i-th
golden-ratio point, whose place among the cumulative weights names the source. Every
stretch of the schedule therefore holds each source in nearly its share. The r-th slot of
a source takes its r-th block, starting over once all are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.rows import running_total, settled, word_count

#: 2**32 divided by the golden ratio; its multiples modulo 2**32 are the golden-ratio points.
GOLDEN = 2654435769
ROWS_PER_SHARD = 10_000


def source_targets(
    sizes: dict[str | None, int], weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5, most: float = 2.0, least: float = 0.0
) -> dict[str | None, float]:
    """Words to take from each source.

    Sources by code point, null last, take the weights in turn and share ``total`` times
    all words. A target stops at ``most`` times its source's size, and what it leaves is
    shared again by weight among the others. With ``least``, each source first gets that
    many times its size, and only the rest is shared.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    room = {s: (most - least) * sizes[s] for s in names}
    left, open_, target = (total - least) * sum(sizes.values()), set(names), {}
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > room[s]}
        for s in full or open_:
            target[s] = room[s] if full else share * weight[s]
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    return {s: target[s] + least * sizes[s] for s in names}


def _golden(slot: Column) -> Column:
    """The slot's golden-ratio point in [0, 1); exact integers, so it stays even for any number of slots."""
    return F.pmod(F.pmod(slot, F.lit(1 << 31)) * F.lit(GOLDEN), F.lit(1 << 32)) / F.lit(float(1 << 32))


def schedule(spark: SparkSession, blocks: list[int], takes: list[float], most: float = 2.0) -> DataFrame:
    """Slots in order: ``slot``, the index of its ``source`` and the ``block`` it takes.

    ``blocks`` has each source's number of blocks, ``takes`` how many to take of them. No
    block is taken more than ``most`` times. The points fall almost evenly, so a source
    comes a few slots short or over; what is over is left out, and what is missing comes last.
    """
    total, n = sum(takes), round(sum(takes))
    bounds, so_far = [], 0.0
    for take in takes:
        so_far += take
        bounds.append(so_far / total if total else 1.0)
    point = F.array(*[F.lit(b) for b in bounds[:-1]]).cast("array<double>")
    slots = spark.range(n).select(F.col("id").alias("slot")).withColumn(
        "source", F.size(F.filter(point, lambda b: b <= _golden(F.col("slot"))))
    )
    ranked = running_total(slots, "source", F.expr(f"slot div {ROWS_PER_SHARD}"), [F.col("slot")], F.lit(1), "rank")
    wanted = [min(round(take), int(there * most)) for take, there in zip(takes, blocks, strict=True)]
    found = {r["source"]: r["count"] for r in slots.groupBy("source").count().collect()}
    late = [(source, rank) for source, number in enumerate(wanted) for rank in range(found.get(source, 0), number)]
    last = spark.createDataFrame([(n + i, *x) for i, x in enumerate(late)], "slot long, source int, rank long")
    of = lambda numbers: F.element_at(F.array(*[F.lit(x) for x in numbers]).cast("array<long>"), F.col("source") + 1)
    every = ranked.select("slot", "source", "rank").union(last).filter(F.col("rank") < of(wanted))
    return every.select("slot", "source", F.pmod("rank", of(blocks)).alias("block"))


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
    weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5, most: float = 2.0, least: float = 0.0, block_words: int = 64, seed: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """Mix all documents; returns the documents with their places and the schedule's pieces.

    Documents: ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``,
    ``source_index`` and ``place`` (the words before it in its source's shuffled order).
    Pieces, one row for each document in each slot: ``slot``, ``source_index``, ``place``,
    ``first_word`` in the document and ``words``. ``source_index`` and ``place`` tell rows
    apart even when they are repeated.

    A null or blank text has size 0 and is in no slot. A null source is a source of its
    own. An empty table gives empty results. Other columns are ignored. The list of source
    names, one row each, is held by the driver.
    """
    spark = docs.sparkSession
    sized = settled(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size"),
    ))
    found = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows")).collect()
    sizes = {r.source: r.words for r in found}
    target = source_targets(sizes, weights, total, most, least)
    names = list(target)
    table = spark.createDataFrame(
        [(s, i, sizes[s], float(target[s])) for i, s in enumerate(names)],
        "name string, source_index int, source_size long, target double",
    )
    shards = 1 + sum(r.rows for r in found) // ROWS_PER_SHARD
    known = sized.join(table, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    placed = settled(running_total(
        known, "source_index", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(shards)),
        [F.xxhash64("doc_id", F.lit(seed + 1)), F.col("doc_id"), F.col("size")], F.col("size"), "place",
    ))
    blocks = [-(-sizes[s] // block_words) for s in names]
    # The last block of a source is shorter than the others, so all its blocks hold its size, not their number times 64.
    slots = schedule(spark, blocks, [b * target[s] / max(sizes[s], 1) for s, b in zip(names, blocks, strict=True)], most)
    first, last = F.expr(f"place div {block_words}"), F.expr(f"(place + size - 1) div {block_words}")
    pieces = (
        placed.filter("size > 0")
        .select("source_index", "place", "size", F.explode(F.sequence(first, last)).alias("block"))
        .withColumn("from", F.greatest(F.col("place"), F.col("block") * block_words))
        .withColumn("to", F.least(F.col("place") + F.col("size"), (F.col("block") + 1) * block_words))
    )
    mixed = pieces.join(slots.withColumnRenamed("source", "source_index"), ["source_index", "block"]).select(
        "slot", "source_index", "place", (F.col("from") - F.col("place")).alias("first_word"), (F.col("to") - F.col("from")).alias("words"),
    )
    return placed, mixed


def words_taken(docs: DataFrame, **how) -> DataFrame:
    """Per document how many of its words the mix takes, repeats counted; see ``mix_sources``."""
    placed, pieces = mix_sources(docs, **how)
    taken = pieces.groupBy("source_index", "place").agg(F.sum("words").alias("taken"))
    # A document without words shares its place with the next one; it takes nothing.
    at = F.when(F.col("size") > 0, F.col("place"))
    return placed.withColumn("_at", at).join(
        taken.select(F.col("source_index").alias("_source"), F.col("place").alias("_place"), "taken"),
        (F.col("source_index") == F.col("_source")) & (F.col("_at") == F.col("_place")), "left",
    ).select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")


def mixed_documents(docs: DataFrame, least: float = 1.0) -> DataFrame:
    """``docs`` mixed to target weights as whole documents: each row as often as the mix takes it, one time or two.

    With ``least`` 1 no source shrinks: small ones are repeated more than large ones. A
    document of which the mix takes a part counts as a whole one with that chance, decided
    by the hash of its id, but is never left out. Documents without words stay as they are.
    """
    taken = words_taken(docs, least=least)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1000)) / 1000.0
    copies = F.greatest(F.lit(1), F.floor(F.col("taken") / F.greatest("size", F.lit(1)) + chance)).cast("int")
    times = taken.groupBy("doc_id").agg(F.min(F.when(F.col("taken") + 1 > F.col("size"), copies).otherwise(1)).alias("times"))
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(times, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken from each document when sources are mixed in the proportions 3, 1, 2."""
    return words_taken(spark.read.parquet(f"{sf_dir}/documents.parquet"))
