"""Near-duplicate documents by SimHash, found with a generalised pigeonhole principle.

A fingerprint has a bit for each bit position that is set in more than half of the hashes of
a text's word shingles. Two texts are linked if their fingerprints differ in few bits.

Candidates come from an unequal division of the 64 bits. Bits that tend to agree are put in
the same part, so that some parts tell fingerprints apart better than others. Each part has
its own threshold; if the thresholds add up to the wanted distance less the number of parts
plus one, two linked fingerprints are within the threshold in some part. Dynamic programming
gives each part the threshold with the fewest candidates in total, counted over all
fingerprints. Candidates are then compared in full.

Parts in which very many fingerprints agree, as in a large family of near copies, are not
compared pair by pair. Their members are looked up instead by all points within half the
distance, which linked fingerprints share; such a point has few members by construction.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.components import connected
from tillhouse.llm.rows import settled

SEED = 42
AT_ONCE = 1 << 15
#: More fingerprints than this in one bucket are looked up by shared points.
LARGE = 64


def fingerprint(text: bytes | None, words_per_shingle: int = 3) -> int:
    """The SimHash of a whole text, as a signed 64-bit number; 0 for a null text or one without words.

    ASCII letters are lower-cased. A text with fewer words than a shingle has one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, n, AT_ONCE):
        part = words[first : min(n, first + AT_ONCE) + words_per_shingle - 1]
        shingles = [words] if len(words) < words_per_shingle else zip(*(part[i:] for i in range(words_per_shingle)), strict=False)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), dtype=np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprint_of(text: Column, words_per_shingle: int = 3) -> Column:
    """The ``fingerprint`` of a text column."""

    @F.arrow_udf("long")
    def bits(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), words_per_shingle) for t in texts], pa.int64())

    return bits(text.cast("binary"))


def _as_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _agreement(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for each pair of bits, how many have both set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((64, 64)), 0
        for batch in batches:
            bits = _as_bits(batch.column("bits").to_numpy()).astype(np.float32)
            both += bits.T @ bits
            n += len(bits)
        pairs = np.append(both.reshape(-1), n).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pairs), dtype=np.int32)), pa.array(pairs)], names=["at", "n"])

    sums = {r["at"]: r["n"] for r in prints.select("bits").mapInArrow(count, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()}
    return sums.get(4096, 0), np.array([sums.get(i, 0) for i in range(4096)], dtype=float).reshape(64, 64)


def correlated_parts(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the bits into parts of nearly equal size, each grown from the bits that depend most on one another."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs((both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread))
    np.fill_diagonal(related, 0)
    left, out = set(range(64)), []
    for i in range(parts):
        size = -(-len(left) // (parts - i))
        part = [max(sorted(left), key=lambda b: related[b, sorted(left)].sum())]
        left.remove(part[0])
        while len(part) < size:
            part.append(max(sorted(left), key=lambda b: related[b, part].sum()))
            left.remove(part[-1])
        out.append(sorted(part))
    return out


def ball(bits: list[int], radius: int) -> np.ndarray:
    """Numbers to combine with a fingerprint by exclusive or to reach every point within ``radius`` in the given bits."""
    return np.array([sum(1 << b for b in flip) for r in range(radius + 1) for flip in combinations(bits, r)], dtype=np.uint64).view(np.int64)


def best_thresholds(costs: list[dict[int, float]], total: int) -> list[int]:
    """One threshold for each part, adding up to ``total``, with the least total cost; -1 leaves a part out."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        new: dict[int, tuple[float, list[int]]] = {}
        for so_far, (spent, chosen) in best.items():
            for threshold, more in cost.items():
                at = so_far + threshold
                if at not in new or spent + more < new[at][0]:
                    new[at] = (spent + more, [*chosen, threshold])
        best = new
    return best[total][1]


def _mask(bits: list[int]) -> int:
    return int(np.array([sum(1 << b for b in bits)], dtype=np.uint64).view(np.int64)[0])


def _links(grouped: DataFrame, distance: int) -> DataFrame:
    """Compare the fingerprints in each row's ``members``; each linked set becomes links to its smallest member."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for members in batch.column("members"):
                bits = np.unique(members.values.to_numpy())
                close = np.bitwise_count((bits[:, None] ^ bits[None, :]).view(np.uint64)) <= distance
                root = np.arange(len(bits))
                while (lower := np.where(close, root[None, :], len(bits)).min(axis=1)).tolist() != root.tolist():
                    root = lower
                moved = root != np.arange(len(bits))
                a += bits[root[moved]].tolist()
                b += bits[moved].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return grouped.select("members").mapInArrow(compare, "a long, b long")


def _keys(part: int, bits: list[int], threshold: int) -> Column:
    """Where a fingerprint is looked up in one part: all points within the threshold."""
    around = F.array(*[F.lit(int(x)) for x in ball(bits, threshold)])
    return F.transform(around, lambda x: F.struct(F.lit(part).alias("part"), F.col("bits").bitwiseXOR(x).bitwiseAND(F.lit(_mask(bits))).alias("key")))


def _plan(prints: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """The cheapest division of the bits, as parts with their thresholds."""
    n, both = _agreement(prints)
    divisions = {m: correlated_parts(n, both, m) for m in range(min(2, distance + 1), distance + 2)}
    masks = [(m, i, _mask(part)) for m, parts in divisions.items() for i, part in enumerate(parts)]
    keys = F.array(*[F.struct(F.lit(k).alias("at"), F.col("bits").bitwiseAND(F.lit(mask)).alias("key")) for k, (_, _, mask) in enumerate(masks)])
    equal = prints.select(F.inline(keys)).groupBy("at", "key").count().groupBy("at").agg(F.sum(F.col("count") * (F.col("count") - 1.0) / 2).alias("pairs"))
    pairs = {masks[r["at"]][:2]: r["pairs"] for r in equal.collect()}
    plans = []
    for m, parts in divisions.items():
        # Each point around a fingerprint costs a look-up and finds about as many candidates as the fingerprint's own.
        costs = [{t: len(ball(part, t)) * (pairs.get((m, i), 0.0) + n) if t >= 0 else 0.0 for t in range(-1, distance + 1)} for i, part in enumerate(parts)]
        chosen = best_thresholds(costs, distance - m + 1)
        plans.append((sum(c[t] for c, t in zip(costs, chosen, strict=True)), m, [(p, t) for p, t in zip(parts, chosen, strict=True) if t >= 0]))
    return min(plans)[2]


def linked_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints ``bits`` differing in at most ``distance`` bits.

    ``prints`` holds distinct fingerprints and should be settled. Fingerprints are
    connected by these links exactly if a chain of close ones connects them.
    """
    keys = [_keys(i, part, threshold) for i, (part, threshold) in enumerate(_plan(prints, distance))]
    probes = prints.select("bits", F.inline(F.concat(*keys)))
    sizes = probes.groupBy("part", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    found = probes.join(sizes, ["part", "key"])
    small = found.filter(F.col("n") <= LARGE).groupBy("part", "key").agg(F.collect_list("bits").alias("members"))
    # Half the distance, rounded up, from each of two linked fingerprints lies a point that both reach.
    around = F.array(*[F.lit(int(x)) for x in ball(list(range(64)), -(-distance // 2))])
    crowded = found.filter(F.col("n") > LARGE).select("bits").distinct()
    near = crowded.select("bits", F.explode(F.transform(around, lambda x: F.col("bits").bitwiseXOR(x))).alias("key"))
    shared = near.groupBy("key").agg(F.collect_list("bits").alias("members")).filter(F.size("members") > 1)
    return _links(small, distance).union(_links(shared, distance)).distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str, words_per_shingle: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """Rows (``doc_id``, ``tag``, ``bits``) and the group (``root``) of each distinct fingerprint."""
    text = F.col(text_col)
    rows = settled(docs.select(F.col(id_col).alias("doc_id"), F.hash(text).alias("tag"), fingerprint_of(text, words_per_shingle).alias("bits")))
    # Equal fingerprints count once from here on, however many copies there are.
    distinct = settled(rows.select("bits").distinct())
    groups = connected(linked_fingerprints(distinct, distance)).withColumnRenamed("node", "bits")
    return rows, distinct.join(groups, "bits", "left").select("bits", F.coalesce("root", "bits").alias("root"))


def _firsts(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """The first row of each group: smallest id, null ids last."""
    # The first row of each fingerprint comes before the join, which many copies would make uneven.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "tag")).alias("first")
    return rows.groupBy("bits").agg(first).join(roots, "bits").groupBy("root").agg(F.min("first").alias("first"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` of every row.

    ``component_id`` is the smallest id that a chain of links reaches, the row's own
    included; null only if every id in the chain is null. Equal fingerprints are linked,
    and so are all texts without words, whose fingerprint is 0. Other columns are ignored.
    """
    rows, roots = _grouped(docs, id_col, text_col, words_per_shingle, distance)
    component = roots.join(_firsts(rows, roots), "root").select("bits", F.col("first.doc_id").alias("component_id"))
    return rows.join(component, "bits").select("doc_id", "bits", "component_id")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest id. All columns stay."""
    rows, roots = _grouped(docs, id_col, text_col, words_per_shingle, distance)
    first = _firsts(rows, roots).select(F.col("first.doc_id").alias("id"), F.col("first.tag").alias("tag"))
    whole = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.hash(text_col).alias("tag"))
    # An absent id equals another absent one here; the hash of the text tells such rows apart.
    kept = whole.join(first.toDF("_id", "_tag"), F.col("id").eqNullSafe(F.col("_id")) & (F.col("tag") == F.col("_tag")), "left_semi")
    return kept.dropDuplicates(["id", "tag"]).select("row.*")


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, at most two differing bits."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
