"""Approximate search for the vectors with the largest inner product, by an adaptive dimension scan.

An index divides the vectors into lists around centres that are fitted to a sample. A query
looks into the lists whose centres are nearest. There it does not compute every distance in
full: all vectors are turned by the same random rotation, after which the distance over the
first few dimensions is a fair sample of the whole. Dimensions are added in blocks, and after
each block a hypothesis test drops the candidates that are almost surely too far away.

What is too far is known from the start: a few sampled vectors are candidates too, so a
query's k-th best among those in its lists bounds its k-th best of all.

A vector with one more component, chosen to give all of them the same length, is nearest to a
query exactly if its inner product with it is largest; lists and tests use these distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillhouse.llm.rows import settled

BLOCK = 16
SHARD_ROWS = 8_192
QUERIES_AT_ONCE = 128
#: Sampled vectors from which a query's bound is taken.
BOUND_SAMPLE = 2_048
#: Standard errors by which a partial distance must exceed the bound before a candidate is dropped.
CERTAINTY = 3.0
#: Rounding error of a distance in single precision, as a share of the squared lengths; equal vectors may seem this far apart.
ROUNDING = 1e-5


@dataclass(frozen=True)
class Index:
    """Centres of the lists, the rotation, the largest squared length, and the sample with its ids."""

    centres: np.ndarray
    turn: np.ndarray
    longest: float
    sample: np.ndarray
    sample_ids: np.ndarray

    def turned(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the component that makes them equally long, rotated."""
        rest = np.sqrt(np.maximum(self.longest - np.einsum("ij,ij->i", vectors, vectors), 0))
        return np.hstack([vectors, rest[:, None]]) @ self.turn

    def turned_queries(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.turn[:-1]

    def by_nearness(self, turned: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` nearest lists of each rotated vector, nearest first."""
        near = turned @ self.centres.T - 0.5 * np.einsum("ij,ij->i", self.centres, self.centres)
        return np.argsort(-near, axis=1, kind="stable")[:, :n]


def _matrix(column: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def usable(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can be compared.

    Null ids, and vectors that are null, all zero, or hold null or non-finite components,
    are left out, and so are vectors of another length than most. A repeated id counts
    once, with the smallest of its vectors.
    """
    ok = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")).filter(F.col("vec_id").isNotNull() & ok)
    once = settled(rows.groupBy("vec_id").agg(F.min("vector").alias("vector")))
    size = once.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return once.filter(F.size("vector") == (size["size"] if size else 0))


def fit_index(vectors: DataFrame, lists: int | None = None, sample: int = 20_000, rounds: int = 8, seed: int = 5) -> Index | None:
    """Fit the index to at most ``sample`` vectors, chosen by the hash of their id; None without vectors.

    Unless ``lists`` says how many there are, there are about as many lists as the root of
    the number of vectors, but at least 16 sampled vectors for each.
    """
    size = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))).alias("longest")).first()
    if not size["n"]:
        return None
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()
    found, ids = _matrix(rows.column("vector")), rows.column("vec_id").to_numpy()
    random = np.random.default_rng(seed)
    turn = np.linalg.qr(random.standard_normal((found.shape[1] + 1,) * 2))[0]
    index = Index(np.zeros((1, len(turn))), turn, size["longest"], found, ids)
    turned = index.turned(found)
    lists = max(1, min(lists or int(size["n"] ** 0.5), len(found) // 16))
    centres = turned[random.permutation(len(turned))[:lists]]
    for _ in range(rounds):
        nearest = Index(centres, turn, size["longest"], found, ids).by_nearness(turned, 1)[:, 0]
        members = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, turned)
        centres = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], centres)
    return Index(centres, turn, size["longest"], found, ids)


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best (query, id) pairs of each query; of equal scores the smaller id comes first."""
    order = np.lexsort((ids, -scores, query))
    new = np.flatnonzero(np.append(True, query[order][1:] != query[order][:-1])) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(new, np.diff(np.append(new, len(order))))
    return order[rank < k]


def scan(index: Index, query: np.ndarray, bound: np.ndarray, probed: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) that may reach the queries' bounds, by rotated partial distances.

    ``probed`` says which vectors lie in lists that each query looks into. Distances over
    ``d`` of ``D`` rotated dimensions hold a share of the whole with mean ``d / D`` and a
    known variance, so a pair is dropped once its share is ``CERTAINTY`` standard errors
    above what the bound allows. While many pairs are left, all are computed as a matrix.
    """
    a, b = index.turned_queries(query).astype(np.float32), index.turned(vectors).astype(np.float32)
    dims = a.shape[1]
    squares = np.einsum("ij,ij->i", query, query) + index.longest
    limit, slack = (squares - 2 * bound).astype(np.float32), (ROUNDING * squares).astype(np.float32)
    left, so_far, pairs = probed, np.zeros(probed.shape, dtype=np.float32), None
    for start in range(0, dims, BLOCK):
        end = min(start + BLOCK, dims)
        error = (2 * (dims - end) / (end * (dims + 2))) ** 0.5
        most = limit * (end / dims * (1 + CERTAINTY * error) + 1e-4) + slack
        x, y = a[:, start:end], b[:, start:end]
        if pairs is None:
            so_far += np.einsum("ij,ij->i", x, x)[:, None] + np.einsum("ij,ij->i", y, y)[None, :] - 2 * x @ y.T
            left = left & (so_far <= most[:, None])
            if end == dims or left.mean() < 0.1:
                pairs = np.nonzero(left)
                so_far = so_far[pairs]
            continue
        i, j = pairs
        gap = x[i] - y[j]
        so_far = so_far + np.einsum("ij,ij->i", gap, gap)
        stay = so_far <= most[i]
        pairs, so_far = (i[stay], j[stay]), so_far[stay]
    return pairs


def _shards(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """First shard and number of shards of each list: small lists share one, a large one has several."""
    first, parts, shard, rows = np.zeros(len(sizes), dtype=int), np.ones(len(sizes), dtype=int), 0, 0
    for at, size in enumerate(sizes.tolist()):
        if rows and rows + size > SHARD_ROWS:
            shard, rows = shard + 1, 0
        first[at], parts[at] = shard, max(1, -(-size // SHARD_ROWS))
        shard, rows = (shard + parts[at], 0) if parts[at] > 1 else (shard, rows + size)
    return first, parts, shard + 1


def sorted_shards(candidates: DataFrame, queries: DataFrame) -> DataFrame:
    """Both sides together, each shard in one piece with its vectors before the queries that look into it."""
    vectors = candidates.select("shard", F.lit(False).alias("asks"), F.col("vec_id").alias("id"), "vector", "list", F.lit(None).cast("double").alias("bound"), F.lit(None).cast("binary").alias("lists"))
    asking = queries.select("shard", F.lit(True).alias("asks"), F.col("query_id").alias("id"), F.col("query").alias("vector"), F.lit(None).cast("int").alias("list"), "bound", "lists")
    return vectors.union(asking).repartition("shard").sortWithinPartitions("shard", "asks")


def same_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each holds either vectors or at most ``QUERIES_AT_ONCE`` queries of one shard."""
    for batch in batches:
        key = batch.column("shard").to_numpy() * 2 + batch.column("asks").to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            for start in range(a, b, QUERIES_AT_ONCE if key[a] % 2 else b - a or 1):
                yield batch.slice(start, min(b - start, QUERIES_AT_ONCE) if key[a] % 2 else b - a)


def nearest(
    vectors: DataFrame, query_every: int = 20, k: int = 20, probe_share: float = 0.75, lists: int | None = None, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest vectors found for each row whose id is divisible by ``query_every``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in
    double precision. A query looks into ``probe_share`` of the lists. That share suits
    vectors without much structure; for clustered ones a few per cent are enough. ``lists``
    is how many there are, see ``fit_index``. See
    ``usable`` for the rows that take part. Fewer than ``k`` others give as many rows, and
    a table without usable vectors gives none.
    """
    spark = vectors.sparkSession
    result = "query_id long, vec_id long, score double"
    rows = usable(vectors, id_col, vector_col)
    index = fit_index(rows, lists)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    probes = max(1, int(np.ceil(len(index.centres) * probe_share)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = index.by_nearness(index.turned(_matrix(batch.column("vector"))), 1)[:, 0]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), pa.array(own.astype(np.int32))], names=["vec_id", "vector", "list"])

    kind = rows.schema["vector"].dataType.simpleString()
    listed = settled(rows.mapInArrow(assign, f"vec_id long, vector {kind}, list int"))
    sizes = np.zeros(len(index.centres), dtype=int)
    for r in listed.groupBy("list").count().collect():
        sizes[r["list"]] = r["count"]
    first, parts, _ = _shards(sizes)
    place = F.array(*[F.struct(F.lit(int(a)).alias("first"), F.lit(int(b)).alias("parts")) for a, b in zip(first, parts, strict=True)])
    at = F.element_at(place, F.col("list") + 1)
    candidates = listed.withColumn("shard", (at["first"] + F.pmod(F.xxhash64("vec_id"), at["parts"])).cast("int"))

    # An eighth of all vectors at most, so that the bound leaves room for more than k.
    few = min(BOUND_SAMPLE, int(sizes.sum()) // 8)
    sample, sample_ids = index.sample[:few], index.sample_ids[:few]
    sampled_lists = index.by_nearness(index.turned(sample), 1)[:, 0]

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query's bound, its lists, and the shards that hold them."""
        for whole in batches:
            for start in range(0, whole.num_rows, QUERIES_AT_ONCE):
                batch = whole.slice(start, QUERIES_AT_ONCE)
                query, ids = _matrix(batch.column("vector")), batch.column("vec_id").to_numpy()
                ordered = index.by_nearness(index.turned_queries(query), len(sizes))
                # Few lists can hold fewer than k vectors besides the query; then the next ones are read too.
                enough = np.maximum(probes, (np.cumsum(sizes[ordered], axis=1) <= k).sum(axis=1) + 1)
                lists = [own[:n] for own, n in zip(ordered, enough, strict=True)]
                looks = np.zeros(ordered.shape, dtype=bool)
                for row, own in enumerate(lists):
                    looks[row, own] = True
                scores = np.where(looks[:, sampled_lists] & (ids[:, None] != sample_ids[None, :]), query @ sample.T, -np.inf)
                bound = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(ids), -np.inf)
                shards = [np.unique(np.concatenate([np.arange(first[x], first[x] + parts[x]) for x in own])) for own in lists]
                row = np.repeat(np.arange(len(ids)), [len(s) for s in shards])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(row)), batch.column("vector").take(pa.array(row)), pa.array(bound[row]),
                     pa.array([lists[r].astype(np.int32).tobytes() for r in row], pa.binary()), pa.array(np.concatenate(shards).astype(np.int32))],
                    names=["query_id", "query", "bound", "lists", "shard"])

    chosen = rows.filter(F.col("vec_id") % query_every == 0)
    queries = chosen.mapInArrow(seed, f"query_id long, query {kind}, bound double, lists binary, shard int")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hold the vectors of one shard at a time and let its queries stream past them."""
        shard, held, found = None, [], None
        for part in same_shard(batches):
            if not part.num_rows:
                continue
            if part.column("shard")[0].as_py() != shard:
                shard, held, found = part.column("shard")[0].as_py(), [], None
            if not part.column("asks")[0].as_py():
                held.append(part)
                continue
            if not held:
                continue
            if found is None:
                own = pa.Table.from_batches(held)
                found = _matrix(own.column("vector")), own.column("id").to_numpy(), own.column("list").to_numpy()
            vectors_, ids, own_lists = found
            query, query_ids = _matrix(part.column("vector")), part.column("id").to_numpy()
            looks = np.zeros((len(query), len(index.centres)), dtype=bool)
            for row, probed in enumerate(part.column("lists").to_pylist()):
                looks[row, np.frombuffer(probed, dtype=np.int32)] = True
            # A bound just below the k-th best keeps equal scores in.
            bound = part.column("bound").to_numpy()
            i, j = scan(index, query, np.maximum(bound - 1e-9 * np.abs(bound), -1e15), looks[:, own_lists] & (query_ids[:, None] != ids[None, :]), vectors_)
            scores = np.einsum("ij,ij->i", query[i], vectors_[j])
            best = _best(i, ids[j], scores, k)
            yield pa.RecordBatch.from_arrays([pa.array(query_ids[i[best]]), pa.array(ids[j[best]]), pa.array(scores[best])], names=["query_id", "vec_id", "score"])

    near = sorted_shards(candidates, queries).mapInArrow(search, result)
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
