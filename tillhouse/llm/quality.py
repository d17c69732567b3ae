"""Grade documents with an ordinal regression on hashed text.

A rating is one of several ordered grades. The model has one weight for each hashed text
feature, shared by all grades, and an ascending threshold between neighbouring grades: the
chance of a grade above k is the logistic function of the text's score less threshold k.
From these follow a document's expected grade and the chance that it reaches a wanted one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.hashing import chunks, mixed, word_hashes, word_spans
from tillhouse.llm.rows import settled

BITS = 18
CHUNK_BYTES = 1 << 20
#: Lengths in bytes of the word beginnings that stand for stems; at most 7.
STEMS = (5, 6, 7)
#: A feature of more than one in so many words of a text counts as frequent there.
FREQUENT = 100
#: A feature of fewer rated texts tells nothing.
LEAST = 5
#: Texts that a step of the fit takes at a time, which bounds its working memory.
FIT_TEXTS = 500


def _frequent(feature: np.ndarray) -> np.ndarray:
    """The features that say that other ones are frequent in a text."""
    return (mixed(feature.astype(np.uint64) + np.uint64(1 << 50)) >> np.uint64(64 - BITS)).astype(np.int64)


def text_features(texts: list[bytes | None], weighty: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of whole texts, as (text number, feature) pairs, a chunk of texts at a time.

    Features are the distinct words, their beginnings (``STEMS``) and last three bytes, a second
    feature for each of these that is frequent in the text, and how often a word repeats the
    one before it, in steps of a tenth of the text. Beginnings gather what many rare forms of a
    word tell, which matters in languages with few rated texts; a long text may hold any of
    them once, so their frequency tells more. Every text with words has at least one feature.

    ``weighty`` says of each feature whether it is wanted; others may then be left out.
    """
    if weighty is not None:
        weighty = weighty | weighty[_frequent(np.arange(len(weighty)))]
    for first, end in chunks(texts, CHUNK_BYTES):
        part = [t or b"" for t in texts[first:end]]
        data = np.frombuffer(b"\n".join(part), dtype=np.uint8)
        starts, ends = word_spans(data)
        if not len(starts):
            continue
        doc = np.searchsorted(np.cumsum([len(t) + 1 for t in part]), starts, side="right")
        words = np.bincount(doc, minlength=len(part))
        word = word_hashes(data, starts, ends)
        last = np.maximum(ends - 3, starts)
        tail = mixed(data[last].astype(np.uint64) + (data[np.minimum(last + 1, ends - 1)].astype(np.uint64) << np.uint64(8))
                     + (data[ends - 1].astype(np.uint64) << np.uint64(16)) + np.uint64(1 << 32))
        hashes, stem = [word, tail], np.zeros(len(word), dtype=np.uint64)
        for i in range(max(STEMS)):
            stem += np.where(starts + i < ends, data[np.minimum(starts + i, ends - 1)], 0).astype(np.uint64) << np.uint64(8 * i)
            if i + 1 in STEMS:
                hashes.append(mixed(stem + np.uint64((i + 1) << 56)))
        keys = []
        for value in hashes:
            feature = value >> np.uint64(64 - BITS)
            wanted = slice(None) if weighty is None else weighty[feature]
            keys.append((doc[wanted].astype(np.uint64) << np.uint64(BITS)) | feature[wanted])
        key, count = np.unique(np.concatenate(keys), return_counts=True)
        often = key[count * FREQUENT > words[(key >> np.uint64(BITS)).astype(np.int64)]]
        same = np.zeros(len(word), dtype=bool)
        same[1:] = (word[1:] == word[:-1]) & (doc[1:] == doc[:-1])
        there = np.flatnonzero(words)
        share = np.bincount(doc, same, len(part))[there] * 10 // words[there]
        repeats = mixed(share.astype(np.uint64) + np.uint64(1 << 40)) >> np.uint64(64 - BITS)
        of, low = np.uint64(BITS), np.uint64((1 << BITS) - 1)
        key = np.unique(np.concatenate([
            key, (often >> of << of) | _frequent(often & low).astype(np.uint64), (there.astype(np.uint64) << of) | repeats]))
        yield (key >> of).astype(np.int64) + first, (key & low).astype(np.int64)


def _scores(doc: np.ndarray, feature: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """A text's score is the sum of the weights of its distinct features, so that a single telling word counts in a text of any length."""
    return np.bincount(doc, weights[feature], n)


def _above(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Chances of a grade above each threshold, a row for each text."""
    return 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -40, 40)))


@dataclass(frozen=True)
class OrdinalModel:
    """Weights of hashed features, ascending thresholds, and the grades they lie between."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: tuple[int, ...]

    def chances(self, texts: list[bytes | None]) -> np.ndarray:
        """For each text the chances of a grade above the lowest, the second lowest and so on; 0 for a text without words."""
        score = np.full(len(texts), -np.inf)
        for doc, feature in text_features(texts, self.weights != 0):
            there = np.unique(doc)
            score[there] = _scores(doc, feature, self.weights, len(texts))[there]
        return np.where(np.isfinite(score)[:, None], _above(np.maximum(score, -1e9), self.thresholds), 0.0)


def _telling(of: np.ndarray, total: np.ndarray, spread: float, least: int) -> np.ndarray:
    """Features of at least ``least`` texts whose ratings differ from the mean by more than chance.

    ``of`` counts a feature's texts and ``total`` sums how far their ratings are from the
    mean. Chance alone would take one of n features sqrt(2 ln n) standard errors away.
    """
    common = of >= least
    return common & (np.abs(total) / (spread * np.sqrt(np.maximum(of, 1))) > np.sqrt(2 * np.log(max(common.sum(), 1))))


def fit_ordinal(features: list[np.ndarray], ratings: list[int], rounds: int = 200, penalty: float = 1e-3, rate: float = 0.04, least: int = LEAST) -> OrdinalModel:
    """Fit the model to the distinct hashed features and the ratings of texts by gradient descent with momentum and a step for each weight.

    Features that tell nothing (see ``_telling``) keep the weight 0.
    With fewer than two distinct ratings there is nothing to tell apart: no thresholds.
    """
    grades = tuple(sorted(set(ratings)))
    weights = np.zeros(1 << BITS)
    if len(grades) < 2:
        return OrdinalModel(weights, np.zeros(0), grades)
    n = len(features)
    apart = np.array(ratings, dtype=float) - np.mean(ratings)
    of, total = np.zeros(len(weights)), np.zeros(len(weights))
    for own, value in zip(features, apart, strict=True):
        of[own] += 1
        total[own] += value
    known = _telling(of, total, apart.std(), least)
    # The telling features are few, and numbered anew their weights fit into a processor's cache.
    place, weights = np.cumsum(known, dtype=np.int32) - 1, np.zeros(known.sum())
    parts = []
    for first in range(0, n, FIT_TEXTS):
        own = [place[f[known[f]]] for f in features[first : first + FIT_TEXTS]]
        parts.append((first, len(own), np.repeat(np.arange(len(own), dtype=np.int32), [len(f) for f in own]), np.concatenate(own)))
    reached = np.array(ratings)[:, None] >= np.array(grades[1:])[None, :]
    odds = np.clip(reached.mean(axis=0), 1e-3, 1 - 1e-3)
    thresholds = np.log((1 - odds) / odds)
    mean, square, t_mean, t_square = np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(thresholds), np.zeros_like(thresholds)
    for step in range(1, rounds + 1):
        p = _above(np.concatenate([_scores(doc, feature, weights, size) for _, size, doc, feature in parts]), thresholds)
        # Chance of the given grade is the difference of two neighbouring tail chances.
        full = np.hstack([np.ones((n, 1)), p, np.zeros((n, 1))])
        k = np.searchsorted(np.array(grades), np.array(ratings))
        at = np.arange(n)
        slope = full * (1 - full)
        chance = np.maximum(full[at, k] - full[at, k + 1], 1e-9)
        lower, upper = slope[at, k] / chance, slope[at, k + 1] / chance
        push, g = upper - lower, np.zeros_like(weights)
        for first, _, doc, feature in parts:
            g += np.bincount(feature, push[first:][doc], len(g))
        g = g / n + penalty * weights
        t = np.array([(lower * (k == j + 1)).sum() - (upper * (k == j)).sum() for j in range(len(thresholds))]) / n
        for value, grad, m, s in ((weights, g, mean, square), (thresholds, t, t_mean, t_square)):
            m *= 0.9
            m += 0.1 * grad
            s *= 0.99
            s += 0.01 * grad * grad
            value -= rate * (1 - step / (rounds + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
        thresholds.sort()
    every = np.zeros(len(known))
    every[known] = weights
    return OrdinalModel(every, thresholds, grades)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        rows: list[bytes] = [b""] * len(texts)
        for doc, feature in text_features(texts):
            there, starts = np.unique(doc, return_index=True)
            for i, part in zip(there, np.split(feature.astype(np.int32), starts[1:]), strict=True):
                rows[i] = part.tobytes()
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column("rating")], names=["features", "rating"])


def _feature_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of texts of each feature and the sum of their ratings."""
    texts, ratings = np.zeros(1 << BITS, dtype=np.int64), np.zeros(1 << BITS, dtype=np.int64)
    for batch in batches:
        for features, rating in zip(batch.column("features").to_pylist(), batch.column("rating").to_pylist(), strict=True):
            own = np.frombuffer(features, dtype=np.int32)
            texts[own] += 1
            ratings[own] += rating
    there = np.flatnonzero(texts)
    yield pa.RecordBatch.from_arrays([pa.array(there.astype(np.int32)), pa.array(texts[there]), pa.array(ratings[there])], names=["feature", "texts", "ratings"])


def _only(known: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Leave out all but the known features; ``whole`` is a hash of what a text had."""
    def only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column("features").to_pylist()
            own = [np.frombuffer(r, dtype=np.int32) for r in raw]
            yield pa.RecordBatch.from_arrays(
                [pa.array([hashlib.sha256(r).digest() for r in raw], pa.binary()), pa.array([f[known[f]].tobytes() for f in own], pa.binary()), batch.column("rating")],
                names=["whole", "features", "rating"])

    return only


def fit_on_ratings(docs: DataFrame, ratings: DataFrame, sample: int = 10_000) -> OrdinalModel:
    """Fit the model to documents (``doc_id``, ``text``) that have a rating (``doc_id``, integer ``rating``).

    At most ``sample`` ratings are used, chosen by the hash of their id. Spark screens the
    features of these texts, and the driver holds only the telling ones. Null ids and
    ratings are left out.
    """
    chosen = (
        ratings.select("doc_id", F.col("rating").cast("int").alias("rating")).dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "rating").limit(sample)
    )
    rated = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "rating")
    texts = settled(rated.mapInArrow(_feature_rows, "features binary, rating int"))
    given = [(r["rating"], r["count"]) for r in texts.groupBy("rating").count().orderBy("rating").collect()]
    if len(given) < 2:
        return fit_ordinal([], [rating for rating, _ in given])
    values, counts = np.array(given, dtype=float).T
    mean = np.average(values, weights=counts)
    totals = texts.mapInArrow(_feature_totals, "feature int, texts long, ratings long").groupBy("feature").agg(
        F.sum("texts").alias("texts"), F.sum("ratings").alias("ratings")).filter(F.col("texts") >= LEAST).toArrow()
    feature, of, total = (totals.column(c).to_numpy() for c in ("feature", "texts", "ratings"))
    known = np.zeros(1 << BITS, dtype=bool)
    known[feature] = _telling(of, total - of * mean, np.sqrt(np.average((values - mean) ** 2, weights=counts)), LEAST)
    rows = texts.mapInArrow(_only(known), "whole binary, features binary, rating int").collect()
    rows.sort(key=lambda r: (r.whole, r.rating))
    return fit_ordinal([np.frombuffer(r.features, dtype=np.int32) for r in rows], [r.rating for r in rows])


def graded(model: OrdinalModel, text: Column) -> Column:
    """A struct of a text's ``expected_grade`` and ``top_chance``, the chance that it deserves the highest grade.

    A null text or one without words gets the lowest grade and chance 0. A model without
    thresholds, fitted to fewer than two distinct ratings, gives every other text chance 1.
    """

    @F.arrow_udf("expected_grade double, top_chance double")
    def grade(texts: pa.Array) -> pa.Array:
        raw = texts.to_pylist()
        above = model.chances(raw)
        if not above.shape[1]:
            above = np.array([[float(bool((t or b"").split()))] for t in raw])
        steps = np.diff(model.grades) if len(model.grades) > 1 else np.zeros(1)
        expected = (model.grades[0] if model.grades else 0) + above @ steps
        return pa.StructArray.from_arrays([pa.array(expected, pa.float64()), pa.array(above[:, -1], pa.float64())], names=["expected_grade", "top_chance"])

    return grade(text.cast("binary"))


def grade_documents(docs: DataFrame, ratings: DataFrame, least: float = 0.5) -> DataFrame:
    """Grade every document: ``doc_id``, ``expected_grade``, ``top_chance`` and ``selected``.

    ``selected`` says whether the highest grade is at least ``least`` likely. Every input
    row gives one row; other columns are ignored.
    """
    model = fit_on_ratings(docs, ratings)
    return docs.select("doc_id", graded(model, F.col("text")).alias("_grade")).select(
        "doc_id", "_grade.expected_grade", "_grade.top_chance", (F.col("_grade.top_chance") >= least).alias("selected")
    )


def good_documents(docs: DataFrame, ratings: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs``, all columns, without those whose highest grade is less than ``least`` likely."""
    return docs.filter(graded(fit_on_ratings(docs, ratings), F.col("text"))["top_chance"] >= least)


def marks(labels: DataFrame) -> DataFrame:
    """Ratings from 0 to 2 out of two yes-or-no labels: a mark for good quality and a mark for not being toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("rating"))


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The grade of every document, learnt from the labelled ones."""
    return grade_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), marks(spark.read.parquet(f"{sf_dir}/labels.parquet")))
