"""Fingerprints, search, grading, counting, licences, mixing and packing on small rows made up for the tests."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillhouse.llm import fingerprints, licences, mixing, neighbours, packing, quality, token_counts

SCHEMA = "doc_id long, text string, source string, size int, bucket int, rank int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, s, 1, 1, 1) for i, t, s in rows], SCHEMA)


def test_fingerprints_add_up_and_ignore_order(spark):
    df = spark.createDataFrame([("One here.\nTwo there. Three", "Three\nOne here. Two there", "Three", "One here\nTwo there", None)], "a string, b string, c string, d string, e string")
    lanes = df.select(*[fingerprints.passage_hashes(F.col(c)).alias(c) for c in df.columns]).select(*[fingerprints.summed(F.col(c)).alias(c) for c in df.columns])
    r = lanes.select(
        "*", fingerprints.with_added(F.col("c"), F.col("d")).alias("added"), fingerprints.with_removed(F.col("a"), F.col("c")).alias("removed"),
        fingerprints.likeness(F.col("a"), F.col("b")).alias("same"), fingerprints.likeness(F.col("e"), F.col("e")).alias("empty"), fingerprints.as_text(F.col("a")).alias("text")).first()
    assert r.a == r.b == r.added != r.d == r.removed
    assert r.same == r.empty == 1.0 and set(r.e) == {0} and len(r.text) == 296


def test_likeness_follows_the_shared_part(spark):
    sentences = [f"Sentence number {i} here." for i in range(300)]
    rows = [(k, " ".join(sentences[:200]), " ".join(sentences[k : k + 200]), "nothing alike. at all") for k in (0, 50, 100)]
    got = fingerprints.version_likeness(spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")).collect()
    assert all(abs(r.near_edited - (1 - r.doc_id / 200)) < 0.25 and r.near_next < 0.4 for r in got)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((400, 12))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows[21] = (21, rows[20][1])
    odd = [(1000, None), (1020, [0.0] * 12), (1040, [math.nan] * 12), (1060, [None] * 12), (1080, [1.0]), (None, rows[3][1]), rows[5]]
    got = neighbours.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), k=5).collect()
    matrix = np.array([v for _, v in rows])
    hits = 0
    for q in range(0, 400, 20):
        scores = matrix @ matrix[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-round(scores[i], 9), i))[:5]
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(math.isclose(r.score, scores[r.vec_id]) for r in own)
        hits += len(set(best) & {r.vec_id for r in own})
    assert len(got) == 100 and hits >= 90
    assert neighbours.nearest(spark.createDataFrame(odd[:4], "vec_id long, embedding array<double>")).count() == 0


def test_queries_stream_past_a_shard(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.standard_normal((400, 12)))], "vec_id long, embedding array<double>")
    whole = sorted(neighbours.nearest(vectors, k=5).collect())
    sizes, sorted_shards = [], neighbours.sorted_shards

    def watched(*sides):
        both = sorted_shards(*sides)
        parts = neighbours.same_shard(iter(both.toArrow().to_batches(max_chunksize=50)))
        sizes.extend((len(set(p.column("shard").to_pylist())), len(set(p.column("asks").to_pylist())), p.num_rows) for p in parts if p.column("asks")[0].as_py())
        return both

    monkeypatch.setattr(neighbours, "sorted_shards", watched)
    monkeypatch.setattr(neighbours, "QUERIES_AT_ONCE", 4)
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 90)
    assert sorted(neighbours.nearest(vectors, k=5).collect()) == whole
    # No task holds more than a few queries at once, though each shard meets most of them.
    assert sum(n for _, _, n in sizes) > 20 and {s[:2] for s in sizes} == {(1, 1)} and max(n for _, _, n in sizes) == 4


@pytest.mark.parametrize("seed", range(4))
def test_equal_unit_vectors_are_all_found(spark, seed):
    rng = np.random.default_rng(seed)
    vectors = rng.standard_normal((1000, 64))
    vectors[rng.permutation(1000)[:300]] = vectors[0]
    vectors = (vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.float32)
    got = neighbours.nearest(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>"), lists=1 + 9 * (seed % 2)).collect()
    assert len(got) == 50 * 20
    same = np.flatnonzero((vectors == vectors[0]).all(axis=1)).tolist()
    for q in same:
        if q % 20 == 0:
            assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == [i for i in same if i != q][:20]


@pytest.mark.parametrize("lists", [4, 30])
def test_recall_with_several_lists(spark, lists):
    vectors = np.random.default_rng(9).standard_normal((1500, 32))
    got = neighbours.nearest(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"), k=10, lists=lists).collect()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(75), np.arange(0, 1500, 20)] = -np.inf
    best = {(q * 20, int(v)) for q, row in enumerate(np.argsort(-scores, axis=1)[:, :10]) for v in row}
    assert len(best & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(best)


def test_grades_on_held_out_texts(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    # Invented ratings: each of two marker words takes a grade away.
    rows = []
    for i in range(900):
        marks = [w for w in ("awful", "junk") if rng.random() < 0.4]
        rows.append((i, " ".join([word() for _ in range(rng.randint(5, 60))] + marks), 2 - len(marks)))
    docs = frame(spark, [(i, t, None) for i, t, _ in rows] + [(5000, None, None), (5001, " ", None)])
    ratings = spark.createDataFrame([(i, g) for i, _, g in rows[:600]] + [(None, 1), (3, None)], "doc_id long, rating int")
    got = {r.doc_id: r for r in quality.grade_documents(docs, ratings).collect()}
    assert np.mean([got[i].selected == (g == 2) for i, _, g in rows[600:]]) > 0.95
    assert np.mean([round(got[i].expected_grade) == g for i, _, g in rows[600:]]) > 0.9
    assert not got[5000].selected and got[5001].expected_grade == 0
    unrated = quality.good_documents(docs, ratings.limit(0))
    assert unrated.count() == 900 and unrated.columns == docs.columns


def test_rare_forms_of_a_telling_word_count_together():
    rng = random.Random(2)
    ending = lambda: "".join(rng.choices("abcdefghijklmnop", k=5))
    # Invented texts: in the low-rated ones a word of one stem appears, hardly ever in the same form.
    rows = [(" ".join([ending() for _ in range(20)] + ["achlich" + ending()] * (i % 5 == 0)).encode(), 1 + (i % 5 != 0)) for i in range(600)]
    features = [f for text, _ in rows[:400] for _, f in quality.text_features([text])]
    model = quality.fit_ordinal(features, [g for _, g in rows[:400]])
    assert np.mean((model.chances([t for t, _ in rows[400:]])[:, -1] >= 0.5) == [g == 2 for _, g in rows[400:]]) > 0.95


def test_token_counts_equal_the_best_of_all_cuts():
    rng = random.Random(2)
    pieces = {"▁": -3.0} | {"".join(rng.choices("▁abc", k=rng.randint(1, 3))): -rng.random() * 5 - 1 for _ in range(30)}
    counter = token_counts.PieceCounter(pieces)

    def best(token):
        options = []
        for cuts in itertools.product([0, 1], repeat=len(token) - 1):
            ends = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(token)]
            score = used = 0
            for a, b in itertools.pairwise(ends):
                part = token[a:b]
                if part in pieces:
                    score, used = score + pieces[part], used + 1
                elif b - a == 1:
                    n = len(part.encode())
                    score, used = score + n * counter.unknown, used + n
                else:
                    break
            else:
                options.append((round(score, 9), -used))
        return -max(options)[1]

    words = ["".join(rng.choices("abcé", k=rng.randint(1, 8))) for _ in range(150)]
    assert counter.count([" ".join(words), None, " "]) == [sum(best("▁" + w) for w in words), 0, 0]


def test_licence_notices(spark):
    text = "First line.\nlicensed under the APACHE license, version 2.0\n" + "word " * 500 + "\nReleased under the MIT License!"
    got = {r.doc_id: r for r in licences.scan_licences(frame(spark, [(1, text, None), (2, None, None), (3, "", None), (4, "the license of the version", None)])).collect()}
    assert [(x.line, x.name, x.dice) for x in got[1].licences] == [(2, "Apache-2.0", 1.0), (4, "MIT", 1.0)]
    assert [got[i].n_lines for i in (1, 2, 3, 4)] == [4, 0, 1, 1] and got[2].licences == got[3].licences == got[4].licences == []


def test_licences_inside_lines_over_lines_and_in_full(spark):
    body = {name: licences.NOTICES[name][-1] for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "AGPL-3.0")}
    texts = {
        "MIT": ["This project is released under the MIT License.", "Licensed under the MIT License.", "Some words, then: released under\nthe MIT\nLicense. More words follow here."],
        "GPL-2.0": ["Our tool is licensed under the GNU General Public License, version 2, as is its manual."],
    }
    cases = [(name, 1, t) for name, own in texts.items() for t in own] + [(name, 3, f"Copyright: the authors\n\n{t}\nint main;") for name, t in body.items()]
    got = {r.doc_id: r.licences for r in licences.scan_licences(frame(spark, [(i, t, None) for i, (_, _, t) in enumerate(cases)])).collect()}
    assert [{x.name for x in got[i]} for i in range(len(cases))] == [{name} for name, _, _ in cases]
    assert all(got[i][0].line >= line for i, (_, line, _) in enumerate(cases))


def test_targets_share_what_full_sources_leave():
    # 1.5 times 1,110 words by weights 3, 1, 2, 3; b and the nameless source are full at twice their size.
    assert mixing.source_targets({"b": 100, "a": 1000, None: 10, "c": 0}) == {"a": 1445, "b": 200, "c": 0, None: 20}
    assert all(v >= s for v, s in zip(mixing.source_targets({"a": 10, "b": 50}, least=1.0).values(), (10, 50)))


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(0, 400), "hot" if i % 3 else rng.choice(["x", "y", None, ""])) for i in range(600)] + [(7, "w w", "hot"), (7, "w w", "hot"), (None, None, None)]
    docs = frame(spark, rows)
    got = mixing.words_taken(docs).collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 64
    again = mixing.words_taken(docs).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    whole = mixing.mixed_documents(docs)
    assert whole.columns == docs.columns and whole.select("doc_id").distinct().count() == 601
    assert mixing.words_taken(docs.limit(0)).count() == 0


def test_small_sources_reach_their_target(spark):
    # Weights 3, 1 and 2 leave more for a and b than they may take, twice their size.
    docs = frame(spark, [(1, "w " * 40, "a"), (2, "w " * 70, "b"), (3, "w " * 90_000, "c")])
    got = {r.source: (r.target, r.taken) for r in mixing.words_taken(docs).collect()}
    assert got["a"] == (80, 80) and got["b"] == (140, 140) and abs(got["c"][1] - got["c"][0]) <= 64


def test_boundaries_pad_least():
    lengths, counts = np.array([1, 4, 5, 9, 20]), np.array([7, 3, 2, 5, 1])
    waste = lambda ends: sum(c * (min(e for e in ends if e >= n) - n) for n, c in zip(lengths, counts))
    best = min(waste([*ends, 20]) for ends in itertools.combinations(lengths[:-1].tolist(), 2))
    assert waste(packing.best_boundaries(lengths, counts, 3)) == best


def test_batches_hold_the_budget_and_every_row(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.choice([0, 3, 50, 700, 3000]), None) for i in range(500)] + [(1, "w", None), (1, "w", None), (None, None, None)]
    got = packing.training_batches(frame(spark, rows), buckets=4, budget=2000).collect()
    assert len(got) == len(rows)
    batches: dict = {}
    for r in got:
        assert r.n_words <= r.padded_length
        batches.setdefault((r.bucket, r.batch), []).append(r)
    for (bucket, batch), rows_in in batches.items():
        room = max(1, 2000 // max(rows_in[0].padded_length, 1))
        last = max(b for k, b in batches if k == bucket)
        assert sorted(r.slot for r in rows_in) == list(range(len(rows_in))) and (len(rows_in) == room or batch == last and len(rows_in) < room)
    assert packing.training_batches(frame(spark, [])).count() == 0


def test_only_telling_features_reach_the_fit(spark, monkeypatch):
    # Texts made up for the test: one telling word each, and many words that say nothing.
    texts = [(i, ("fine" if i % 2 else "poor") + "".join(f" w{i * 50 + j}" for j in range(50)), i % 2) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, rating int")
    whole = quality.fit_ordinal([f for _, text, _ in texts for _, f in quality.text_features([text.encode()])], [r for _, _, r in texts])
    sizes, fit = [], quality.fit_ordinal
    monkeypatch.setattr(quality, "fit_ordinal", lambda features, ratings: sizes.extend(map(len, features)) or fit(features, ratings))
    model = quality.fit_on_ratings(docs, docs)
    assert len(sizes) == 200 and max(sizes) < 20
    assert abs(model.weights - whole.weights).max() < 1e-6
