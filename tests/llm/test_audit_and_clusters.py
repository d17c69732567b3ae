"""Source audit, clusters and common lines against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tillhouse.llm import centroids, common_lines, divergence

DOCS = "doc_id long, text string, lang string, source string, n long, total long, term string, high long, at int, doc string, dropped int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, 1, 1, "clash", 1, 1, "clash", 1) for i, t, lang, source in rows], DOCS)


def audit(rows, least, top):
    """The audit's definition, term by term."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    found, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        found[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = []
    for lang in found:
        kept = [t for t, n in found[lang].items() if n >= least]
        own = {s: c for (at, s), c in counts.items() if at == lang}
        share = {s: (lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept})(c) for s, c in [*own.items(), (None, sum(own.values(), Counter()))]}
        surprise = lambda p, q: (p - q) ** 2 // q
        for source in own:
            p = share[source]
            pairs = [(sum(surprise(p[t], share[o][t]) for t in kept), o) for o in own if o != source]
            terms = [(surprise(p[t], share[None][t]), t) for t in kept if own[source][t] and p[t] > share[None][t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                best = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
                out += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [3, 200])
def test_source_audit(spark, top):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcXYé_9\x7f", k=rng.randint(1, 3))) for _ in range(60)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 40))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "", None])) for i in range(80)]
    rows += [(90, "once", "fr", "a"), (91, None, "fr", "b"), (92, None, "en", "silent"), (93, "Word " * 400, "en", "a"), (93, "Word " * 400, "en", "a"), (None, "ÀÉ 中文", "de", "z")]
    got = divergence.source_audit(frame(spark, rows), top=top).collect()
    assert sorted(map(tuple, got)) == audit(rows, 3, top)
    assert divergence.source_audit(frame(spark, [])).count() == 0


def test_long_texts_are_counted_in_pieces(monkeypatch):
    monkeypatch.setattr(divergence, "PIECE", 7)
    text = b"one three  elevenletters a bc " * 5
    assert [t for piece in divergence._pieces(text) for t in piece.split()] == text.split()
    assert list(divergence._pieces(b"")) == []


def test_clusters(spark):
    rng = random.Random(5)
    middles = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(5)]
    rows = [(i, [m + rng.gauss(0, 0.2) for m in rng.choice(middles)]) for i in range(200)] + [(i, [0.5, 0.25, 0.0, -0.01]) for i in range(300, 320)]
    rows.append(rows[7])
    odd = [(1, None), (2, []), (3, [1.0] * 5), (4, [1.0, None, 1.0, 1.0]), (5, [math.nan] * 4), (6, [math.inf, 0.0, 0.0, 0.0])]
    got = centroids.cluster_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), clusters=6, size=4).collect()

    points = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    middle = [p for _, p in sorted(points, key=lambda x: (hashlib.sha256(f"1:{x[0]}".encode()).hexdigest(), x[1]))[:6]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda p: min(range(6), key=lambda c: (far(p, middle[c]), c))
    for _ in range(3):
        members = defaultdict(list)
        for _, p in points:
            members[nearest(p)].append(p)
        middle = [[sum(x) // len(x) for x in zip(*members[c], strict=True)] if members[c] else middle[c] for c in range(6)]
    want = [(i, nearest(p), far(p, middle[nearest(p)])) for i, p in points]
    inertia = Counter()
    for _, c, d in want:
        inertia[c] += d
    digest = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in middle]
    assert sorted(map(tuple, got)) == sorted((i, c, d, inertia[c], sum(inertia.values()), digest[c]) for i, c, d in want)


def test_few_and_huge_vectors(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string")
    assert centroids.cluster_vectors(table([]), size=2).count() == 0
    got = centroids.cluster_vectors(table([(None, [1.0, 2.0], "x"), (1, [3e38, -3e38], "x"), (2, [-3e38, 3e38], "x")]), clusters=2, size=2).collect()
    assert len(got) == 3 and {r.cluster for r in got} == {0, 1} and all(r.distance >= 0 for r in got)


@pytest.mark.parametrize("batches", [1, 3, 9])
def test_common_lines(spark, batches):
    rng = random.Random(7)
    shared = [f"Shared line {i} " + "é" * i + "x" * 30 for i in range(12)]
    shown = lambda line: rng.choice(["", " \t", "\v"]) + rng.choice([line, line.upper().replace("É", "é"), line]) + rng.choice(["", "\r", "  "])
    rows = []
    for i in range(120):
        lines = [shown(rng.choice(shared[: 1 + i % 12])) if rng.random() < 0.5 else f"own {rng.random()} " + "y" * rng.randint(0, 40) for _ in range(rng.randint(0, 9))]
        rows.append((i * 10**15 + 2**53, "\n".join(lines), None, None))
    rows += [(5, None, None, None), (6, "", None, None), (7, "\n\n", None, None), (8, "\n".join(["Only here, but very often, very often"] * 3000), None, None), (9, shared[0] + "\n", None, None)]
    rows += [rows[50], rows[50], (None, shared[1] + "\nmore", None, None), (None, shared[1], None, None)]
    key = lambda line: re.sub(r"[A-Z]", lambda m: m[0].lower(), line).strip(" \t\n\v\f\r")
    order = lambda i: (i is None, i or 0)
    held = defaultdict(list)
    for i, text, _, _ in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            held[k].append(order(i))
    want = []
    for i, text, _, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(held[key(x)]) < 5 or order(i) == max(held[key(x)])]
        want.append((str(i), len(lines), len(lines) - len(kept), "\n".join(kept)))
    got = common_lines.drop_common_lines(frame(spark, rows), batches=batches).collect()
    assert sorted((str(r.doc_id), r.n_lines, len(r.dropped), r.kept) for r in got) == sorted(want)


def test_no_documents_have_no_common_lines(spark):
    assert common_lines.drop_common_lines(frame(spark, [])).count() == 0
