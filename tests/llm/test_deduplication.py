"""Deduplication operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tillhouse.llm import byte_repeats, repeats, simhash, word_repeats
from tillhouse.llm.components import connected

SCHEMA = "doc_id long, text string, doc string, tag int, windows string"


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Random prose with shared passages, near copies, exact copies, repeated rows, nulls and a long periodic text."""
    rng = random.Random(11)
    prose = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n))
    shared, texts = prose(70), [prose(rng.randint(1, 150)) for _ in range(25)]
    texts += [f"{prose(20)} {shared}\n{prose(9)}" for _ in range(5)]
    texts += [texts[0], texts[0], shared.replace("a", "b", 1), shared + " x", "spam " * 900, "", " \t\n", "Ab  aB", None]
    rows = list(enumerate(texts, 1))
    return [*rows, rows[26], (3, shared), (None, texts[1]), (None, shared)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 0, "clash") for i, t in rows], SCHEMA)


def cut(units, width, is_repeated):
    gone = [False] * len(units)
    for p in range(len(units) - width + 1):
        if is_repeated(tuple(units[p : p + width])):
            gone[p : p + width] = [True] * width
    return [u for u, g in zip(units, gone) if not g]


def order(i):
    return (i is None, i or 0)


@pytest.fixture(params=[20_000, 1], ids=["few places", "crowded"])
def crowd(request, monkeypatch):
    """With the smaller number nearly every phrase that is open at all is too frequent for one task."""
    for module in (byte_repeats, word_repeats):
        monkeypatch.setattr(module, "CROWD", request.param)


@pytest.mark.parametrize("first_stays", [False, True])
def test_repeated_bytes(spark, crowd, first_stays):
    rows, width = odd_texts(), 60
    seen, first = Counter(), {}
    for i, text in rows:
        raw = (text or "").encode()
        for p in range(len(raw) - width + 1):
            key = tuple(raw[p : p + width])
            seen[key] += 1
            first[key] = min(first.get(key, order(i)), order(i))
    got = byte_repeats.remove_repeated_bytes(frame(spark, rows), width, first_stays=first_stays).collect()
    want = []
    for i, text in rows:
        raw = (text or "").encode()
        want.append((str(i), len(raw), bytes(cut(raw, width, (lambda k: first[k] < order(i)) if first_stays else (lambda k: seen[k] > 1)))))
    assert sorted((str(r.doc_id), r.n_bytes, bytes(r.kept)) for r in got) == sorted(want)
    assert all(r.n_bytes - sum(s.end - s.start for s in r.spans) == len(r.kept) for r in got)


def test_windows_of_different_phrases_are_sorted_in_small_groups():
    rng = random.Random(6)
    pieces = [rng.randbytes(40) for _ in range(2_500)]
    pieces[1_701] = pieces[1_700]
    zeros = np.zeros(2_500, dtype=np.int32)
    batch = pa.RecordBatch.from_arrays([pa.array(np.arange(2_500) // 2), pa.array(np.arange(2_500)), pa.array(zeros), pa.array(zeros), pa.array(pieces, pa.binary())],
                                       names=["gram", "doc", "tag", "first", "piece"])
    found = list(byte_repeats._rank_pairs(30, False)(iter([batch])))
    assert len(found) > 2
    assert [(r["doc"], r["first"], r["last"]) for b in found for r in b.to_pylist()] == [(1_700, 0, 10), (1_701, 0, 10)]


def test_texts_without_repeats_keep_columns_and_clean_rows(spark):
    rows = [(1, "é" * 300), (2, "x" + "é" * 300), (3, "clean text"), (4, None)]
    docs = frame(spark, rows)
    got = byte_repeats.without_repeats(docs)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == {1: "é" * 300, 2: "x", 3: "clean text", 4: None}


def test_repeated_words(spark, crowd):
    rows, width, first = odd_texts(), 13, {}
    for i, text in rows:
        words = (text or "").encode().split()
        for p in range(len(words) - width + 1):
            key = tuple(words[p : p + width])
            first[key] = min(first.get(key, order(i)), order(i))
    got = word_repeats.remove_repeated_words(frame(spark, rows)).collect()
    want = [(str(i), len((text or "").encode().split()), b" ".join(cut((text or "").encode().split(), width, lambda k: first[k] < order(i))).decode()) for i, text in rows]
    assert sorted((str(r.doc_id), r.n_words, r.kept) for r in got) == sorted(want)


def test_a_phrase_in_very_many_texts(spark):
    # Invented: one phrase in 12,000 texts with other words around it; every 50th text also repeats what follows in the one before.
    rng = random.Random(8)
    phrase, last, rows = "the quick brown fox jumps over it", "", []
    for i in range(12_000):
        tail = " ".join(str(rng.random()) for _ in range(9))
        last = last if i % 50 == 1 else tail
        rows.append((i, f"{rng.random()} {phrase} {last} {i}"))
    got = {r.doc_id: r.n_words - len(r.kept.split()) for r in word_repeats.remove_repeated_words(frame(spark, rows)).collect()}
    assert got == {i: 16 * (i % 50 == 1) for i, _ in rows}


def test_only_places_alike_on_one_side_of_a_frequent_phrase_are_hashed(spark):
    # Invented texts around one phrase: two go on alike, two begin alike, one shares nothing else, and one is cut short.
    pieces = {1: "a b c PHRASE x y z", 2: "d e f PHRASE x y z", 3: "g h i PHRASE u v w", 4: "j h i PHRASE r s t", 5: "k l m PHRASE o p q", 6: "PHRASE o x y"}
    gram = int(repeats.Rolling(word_repeats._word_values(b"PHRASE")).windows(1).view(np.int64)[0])
    rows = spark.createDataFrame([(gram, i, 0, 7, t.encode()) for i, t in pieces.items()], repeats.PIECE)
    got = repeats.alike_pieces(rows, word_repeats._word_values, 5, 1)
    assert sorted(r.doc for r in got.collect()) == [1, 2, 3, 4]


def test_texts_move_once_however_frequent_a_phrase_is(spark, monkeypatch):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    # Invented: one passage in two texts and one in four, with other words around them.
    passages = [" ".join(f"{name}{i}" for i in range(30)) for name in "ab"]
    texts = [" ".join([*(f"{i}x{k}" for k in range(20)), passages[i > 1], *(f"{i}y{k}" for k in range(20))]) for i in range(6)]
    steps, settled = [], repeats.settled
    monkeypatch.setattr(repeats, "settled", lambda df: steps.append(df) or settled(df))
    monkeypatch.setattr(word_repeats, "CROWD", 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cut = word_repeats.remove_repeated_words(frame(spark, list(enumerate(texts))))
        assert [r.n_words - len(r.kept.split()) for r in sorted(cut.collect())] == [0, 30, 0, 30, 30, 30]
        # Texts are dealt by id and hash. No step on the way does that, and the last one joins them twice but moves them once.
        assert any("piece" in s.columns for s in steps)
        assert not [s for s in steps if re.search(r"hashpartitioning\(doc#\w+, tag#\w+, \d+\)", plan(s))]
        assert len(re.findall(r"ReusedExchange \[doc#\w+, tag#\w+, text#\w+\]", plan(cut))) == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_an_automaton_knows_every_passage():
    rng = random.Random(4)
    texts = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 40))] for _ in range(12)]
    automaton = word_repeats.SuffixAutomaton()
    for number, words in enumerate(texts):
        automaton.add(words, number)
    automaton.finish()
    for number, words in enumerate(texts):
        earlier = {tuple(t[p : p + 4]) for t in texts[:number] for p in range(len(t) - 3)}
        assert automaton.repeated(words, number, 4) == [p for p in range(len(words) - 3) if tuple(words[p : p + 4]) in earlier]


def test_fingerprint_bits():
    words = "one TWO three four É one two three".encode()
    shingles = [b" ".join(words.lower().split()[i : i + 3]) for i in range(6)]
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(words) % (1 << 64) == want
    assert simhash.fingerprint(b"Two words") % (1 << 64) == xxhash.xxh64(b"two words", seed=42).intdigest()
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_connect_what_is_close(spark, distance):
    rng = random.Random(distance)
    family = rng.getrandbits(63)
    # A large family of near copies fills single buckets; chains lead away from it.
    prints = {family ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 3))) for _ in range(300)} | {rng.getrandbits(63) for _ in range(50)}
    bits = np.array(sorted(prints), dtype=np.int64)
    links = simhash.linked_fingerprints(spark.createDataFrame([(int(b),) for b in bits], "bits long"), distance)
    got = {r.node: r.root for r in connected(links).collect()}
    close = np.bitwise_count((bits[:, None] ^ bits[None, :]).view(np.uint64)) <= distance
    root = np.arange(len(bits))
    while (lower := np.where(close, root[None, :], len(bits)).min(axis=1)).tolist() != root.tolist():
        root = lower
    assert [got.get(int(b), int(b)) for b in bits] == bits[root].tolist()


def test_one_document_of_each_group(spark):
    rows = [(5, "a b c d"), (2, "A b c d"), (2, "A b c d"), (None, "a b c d"), (7, ""), (9, None), (None, "other words entirely"), (4, "one more text here")]
    docs = frame(spark, rows)
    assert sorted((str(r.doc_id), r.text) for r in simhash.one_of_each(docs).collect()) == [
        ("2", "A b c d"), ("4", "one more text here"), ("7", ""), ("None", "other words entirely")]
    groups = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(groups, key=str) == sorted([(5, 2), (2, 2), (2, 2), (None, 2), (7, 7), (9, 7), (None, None), (4, 4)], key=str)


def test_empty_tables(spark):
    none = frame(spark, [])
    assert simhash.near_duplicates(none).count() == simhash.one_of_each(none).count() == 0
    assert byte_repeats.remove_repeated_bytes(none).count() == word_repeats.remove_repeated_words(none).count() == 0
