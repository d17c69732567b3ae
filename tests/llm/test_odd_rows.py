"""Operators on rows made up to be awkward: no rows, nulls, blanks, repeats, very long texts, clashing column names."""

from __future__ import annotations

from tillhouse.llm import licences, quality, token_counts

SCHEMA = "doc_id long, text string, n_tokens string, _grade int, top_chance string, features int, rating int"
NOTICE = "Licensed under the MIT License."


def odd(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, "x", 1, 1) for i, t in rows], SCHEMA)


def test_token_counts_of_odd_rows(spark):
    pieces = {"▁": -4.0, "a": -2.0, "b": -2.0, "ab": -2.5, "▁ab": -3.0}
    rows = [(1, "ab ab"), (1, "ab ab"), (2, None), (3, ""), (4, " \n\t"), (None, "aab"), (5, "ab " * 400_000), (6, "é")]
    got = sorted((tuple(r) for r in token_counts.count_tokens(odd(spark, rows), pieces).collect()), key=repr)
    # "▁aab" is cut into "▁", "a" and "ab"; "é" has no piece, so each of its two bytes is a token.
    want = [(1, 2, 2), (1, 2, 2), (2, 0, 0), (3, 0, 0), (4, 0, 0), (None, 1, 3), (5, 400_000, 400_000), (6, 1, 3)]
    assert got == sorted(want, key=repr)
    assert token_counts.count_tokens(odd(spark, []), pieces).count() == 0


def test_grades_of_odd_rows(spark):
    texts = [(i, f"word{i % 7} text {'nasty' if i % 3 == 0 else 'plain'}") for i in range(120)]
    extra = [(3, texts[3][1]), (500, None), (501, ""), (502, "plain text " * 300_000), (None, "plain text")]
    docs, ratings = odd(spark, texts + extra), spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)], "doc_id long, rating int")
    got = quality.grade_documents(docs, ratings).collect()
    assert len(got) == 125
    selected = {r.doc_id: r.selected for r in got}
    assert [selected[i] for i in range(120)] == [i % 3 > 0 for i in range(120)]
    assert (selected[500], selected[501], selected[502], selected[None]) == (False, False, True, True)
    kept = quality.good_documents(docs, ratings)
    assert kept.columns == docs.columns and kept.count() == 82
    assert quality.grade_documents(odd(spark, []), ratings).count() == 0


def test_licences_of_odd_rows(spark):
    filler = "some plain words here\n" * 20_000
    rows = [(1, NOTICE), (1, NOTICE), (2, None), (3, ""), (4, filler), (5, filler + NOTICE), (None, NOTICE)]
    got = licences.scan_licences(odd(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_lines, tuple(n.line for n in r.licences)) for r in got if r.licences} == {(1, 1, (1,)), (None, 1, (1,)), (5, 20_001, (20_001,))}
    assert [r.n_lines for r in got if r.doc_id == 2] == [0]
    assert licences.scan_licences(odd(spark, [])).count() == 0
