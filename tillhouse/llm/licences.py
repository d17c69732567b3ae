"""Find licence notices and licence texts by the Dice coefficient over word bigrams.

A text is normalised (lower case, words of letters and digits) and its passages are compared
with templates: the usual notices and the full texts of licences. A passage is a line, or as
many consecutive words as the template has, wherever they start and however they are wrapped.

Two sets of m and n bigrams can reach a coefficient of t only if they share t / (2 - t) times
n, so a template is compared only where that many of its bigrams lie close enough together.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_VERSIONS = {"GPL": ("2.0", "3.0"), "LGPL": ("2.1", "3.0"), "AGPL": ("3.0",)}
_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License"],
}

#: The notices by which texts and files name their licence.
NOTICES = {name: [f"{how} the {n}" for n in names for how in ("Licensed under", "Under the terms of")] for name, names in _NAMES.items()}
for _name in ("MIT", "ISC"):
    NOTICES[_name] += [f"{how} under the {_name} License." for how in ("Released", "Distributed", "Available")]
for _name, _kind in _GNU.items():
    _licence = f"GNU {_kind} Public License"
    NOTICES[_name] = [f"Licensed under the {_licence}", f"Under the terms of the {_licence}"]
    for _version in _VERSIONS[_name]:
        _short = _version.removesuffix(".0")
        NOTICES[f"{_name}-{_version}"] = [
            f"This work is licensed under the {_licence}, version {_short}.", f"Licensed under the {_licence}, version {_short}.",
            f"Licensed under the {_licence} v{_short}.", f"Under the terms of the {_licence}, version {_short}.",
            f"you can redistribute it and/or modify it under the terms of the {_licence} as published by the Free Software Foundation, "
            f"either version {_short} of the License, or (at your option) any later version.",
        ]
NOTICES["BSD-3-Clause"].append("Use of this source code is governed by a BSD-style license.")
NOTICES["MPL-2.0"] += [
    "This file is subject to the terms of the Mozilla Public License, version 2.0.",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
]
NOTICES["CC-BY-4.0"].append("Licensed under CC BY 4.0.")
NOTICES["CC-BY-SA-4.0"].append("Licensed under CC BY-SA 4.0.")
NOTICES["CC-BY-NC-4.0"].append("Licensed under CC BY-NC 4.0.")
NOTICES["CC0-1.0"] = ["Released into the public domain under CC0 1.0."]
#: The full texts, in a file for each licence.
for _file in sorted(Path(__file__).with_name("licence_texts").glob("*.txt")):
    NOTICES.setdefault(_file.stem, []).append(_file.read_text(encoding="utf-8"))

#: Bigrams from which a template counts as long; long ones know many common bigrams and are looked up apart.
LONG = 60
_BREAK = "\r\n|\r|\n"


def _words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def _bigrams(words: Column) -> Column:
    """Hashes of the pairs of neighbouring words, repeats included."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b))


def _among(pairs: set[int]) -> str:
    return f"in ({', '.join(f'{p}L' for p in sorted(pairs))})"


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out once."""
    return F.transform(F.array(value), then)[0]


def _need(pairs: set[int], least: float) -> int:
    """How many of a template's bigrams a passage must have at least."""
    return max(1, ceil(len(pairs) * least / (2 - least) - 1e-9))


def _passages(t: Column, hits: Column, least: float) -> Column:
    """Passages that are like template ``t``, as structs; ``hits`` are the places of its bigrams."""

    def scored(first: Column, size: Column) -> Column:
        return _with(F.array_distinct(F.slice("_pairs", first + 1, size)), lambda own: _with(F.size(F.array_intersect(own, t["pairs"])), lambda shared: F.struct(
            shared.alias("shared"), (shared * 2.0 / (F.size(own) + F.size(t["pairs"]))).alias("dice"), t["name"].alias("name"), first.alias("first"), (first + size).alias("last"))))

    def line(at: Column) -> Column:
        return F.get("_line_of", at)

    # A window that starts on an unknown bigram gains by moving on, and one inside a run of known ones by moving back.
    starts = F.filter(hits, lambda x, i: (F.get(hits, i + t["need"] - 1)["at"] < x["at"] + t["length"]) & (
        (x["pair"] == t["start"]) | (i == 0) | (F.get(hits, F.greatest(i - 1, F.lit(0)))["at"] < x["at"] - 1)))
    room = F.greatest(F.size("_pairs") - t["length"], F.lit(0))
    windows = F.transform(F.array_distinct(F.transform(starts, lambda x: F.least(x["at"], room))), lambda at: scored(at, F.least(t["length"], F.size("_pairs"))))
    full = F.array_distinct(F.transform(F.filter(hits, lambda x, i: line(F.get(hits, i + t["need"] - 1)["at"]) == line(x["at"])), lambda x: line(x["at"])))
    fitting = F.filter(full, lambda n: (F.get("_sizes", n) - 1).between(t["need"], t["length"] * (2 - least) / least))
    lines = F.transform(fitting, lambda n: scored((F.array_position("_line_of", n) - 1).cast("int"), F.get("_sizes", n) - 1))
    return F.filter(F.concat(windows, lines), lambda x: x["dice"] >= least)


def _rarest(words: list[str], pairs: list[int], least: float) -> list[int]:
    """Bigrams of a template, those with the longest words first, of which every passage like it has at least one."""
    weight = {p: min(len(a), len(b)) + max(len(a), len(b)) / 100 for p, a, b in zip(pairs, words, words[1:])}
    return sorted(weight, key=lambda p: (-weight[p], p))[: len(weight) - _need(set(pairs), least) + 1]


def scan_licences(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licence notices and licence texts in every text, one row for each input row.

    ``notices`` has the templates of each name, of two words or more. ``licences`` lists the
    passages found: ``line`` (from 1) in which one starts, ``name`` and ``dice``, the
    coefficient, at least ``least``. Of passages that overlap, the one that shares most with
    its template counts. ``n_lines`` is the number of lines. The list is empty for a text
    without notices and for a null text, which has no lines. Other columns are ignored.
    """
    known = docs.sparkSession.createDataFrame([(n, t) for n in sorted(notices) for t in notices[n]], "name string, notice string")
    templates = [(r.name, r.pairs) for r in known.select("name", _bigrams(_words(F.col("notice"))).alias("pairs")).collect() if r.pairs]
    long = [set(pairs) for _, pairs in templates if len(pairs) > LONG]
    # A passage lacks so few bigrams of a short template that it has one of any that many and one more; those with longer words are rare.
    telling = {p for r in known.select(_words(F.col("notice")).alias("words"), _bigrams(_words(F.col("notice"))).alias("pairs")).collect() if 0 < len(r.pairs) <= LONG
               for p in _rarest(r.words, r.pairs, least)}
    hint = F.expr(f"exists(_pairs, p -> p {_among(telling)})") if telling else F.lit(False)
    if long:
        hint = hint | (F.size(F.expr(f"filter(_pairs, p -> p {_among(set().union(*long))})")) >= min(_need(p, least) for p in long))
    table = F.array(*[F.struct(
        F.lit(name).alias("name"), F.split(F.lit(",".join(map(str, sorted(set(pairs))))), ",").cast("array<long>").alias("pairs"), F.lit(pairs[0]).cast("long").alias("start"),
        F.lit(len(pairs)).alias("length"), F.lit(_need(set(pairs), least)).alias("need")) for name, pairs in templates])

    worded = docs.select(F.col(id_col).alias("doc_id"), F.transform(F.split(F.col(text_col), _BREAK), _words).alias("_lines"))
    placed = worded.select(
        "doc_id", F.transform("_lines", F.size).alias("_sizes"), _bigrams(F.flatten("_lines")).alias("_pairs"),
        F.flatten(F.transform("_lines", lambda words, i: F.array_repeat(i, F.size(words)))).alias("_line_of"),
    )
    possible = F.filter(table, lambda t: F.size(F.array_intersect("_pairs", t["pairs"])) >= t["need"])
    found = F.transform(possible, lambda t: _with(
        F.filter(F.transform("_pairs", lambda p, i: F.struct(p.alias("pair"), i.alias("at"))), lambda x: F.array_contains(t["pairs"], x["pair"])),
        lambda hits: _passages(t, hits, least)))
    passages = placed.select("doc_id", "_sizes", "_line_of", F.when(hint, F.sort_array(F.flatten(found), asc=False)).alias("_found"))
    apart = F.aggregate("_found", F.slice("_found", 1, 0), lambda kept, x: F.when(
        F.exists(kept, lambda k: (k["first"] <= x["last"]) & (x["first"] <= k["last"])), kept).otherwise(F.concat(kept, F.array(x))))
    listed = F.transform(apart, lambda x: F.struct((F.get("_line_of", x["first"]) + 1).alias("line"), x["name"].alias("name"), x["dice"].alias("dice")))
    return passages.select("doc_id", F.coalesce(F.size("_sizes"), F.lit(0)).alias("n_lines"), F.coalesce(F.array_sort(listed), F.array()).alias("licences"))


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices named in each document."""
    return scan_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
