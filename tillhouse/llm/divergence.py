"""How the vocabulary of each source differs from other sources and from its whole language.

A term's share of a source is compared with its share elsewhere by a chi-square term. Most
terms of a corpus are rare, so very many share the same counts. Spark therefore groups terms
into cells of equal counts and evaluates each cell once. Cells are ranked by value with the
number of their terms; only the cells that reach the top are turned back into terms.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillhouse.llm.rows import settled

UNIT = 10**9
#: Small letters for capital ones and a space for every other ASCII character; all others are part of terms.
FOLDED = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
PIECE = 1 << 20
#: Terms, counted by source, that a task holds before it passes them on.
HELD_TERMS = 600_000
COUNTED = "lang string, term binary, docs long, source array<string>, n array<long>"


def _pieces(text: bytes) -> Iterator[bytes]:
    """Parts of about a megabyte, cut between terms."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and, by source, occurrences of each term of a language, added up over a slice of documents."""
    held: dict[str, tuple[Counter, dict[str, Counter]]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, (docs, sources) in held.items():
            parts = [pa.table({"term": pa.array(times.keys(), pa.binary()), "source": pa.array([source] * len(times), pa.string()), "n": pa.array(times.values(), pa.int64())})
                     for source, times in sources.items()]
            terms = pa.concat_tables(parts).group_by("term", use_threads=False).aggregate([("source", "list"), ("n", "list")]).combine_chunks()
            for part in terms.to_batches():
                term = part.column("term")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(term), pa.string()), term, pa.array([docs[t] for t in term.to_pylist()], pa.int64()), part.column("source_list"), part.column("n_list")],
                    names=["lang", "term", "docs", "source", "n"])
        held.clear()

    size = 0
    for batch in batches:
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text"), strict=True):
            docs, sources = held.setdefault(lang, (Counter(), {}))
            times = sources.setdefault(source, Counter())
            before, own = len(times), set()
            for piece in _pieces(text.as_py().translate(FOLDED)):
                terms = piece.split()
                times.update(terms)
                own.update(terms)
            docs.update(own)
            size += len(times) - before
            if size > HELD_TERMS:
                yield from flush()
                size = 0
    yield from flush()


def kept_terms(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``term``, its ``total`` and its ``counts`` by source, for terms in at least ``least`` documents of the language."""
    # Nearly all terms are rare; they go before their sources are told apart.
    found = F.sum("docs").over(W.partitionBy("term", "lang"))
    frequent = docs.mapInArrow(_count, COUNTED).withColumn("found", found).filter(F.col("found") >= least)
    by_source = frequent.select("term", "lang", F.inline(F.arrays_zip("source", "n"))).groupBy("term", "lang", "source").agg(F.sum("n").alias("n"))
    terms = by_source.groupBy("term", "lang").agg(F.sum("n").alias("total"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"))
    return terms.select("lang", F.col("term").cast("string").alias("term"), "total", "counts")


def _share(count: str, size: str) -> Column:
    """A count's share of all, in billionths, with one more occurrence of every kept term."""
    return F.call_function("div", (F.col(count) + 1).cast("decimal(28,0)") * F.lit(UNIT), F.col(size) + F.col("kept")) + 1


def _surprise(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value``, the surprise summed over all kept terms.

    Terms with the same counts in every source are compared once. The sizes of the sources
    are collected: there is one row for each, and a row of the result for each two.
    """
    sizes: dict[str, dict[str, int]] = {}
    for row in groups.filter("kept > 0").orderBy("lang", "source").collect():
        sizes.setdefault(row["lang"], {})[row["source"]] = row["size"] + row["kept"]

    def shares(source: np.ndarray, n: np.ndarray, rows: np.ndarray, height: int, out_of: list[int]) -> np.ndarray:
        share = np.tile(np.array([1 + UNIT // size for size in out_of]), (height, 1))
        for column in np.unique(source):
            at = source == column
            counts, which = np.unique(n[at], return_inverse=True)
            share[rows[at], column] = np.array([1 + UNIT * (c + 1) // out_of[column] for c in counts.tolist()])[which]
        return share

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                part = batch.filter(pa.compute.equal(batch.column("lang"), lang))
                counts, times = part.column("counts"), part.column("times").to_numpy()
                flat, rows = counts.flatten(), np.repeat(np.arange(len(counts)), pa.compute.list_value_length(counts).to_numpy())
                own = sizes[lang]
                place = {source: i for i, source in enumerate(own)}
                source = np.array([place[s] for s in flat.field("source").to_pylist()])
                share = shares(source, flat.field("n").to_numpy(), rows, len(counts), list(own.values()))
                total = sums.setdefault(lang, np.zeros((len(own), len(own)), dtype=np.int64))
                for other in range(len(own)):
                    total[:, other] += times @ _surprise(share, share[:, other : other + 1])
        for lang, total in sums.items():
            names, n = list(sizes[lang]), len(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n * n), pa.array(np.repeat(names, n).tolist()), pa.array(names * n), pa.array(total.ravel())], names=["lang", "source", "item", "value"])

    cells = terms.groupBy("lang", "counts").agg(F.count(F.lit(1)).alias("times"))
    found = cells.mapInArrow(compare, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").filter("source <> item")
    return pairs.join(found, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))


def telling_terms(terms: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """``lang``, ``source``, ``item``, ``value`` and ``rank`` of the ``top`` terms that a source uses more than its language does."""
    held = terms.select("lang", "term", "total", F.inline("counts"))
    cells = held.groupBy("lang", "source", "n", "total").agg(F.count(F.lit(1)).alias("terms")).join(groups, ["lang", "source"])
    valued = (
        cells.withColumn("p", _share("n", "size")).withColumn("q", _share("total", "lang_size")).filter("p > q")
        .select("lang", "source", "n", "total", "terms", F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("q")).alias("value"))
    )
    best_first = W.partitionBy("lang", "source").orderBy(F.desc("value"))
    levels = valued.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
    # Each value has at least one term, so the first ``top`` values hold all that can be ranked.
    ranked = levels.withColumn("level", F.row_number().over(best_first)).filter(F.col("level") <= top)
    earlier = best_first.rowsBetween(W.unboundedPreceding, -1)
    reached = ranked.withColumn("before", F.coalesce(F.sum("terms").over(earlier), F.lit(0))).filter(F.col("before") < top)
    chosen = valued.join(reached.select("lang", "source", "value", "before"), ["lang", "source", "value"]).drop("terms")
    by_name = W.partitionBy("lang", "source", "value").orderBy("term")
    named = held.join(chosen, ["lang", "source", "n", "total"]).withColumn("place", F.row_number().over(by_name)).filter(F.col("place") <= top)
    return named.withColumn("rank", (F.col("before") + F.col("place")).cast("int")).filter(F.col("rank") <= top).select("lang", "source", F.col("term").alias("item"), "value", "rank")


def source_audit(docs: DataFrame, least: int = 3, top: int = 200, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """For each source of a language, its distance to every other source and the terms that tell it apart.

    Terms are runs of letters and of characters beyond ASCII; only A-Z are lower-cased. A
    language's terms count if at least ``least`` of its documents have them. Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, from 1 for the largest
    value, equal ones in UTF-8 order. Rows of part ``pair`` name all other sources of the
    language; rows of part ``term`` name the ``top`` terms more frequent than in the language.

    Null texts, languages and sources count as empty ones. A source without terms still has
    its distances, and they are 0 in a language without kept terms. Repeated rows each count.
    An empty table gives no rows. Other columns are ignored.
    """
    clean = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"))],
                        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    terms = settled(kept_terms(clean, least))
    sizes = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("size"))
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("total").alias("lang_size"))
    groups = settled(
        clean.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("size", "kept", "lang_size")]))
    order = W.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_distances(terms, groups).withColumn("rank", F.row_number().over(order))
    columns = lambda part: ("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return pairs.select(*columns("pair")).union(telling_terms(terms, groups, top).select(*columns("term")))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distances between the sources of each language, and each source's 200 most telling terms."""
    return source_audit(spark.read.parquet(f"{sf_dir}/documents.parquet"))
