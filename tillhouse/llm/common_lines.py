"""Drop lines that many documents share, with levelled sorted runs of line hashes.

Headers, menus and notices stand in thousands of documents. What is known about lines lies in
runs: tables of line hashes, each sorted by hash, with the number of documents that have the
line and the largest of their ids. Documents come in batches, those with the largest ids
first. A batch merges its hashes with the runs. Lines already known to be common are settled,
since their last document lies in an earlier batch; the rest is added as a run of its own.
After every few runs of one level, these are compacted into one run of the next, so that a
batch always meets few runs however many came before it.

Spark functions do all the work; there is no Python in the tasks.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.repeats import key_of, original_id
from tillhouse.llm.rows import settled
from tillhouse.session import run_folder

BLANKS = " \t\n\x0b\f\r"
#: Runs of one level that are compacted into a run of the next.
RUNS_PER_LEVEL = 4
HASH = ["high", "low"]


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with small letters for A-Z."""
    plain = F.octet_length(line) == F.char_length(line)
    small = F.when(plain, F.lower(line)).otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase))
    return F.btrim(small, F.lit(BLANKS))


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _lines(text_col: str) -> Column:
    return F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "\n", -1)


def hashed_lines(docs: DataFrame, least_chars: int, id_col: str, text_col: str) -> DataFrame:
    """``doc``, ``tag``, ``high`` and ``low`` (a 128-bit hash), ``at`` and ``first`` of each line that is long enough.

    ``first`` marks the first of equal lines in a document, so that it counts once.
    """
    keys = F.filter(F.transform(_lines(text_col), lambda line, at: F.struct(line_key(line).alias("key"), at.alias("at"))), lambda x: F.char_length(x["key"]) >= least_chars)
    hashes = F.transform(keys, lambda x: F.struct(F.xxhash64(x["key"]).alias("high"), F.xxhash64(F.lit(1), x["key"]).alias("low"), x["at"].alias("at")))
    same = lambda a, b: (a["high"] == b["high"]) & (a["low"] == b["low"])
    marked = _with(F.array_sort(hashes), lambda all_: F.transform(all_, lambda x, i: F.struct(
        x["high"].alias("high"), x["low"].alias("low"), x["at"].alias("at"), ((i == 0) | ~same(x, F.get(all_, i - 1))).alias("first"))))
    return docs.select(*key_of(id_col, text_col), F.inline(marked))


class LineRuns:
    """What earlier batches know about lines, in levels of sorted runs."""

    def __init__(self, least_docs: int) -> None:
        self.least_docs = least_docs
        self.levels: list[list[DataFrame]] = []

    def _all(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Count the lines of a batch whose ids are smaller than those of all earlier batches."""
        own = lines.groupBy(*HASH).agg(F.count_if("first").alias("docs"), F.max("doc").alias("last"))
        if self.levels:
            common = reduce(DataFrame.union, self._all()).filter(F.col("docs") >= self.least_docs)
            own = own.join(common.select(*HASH), HASH, "left_anti")
        self._place(own, 0)

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(settled(run.sortWithinPartitions(*HASH)))
        if len(self.levels[level]) == RUNS_PER_LEVEL:
            full, self.levels[level] = self.levels[level], []
            self._place(self._compacted(full), level + 1)

    @staticmethod
    def _compacted(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy(*HASH).agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))

    def common(self) -> DataFrame:
        """``high``, ``low`` and ``last``, the largest id of a document with the line, for lines in enough documents."""
        return self._compacted(self._all()).filter(F.col("docs") >= self.least_docs).select(*HASH, "last")


def drop_common_lines(docs: DataFrame, least_docs: int = 5, least_chars: int = 40, batches: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop lines of ``least_chars`` and more that at least ``least_docs`` documents have, but for the document with the largest id.

    Lines are compared without white space at their ends and without regard to the case of
    A-Z. Returns for each input row ``doc_id``, ``n_lines``, ``dropped`` (places of the
    dropped lines, from 0) and ``kept``, the other lines joined by line feeds.

    A null or empty text has one empty line. Rows that repeat an id count as documents of
    their own and keep or lose a line together. Null ids are the largest. An empty table
    gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    shares = [i / batches for i in range(1, batches)]
    middle = docs.select(key_of(id_col, text_col)[0]).agg(F.percentile_approx("doc", shares, 1_000)).first()[0] if shares else None
    bounds = sorted(set(middle or []))
    batch = reduce(lambda n, bound: n + (F.col("doc") > bound).cast("int"), bounds, F.lit(0))
    folder = run_folder(spark, "lines")
    hashed_lines(docs, least_chars, id_col, text_col).withColumn("batch", batch).write.partitionBy("batch").parquet(folder)
    lines = spark.read.schema("doc long, tag int, high long, low long, at int, first boolean, batch int").parquet(folder)
    runs = LineRuns(least_docs)
    for number in range(len(bounds), -1, -1):
        runs.add(lines.filter(F.col("batch") == number))
    # Both are written at once, so that Spark may split a line that very many documents have.
    common = settled(runs.common())
    gone = settled(lines.join(common, HASH).filter("doc < last").select("doc", "tag", "at"))
    places = settled(gone.groupBy("doc", "tag").agg(F.sort_array(F.collect_set("at")).alias("dropped")))
    texts = docs.select(*key_of(id_col, text_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rest = _with(F.split("text", "\n", -1), lambda all_: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_) - 1), F.col("dropped")), lambda i: F.get(all_, i)))
    # The places grow with the texts, so they are never broadcast.
    return texts.join(places.hint("merge"), ["doc", "tag"], "left").select(
        original_id(docs, id_col).alias("doc_id"), (F.regexp_count("text", F.lit("\n")) + 1).cast("long").alias("n_lines"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")).alias("kept"))


def common_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the lines that later documents have too."""
    cut = drop_common_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "n_lines", F.size("dropped").cast("long").alias("n_dropped"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
