"""CSV files: verbatim loads by position, checked loads by header, and exports.

A payment file has a header line and seven text columns. An unquoted empty field
is null and a quoted empty field (``""``) is the empty string; the verbatim load
keeps the two apart. Columns are read as text, never with schema inference, and
files are read as splittable text so no file has to fit in one task.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingColumnsError(ValueError):
    """A file or table lacks required columns."""


def require_columns(df: DataFrame, required: list[str]) -> DataFrame:
    """Fail when a required column is missing; extra columns are allowed."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing columns: {', '.join(missing)}")
    return df


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_csv_checked(spark: SparkSession, path: str, required: list[str]) -> DataFrame:
    """Read CSV files by header name as text; fail on a missing file or column."""
    df = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').csv(path)
    return require_columns(df, required)


def feed_file_name(path: Column) -> Column:
    """A delivery's file name: the ``feed_file=`` folder it sits in, else the file's own name."""
    folder = F.regexp_extract(path, r"/feed_file=([^/]+)/[^/]*$", 1)
    return F.when(folder != "", F.url_decode(folder)).otherwise(F.element_at(F.split(path, "/"), -1)).alias("feed_file")


def file_lines(lines: DataFrame) -> DataFrame:
    """Lines of a text read with where they came from: ``path``, ``block``, ``pos``, ``value``.

    ``lines`` must come straight from a text file scan (batch or micro-batch), so
    the file metadata columns resolve. Files stay splittable: a large file is read
    by many tasks, one per block.
    """
    return lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Exact 1-based line numbers per file, without gathering any file into one task.

    Lines of one block are contiguous in one task, so their positions increase in
    file order. Each block's line count and first position (one row per block)
    give, through a running sum over the blocks of a file, the number of lines
    before the block.
    """
    blocks = lines.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("path", "block", "first_pos", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = lines.join(offsets, ["path", "block"])
    return numbered.select(
        feed_file_name(F.col("path")),
        (F.col("before") + F.col("pos") - F.col("first_pos") + 1).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def load_csv_raw(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Load CSV lines verbatim by position after the header, with file name and line number.

    Files are read as splittable text, numbered exactly (see :func:`number_lines`),
    and each line is parsed with ``from_csv``: an unquoted empty field is null, a
    quoted empty field is ``''``. Values may not span lines.
    """
    return parse_csv_lines(number_lines(file_lines(spark.read.text(path))), columns)


def parse_csv_lines(numbered: DataFrame, columns: list[str]) -> DataFrame:
    """Parse numbered lines (``feed_file``, ``line_no``, ``line``); the header, line 1, is skipped.

    With a sentinel null marker an unquoted empty field reads as null while a
    quoted empty field keeps the empty string. A quote inside a quoted field is doubled.
    """
    ddl = ", ".join(f"`{c}` string" for c in columns)
    parsed = numbered.filter(F.col("line_no") > 1).select(
        "feed_file", "line_no",
        F.from_csv("line", ddl, {"mode": "PERMISSIVE", "nullValue": "\u0001", "escape": '"'}).alias("row"),
    )
    return parsed.select("feed_file", "line_no", *[F.col(f"row.{c}").alias(c) for c in columns])


def load_csv_by_header(spark: SparkSession, path: str, required: list[str]) -> DataFrame:
    """Load CSV lines by the column names in each file's header, with file name and line number.

    Files may order their columns differently and have more of them. A file that lacks a
    required one stops the load. Deliveries share a few headers, and each header's files
    are parsed together.
    """
    lines = number_lines(file_lines(spark.read.text(path)))
    headers = lines.filter(F.col("line_no") == 1).select("feed_file", F.col("line").alias("header"))
    parts = []
    for row in headers.select("header").distinct().orderBy("header").collect():
        columns = [c.strip() for c in next(csv.reader([row["header"]]))]
        missing = [c for c in required if c not in columns]
        if missing:
            raise MissingColumnsError(f"missing columns: {', '.join(missing)}")
        files = headers.filter(F.col("header") == row["header"]).select("feed_file")
        parts.append(parse_csv_lines(lines.join(files, "feed_file", "left_semi"), columns).select("feed_file", "line_no", *required))
    if not parts:
        return spark.createDataFrame([], ", ".join(["feed_file string", "line_no int", *[f"`{c}` string" for c in required]]))
    return reduce(DataFrame.unionByName, parts)


def export_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV with a header and ISO timestamps (``yyyy-MM-dd'T'HH:mm:ss``)."""
    (df.write.option("header", True).option("escape", '"')
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss")
     .csv(path))


def write_feed_files(df: DataFrame, path: str, columns: list[str], mode: str = "errorifexists") -> None:
    """Write feed lines as CSV text, one folder per ``feed_file``, nulls unquoted, '' quoted."""
    def field(c):
        v = F.col(c)
        quoted = F.concat(F.lit('"'), F.regexp_replace(v, '"', '""'), F.lit('"'))
        needs_quotes = (v == "") | v.contains(",") | v.contains('"')
        return F.when(v.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(v)

    line = F.concat_ws(",", *[field(c) for c in columns])
    lines = df.select("feed_file", "line_no", line.alias("value"))
    headers = df.select("feed_file").distinct().select(
        "feed_file", F.lit(1).alias("line_no"), F.lit(",".join(columns)).alias("value"))
    ordered = lines.unionByName(headers).repartition("feed_file").sortWithinPartitions("feed_file", "line_no")
    ordered.drop("line_no").write.mode(mode).partitionBy("feed_file").text(path)
