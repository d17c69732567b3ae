"""The payment-file stream: each newly delivered CSV file is cleaned and upserted.

Structured Streaming's file source remembers which files it has taken (by path)
in its checkpoint, so a file is picked up once, by its new name; a file rewritten
in place is not read again. Each micro-batch runs in ``foreachBatch``:

1. number the batch's lines within their files (files stay splittable) and clean
   them with the rules of the batch load;
2. merge them into the payment state. Every stored row carries the (file, line)
   that last set it, and the merge keeps, per payment id, the row with the
   greatest (file, line), so a replayed batch or a file arriving late changes
   nothing it should not;
3. write the batch's payments as a table of changes. Readers merge the changes with the
   state, so a batch never rewrites payments that it does not name. A crash mid-batch
   leaves an unfinished table, which is never read, and the replay writes it again.

Tables of changes are merged with earlier ones that span no more batches, so there are
few of them however many batches came. Once they hold a quarter as many rows as the
state, they are merged into it: what a batch costs grows with its own rows, not with the
payments there are. The state is kept in ranges of payment ids, and only the ranges that
changed are written anew and appended to a manifest table.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.merge import latest_per_key
from tillhouse.plans.payments import PAYMENT_COLUMNS, clean_lines
from tillhouse.sources.csv_files import number_lines, parse_csv_lines
from tillhouse.sources.tables import finished_folders

PROVENANCE = ["set_by_file", "set_by_line"]
STATE_COLUMNS = PAYMENT_COLUMNS + PROVENANCE
#: Payment ids per state range.
DEFAULT_RANGE_WIDTH = 1_000_000
#: The state has at least so many times the rows of the changes that readers merge with it.
STATE_PER_CHANGE = 4


class PaymentState:
    """The payment table as id ranges under ``root``, and the manifest naming each range's files.

    The manifest has one row per (batch, range) written: ``epoch``, ``range_id``,
    ``path`` and ``written_at``. A range's current files are those of its latest row.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame, range_width: int = DEFAULT_RANGE_WIDTH):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.select(*PAYMENT_COLUMNS)
        self.range_width = range_width

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    def _range_of(self, df: DataFrame) -> DataFrame:
        return df.withColumn("range_id", F.call_function("div", F.col("payment_id"), F.lit(self.range_width)))

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.manifest_path)
        except AnalysisException as err:
            # Before the first batch there is no manifest.
            if err.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def _latest_paths(self, ranges: DataFrame | None = None) -> list[str]:
        """Current file folder of every range (or of the given ranges); one row per range."""
        manifest = self._manifest()
        if manifest is None:
            return []
        latest = manifest.groupBy("range_id").agg(
            F.max(F.struct("epoch", "written_at", "path")).alias("last")).select("range_id", "last.path")
        if ranges is not None:
            latest = latest.join(ranges, "range_id", "left_semi")
        return [r["path"] for r in latest.collect()]

    def _publish(self, rows: DataFrame, epoch: int) -> None:
        version = f"{self.root}/version-{epoch:012d}-{uuid.uuid4().hex[:8]}"
        # One task writes a range's file; ids are unique, so it has at most ``range_width`` rows.
        ranged = self._range_of(rows).select(*STATE_COLUMNS, "range_id").repartition("range_id")
        ranged.write.partitionBy("range_id").parquet(version)
        written = self.spark.read.parquet(version).select("range_id").distinct()
        entries = written.select(
            F.lit(epoch).cast("long").alias("epoch"), "range_id",
            F.concat(F.lit(f"{version}/range_id="), F.col("range_id").cast("string")).alias("path"),
            F.current_timestamp().alias("written_at"))
        entries.write.mode("append").parquet(self.manifest_path)

    def _base_state(self) -> DataFrame:
        """The base table with empty provenance (rows never restated by a file)."""
        return self.base.select(*PAYMENT_COLUMNS, F.lit(None).cast("string").alias("set_by_file"),
                                F.lit(None).cast("int").alias("set_by_line"))

    def _ensure_initialised(self) -> None:
        if self._manifest() is None:
            # Version -1: the base table, split into id ranges once.
            self._publish(self._base_state(), -1)

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self._base_state().schema)
        return self.spark.read.parquet(*paths).select(*STATE_COLUMNS)

    def _changes(self, before: int | None = None) -> list[tuple[int, int, str]]:
        """Tables of changes not yet in the state: last and first batch and path, latest first; only batches before the given one."""
        merged = self._manifest().agg(F.max("epoch")).first()[0]
        found, upper = [], before
        for name in finished_folders(self.spark, self.root, "changes-"):
            last, first = (int(part) for part in name.split("-")[1:3])
            if last > merged and (upper is None or last < upper):
                found.append((last, first, f"{self.root}/{name}"))
                # Earlier tables up to here are part of this one.
                upper = first
        return found

    def _latest(self, *parts: DataFrame) -> DataFrame:
        return latest_per_key(reduce(DataFrame.unionByName, parts), ["payment_id"], PROVENANCE)

    def current(self) -> DataFrame:
        """The payment table with provenance columns (null for rows never restated)."""
        self._ensure_initialised()
        state, changes = self._read(self._latest_paths()), [path for *_, path in self._changes()]
        return self._latest(state, self._read(changes)) if changes else state

    def payments(self) -> DataFrame:
        return self.current().select(*PAYMENT_COLUMNS)

    def apply(self, lines: DataFrame, epoch: int) -> None:
        """Clean a batch of file lines and store the payments that they set.

        ``lines`` holds ``path``, ``block`` and ``value`` from the file scan.
        """
        self._ensure_initialised()
        positioned = lines.withColumn("pos", F.monotonically_increasing_id())
        parsed = parse_csv_lines(number_lines(positioned), PAYMENT_COLUMNS)
        clean = clean_lines(parsed).select(
            *PAYMENT_COLUMNS, F.col("feed_file").alias("set_by_file"), F.col("line_no").alias("set_by_line"))
        first, parts = epoch, []
        for last, start, path in self._changes(before=epoch):
            if last - start > epoch - first:
                break
            first = start
            parts.append(path)
        name = f"changes-{epoch:012d}-{first:012d}-{uuid.uuid4().hex[:8]}"
        self._latest(clean, self._read(parts)).write.parquet(f"{self.root}/{name}")
        changes = self._read([path for *_, path in self._changes(before=epoch + 1)])
        if changes.count() * STATE_PER_CHANGE > self._read(self._latest_paths()).count():
            touched = self._range_of(changes).select("range_id").distinct()
            self._publish(self._latest(self._read(self._latest_paths(touched)), changes), epoch)


def start_payment_stream(spark: SparkSession, source_dir: str, state: PaymentState, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Process every file now in ``source_dir`` that the checkpoint has not seen, then stop.

    Uses the ``availableNow`` trigger: the query takes all pending files (in
    batches of ``max_files_per_trigger`` when given), commits each batch to the
    checkpoint and ends, so a scheduler can run it once per delivery window.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(source_dir).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value")

    def on_batch(batch: DataFrame, epoch: int) -> None:
        state.apply(batch, epoch)

    return (files.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
