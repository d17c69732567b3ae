"""Writing and re-reading warehouse tables, snapshots and statistics.

Tables are Parquet folders. A job writes every table of a load into a folder of
its own (one per run), so a failed or repeated run never half-overwrites what
readers see, and reading a written table back cuts the lineage of the plan that
built it: a lost executor then recomputes from the written files, not from the
store tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession


class TableStore:
    """A folder of named Parquet tables written by one load.

    ``write`` writes a table and returns it read back from its files. Writing a
    name again replaces that table's contents (only tables this store wrote).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.written: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        writer = df.write.mode("overwrite" if name in self.written else "errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        if name not in self.written:
            self.written.append(name)
        return self.read(name)

    def write_all(self, tables: dict, parallel: int = 4) -> dict[str, DataFrame]:
        """Write independent tables as concurrent Spark jobs; return them read back.

        Values are DataFrames or functions returning one (so work done while
        building a plan, such as sampling key boundaries, also runs in parallel).
        Small tables leave most executors idle when written one after another;
        submitting the jobs together lets the scheduler run them side by side.
        """
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            futures = {name: pool.submit(self._write_files, name, df) for name, df in tables.items()}
            for future in futures.values():
                future.result()
        for name in tables:
            if name not in self.written:
                self.written.append(name)
        return {name: self.read(name) for name in tables}

    def _write_files(self, name: str, df) -> None:
        df = df() if callable(df) else df
        df.write.mode("overwrite" if name in self.written else "errorifexists").parquet(self.path(name))

    def empty(self, name: str, like: DataFrame) -> DataFrame:
        """Create ``name`` as an empty table with ``like``'s schema."""
        return self.write(name, like.limit(0))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def tables(self) -> dict[str, DataFrame]:
        return {n: self.read(n) for n in self.written}


def run_concurrently(*steps, parallel: int = 4) -> list:
    """Run independent steps (each one or more Spark jobs) side by side; return their results."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(steps)))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def init_layer(out: TableStore, schemas: dict[str, str], reset: bool = False) -> dict[str, DataFrame]:
    """Create a layer's tables (name -> DDL schema) as empty tables unless already written.

    With ``reset`` every table is emptied, facts (names starting ``fact``) first,
    then dimensions, so no moment shows facts without their dimensions.
    """
    order = sorted(schemas, key=lambda n: (not n.startswith("fact"), n))
    tables = {}
    for name in order:
        if reset or name not in out.written:
            tables[name] = out.write(name, out.spark.createDataFrame([], schemas[name]))
        else:
            tables[name] = out.read(name)
    return tables


def replace_table(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """Full refresh: write ``df`` as a new version of table ``name`` under ``root``.

    Readers of the returned DataFrame see exactly the new contents; earlier versions
    are left in place for rollback and are not read again.
    """
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    path = f"{root.rstrip('/')}/{name}/version={version}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table, matching columns by name."""
    df.write.mode("append").parquet(path)


def analyze_path(spark: SparkSession, path: str, table: str) -> str:
    """Point the catalog table ``tillhouse_<table>`` at a written Parquet folder and compute its statistics.

    Returns the table name; the planner then sizes joins on it from real statistics. The
    next version of the table takes over the name, so runs leave no others behind.
    """
    name = f"tillhouse_{table}"
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    analyze_tables(spark, [name])
    return name


def analyze_tables(spark: SparkSession, names: list[str]) -> None:
    """Recompute statistics of catalog tables so the planner sizes joins correctly."""
    for name in names:
        spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it takes it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def finished_paths(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Paths of the completely written tables under ``root`` that match a pattern."""
    files, place = _file_system(spark, f"{root}/{pattern}/_SUCCESS")
    above = len(urlsplit(root).path)
    return [root + f.getPath().getParent().toUri().getPath()[above:] for f in files.globStatus(place) or []]


def finished_folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of the completely written tables under ``root`` that start with ``prefix``, last name first."""
    return sorted((path.rpartition("/")[2] for path in finished_paths(spark, root, f"{prefix}*")), reverse=True)


def remove_folder(spark: SparkSession, path: str) -> None:
    files, place = _file_system(spark, path)
    files.delete(place, True)


class SnapshotStore:
    """Timestamped copies of tables taken before they change; the newest ``keep`` of each table count.

    ``root`` is a lasting folder, shared by all runs. Each copy has a folder of its own with
    a sortable name. Of the copies that are no longer kept, this object removes those it
    took itself; those of earlier runs drop out of :meth:`kept` and are left to the
    storage's own expiry rules.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 7):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self.made: list[str] = []

    def _complete(self, table: str) -> list[str]:
        return finished_folders(self.spark, self.root, f"{table}_backup_")

    def take(self, df: DataFrame, table: str) -> str:
        """Copy a table, then drop this object's copies beyond the newest ``keep``; return the copy's path."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        name = f"{table}_backup_{stamp}"
        df.write.parquet(f"{self.root}/{name}")
        self.made.append(name)
        for old in self._complete(table)[self.keep:]:
            if old in self.made:
                self._drop(old)
        return f"{self.root}/{name}"

    def _drop(self, name: str) -> None:
        remove_folder(self.spark, f"{self.root}/{name}")
        self.made.remove(name)

    def stored(self, table: str) -> list[str]:
        """Paths of all copies, also of those that are no longer kept, newest first."""
        return [f"{self.root}/{name}" for name in self._complete(table)]

    def replace(self, path: str, df: DataFrame) -> bool:
        """Put ``df`` in the place of a copy that this object took; ``False``, with nothing changed, if another run took it."""
        name = path.rpartition("/")[2]
        if name not in self.made:
            return False
        # The longer name sorts right after the one it replaces.
        df.write.parquet(f"{path}r")
        self.made.append(f"{name}r")
        self._drop(name)
        return True

    def kept(self, table: str) -> list[str]:
        """Paths of the copies that can be restored, newest first."""
        return [f"{self.root}/{name}" for name in self._complete(table)[:self.keep]]

    def restore(self, path: str) -> DataFrame:
        """The table as it was when the copy was taken."""
        return self.spark.read.parquet(path)


def extract_table(spark: SparkSession, url: str, table: str, columns: list[str] | None = None,
                  partition_column: str | None = None, lower_bound: int | None = None,
                  upper_bound: int | None = None, num_partitions: int = 8,
                  properties: dict | None = None) -> DataFrame:
    """Full scan of a database table over JDBC, split into parallel range reads.

    With a numeric ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel instead of one full-table read.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    df = reader.load()
    return df.select(*columns) if columns else df
