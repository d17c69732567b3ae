"""A lasting warehouse folder that loads publish into and later sessions read.

Every load writes into a folder of its own. Its tables become visible together, when
the load is published: the ``published`` table then gets one row per table with the
folders that hold it. Readers take the rows of the latest version, so a failed load
changes nothing for them. A table may span several folders: an increment publishes the
folders known before and one with the new rows, and rewrites nothing. A correction publishes
the files it left alone and a folder with the rows of those it had to rewrite.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.tables import TableStore, finished_paths, remove_folder

PUBLISHED = "version bigint, model string, name string, folders array<string>"


class Warehouse:
    """Loaded models under ``root``; one load of a model is published at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.made: list[str] = []

    def new_load(self, model: str) -> TableStore:
        """A new folder for the tables of one load."""
        load = TableStore(self.spark, f"{self.root}/loads/{model}-{uuid.uuid4().hex[:12]}")
        self.made.append(load.root)
        return load

    def stored(self, names: Iterable[str]) -> list[str]:
        """Paths of all versions of the tables with these names, published or not."""
        return [path for name in names for path in finished_paths(self.spark, self.root, f"loads/*/{name}")]

    def remove(self, path: str) -> bool:
        """Remove a table that a load of this object wrote; ``False`` if it is not one of those."""
        own = any(path.startswith(f"{load}/") for load in self.made)
        if own:
            remove_folder(self.spark, path)
        return own

    def models(self) -> list[str]:
        """The models with published tables."""
        try:
            return sorted(r["model"] for r in self.spark.read.schema(PUBLISHED).parquet(f"{self.root}/published").select("model").distinct().collect())
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return []
            raise

    def _latest(self, model: str) -> tuple[int, dict[str, list[str]]]:
        """The model's latest version and the folders of its tables; version 0 before the first."""
        try:
            rows = self.spark.read.schema(PUBLISHED).parquet(f"{self.root}/published").filter(F.col("model") == model)
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return 0, {}
            raise
        version = rows.agg(F.max("version")).first()[0]
        if version is None:
            return 0, {}
        return version, {r["name"]: list(r["folders"]) for r in rows.filter(F.col("version") == version).collect()}

    def place(self, load: TableStore, name: str) -> str:
        """Where a load has written a table, as publications name it."""
        return load.path(name).removeprefix(f"{self.root}/")

    def publish_all(self, changes: dict[str, dict[str, list[str]]]) -> None:
        """Make tables of several models current in one write, so that readers never see some models without the others.

        ``changes`` has the places of each model's changed tables; its other tables stay as they are.
        """
        rows = []
        for model, tables in changes.items():
            version, known = self._latest(model)
            rows += [(version + 1, model, name, folders) for name, folders in (known | tables).items()]
        self.spark.createDataFrame(rows, PUBLISHED).coalesce(1).write.mode("append").parquet(f"{self.root}/published")

    def publish(self, model: str, load: TableStore, names: Iterable[str], added: Iterable[str] = ()) -> None:
        """Make the load's tables current. Those in ``added`` hold only rows that come on top of the published ones."""
        known, added = self._latest(model)[1], set(added)
        self.publish_all({model: {n: (known.get(n, []) if n in added else []) + [self.place(load, n)] for n in names}})

    def rewritten(self, model: str, name: str, changed: DataFrame, key: str, load: TableStore, order: Iterable[str] = ()) -> list[str]:
        """Places of a table in which ``changed`` rows replace those with the same key or come on top.

        Only files that hold a replaced row are written anew, into ``load``; all others are
        named as they are. Nothing is published.
        """
        table, prefix = self.tables(model)[name], f"{urlsplit(self.root).path}/"
        relative = lambda uri: uri[uri.index(prefix) + len(prefix):]
        keys = changed.select(key)
        held = table.select(key, F.col("_metadata.file_path").alias("file")).join(keys, key, "left_semi").select("file").distinct()
        touched = {relative(r["file"]) for r in held.collect()}
        files, places = [relative(uri) for uri in table.inputFiles()], []
        for place in self._latest(model)[1][name]:
            own = [f for f in files if f == place or f.startswith(f"{place}/")]
            places += [place] if touched.isdisjoint(own) else [f for f in own if f not in touched]
        rows = changed.select(*table.columns)
        if touched:
            rows = self.spark.read.schema(table.schema).parquet(*[f"{self.root}/{f}" for f in touched]).join(keys, key, "left_anti").select(*table.columns).union(rows)
        load.write(f"{model}_{name}", rows.sortWithinPartitions(*order) if order else rows)
        return [*places, self.place(load, f"{model}_{name}")]

    def tables(self, model: str) -> dict[str, DataFrame]:
        """The published tables of a model; empty before the first load."""
        return {name: self.spark.read.parquet(*[f"{self.root}/{f}" for f in folders])
                for name, folders in self._latest(model)[1].items()}
