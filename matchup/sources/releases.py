"""Numbered releases of a set of tables: readers see all tables of one release, never a mixture.

Every write of a table makes new folders beside the earlier ones, and a release
is one small file that names the folders of all its tables. The file appears in
one step after the last table is written. A run that stops before leaves folders
that no release names, and readers keep the release before it. Nothing is ever
overwritten, so earlier releases stay readable by their number.

A table may be split into parts, such as seasons. A later release can take over
some parts as they are and name new folders for the others.

    tables/<table>/part=<part>/version=<version>/*.parquet
    releases/<number>.json
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchup.session import join_path
from matchup.sources.stage import path_exists


class StoredTable(NamedTuple):
    """The table's schema as JSON, and the version of each of its parts."""

    schema: str
    parts: dict[str, str]

    def without(self, part: str) -> StoredTable:
        return self._replace(parts={p: v for p, v in self.parts.items() if p != part})

    def joined(self, other: StoredTable) -> StoredTable:
        """These parts and those of ``other``, which replace parts of the same name."""
        return self._replace(parts=self.parts | other.parts)


class ReleaseStore:
    """The releases in one folder, which all tasks can reach; the folder need not exist yet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(folder).getFileSystem(self._conf)

    def write(self, table: str, df: DataFrame, part: Column | None = None) -> StoredTable:
        """Write ``df`` to new folders, one for each value of ``part``, which must not be null; no reader sees them yet."""
        version = f"v{uuid.uuid4().hex[:12]}"
        folder = join_path(self.folder, "tables", table)
        (df.withColumns({"part": F.lit("all") if part is None else part.cast("string"), "version": F.lit(version)})
         .write.mode("append").partitionBy("part", "version").parquet(folder))
        written = self._fs.globStatus(self._path(join_path(folder, "part=*", f"version={version}"))) or []
        parts = {status.getPath().getParent().getName().removeprefix("part="): version for status in written}
        return StoredTable(df.schema.json(), parts)

    def load(self, table: str, stored: StoredTable) -> DataFrame:
        """The rows that ``write`` stored, read from the folders of these parts only."""
        schema = T.StructType.fromJson(json.loads(stored.schema))
        folders = [join_path(self.folder, "tables", table, f"part={part}", f"version={version}") for part, version in sorted(stored.parts.items())]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def numbers(self) -> list[int]:
        """The numbers of all releases, from 1 on."""
        folder = join_path(self.folder, "releases")
        if not path_exists(self.spark, folder):
            return []
        names = [status.getPath().getName() for status in self._fs.listStatus(self._path(folder))]
        return sorted(int(name.removesuffix(".json")) for name in names if name.removesuffix(".json").isdigit())

    def _release(self, number: int | None) -> dict:
        if number is None:
            number = (self.numbers() or [0])[-1]
        path = join_path(self.folder, "releases", f"{number}.json")
        if not path_exists(self.spark, path):
            raise LookupError(f"{self.folder} has no release {number or ''}".rstrip())
        return json.loads(self.spark.read.text(path, wholetext=True).first()[0])

    def tables(self, number: int | None = None) -> dict[str, StoredTable]:
        """The tables of a release, by default of the latest."""
        return {name: StoredTable(*stored) for name, stored in self._release(number)["tables"].items()}

    def read(self, table: str, number: int | None = None) -> DataFrame:
        """One table of a release, by default of the latest."""
        return self.load(table, self.tables(number)[table])

    def published(self, run: str) -> int | None:
        """The number of the release that the run of this name published, if it did."""
        return next((number for number in reversed(self.numbers()) if self._release(number)["run"] == run), None)

    def publish(self, tables: dict[str, StoredTable], run: str) -> int:
        """Make ``tables`` readable as the next release, all at once, and return its number.

        If another run publishes the same number first, this one fails and changes nothing.
        """
        number = (self.numbers() or [0])[-1] + 1
        folder = join_path(self.folder, "releases")
        draft = self._path(join_path(folder, f"{number}.json.{uuid.uuid4().hex[:12]}"))
        out = self._fs.create(draft, False)
        out.write(bytearray(json.dumps({"run": run, "tables": tables}).encode()))
        out.close()
        jvm = self.spark.sparkContext._jvm
        options = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        # This rename never replaces a file, on any file system.
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), self._conf)
        context.rename(draft, self._path(join_path(folder, f"{number}.json")), options)
        return number
