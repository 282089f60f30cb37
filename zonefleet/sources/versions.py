"""Parquet tables whose files change in one step.

Every version of a table is one small record that lists its files.  A change writes new
files beside the old ones and then the record, so readers see the table before the change
or after it, and a job that stops in between leaves the table as it was.  Files that a
version shares with the one before are not written again.

Files of earlier versions stay until their owner removes them; ``retired_files`` lists them.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version long, files array<string>"


def _location(uri: str) -> str:
    """A file's path as readers take it; Spark reports it percent-encoded."""
    return re.sub(r"^file:/+", "/", unquote(uri))


class VersionedTable:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _versions(self) -> list[tuple[int, list[str]]]:
        try:
            rows = self.spark.read.schema(VERSION).option("recursiveFileLookup", "true").parquet(f"{self.folder}/versions").collect()
        except AnalysisException:  # nothing was ever committed
            return []
        return sorted((r.version, r.files) for r in rows)

    def files(self) -> list[str]:
        """The files of the current version; none before the first."""
        versions = self._versions()
        return versions[-1][1] if versions else []

    def retired_files(self) -> list[str]:
        """Files that earlier versions used and the current one doesn't."""
        return sorted({f for _, files in self._versions() for f in files} - set(self.files()))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(*self.files())

    def _commit(self, after: int, files: list[str]) -> None:
        # A record that exists already means that another job changed the table meanwhile: the write fails.
        record = self.spark.createDataFrame([(after + 1, sorted(files))], VERSION)
        record.coalesce(1).write.mode("error").parquet(f"{self.folder}/versions/{after + 1}")

    def _written(self, rows: DataFrame) -> list[str]:
        path = f"{self.folder}/data/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return [_location(f) for f in self.spark.read.parquet(path).inputFiles()]

    def adopt(self, path: str) -> None:
        """Make the files of an existing Parquet table the first version, where they lie."""
        self._commit(0, [_location(f) for f in self.spark.read.parquet(path).inputFiles()])

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole content."""
        versions = self._versions()
        self._commit(versions[-1][0] if versions else 0, self._written(rows))

    def erase(self, match: Column) -> int:
        """Remove the rows for which ``match`` is true; returns how many files were rewritten.

        Only files that hold such a row are rewritten.
        """
        (version, files), hit = self._versions()[-1], F.coalesce(match, F.lit(False))
        touched = {_location(r[0]) for r in self.read().where(hit).select("_metadata.file_path").distinct().collect()}
        if touched:
            self._commit(version, [f for f in files if f not in touched] + self._written(self.spark.read.parquet(*touched).where(~hit)))
        return len(touched)
