"""Tables that change together, each change visible as a whole or not at all.

A run writes all its tables into a folder of its own. One empty marker file, created
last, commits the run; readers see committed runs only. A run that stops at any point
before that leaves unused files and nothing else. One job at a time may write to a root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class Run:
    """The tables that one run writes."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.name, self.path = spark, name, f"{root}/runs/{name}"

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write a table of this run and read it back."""
        rows.write.parquet(f"{self.path}/{table}")
        return self.spark.read.parquet(f"{self.path}/{table}")


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/commits")
        self._store = self._folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def runs(self) -> list[str]:
        """Names of the committed runs, oldest first."""
        if not self._store.exists(self._folder):
            return []
        return sorted(f.getPath().getName() for f in self._store.listStatus(self._folder))

    def begin(self) -> Run:
        return Run(self.spark, self.root, f"{len(self.runs()):08d}-{uuid.uuid4().hex}")

    def commit(self, run: Run) -> None:
        self._store.mkdirs(self._folder)
        self._store.createNewFile(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._folder, run.name))

    def table(self, name: str) -> DataFrame | None:
        """The rows that all committed runs wrote to a table; nothing before the first commit."""
        paths = [f"{self.root}/runs/{run}/{name}" for run in self.runs()]
        return self.spark.read.parquet(*paths) if paths else None

    def latest(self, name: str) -> DataFrame | None:
        """The table as the last committed run wrote it."""
        runs = self.runs()
        return self.spark.read.parquet(f"{self.root}/runs/{runs[-1]}/{name}") if runs else None
