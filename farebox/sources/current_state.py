"""A current-state table keyed by one column.

An upsert appends one version of each incoming key, so it writes as much as
comes in and touches nothing that is stored. Readers see the winning version of
each key; applying the same rows again changes nothing they see. ``compact``
writes the winners into another root, for tables that have gathered many
versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class CurrentState:
    def __init__(self, spark: SparkSession, root: str, key: str, columns: Sequence[str], precedence: Sequence[Column]):
        """``precedence``: columns whose largest value wins among versions of a key."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.columns = list(columns)
        self.precedence = list(precedence)
        self._ranks = [f"_p{i}" for i in range(len(self.precedence))]

    @property
    def path(self) -> str:
        return f"{self.root}/versions"

    def _winners(self, versions: DataFrame) -> DataFrame:
        # The remaining columns break any tie left, so the kept version is the same on every run.
        rest = [c for c in self.columns if c != self.key]
        best = versions.groupBy(self.key).agg(F.max(F.struct(*self._ranks, *rest)).alias("_best"))
        return best.select(self.key, "_best.*").select(*self.columns, *self._ranks)

    def upsert(self, incoming: DataFrame) -> None:
        versions = incoming.select(*self.columns, *[p.alias(r) for p, r in zip(self.precedence, self._ranks)])
        self._winners(versions).write.mode("append").parquet(self.path)

    def table(self) -> DataFrame:
        """One row per key: its winning version."""
        return self._winners(self.spark.read.parquet(self.path)).select(*self.columns)

    def compact(self, root: str) -> CurrentState:
        """The same state under a new ``root``, holding one version per key."""
        smaller = CurrentState(self.spark, root, self.key, self.columns, self.precedence)
        self._winners(self.spark.read.parquet(self.path)).write.parquet(smaller.path)
        return smaller
