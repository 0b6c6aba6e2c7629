"""Where jobs keep the layers they materialise.

Layers are written as Parquet under the folder the session names in
``spark.checkpoint.dir``; on a cluster that is shared storage, so a lost
executor never loses a layer and reading it back cuts the lineage. A session
without the setting gets a fresh local folder only when it runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_RUN_ID = uuid.uuid4().hex[:12]


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running farebox jobs")
        root = tempfile.mkdtemp(prefix="farebox-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path of this run under the checkpoint folder."""
    return "/".join([checkpoint_root(spark), "farebox", _RUN_ID, *parts])


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder of this run, for outputs a caller did not place."""
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex[:8]}")


class Workspace:
    """Materialised layers of one source folder, built once per session and reused."""

    _cache: dict[tuple, object] = {}
    _places: dict[tuple, str] = {}  # where the cached layers are stored

    def __init__(self, spark: SparkSession, source: str, folder: str | None = None):
        """``source`` names the layers; ``folder`` holds the tables they are made from, by default that of this name."""
        self.spark = spark
        self.source = source.rstrip("/")
        self.folder = folder or source

    def _key(self, name: str) -> tuple:
        return (self.spark.sparkContext.applicationId, self.source, self._state(), name)

    def _state(self) -> tuple:
        """Names, sizes and times of the source folder's tables: a changed input gets new layers."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        store = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in store.listStatus(path)))

    def layer(self, name: str, build, path: str | None = None, partition_by: str | None = None) -> DataFrame:
        """The layer ``name``: read back if this session wrote it, else built by ``build()`` and written.

        A ``path`` publishes the layer there. A layer that was not built yet is
        written there only, and later readers take it from that place.
        """
        key = self._key(name)
        known = Workspace._cache.get(key)
        if known and path in (None, Workspace._places[key]):
            return known
        df = known or build()
        target = path or new_folder(self.spark, name.replace("/", "_"))
        writer = df.write.mode("overwrite")
        if not path:
            writer = writer.option("compression", "zstd")  # read by this session only, so as small as possible
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(target)
        for other in [k for k, place in Workspace._places.items() if place == target]:
            del Workspace._cache[other], Workspace._places[other]  # its files were just replaced
        written = self.spark.read.parquet(target)
        if not known:
            Workspace._cache[key], Workspace._places[key] = written, target
        return written

    def has_layer(self, name: str) -> bool:
        return self._key(name) in Workspace._cache

    def has_value(self, name: str) -> bool:
        return self._key("value:" + name) in Workspace._cache

    def value(self, name: str, build):
        """A small driver-side value (a model, a fitted parameter) built once per session."""
        key = self._key("value:" + name)
        if key not in Workspace._cache:
            Workspace._cache[key] = build()
        return Workspace._cache[key]
