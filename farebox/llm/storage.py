"""Tables and files that a job keeps in the cluster's shared folder while it runs.

Tables written there cut the lineage: a lost executor costs a reread, not a
recomputation. Files that Python tasks write there get a fresh name each time,
and only the names that a finished task returned are read again, so a repeated
or speculative task leaves nothing but an unused file.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from farebox.plans.workspace import new_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """The table, written to the shared folder and read back."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file of a unique name in a shared folder: its path, and the open file."""
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    store, inner = _open(path)
    store.create_dir(os.path.dirname(inner), recursive=True)
    return path, store.open_output_stream(inner, compression=None)


def open_input(path: str) -> pa.NativeFile:
    store, inner = _open(path)
    return store.open_input_file(inner)


def mapped(path: str, dtype: np.dtype) -> np.ndarray:
    """A shared file as a memory-mapped array.

    A file on a mounted folder is mapped where it lies. From an object store or
    HDFS it is first copied to this worker's own disk; the copy's name is
    removed at once, so its space is free again when the mapping ends.
    """
    store, inner = _open(path)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(inner, dtype, "r") if os.path.getsize(inner) else np.empty(0, dtype)
    with tempfile.NamedTemporaryFile() as copy, store.open_input_stream(inner, compression=None) as source:
        while part := source.read(8 << 20):
            copy.write(part)
        copy.flush()
        return np.memmap(copy.name, dtype, "r") if os.path.getsize(copy.name) else np.empty(0, dtype)
