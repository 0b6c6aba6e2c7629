"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A learned rotation turns a vector into a balanced binary code, so that similar vectors
differ in few bits. Codes are cut into substrings of 16 bits, each the key of a table;
vectors that meet in any table are compared in full. Several rotations learned from
different starts give enough tables that a pair at cosine 0.95 meets in one of them
with a probability of about 0.99.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.storage import stored
from farebox.llm.vectors import lists, matrix, usable

KEY_BITS = 16
TABLES = 28
# Vectors that the rotations are learned from at most, picked by a hash; all vectors are indexed.
SAMPLE_ROWS = 20_000
# Vectors of one bucket that a task compares at once; larger buckets are dealt out as pairs of blocks.
BLOCK_ROWS = 2_000


def learn_rotations(sample: np.ndarray, tables: int = TABLES, steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """The sample's mean and a projection onto ``tables`` * KEY_BITS bits.

    Each rotation alternates between the best codes for a rotation (the signs) and the
    best rotation for these codes (a Procrustes problem).
    """
    width = sample.shape[1]
    mean, parts, random = sample.mean(0), [], np.random.default_rng(11)
    centred = sample - mean
    while sum(p.shape[1] for p in parts) < tables * KEY_BITS:
        turn = np.linalg.qr(random.standard_normal((width, width)))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(centred.T @ np.where(centred @ turn >= 0, 1.0, -1.0))
            turn = left @ right
        parts.append(turn[:, random.permutation(width)])
    return mean, np.concatenate(parts, 1)[:, : tables * KEY_BITS]


def _keys(x: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    bits = ((x - mean) @ projection >= 0).reshape(len(x), -1, KEY_BITS)
    return bits @ (1 << np.arange(KEY_BITS))


def _links(width: int, cosine: float):
    """Link counts and roots within each bucket of a partition that is sorted by bucket."""

    def compare(table: int, blocks: tuple[int, int], rows: list[tuple]) -> tuple[np.ndarray, ...] | None:
        node, copies, x, keys, block = (np.concatenate(c) for c in zip(*rows))
        if len(node) < 2:
            return None
        near = x @ x.T >= cosine
        np.fill_diagonal(near, False)
        if blocks[0] != blocks[1]:
            near &= block[:, None] != block[None, :]
        a, b = np.nonzero(near)
        root = np.arange(len(node))
        while len(a):  # the smallest node that links lead to within the bucket
            least = root.copy()
            np.minimum.at(least, a, root[b])
            least = least[least]
            if (least == root).all():
                break
            root = least
        fresh = ~(keys[a, :table] == keys[b, :table]).any(1)  # a pair counts in the first table where it meets
        count = np.bincount(a[fresh], copies[b[fresh]], len(node)).astype(np.int64)
        told = np.unique(a)
        return node[told], count[told], node[root[told]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held, out = None, [], []

        def flush() -> pa.RecordBatch:
            columns = [pa.array(np.concatenate(c)) for c in zip(*out)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, ["node", "links", "root"])

        for batch in batches:
            at = np.stack([batch.column(c).to_numpy() for c in ("table", "key", "low", "high")], 1)
            node, copies, block = (batch.column(c).to_numpy() for c in ("node", "copies", "block"))
            x, keys = matrix(batch.column("vector"), width), matrix(batch.column("keys"), TABLES)
            edges = [0, *(np.flatnonzero((at[1:] != at[:-1]).any(1)) + 1).tolist(), len(at)]
            for a, b in zip(edges[:-1], edges[1:]):
                own = tuple(at[a].tolist())
                if own != bucket:
                    if held and (found := compare(bucket[0], bucket[2:], held)):
                        out.append(found)
                    bucket, held = own, []
                held.append((node[a:b], copies[a:b], x[a:b], keys[a:b], block[a:b]))
            if out:
                yield flush()
        if held and (found := compare(bucket[0], bucket[2:], held)):
            out.append(found)
        if out:
            yield flush()

    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """One row per vector: id, n_links, component_id, kept.

    ``n_links`` counts the other vectors found at a cosine of at least ``cosine``,
    ``component_id`` is the smallest id that links lead to. A vector that is null,
    empty or all zero, or has null or non-finite components, is linked with nothing.
    Equal vectors are linked, but searched as one; repeated rows count as copies.
    """
    size = F.aggregate(vector_col, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.when(usable(vector_col) & (size > 0), F.col(vector_col).cast("array<double>")).alias("vector"))
    rows = rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    nodes = stored(rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.first("vector").alias("vector")), "vectors")
    width = nodes.agg(F.max(F.size("vector"))).first()[0] or KEY_BITS

    def unit(x: np.ndarray) -> np.ndarray:
        x = x / np.abs(x).max(1, keepdims=True)
        return x / np.sqrt((x**2).sum(1, keepdims=True))

    sample = nodes.select("vector").orderBy("node").limit(SAMPLE_ROWS).toArrow().column(0).combine_chunks()
    mean, projection = learn_rotations(unit(matrix(sample, width)) if len(sample) else np.eye(width))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = unit(matrix(batch.column("vector"), width))
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("copies"), lists(x), lists(_keys(x, mean, projection))], ["node", "copies", "vector", "keys"])

    coded = stored(nodes.select("node", "copies", "vector").mapInArrow(index, "node long, copies long, vector array<double>, keys array<long>"), "codes")
    slim = coded.select(F.posexplode("keys").alias("table", "key")).groupBy("table", "key").count()
    shared = stored(slim.where("count > 1").select("table", "key", F.ceil(F.col("count") / BLOCK_ROWS).alias("parts")), "buckets")
    met = coded.select("node", F.posexplode("keys").alias("table", "key")).join(shared, ["table", "key"]).withColumn("block", F.pmod("node", "parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    met = met.withColumn("other", other).select("node", F.col("table").cast("long"), "key", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    placed = met.join(coded, "node").repartition("table", "key", "low", "high").sortWithinPartitions("table", "key", "low", "high")
    found = stored(placed.mapInArrow(_links(width, cosine), "node long, links long, root long"), "links")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = rows.select("id", "node").join(nodes.select("node", "copies"), "node", "left").join(counts, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = joined.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    component = F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("least"))
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
    return joined.join(least, "root", "left").select("id", n_links.alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components of all embeddings: vec_id, n_links, component_id, kept."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet")).withColumnRenamed("id", "vec_id")
