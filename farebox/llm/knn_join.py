"""Exact top-k search by inner product, as a join of two tables grouped around pivots.

Every vector belongs to the cell of its nearest pivot. A cell's size and radius bound
the products that a query can reach in it from above, and tell from below what its k
best products are at least. A query is sent only to the cells whose upper bound
reaches that, and each cell is searched where its vectors lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.storage import stored
from farebox.llm.vectors import lists, matrix, usable

PIVOTS = 64
# Vectors and queries that one task compares at once; larger cells are dealt out in blocks.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 2_000


def _celled(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    width = pivots.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("vector"), width)
            real = x.astype(np.float64)
            apart = (pivots**2).sum(1) - 2 * real @ pivots.T
            cell = apart.argmin(1)
            radius = np.sqrt(((real - pivots[cell]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists(x), pa.array(cell), pa.array(radius)], ["id", "vector", "cell", "radius"])

    return vectors.mapInArrow(run, "id long, vector array<long>, cell long, radius double")


def _routed(queries: DataFrame, pivots: np.ndarray, cells: np.ndarray, sizes: np.ndarray, radii: np.ndarray, k: int) -> DataFrame:
    """A row for each query and cell that can hold one of its k best products."""
    width = pivots.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("vector"), width).astype(np.float64)
            middle = x @ pivots[cells].T
            reach = np.sqrt((x**2).sum(1))[:, None] * radii * (1 + 1e-9) + 1e-3
            low = middle - reach
            order = np.argsort(-low, 1)
            enough = np.cumsum(sizes[order], 1) > k  # one more than k, as the query's own row may be among them
            last = np.where(enough.any(1), enough.argmax(1), len(cells) - 1)
            sure = np.where(enough.any(1), np.take_along_axis(low, order, 1)[np.arange(len(x)), last], -np.inf)
            row, to = np.nonzero(middle + reach >= sure[:, None])
            at = pa.array(row)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(at), batch.column("vector").take(at), pa.array(cells[to])], ["query", "vector", "cell"])

    return queries.select("id", "vector").mapInArrow(run, "query long, vector array<long>, cell long")


def _best(k: int, width: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(queries) and len(vectors):
            vectors = vectors.sort_by("id")
            ids, x = vectors.column("id").to_numpy(), matrix(vectors.column("vector").combine_chunks(), width)
            own, q = queries.column("query").to_numpy(), matrix(queries.column("vector").combine_chunks(), width)
            if width * float(np.abs(x).max()) * float(np.abs(q).max()) < 2**53:  # then doubles are exact, and faster
                x, q = x.astype(np.float64), q.astype(np.float64)
            for a in range(0, len(own), 256):
                scores = q[a : a + 256] @ x.T
                for query, score in zip(own[a : a + 256], scores):
                    rows = np.flatnonzero(ids != query)
                    if len(rows) > k:
                        rows = rows[score[rows] >= np.partition(score[rows], len(rows) - k)[len(rows) - k]]
                    rows = rows[np.argsort(-score[rows], kind="stable")[:k]]
                    found.append((np.full(len(rows), query), ids[rows], score[rows].astype(np.int64)))
        parts = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table({"query_id": parts[0], "vec_id": parts[1], "score": parts[2]})

    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` largest inner products of each query.

    Both tables have ``id`` and ``vector``, an array of whole numbers. Vectors with
    the query's own id are no candidates for it, equal scores go to the smaller id,
    and a query id given more than once counts once. Shorter vectors end in zeros.
    """
    width = max(1, vectors.unionByName(queries).agg(F.max(F.size("vector"))).first()[0] or 1)
    sample = vectors.select("vector").orderBy(F.xxhash64("id", "vector")).limit(PIVOTS).toArrow().column(0).combine_chunks()
    pivots = matrix(sample, width).astype(np.float64) if len(sample) else np.zeros((1, width))
    celled = stored(_celled(vectors, pivots), "cells")
    summary = celled.groupBy("cell").agg(F.count("*").alias("n"), F.max("radius").alias("radius")).orderBy("cell").toPandas()  # a row per pivot
    cells, sizes, radii = (summary[c].to_numpy() for c in ("cell", "n", "radius"))
    routed = stored(_routed(queries.dropDuplicates(["id"]), pivots, cells, sizes, radii, k), "routed")
    shares = celled.sparkSession.createDataFrame([(int(c), -(-int(n) // BLOCK_VECTORS)) for c, n in zip(cells, sizes)], "cell long, blocks long")
    asked = routed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("slices"))
    shares = F.broadcast(shares.join(asked, "cell"))  # a row per pivot
    block, slice_ = (F.explode(F.sequence(F.lit(0).cast("long"), F.col(c) - 1)) for c in ("blocks", "slices"))
    left = routed.join(shares, "cell").withColumn("slice", F.pmod(F.xxhash64("query"), "slices")).withColumn("block", block)
    right = celled.join(shares, "cell").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn("slice", slice_)
    keys = ["cell", "block", "slice"]
    left, right = left.select(*keys, "query", "vector"), right.select(*keys, "id", "vector")
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_best(k, width), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten largest integer inner products of every embedding whose vec_id is divisible by 100, among all others."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").where(usable("embedding") & F.col("vec_id").isNotNull())
    vectors = stored(rows.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector")), "vectors")
    return top_products(vectors, vectors.where("id % 100 = 0"))
