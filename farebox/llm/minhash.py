"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

A table key needs four minhash values. Instead of computing four new ones for each
of 64 tables, every document gets two collections of eight half keys (two values
each), and table (i, j) is keyed by half i of the first and half j of the second:
64 tables from 32 values. Two documents of similarity s meet with probability
(1 - (1 - s^2)^8)^2: 0.997 at 0.75, 0.9994 at 0.8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.storage import stored
from farebox.llm.text_hashing import blocks, mix, shingle_sets

HALVES = 8
VALUES_PER_HALF = 2
# 64-bit words of the bitmap that tells two shingle sets apart before their texts are compared.
MARK_WORDS = 24
_SEEDS = mix(np.arange(1, 2 * HALVES * VALUES_PER_HALF + 1, dtype=np.uint64)) | np.uint64(1)


def _half_keys(shingles: list[np.ndarray]) -> np.ndarray:
    """2 * HALVES half keys for each non-empty shingle set of a list."""
    joined = np.concatenate(shingles)
    begins = np.cumsum([0] + [len(s) for s in shingles[:-1]])
    least = np.stack([np.minimum.reduceat(joined * seed, begins) for seed in _SEEDS], 1)
    halves = least.reshape(len(shingles), 2 * HALVES, VALUES_PER_HALF)
    key = np.zeros(halves.shape[:2], np.uint64)
    for k in range(VALUES_PER_HALF):
        key = mix(key + halves[:, :, k])
    return key


def _signatures(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in blocks(batch.column("text")):
                sets = shingle_sets(data, offsets, shingle_words)
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                halves = np.zeros((len(sets), 2 * HALVES), np.uint64)
                prints = np.zeros(len(sets), np.uint64)
                if len(full):
                    some = [sets[k] for k in full]
                    halves[full] = _half_keys(some)
                    sums = np.add.reduceat(mix(np.concatenate(some)), np.cumsum([0] + [len(s) for s in some[:-1]]))
                    prints[full] = mix(sums + sizes[full].astype(np.uint64))
                keys = pa.ListArray.from_arrays(np.arange(0, halves.size + 1, 2 * HALVES, dtype=np.int32), halves.view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(a, b - a), batch.column("text_hash").slice(a, b - a), pa.array(sizes), pa.array(prints.view(np.int64), mask=sizes == 0), keys],
                    ["id", "text_hash", "n_shingles", "shingle_set", "halves"],
                )

    return run


def _overlaps(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_set = None, None
        for batch in batches:
            common, either = [], []
            pivots = batch.column("b").to_pylist()
            for a, b, data, offsets in blocks(batch.column("text_a")):
                sets = shingle_sets(data, offsets, shingle_words)
                for k, own in zip(range(a, b), sets):
                    if pivots[k] != last:
                        last = pivots[k]
                        last_set = next(blocks(batch.column("text_b").slice(k, 1)))[2:]
                        last_set = shingle_sets(*last_set, shingle_words)[0]
                    both = np.concatenate([own, last_set])
                    both.sort()
                    common.append(int((both[1:] == both[:-1]).sum()))
                    either.append(len(both) - common[-1])
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(common, pa.int64()), pa.array(either, pa.int64())], ["a", "b", "common", "either"])

    return run


def _compared(pairs: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """Pairs (a, b) of shingle sets with the sizes of their intersection and union."""
    sides = [texts.select(F.col("shingle_set").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"]
    joined = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b")
    return stored(joined.mapInArrow(_overlaps(shingle_words), "a long, b long, common long, either long"), "compared")


def _with_marks(texts: DataFrame, shingle_words: int) -> DataFrame:
    """The shingle sets of a table, each as a bitmap (columns m0, m1, ...) of the cells that its shingles fall in."""
    names = [f"m{k}" for k in range(MARK_WORDS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in blocks(batch.column("text")):
                cells = np.zeros((b - a, 64 * MARK_WORDS), np.uint8)
                for row, own in zip(cells, shingle_sets(data, offsets, shingle_words)):
                    row[(own % np.uint64(len(row))).astype(np.int64)] = 1
                words = np.packbits(cells, axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("shingle_set").slice(a, b - a), *(pa.array(words[:, k]) for k in range(MARK_WORDS))], ["shingle_set", *names])

    return texts.select("text", "shingle_set").mapInArrow(run, "shingle_set long, " + ", ".join(f"{name} long" for name in names))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: id, text_hash, n_shingles, component_id, kept, first_of_component.

    Documents are linked when the sets of their word shingles (A-Z lower-cased,
    split at ASCII white space) have an intersection of at least ``percent`` of the
    union. ``component_id`` is the smallest id reachable by links; ``kept`` marks
    the documents that have it. A text with fewer words than a shingle is one
    shingle; a null, empty or blank text has none and is linked with nothing.
    Repeated rows are linked like other copies; a row without an id takes part,
    but gives its component no id. ``first_of_component`` is true for one text
    of each component. Other columns of ``docs`` are ignored.

    Documents with equal shingle sets become one node, so copies never meet in
    pairs. In each table the nodes of a bucket are compared with the bucket's most
    central node; where a bucket's nodes are not in one component afterwards,
    all pairs across components that can still be similar enough are compared.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    signed = stored(source.mapInArrow(_signatures(shingle_words), "id long, text_hash long, n_shingles long, shingle_set long, halves array<long>"), "signatures")
    nodes = signed.where("shingle_set is not null").groupBy("shingle_set").agg(
        F.min(F.struct("text_hash", "id")).alias("sample"), F.min(F.struct("n_shingles", "halves")).alias("signature")
    )
    nodes = stored(nodes.select("shingle_set", "sample.*", "signature.*"), "nodes")
    keyed = (
        nodes.select("shingle_set", "n_shingles", F.posexplode(F.slice("halves", 1, HALVES)).alias("i", "first"), F.slice("halves", HALVES + 1, HALVES).alias("rest"))
        .select("shingle_set", "n_shingles", "i", "first", F.posexplode("rest").alias("j", "second"))
        .select(F.xxhash64("i", "first", "j", "second").alias("key"), "shingle_set", "n_shingles", F.col("i").cast("byte").alias("i"), F.col("j").cast("byte").alias("j"))
    )
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(keyed.join(shared, "key"), "members")
    # The text that the copies of a group stem from shares most buckets with them: a good one to compare all with.
    central = members.groupBy("shingle_set").agg(F.sum("n").alias("weight"))
    pivots = members.join(central, "shingle_set").groupBy("key").agg(F.max(F.struct("weight", "shingle_set")).alias("top"))
    buckets = stored(members.join(pivots.select("key", F.col("top.shingle_set").alias("pivot")), "key"), "buckets")
    wanted = buckets.select("shingle_set").distinct().join(nodes.select("shingle_set", "text_hash", "id"), "shingle_set")
    texts = stored(
        source.join(wanted, (source.text_hash == wanted.text_hash) & source.id.eqNullSafe(wanted.id)).select("shingle_set", "text").dropDuplicates(["shingle_set"]), "texts"
    )
    pairs = buckets.where("shingle_set <> pivot").select(F.col("shingle_set").alias("a"), F.col("pivot").alias("b")).distinct()
    similar = 100 * F.col("common") >= percent * F.col("either")
    compared = _compared(pairs, texts, shingle_words)
    links = compared.where(similar)
    roots = connected_components(links)
    more = _compared(_open_pairs(buckets, roots, compared, nodes, texts, shingle_words, percent), texts, shingle_words).where(similar)
    if more.limit(1).count():
        roots = connected_components(links.unionByName(more))
    placed = signed.select("id", "text_hash", "n_shingles", "shingle_set").join(roots.withColumnRenamed("node", "shingle_set"), "shingle_set", "left")
    placed = placed.withColumn("root", F.coalesce("root", "shingle_set"))
    least = placed.where("root is not null").groupBy("root").agg(F.min("id").alias("least"), F.min(F.struct(F.col("id").isNull(), "id", "text_hash")).alias("first"))
    joined = placed.join(least, "root", "left")
    component = F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("least"))
    first = F.col("root").isNull() | (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash")))
    return joined.select("id", "text_hash", "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"), first.alias("first_of_component"))


def _open_pairs(buckets: DataFrame, roots: DataFrame, compared: DataFrame, nodes: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pairs of one bucket that are in different components and can still be similar enough.

    Two bounds hold for every pair, so none that reaches the similarity is left out.
    One minus the similarity is a distance: the distances of two sets from the
    bucket's pivot differ by no more than their own. And each cell that only one of
    two sets has a shingle in stands for a shingle that the other lacks; sets of
    m and n shingles that differ in d have a similarity of (m + n - d) / (m + n + d).
    As the bounds hold in every table, a pair is looked at in the first that it shares.
    """
    placed = buckets.where("shingle_set <> pivot").join(roots.withColumnRenamed("node", "shingle_set"), "shingle_set", "left").withColumn("root", F.coalesce("root", "shingle_set"))
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
    known = compared.select(F.col("a").alias("shingle_set"), F.col("b").alias("pivot"), (F.col("common") / F.col("either")).alias("near"))
    rest = stored(placed.join(mixed, "key").join(known, ["shingle_set", "pivot"]), "open")
    marks = _with_marks(texts.join(rest.select("shingle_set").distinct(), "shingle_set"), shingle_words)
    rest = rest.join(marks, "shingle_set").join(nodes.select("shingle_set", "halves"), "shingle_set")
    # Two sets that share one of these half keys also meet in an earlier table.
    rest = rest.withColumn("before", F.concat(F.slice("halves", F.lit(1), F.col("i").cast("int")), F.slice("halves", F.lit(HALVES + 1), F.col("j").cast("int")))).drop("halves", "i", "j")
    a, b = rest.alias("x"), rest.alias("y")
    differ = sum((F.bit_count(F.col(f"x.m{k}").bitwiseXOR(F.col(f"y.m{k}"))) for k in range(MARK_WORDS)), F.lit(0))
    close = (
        (F.col("x.key") == F.col("y.key"))
        & (F.col("x.root") < F.col("y.root"))
        & (100 * F.abs(F.col("x.near") - F.col("y.near")) <= 100 - percent + 1e-6)
        & ((100 + percent) * differ <= (100 - percent) * (F.col("x.n_shingles") + F.col("y.n_shingles")))
        & ~F.arrays_overlap("x.before", "y.before")
    )
    return a.join(b, close).select(F.col("x.shingle_set").alias("a"), F.col("y.shingle_set").alias("b"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: doc_id, n_shingles, component_id, kept."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")
