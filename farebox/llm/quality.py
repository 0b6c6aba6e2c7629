"""A document quality classifier: gradient-boosted trees over statistics of the text.

The statistics of all documents come from one pass over the texts. The trees are
fitted from histograms of at most ``SAMPLE_ROWS`` labelled rows, and are kept as flat
arrays, one row per tree, which a batch of documents walks level by level.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.storage import stored
from farebox.llm.text_hashing import blocks, mix, prefix_hashes, span_hashes, word_hashes, word_spans

# Labelled rows that the trees are fitted on at most; they are picked by a hash of doc_id.
SAMPLE_ROWS = 60_000
TREES, DEPTH, BINS, RATE, LEAF_WEIGHT = 120, 5, 64, 0.1, 5.0

# Statistics that are shares of a text's bytes: the bytes counted for each.
BYTE_CLASSES = {
    "spaces": b" ",
    "breaks": b"\n\r",
    "tabs": b"\t",
    "digits": b"0123456789",
    "upper": bytes(range(65, 91)),
    "lower": bytes(range(97, 123)),
    "vowels": b"aeiouAEIOU",
    "stops": b".!?",
    "commas": b",;:",
    "quotes": b"\"'`",
    "brackets": b"()[]{}<>",
    "marks": b"#$%&*+-/=@\\^_|~",
    "wide": bytes(range(128, 256)),
    "control": bytes([*range(9), *range(11, 13), *range(14, 32), 127]),
}
STATISTICS = [
    "length", "words", *BYTE_CLASSES, "entropy", "top_byte", "word_length", "word_length_spread", "longest_word", "short_words", "distinct_words",
    "top_word", "distinct_pairs", "lines", "distinct_lines", "line_length", "repeated_lines",
]
_CLASS_OF_BYTE = np.array([[b in members for members in BYTE_CLASSES.values()] for b in range(256)], np.float64)


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of STATISTICS per text; all are 0 for an empty one."""
    rows = len(offsets) - 1
    out = np.zeros((rows, len(STATISTICS)))
    size = np.diff(offsets)
    histogram = np.bincount(np.repeat(np.arange(rows) * 256, size) + data, minlength=rows * 256).reshape(rows, 256)
    share = histogram / np.maximum(size, 1)[:, None]
    k = 2 + len(BYTE_CLASSES)
    out[:, 0] = np.log1p(size)
    out[:, 2:k] = share @ _CLASS_OF_BYTE
    out[:, k] = -(share * np.log(np.maximum(share, 1e-12))).sum(1)
    out[:, k + 1] = share.max(1)
    starts, ends, first = word_spans(data, offsets)
    words, _ = word_hashes(data, offsets)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:]) if len(words) else words
    lengths = ends - starts
    breaks = np.flatnonzero(data == 10)
    inner = offsets[1:-1]
    line_ends = np.union1d(breaks, np.concatenate([inner, offsets[-1:]]))
    line_starts = np.concatenate([[0], np.where(np.isin(line_ends[:-1], inner) & ~np.isin(line_ends[:-1], breaks), line_ends[:-1], line_ends[:-1] + 1)])
    line_starts = np.minimum(line_starts, line_ends)
    lines = span_hashes(prefix_hashes(data), line_starts, line_ends)
    filled = line_ends > line_starts
    lines, line_starts, line_sizes = lines[filled], line_starts[filled], (line_ends - line_starts)[filled]
    line_first = np.searchsorted(line_starts, offsets)
    for r in range(rows):
        a, b = first[r], first[r + 1]
        if a == b:
            continue
        own = lengths[a:b]
        _, counts = np.unique(words[a:b], return_counts=True)
        distinct_pairs = len(np.unique(pairs[a : b - 1])) if b - a > 1 else 1
        c, d = line_first[r], line_first[r + 1]
        _, same = np.unique(lines[c:d], return_counts=True)
        n_lines = max(1, d - c)
        out[r, 1] = np.log1p(b - a)
        out[r, k + 2 :] = (
            own.mean(), own.std(), np.log(own.max()), (own <= 3).mean(), len(counts) / (b - a), counts.max() / (b - a), distinct_pairs / max(1, b - a - 1),
            np.log1p(d - c), len(same) / n_lines, np.log1p(line_sizes[c:d].mean() if d > c else 0), same[same > 1].sum() / n_lines,
        )
    return out


class Trees(NamedTuple):
    """Complete trees as arrays: a split's statistic and threshold, and the leaves' values, one row per tree."""

    base: float
    statistic: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total, every = np.full(len(x), self.base), np.arange(len(x))
        for statistic, threshold, value in zip(self.statistic, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < len(statistic):
                node = 2 * node + 1 + (x[every, statistic[node]] > threshold[node])
            total += value[node - len(statistic)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boosted trees for labels 0 and 1; without rows, or with one label only, a constant."""
    positive = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(positive / (1 - positive)))
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    if not len(y) or y.min() == y.max():
        return Trees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)))
    features = x.shape[1]
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(features)]
    cells = np.stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(edges)], 1) + np.arange(features) * BINS
    total = np.full(len(y), base)
    made: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, weight = y - p, p * (1 - p)
        statistic, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            width = 2**level
            place = (node[:, None] * (features * BINS) + cells).ravel()
            sums = [np.bincount(place, np.repeat(v, features), width * features * BINS).reshape(width, features, BINS).cumsum(2) for v in (slope, weight)]
            g, h = sums
            all_g, all_h = g[:, :1, -1:], h[:, :1, -1:]
            gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            gain[(h < LEAF_WEIGHT) | (all_h - h < LEAF_WEIGHT)] = 0
            best = gain.reshape(width, -1).argmax(1)
            feature, cut = best // BINS, best % BINS
            split = (gain.reshape(width, -1).max(1) > 1e-6) & (cut < np.array([len(edges[f]) for f in feature]))
            at = width - 1 + np.arange(width)
            statistic[at] = feature
            threshold[at] = [edges[f][c] if s else np.inf for f, c, s in zip(feature, cut, split)]
            node = 2 * node + (x[np.arange(len(y)), feature[node]] > threshold[at][node])
        g, h = (np.bincount(node, v, leaves) for v in (slope, weight))
        value = RATE * g / (h + 1)
        total += value[node]
        made.append((statistic, threshold, value))
    return Trees(base, *(np.stack(part) for part in zip(*made)))


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the array ``statistics`` of every text; a null text counts as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in blocks(batch.column("text")):
                found = text_statistics(data, offsets)
                lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), found.ravel())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), lists], ["doc_id", "statistics"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, "doc_id long, statistics array<double>")


def fold(column: str = "doc_id") -> F.Column:
    """The part, 0 to 2, that a document belongs to; part 1 is held out."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 3


def fit_quality(statistics: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Trees for ``labels`` (doc_id, quality), fitted on at most ``sample_rows`` labelled rows outside the held-out part."""
    known = labels.where((F.col("quality").isin(0, 1)) & (fold() != 1)).select("doc_id", "quality")
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    rows = drawn.join(statistics, "doc_id").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    x = np.stack(rows["statistics"]) if len(rows) else np.zeros((0, len(STATISTICS)))
    return fit_trees(x, rows["quality"].to_numpy(np.float64))


def scored(statistics: DataFrame, trees: Trees) -> DataFrame:
    """doc_id and score of every row of ``statistics``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("statistics").flatten().to_numpy().reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(trees.score(x))], ["doc_id", "score"])

    return statistics.mapInArrow(run, "doc_id long, score double")


def with_quality(docs: DataFrame, trees: Trees, text_col: str = "text", out_col: str = "quality_score") -> DataFrame:
    """``docs`` with the score of each text, in place of an earlier column of that name."""
    names = docs.drop(out_col).columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in blocks(batch.column(text_col)):
                part = batch.slice(a, b - a).select(names)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(trees.score(text_statistics(data, offsets)))], [*names, out_col])

    return docs.mapInArrow(run, T.StructType([*docs.select(*names).schema, T.StructField(out_col, T.DoubleType())]))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted."""
    statistics = stored(document_statistics(spark.read.parquet(f"{sf_dir}/documents.parquet")), "statistics")
    trees = fit_quality(statistics, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    held_out = F.coalesce(fold() == 1, F.lit(False)).alias("held_out")
    return scored(statistics, trees).select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
