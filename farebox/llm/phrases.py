"""Frequent phrases of two to four words, mined from a weighted graph of overlapping word sequences.

Every place in a text where a frequent word stands gives one edge: the up to four words
from there on, cut at the end of the piece or before a rare word, which no phrase can
hold. Only these longest sequences are counted. A shorter one is a node of the graph, and
its count is the flow through it: all edges that begin with it, those that a piece's end
cut short included. A node whose flow goes almost wholly through one edge is no phrase of
its own but part of that edge's path.

Words travel as their places in a table of sorted hashes, which lies in the shared
folder and which every worker maps into memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.storage import create, mapped, stored
from farebox.llm.text_hashing import FOLDED_CODES, blocks, mix, prefix_hashes, span_hashes, word_spans
from farebox.plans.workspace import new_folder

LONGEST = 4
# Occurrences that a phrase needs, and phrases reported for each language.
LEAST, REPORTED = 30, 2000
# A phrase is part of a longer one that covers this percentage of its occurrences.
COVERED = 80
SCALE = 2_000_000
UNKNOWN_LANGUAGE = "und"

# Words of the corpus for each bucket of edges; bounds what a task holds.
BUCKET_WORDS = 1_000_000
# Distinct words that a task gathers before it sends them.
_HELD_WORDS = 1_000_000
_LONG_WORD = 256
_BREAK = 0x0A
# Marks that end a piece all become line ends; these count as white space like blanks and tabs.
_PIECES = np.arange(256, dtype=np.uint8)
_PIECES[[*b".,;:!?\x0b\x0c\r"]] = _BREAK
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] += 32


class _Words(NamedTuple):
    """The words of a block of texts: where they stand, their keys, and which of them go on the piece of the word before."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    keys: np.ndarray
    joined: np.ndarray


def _words(data: np.ndarray, offsets: np.ndarray, salts: np.ndarray) -> _Words:
    """``salts`` holds a hash of each text's language, so that equal words of two languages have two keys."""
    data = _PIECES[data]
    starts, ends, first = word_spans(data, offsets)
    hashes = span_hashes(prefix_hashes(data, FOLDED_CODES), starts, ends)
    for k in np.flatnonzero(ends - starts > _LONG_WORD):
        hashes[k] = xxhash.xxh3_64_intdigest(_FOLDED[data[starts[k] : ends[k]]].tobytes())
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    keys = mix(mix(hashes + (ends - starts).astype(np.uint64)) + salts[row]).view(np.int64)
    piece = np.cumsum(data == _BREAK)[starts] if len(starts) else starts
    joined = np.zeros(len(starts), bool)
    joined[1:] = (piece[1:] == piece[:-1]) & (row[1:] == row[:-1])
    return _Words(starts, ends, row, keys, joined)


class _Counts(NamedTuple):
    """Distinct words, ordered by language and key, with the bytes of their lower-cased texts one after the other."""

    salts: np.ndarray
    keys: np.ndarray
    n: np.ndarray
    lengths: np.ndarray
    octets: np.ndarray

    def taken(self, at: np.ndarray) -> _Counts:
        bounds = np.cumsum(self.lengths)
        return _Counts(self.salts[at], self.keys[at], self.n[at], self.lengths[at], _spans(self.octets, bounds[at] - self.lengths[at], self.lengths[at]))


def _spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return data[np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)]


def _merged(parts: list[_Counts]) -> _Counts:
    """One entry for each word of all parts."""
    every = _Counts(*(np.concatenate(column) for column in zip(*parts)))
    order = np.lexsort((every.keys, every.salts))
    keys = every.keys[order]
    begins = np.flatnonzero(np.append(np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]))
    return every.taken(order[begins])._replace(n=np.add.reduceat(every.n[order], begins) if len(keys) else every.n)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, _Words]]:
    for a, b, data, offsets in blocks(batch.column("text")):
        salts = batch.column("salt").slice(a, b - a).to_numpy().view(np.uint64)
        yield salts, data, _words(data, offsets, salts)


def _by_bucket(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[list[bytes]]:
    """What each bucket of a partition sorted by bucket holds."""
    current, held = None, []
    for batch in batches:
        for bucket, part in zip(batch.column("bucket").to_pylist(), batch.column(column)):
            if bucket != current and held:
                yield held
                held = []
            current = bucket
            held.append(part.as_py())
    if held:
        yield held


def word_counts(docs: DataFrame, buckets: int, least: int) -> DataFrame:
    """salt, word, key and n of all words with ``least`` occurrences; of each bucket's other words just salt and n together.

    Tasks count the words of many texts before they send them, packed as arrays.
    """

    def packed(found: _Counts) -> pa.RecordBatch:
        bucket = (mix(found.keys.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
        some = np.flatnonzero(np.diff(bounds))
        parts = []
        for b in some:
            own = found.taken(order[bounds[b] : bounds[b + 1]])
            columns = (own.salts, own.keys, own.n.astype("<i8"), own.lengths.astype("<i8"), own.octets)
            parts.append(np.array([len(own.keys)], "<i8").tobytes() + b"".join(c.tobytes() for c in columns))
        return pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(parts, pa.binary())], ["bucket", "words"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for salts, data, words in _blocks(batch):
                keys, at, n = np.unique(words.keys, return_index=True, return_counts=True)
                lengths = words.ends[at] - words.starts[at]
                held.append(_Counts(salts[words.row[at]], keys, n, lengths, _FOLDED[_spans(data, words.starts[at], lengths)]))
                size += len(keys)
                if size > _HELD_WORDS:
                    yield packed(_merged(held))
                    held, size = [], 0
        if held:
            yield packed(_merged(held))

    def unpacked(part: bytes) -> _Counts:
        size = int(np.frombuffer(part, "<i8", 1)[0])
        columns = [np.frombuffer(part, kind, size, 8 + 8 * size * k) for k, kind in enumerate(("<u8", "<i8", "<i8", "<i8"))]
        return _Counts(*columns, np.frombuffer(part, np.uint8, offset=8 + 32 * size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _by_bucket(batches, "words"):
            every = _merged([unpacked(p) for p in bucket])
            found = every.taken(np.flatnonzero(every.n >= least))
            rare = np.flatnonzero(every.n < least)
            salts, place = np.unique(every.salts[rare], return_inverse=True)
            rest = np.bincount(place, every.n[rare], len(salts)).astype(np.int64)
            bounds = np.append(0, np.cumsum(found.lengths)).astype("<i8")
            texts = pa.Array.from_buffers(pa.large_string(), len(found.keys), [None, pa.py_buffer(bounds), pa.py_buffer(found.octets)]).cast(pa.string())
            columns = [pa.array(np.append(found.salts, salts).view(np.int64)), pa.concat_arrays([texts, pa.nulls(len(salts), pa.string())]), pa.concat_arrays([pa.array(found.keys), pa.nulls(len(salts), pa.int64())]), pa.array(np.append(found.n, rest))]
            yield pa.RecordBatch.from_arrays(columns, ["salt", "word", "key", "n"])

    dealt = docs.mapInArrow(count, "bucket long, words binary").repartition(buckets, "bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(run, "salt long, word string, key long, n long")


class WordTable(NamedTuple):
    """Files of sorted word keys; a word's number is its place in all of them, counted from 1."""

    paths: list[str]
    lowest: list[int]
    begins: list[int]

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, 0 for words that the table does not hold."""
        out = np.zeros(len(keys), np.uint32)
        file = np.searchsorted(self.lowest, keys, "right") - 1
        for k, (path, begin) in enumerate(zip(self.paths, self.begins)):
            own = slice(None) if len(self.paths) == 1 else file == k
            column, wanted = mapped(path, np.dtype("<i8")), keys[own]
            at = np.minimum(np.searchsorted(column, wanted), len(column) - 1)
            out[own] = np.where(column[at] == wanted, at + begin + 1, 0)
        return out


def word_table(words: DataFrame, folder: str) -> WordTable:
    """The table of all keys of ``words``, written by ranges of the keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, lowest, size = "", None, 0, 0
        for batch in batches:
            keys = batch.column("key").to_numpy()
            if file is None and len(keys):
                path, file = create(folder, ".words")
                lowest = int(keys[0])
            if len(keys):
                file.write(keys.astype("<i8").tobytes())
                size += len(keys)
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "lowest": [lowest], "size": [size]})

    ordered = words.select("key").repartitionByRange("key").sortWithinPartitions("key")
    files = sorted(stored(ordered.mapInArrow(run, "path string, lowest long, size long"), "word_files").collect(), key=lambda r: r["lowest"])  # a row for each file
    sizes = [r["size"] for r in files]
    return WordTable([r["path"] for r in files], [r["lowest"] for r in files], [sum(sizes[:k]) for k in range(len(sizes))])


def _summed(words: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of ``words`` in ascending order, with the sums of their ``n``."""
    order = np.lexsort(((words[2].astype(np.uint64) << np.uint64(32)) | words[3], (words[0].astype(np.uint64) << np.uint64(32)) | words[1]))
    words = words[:, order]
    begins = _begins(words)
    return words[:, begins], np.add.reduceat(n[order], begins) if len(n) else n


def _alike(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of ``words`` and how often each occurs; rarely, one may come twice."""
    key = mix((words[0].astype(np.uint64) << np.uint64(32)) | words[1]) + ((words[2].astype(np.uint64) << np.uint64(32)) | words[3])
    words = words[:, np.argsort(mix(key))]
    begins = _begins(words)
    return words[:, begins], np.diff(np.append(begins, words.shape[1]))


def _begins(words: np.ndarray) -> np.ndarray:
    """Where the columns of sorted ``words`` change."""
    return np.flatnonzero(np.append(np.ones(min(1, words.shape[1]), bool), (words[:, 1:] != words[:, :-1]).any(0)))


def _bucket(words: np.ndarray, common: np.ndarray, buckets: int) -> np.ndarray:
    """By the first words up to one that is not ``common``, so that no word's edges are one task's whole work."""
    key, going_on = np.zeros(words.shape[1], np.uint64), np.ones(words.shape[1], bool)
    for word in words:
        key = np.where(going_on, mix(key * np.uint64(31) + word), key)
        going_on &= common[np.searchsorted(common, word, "right") - 1] == word
    return (key % np.uint64(buckets)).astype(np.int64)


def phrase_counts(docs: DataFrame, table: WordTable, common: np.ndarray, buckets: int, least: int = LEAST) -> DataFrame:
    """words (one to four numbers of ``table``) and n of all sequences with ``least`` occurrences within pieces.

    ``common`` are the numbers of words that take more than a bucket's share.
    """
    common = np.append(np.uint32(0), np.sort(common)).astype(np.uint32)

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, found in _blocks(batch):
                number = np.append(table.numbers(found.keys), np.zeros(LONGEST, np.uint32))
                follows = np.append(found.joined, np.zeros(LONGEST, bool))
                size = len(found.keys)
                words = np.zeros((LONGEST, size), np.uint32)
                words[0] = number[:size]
                for k in range(1, LONGEST):
                    words[k] = np.where((words[k - 1] > 0) & follows[k : size + k], number[k : size + k], 0)
                words, n = _alike(words[:, words[0] > 0])
                bucket = _bucket(words, common, buckets)
                order = np.argsort(bucket, kind="stable")
                bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
                # Byte by byte: the upper bytes of most numbers are alike and compress well.
                octets = np.ascontiguousarray(np.concatenate([words, n[None]]), "<u4").view(np.uint8).reshape(LONGEST + 1, -1, 4)
                some = np.flatnonzero(np.diff(bounds))
                parts = [octets[:, order[bounds[b] : bounds[b + 1]]].transpose(0, 2, 1).tobytes() for b in some]
                yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(parts, pa.binary())], ["bucket", "edges"])

    def flows(bucket: list[bytes]) -> pa.RecordBatch:
        sizes = [len(p) // (4 * LONGEST + 4) for p in bucket]
        every, end = np.empty((LONGEST + 1, sum(sizes), 4), np.uint8), 0
        for part, size in zip(bucket, sizes):
            every[:, end : end + size] = np.frombuffer(part, np.uint8).reshape(LONGEST + 1, 4, size).transpose(0, 2, 1)
            end += size
        bucket.clear()
        numbers = every.view("<u4")[..., 0]
        words, n = _summed(numbers[:LONGEST], numbers[LONGEST].astype(np.int64))
        shared = np.ones(words.shape[1], bool)
        out, counts = [], []
        for k in range(1, LONGEST + 1):
            begins = _begins(words[:k])
            flow = np.add.reduceat(n, begins)
            shared &= common[np.searchsorted(common, words[k - 1], "right") - 1] == words[k - 1]
            # Sequences of common words alone lie in several buckets, so their flow here is only a part.
            kept = (words[k - 1][begins] > 0) & ((flow >= least) | (shared[begins] if k < LONGEST else False))
            out += words[:k, begins[kept]].T.astype(np.int64).tolist()
            counts += flow[kept].tolist()
        return pa.RecordBatch.from_arrays([pa.array(out, pa.list_(pa.int64())), pa.array(counts, pa.int64())], ["words", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(flows, _by_bucket(batches, "edges"))

    dealt = docs.mapInArrow(edges, "bucket long, edges binary").repartition(buckets, "bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(run, "words array<long>, n long").groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def scored_phrases(counts: DataFrame) -> DataFrame:
    """Phrases that stand for themselves: words, a, l, r and score by their weakest cut.

    A cut's score is SCALE * a / (l + r), rounded down, from the counts of the phrase
    and its two parts; of equal ones the first cut counts.
    """
    phrases = counts.where(F.size("words") > 1).select("words", F.col("n").alias("a"))
    longer = counts.where(F.size("words") > 2)
    inner = F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)")))
    covers = longer.select(inner.alias("words"), F.col("n").alias("cover")).groupBy("words").agg(F.max("cover").alias("cover"))
    own = phrases.join(covers, "words", "left").where(F.col("cover").isNull() | (100 * F.col("cover") < COVERED * F.col("a"))).drop("cover")
    cuts = own.select("words", "a", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("slice(words, 1, k)"), "right": F.expr("slice(words, k + 1, size(words))")})
    cuts = cuts.join(counts.select(F.col("words").alias("left"), F.col("n").alias("l")), "left").join(counts.select(F.col("words").alias("right"), F.col("n").alias("r")), "right")
    # Decimals, since the product may pass 64 bits.
    score = F.expr(f"(cast({SCALE} as decimal(10, 0)) * cast(a as decimal(20, 0))) div cast(l + r as decimal(31, 0))")
    return cuts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("words", "a", "cut.l", "cut.r", "cut.score")


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST, reported: int = REPORTED, bucket_words: int = BUCKET_WORDS) -> DataFrame:
    """The best ``reported`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A-Z are lower-cased. Pieces end at ``.,;:!?`` and line ends, words at blanks and
    tabs. A null language is ``und``, a null text is empty. Equal rows all count.
    """
    spark = docs.sparkSession
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE))
    source = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("salt"), F.col(text_col).cast("string").alias("text"))
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), source.rdd.getNumPartitions())
    words = stored(word_counts(source.select("salt", "text"), buckets, least), "word_counts")
    totals = words.groupBy("salt").agg(F.sum("n").alias("total")).join(source.select("lang", "salt").distinct(), "salt")
    frequent = words.where("key is not null")
    table = word_table(frequent, new_folder(spark, "word_table"))
    every = words.agg(F.sum("n")).first()[0] or 0
    buckets = max(buckets, every // bucket_words)
    share = max(least, every // buckets)
    common = [r["key"] for r in frequent.where(F.col("n") > share).select("key").collect()]  # fewer than ``buckets``
    counts = stored(phrase_counts(source.select("salt", "text"), table, table.numbers(np.array(common, np.int64)), buckets, least), "phrase_counts")

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(table.numbers(batch.column("key").to_numpy()).astype(np.int64)), batch.column("salt"), batch.column("word")], ["number", "salt", "word"])

    names = frequent.select("key", "salt", "word").mapInArrow(numbered, "number long, salt long, word string")
    spelled = scored_phrases(counts).select("*", F.posexplode("words").alias("k", "number")).join(names, "number")
    spelled = spelled.groupBy("words", "a", "l", "r", "score").agg(F.first("salt").alias("salt"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("k", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    best = Window.partitionBy("salt").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= reported)
    return ranked.join(totals, "salt").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def frequent_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best phrases of all documents, by language."""
    return mine_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet"))
