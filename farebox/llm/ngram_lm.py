"""An interpolated modified Kneser-Ney model of word sequences, counted in Spark.

Words are 48-bit hashes. Each block of texts is reduced to its distinct sequences of
``order`` words before anything is shuffled; they travel as packed arrays, one row for
each block and bucket. Every shorter sequence is counted by the distinct words before
it, which the next longer ones give. The finished model is a set of files of sorted
hashes with counts, which every worker maps into memory and searches, so it may be
larger than a worker's memory.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.storage import create, mapped, stored
from farebox.llm.text_hashing import blocks, mix, word_hashes
from farebox.plans.workspace import new_folder

_WORD = np.uint64((1 << 48) - 1)
START, END = np.uint64(1), np.uint64(2)
# Added to each count by the plain word model that scores are compared with.
SMOOTHING = 0.1
# Words that a score takes into account: the word itself and those before it.
ORDER = 3
# Sequences around one word are spread over this many buckets, so that frequent words are nobody's whole work.
SPREAD = 16

# The fields of the model's tables for what was seen only once; of such entries a file has just the keys.
_GRAM = (1,)  # count
_CONTEXT = (1, 1, 0, 0)  # all that follows it, and how many successors were seen once, twice, more often
_ENTRY = (1, 1, *_CONTEXT)  # a word's tokens, its distinct left words, and itself as a context


class Model(NamedTuple):
    """The files of sequences, contexts and words by bucket, and the totals that probabilities need."""

    grams: dict[int, list[list[str]]]  # by length
    contexts: dict[int, list[list[str]]]  # by the length of the sequences that they begin, from 3
    words: list[list[str]]
    discounts: dict[int, tuple[float, float, float]]  # by length
    kinds: int  # distinct pairs
    lower_spare: float
    tokens: int
    vocabulary: int


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's predecessor, the tokens, and each row's first token; a row ends with END."""
    words, first = word_hashes(data, offsets)
    rows = len(offsets) - 1
    begin = first + np.arange(rows + 1)
    tokens = np.empty(len(words) + rows, np.uint64)
    ends = begin[1:] - 1
    inner = np.ones(len(tokens), bool)
    inner[ends] = False
    tokens[inner] = np.maximum(words & _WORD, np.uint64(3))
    tokens[ends] = END
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[begin[:-1]] = START
    return before, tokens, begin


def _grams(data: np.ndarray, offsets: np.ndarray, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Each token after the ``order - 1`` tokens before it, where START fills up a row's beginning, and each row's first token."""
    before, tokens, begin = _tokens(data, offsets)
    words = [before, tokens]
    while len(words) < order:
        earlier = np.empty_like(tokens)
        earlier[1:] = words[0][:-1]
        earlier[begin[:-1]] = START
        words.insert(0, earlier)
    return words, begin


def _keys(words: Sequence[np.ndarray]) -> np.ndarray:
    key = words[0]
    for word in words[1:]:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + word)
    return key


def _bucket(words: Sequence[np.ndarray], buckets: int) -> np.ndarray:
    """Of pairs by the left word, else by the inner words: all that follows a context of two or more words shares a bucket."""
    inner, outer = (_keys(words[1:-1]), words[0]) if len(words) > 2 else words
    return (mix(inner + (outer % np.uint64(SPREAD) << np.uint64(50))) % np.uint64(buckets)).astype(np.int64)


def _word_bucket(word: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(word) % np.uint64(buckets)).astype(np.int64)


def _narrow(words: np.ndarray) -> bytes:
    return np.ascontiguousarray(words.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _wide(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, the first place of each, and the sums of the values."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    begins = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(keys) else np.empty(0, np.int64)
    return ranked[begins], order[begins], *(np.add.reduceat(v[order], begins) if len(keys) else v for v in values)


def _packed(words: Sequence[np.ndarray], count: np.ndarray, times: np.ndarray, buckets: int) -> list[tuple]:
    """A row for each bucket: the sequences word by word, their counts, how often they occur, and no files."""
    bucket = _bucket(words, buckets)
    order = np.lexsort((words[0], words[-2], bucket))
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = []
    for k in np.flatnonzero(edges[1:] > edges[:-1]):
        some = order[edges[k] : edges[k + 1]]
        rows.append((int(k), b"".join(_narrow(w[some]) for w in words), count[some].astype("<u4").tobytes(), times[some].astype("<u8").tobytes(), None))
    return rows


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.string())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["bucket", "words", "counts", "times", "files"])


def _unpacked(rows: list[dict], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """The distinct sequences of a bucket's rows with their keys, counts and occurrences, and the files that the rows name."""
    words = np.concatenate([_wide(r["words"]).reshape(length, -1) for r in rows], 1)
    count, times = (np.concatenate([np.frombuffer(r[c], kind) for r in rows]).astype(np.int64) for c, kind in (("counts", "<u4"), ("times", "<u8")))
    keys, at, count, times = _summed(_keys(words), count, times)
    return words[:, at], keys, count, times, [f for r in rows for f in r["files"] or []]


def _gram_counts(order: int, buckets: int) -> Callable:
    """Distinct sequences of each block of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column("text"), 16 << 20):
                words, _ = _grams(data, offsets, order)
                _, at, count = _summed(_keys(words), np.ones(len(words[0]), np.int64))
                yield _as_batch(_packed([w[at] for w in words], count, count, buckets))

    return run


def _saved(folder: str, single: tuple[int, ...], keys: np.ndarray, *fields: np.ndarray) -> list[str]:
    """Files of sorted keys and their fields: one of the keys alone where the fields are ``single``, one of the others."""
    table = np.stack(fields)
    alone = (table == np.array(single)[:, None]).all(0)
    rest = table[:, ~alone]
    width = np.min_scalar_type(rest.max(initial=0)).itemsize
    paths = []
    for suffix, parts in ((".0", [keys[alone]]), (f".{width}", [keys[~alone], rest.astype(f"<u{width}")])):
        if len(parts[0]):
            path, file = create(folder, suffix)
            with file:
                for part in parts:
                    file.write(part.tobytes())
            paths.append(path)
    return paths


def _successors(context: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct contexts, all that follows each, and how many successors were counted once, twice, more often."""
    found, _, *sums = _summed(context, count, *(x.astype(np.int64) for x in (count == 1, count == 2, count > 2)))
    return found, *sums


def _told(length: int, bucket: int, count: np.ndarray, grams: list[str], contexts: list[str]) -> str:
    return json.dumps([length, bucket, [int((count == k).sum()) for k in (1, 2, 3, 4)], grams, contexts])


def _gram_files(folder: str, length: int, buckets: int) -> Callable:
    """Writes a bucket's sequences and contexts, and gives the sequences without their first words, counted by these."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in _by_bucket(batches):
            words, keys, count, times, files = _unpacked(rows, length)
            contexts = _saved(folder, _CONTEXT, *_successors(_keys(words[:-1]), count))
            files.append(_told(length, bucket, count, _saved(folder, _GRAM, keys, count), contexts))
            _, at, kinds, times = _summed(_keys(words[1:]), np.ones(len(count), np.int64), times)
            yield _as_batch([*_packed(words[1:, at], kinds, times, buckets), (bucket, b"", b"", b"", files)])

    return run


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """The rows of each bucket of a partition that is sorted by bucket."""
    bucket, held = None, []
    for batch in batches:
        for k in range(len(batch)):
            row = batch.slice(k, 1).to_pylist()[0]
            if row["bucket"] != bucket and held:
                yield bucket, held
                held = []
            bucket = row["bucket"]
            held.append(row)
    if held:
        yield bucket, held


def _pair_files(folder: str, buckets: int) -> Callable:
    """Writes a bucket's pairs, and tells for each word its counts as a left and as a right word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in _by_bucket(batches):
            (before, word), keys, count, times, files = _unpacked(rows, 2)
            files.append(_told(2, bucket, count, _saved(folder, _GRAM, keys, count), []))
            left, *follows = _successors(before, count)
            right, _, tokens, kinds = _summed(word, times, np.ones(len(word), np.int64))
            none_left, none_right = np.zeros(len(left), np.int64), np.zeros(len(right), np.int64)
            columns = [np.concatenate([none_left, x]) for x in (tokens, kinds)] + [np.concatenate([x, none_right]) for x in follows]
            own, _, *columns = _summed(np.concatenate([left, right]), *columns)
            to = _word_bucket(own, buckets)
            order = np.argsort(to, kind="stable")
            edges = np.searchsorted(to[order], np.arange(buckets + 1))
            out = []
            for k in range(buckets):
                some = order[edges[k] : edges[k + 1]]
                if len(some) or not k:
                    stats = np.stack([c[some] for c in columns]).astype("<u8")
                    out.append((k, None if k else files, _narrow(own[some]), stats.tobytes()))
            types = [pa.int32(), pa.list_(pa.string()), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["bucket", "files", "words", "stats"])

    return run


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """The modified discounts for counts of 1, 2 and more, from how many items have the counts 1 to 4."""
    if min(n) == 0:  # too few texts for the estimate
        return 0.5, 0.75, 0.9
    y = n[0] / (n[0] + 2 * n[1])
    found = (k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))
    return tuple(min(max(d, 0.01), k - 0.01) for k, d in zip((1, 2, 3), found))


def _word_files(folder: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in _by_bucket(batches):
            words = np.concatenate([_wide(r["words"]) for r in rows])
            stats = np.concatenate([np.frombuffer(r["stats"], "<u8").reshape(len(_ENTRY), -1) for r in rows], 1).astype(np.int64)
            words, _, *stats = _summed(words, *stats)
            tokens, kinds = stats[:2]
            frequency = [int((kinds == k).sum()) for k in (1, 2, 3, 4)] + [int((kinds > 2).sum())]
            paths = _saved(folder, _ENTRY, words, *stats)
            yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int32()), "paths": pa.array([paths], pa.list_(pa.string())), "frequency": [frequency], "tokens": [int(tokens.sum())], "vocabulary": [int((tokens > 0).sum())], "kinds": [int(kinds.sum())]})

    return run


def train(texts: DataFrame, text_col: str = "text", order: int = ORDER) -> Model:
    """A model of all ``texts``; A-Z are lower-cased, words end at ASCII white space, a null text is empty."""
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = texts.sparkSession
    folder = new_folder(spark, "word_sequences")
    source = texts.select(F.col(text_col).cast("string").alias("text"))
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), source.rdd.getNumPartitions())
    packed = "bucket long, words binary, counts binary, times binary, files array<string>"
    dealt = lambda rows: rows.repartition(buckets, "bucket").sortWithinPartitions("bucket")
    counted = source.mapInArrow(_gram_counts(order, buckets), packed)
    for length in range(order, 2, -1):
        counted = dealt(counted).mapInArrow(_gram_files(folder, length, buckets), packed)
    words = stored(dealt(counted).mapInArrow(_pair_files(folder, buckets), "bucket int, files array<string>, words binary, stats binary"), "word_statistics")
    told = [json.loads(f) for r in words.where("files is not null").select("files").collect() for f in r["files"]]  # one for each length and bucket
    word_rows = stored(dealt(words.select("bucket", "words", "stats")).mapInArrow(_word_files(folder), "bucket int, paths array<string>, frequency array<long>, tokens long, vocabulary long, kinds long"), "words").collect()  # a row per bucket
    grams, contexts = ({length: [[] for _ in range(buckets)] for length in range(2, order + 1)} for _ in range(2))
    seen = {length: [0] * 4 for length in grams}
    for length, bucket, frequency, gram_paths, context_paths in told:
        grams[length][bucket] += gram_paths
        contexts[length][bucket] += context_paths
        seen[length] = [a + b for a, b in zip(seen[length], frequency)]
    entries: list[list[str]] = [[] for _ in range(buckets)]
    for r in word_rows:
        entries[r["bucket"]] += r["paths"]
    n = [sum(r["frequency"][k] for r in word_rows) for k in range(5)]
    discounts = {1: _discounts(n[:4])} | {length: _discounts(x) for length, x in seen.items()}
    tokens, vocabulary, kinds = (sum(r[c] for r in word_rows) for c in ("tokens", "vocabulary", "kinds"))
    spare = n[0] * discounts[1][0] + n[1] * discounts[1][1] + n[4] * discounts[1][2]
    return Model(grams, contexts, entries, discounts, kinds, spare, tokens, vocabulary)


_open: dict[str, np.ndarray] = {}


def _looked_up(keys: np.ndarray, bucket: np.ndarray, files: list[list[str]], single: tuple[int, ...]) -> np.ndarray:
    """The fields of each key, a row for each field, with zeros where the model has none."""
    out = np.zeros((len(single), len(keys)), np.int64)
    order = np.lexsort((keys, bucket))
    edges = np.searchsorted(bucket[order], np.arange(len(files) + 1))
    for k, paths in enumerate(files):
        some = order[edges[k] : edges[k + 1]]
        for path in paths if len(some) else []:
            if path not in _open:
                _open[path] = mapped(path, np.dtype(np.uint8))
            width = int(path.rpartition(".")[2])
            n = len(_open[path]) // (8 + width * len(single))
            column, wanted = _open[path][: 8 * n].view("<u8"), keys[some]
            at = np.minimum(np.searchsorted(column, wanted), n - 1)
            hit = column[at] == wanted
            out[:, some[hit]] = _open[path][8 * n :].view(f"<u{width}").reshape(len(single), n)[:, at[hit]] if width else np.array(single)[:, None]
    return out


def _cut(count: np.ndarray, d: tuple[float, float, float]) -> np.ndarray:
    return count - np.where(count > 2, d[2], np.where(count > 1, d[1], np.where(count > 0, d[0], 0)))


def probabilities(model: Model, *words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log10 probability of each last word after the words before it, at most ``order - 1``, and the last words' own counts."""
    distinct, place = np.unique(np.concatenate(words[-2:]), return_inverse=True)
    entry = _looked_up(distinct, _word_bucket(distinct, len(model.words)), model.words, _ENTRY)
    left, own = entry[2:, place[: len(words[-1])]], entry[:2, place[len(words[-1]) :]]
    kinds = max(model.kinds, 1)
    spare = model.lower_spare / kinds if model.kinds else 1
    p = _cut(own[1], model.discounts[1]) / kinds + spare / (model.vocabulary + 1)
    for length in range(2, len(words) + 1):
        some, d = words[-length:], model.discounts[length]
        keys, first, place = np.unique(_keys(some), return_index=True, return_inverse=True)
        bucket = _bucket([w[first] for w in some], len(model.words))
        seen = _looked_up(keys, bucket, model.grams[length], _GRAM)[0, place]
        if length > 2:
            left = _looked_up(_keys([w[first] for w in some[:-1]]), bucket, model.contexts[length], _CONTEXT)[:, place]
        total, *follows = left
        p = np.where(total > 0, (_cut(seen, d) + sum(n * x for n, x in zip(follows, d)) * p) / np.maximum(total, 1), p)
    return np.log10(p), own[0].astype(np.float64)


def _scores(model: Model, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Tokens, known tokens, plain and model log10 probability of each text of a block."""
    words, begin = _grams(data, offsets, max(model.grams))
    score, count = probabilities(model, *words)
    plain = np.log10((count + SMOOTHING) / (max(model.tokens, 1) + SMOOTHING * (model.vocabulary + 1)))
    at = begin[:-1]
    return np.diff(begin), np.add.reduceat((count > 0).astype(np.int64), at), np.add.reduceat(plain, at), np.add.reduceat(score, at)


def with_scores(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_tokens, n_known, base_score, score and perplexity of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in [p for p in _open if p not in known]:  # an earlier model's files
            del _open[path]
        for batch in batches:
            for a, b, data, offsets in blocks(batch.column("text"), 8 << 20):
                tokens, seen, plain, score = _scores(model, data, offsets)
                perplexity = 10 ** np.minimum(-score / tokens, 300)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(a, b - a), *map(pa.array, (tokens, seen, plain, score, perplexity))], ["id", "n_tokens", "n_known", "base_score", "score", "perplexity"])

    known = {p for table in (*model.grams.values(), *model.contexts.values(), model.words) for paths in table for p in paths}
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, "id long, n_tokens long, n_known long, base_score double, score double, perplexity double")


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents scored by a model of nine tenths of them: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = lambda c: F.coalesce(F.crc32(F.col(c).cast("string").cast("binary")) % 10 == 0, F.lit(False))
    model = train(docs.where(~held_out("doc_id")))
    scores = with_scores(docs, model)
    return scores.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
