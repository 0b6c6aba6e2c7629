"""Token ids of documents in compact files: frequent ids take one byte, rarer ones two to four.

An id is written as its rank by frequency in the corpus. A control byte tells how many
bytes each of the next four ranks takes; control bytes and data lie apart, so whole
blocks are coded and decoded by one table lookup in numpy. Files hold documents in
ascending order of their numbers and can be read without anything else.

A file is a magic number, its table of ids by rank, and blocks. A block is a header of
three 64-bit integers (documents, control bytes, data bytes), the documents' numbers,
their null marks and their lengths, the control bytes and the data. Each document
begins with a control byte of its own.
"""

from __future__ import annotations

import io
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.packing import token_pieces
from farebox.llm.storage import create, open_input, stored
from farebox.plans.workspace import new_folder

END_ID = 2
FILE_IDS = 1 << 28
BLOCK_IDS = 1 << 20
# Longer than any document, so that none is cut.
_WHOLE = 1 << 40
# Ids below this are counted and ranked by tables instead of searches.
_DENSE_IDS = 1 << 22
_MAGIC = b"FBTOKEN1"

# For each control byte, which of the 16 bytes of four 32-bit ranks are written.
_WRITTEN = (np.arange(4) <= (np.arange(256)[:, None, None] >> 2 * np.arange(4)[:, None] & 3)).reshape(256, 16)


def encode(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control and data bytes of ranks below 2**32; the last control byte may stand for up to three more zeros."""
    padded = np.zeros(-(-len(ranks) // 4) * 4, "<u4")
    padded[: len(ranks)] = ranks
    more = (padded >= 1 << 8).astype(np.uint8) + (padded >= 1 << 16) + (padded >= 1 << 24)
    control = (more.reshape(-1, 4) << 2 * np.arange(4, dtype=np.uint8)).sum(1, dtype=np.uint8)
    return control, padded.view(np.uint8).reshape(-1, 16)[_WRITTEN[control]]


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The ranks of control and data bytes, four for each control byte."""
    octets = np.zeros((len(control), 16), np.uint8)
    octets[_WRITTEN[control]] = data
    return octets.view("<u4").ravel()


def _places(lengths: np.ndarray) -> np.ndarray:
    """Where the ids of documents lie when each document begins with a control byte of its own."""
    room = -(-lengths // 4) * 4
    shift = np.cumsum(room) - room - (np.cumsum(lengths) - lengths)
    return np.arange(lengths.sum()) + np.repeat(shift, lengths)


def _coded(numbers: np.ndarray) -> bytes:
    """A table of numbers: how many, and how many data bytes; then control and data bytes."""
    control, data = encode(numbers)
    return np.array([len(numbers), len(data)], "<i8").tobytes() + control.tobytes() + data.tobytes()


def _read(file: io.IOBase, kind: str, count: int) -> np.ndarray:
    size = np.dtype(kind).itemsize * count
    found = file.read(size)
    if len(found) != size:
        raise ValueError("the file ends within a block")
    return np.frombuffer(found, kind)


def _counted(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and how often each occurs."""
    if ids.max(initial=0) >= _DENSE_IDS:
        return np.unique(ids, return_counts=True)
    count = np.bincount(ids)
    found = np.flatnonzero(count)
    return found, count[found]


def _ranked(by_rank: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function from ids to their ranks."""
    if by_rank.max(initial=0) < _DENSE_IDS:
        ranks = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
        ranks[by_rank] = np.arange(len(by_rank))
        return ranks.__getitem__
    in_order = np.argsort(by_rank)
    ascending = by_rank[in_order]
    return lambda ids: in_order[np.searchsorted(ascending, ids)]


def ids_by_frequency(documents: DataFrame) -> np.ndarray:
    """All ids that occur in the column ``ids``, the most frequent first, equally frequent ones ascending.

    Each task counts its own ids, so what comes together is one row for each id of the vocabulary.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, int] = {}
        for batch in batches:
            found, count = _counted(np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u4"))
            for k, n in zip(found.tolist(), count.tolist()):
                total[k] = total.get(k, 0) + n
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.int64())], ["id", "n"])

    counts = documents.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return np.array([r["id"] for r in counts.orderBy(F.desc("n"), "id").collect()], "<u4")


def _slices(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """One binary value after the other, of the given lengths."""
    bounds = np.append(0, np.cumsum(lengths)).astype("<i8")
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def _lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy(zero_copy_only=False).astype(np.int64)


def write_token_files(documents: DataFrame, folder: str) -> DataFrame:
    """Files of all ``documents`` (doc_id, and ids as little-endian 32-bit binary) in ``folder``.

    Returns part, piece, path, documents and ids of each file; ordered by part and
    piece, the files hold the documents by ascending doc_id, null first. A null in
    ``ids`` is a document without ids. A task holds one block and the table of ids.
    """
    spark, place = documents.sparkSession, new_folder(documents.sparkSession, "token_ids")
    numbered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("ids", F.lit(b"")).alias("ids"), F.monotonically_increasing_id().alias("row"))
    numbered.write.option("compression", "zstd").parquet(place)
    rows = spark.read.parquet(place)
    by_rank = ids_by_frequency(rows)
    table = _MAGIC + _coded(by_rank)
    ranked = _ranked(by_rank)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = _lengths(batch.column("ids")) // 4
            ranks = np.zeros((-(-lengths // 4) * 4).sum(), "<u4")
            ranks[_places(lengths)] = ranked(np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u4"))
            control, data = encode(ranks)
            groups = -(-lengths // 4)
            taken = np.append(0, np.cumsum(_WRITTEN.sum(1)[control]))[np.append(0, np.cumsum(groups))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row"), pa.array(lengths), _slices(control, groups), _slices(data, np.diff(taken))], ["doc_id", "row", "length", "control", "data"])

    def block(batch: pa.RecordBatch) -> bytes:
        numbers, lengths = batch.column("doc_id"), batch.column("length").to_numpy()
        control, data = (b"".join(batch.column(c).to_pylist()) for c in ("control", "data"))
        head = np.array([len(batch), len(control), len(data)], "<i8")
        return b"".join([*(x.tobytes() for x in (head, numbers.fill_null(0).to_numpy().astype("<i8"), numbers.is_null().to_numpy(zero_copy_only=False).astype("u1"), lengths.astype("<i8"))), control, data])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, piece, file = TaskContext.get().partitionId(), 0, None
        path, count, size = "", 0, 0

        def closed() -> pa.RecordBatch:
            file.close()
            return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "piece": pa.array([piece], pa.int32()), "path": [path], "documents": [count], "ids": [size]})

        for batch in batches:
            ends = np.cumsum(batch.column("length").to_numpy())
            begin = before = 0
            while begin < len(batch):
                end = max(begin + 1, int(np.searchsorted(ends, before + BLOCK_IDS, "right")))
                if file is None:
                    path, file = create(folder, ".tokens")
                    file.write(table)
                    count = size = 0
                file.write(block(batch.slice(begin, end - begin)))
                count, size = count + end - begin, size + int(ends[end - 1]) - before
                begin, before = end, int(ends[end - 1])
                if size >= FILE_IDS:
                    yield closed()
                    file, piece = None, piece + 1
        if file is not None:
            yield closed()

    # Compressed before they are dealt out, so that less travels.
    compressed = rows.mapInArrow(compress, "doc_id long, row long, length long, control binary, data binary")
    ranged = compressed.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    return stored(ranged.mapInArrow(run, "part int, piece int, path string, documents long, ids long"), "token_files")


def read_documents(file: io.IOBase) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block: the documents' numbers, which of them are null, their lengths, and all their ids."""
    if file.read(len(_MAGIC)) != _MAGIC:
        raise ValueError("not a file of token ids")
    count, size = _read(file, "<i8", 2).tolist()
    by_rank = decode(_read(file, "u1", -(-count // 4)), _read(file, "u1", size))[:count]
    while head := file.read(24):
        documents, controls, size = np.frombuffer(head, "<i8").tolist()
        numbers, null, lengths = (_read(file, kind, documents) for kind in ("<i8", "u1", "<i8"))
        ranks = decode(_read(file, "u1", controls), _read(file, "u1", size))
        yield numbers, null.astype(bool), lengths, by_rank[ranks[_places(lengths)]]


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files: doc_id, start (the ids of all documents before it), n_tokens and ids.

    ``files`` is what write_token_files returned, one row for each file.
    """
    spark, start, listed = files.sparkSession, 0, []
    for r in files.orderBy("part", "piece").select("path", "ids").collect():
        listed.append((r["path"], start))
        start += r["ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                with open_input(path) as file:
                    for numbers, null, lengths, ids in read_documents(file):
                        starts = start + np.cumsum(lengths) - lengths
                        yield pa.RecordBatch.from_arrays([pa.array(numbers, mask=null), pa.array(starts), pa.array(lengths), _slices(ids, 4 * lengths)], ["doc_id", "start", "n_tokens", "ids"])
                        start += len(ids)

    spread = spark.createDataFrame(listed, "path string, start long").repartitionByRange(max(1, len(listed)), "start")  # a task for each file
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def tokenized(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """doc_id and ids of every whole text, with ``end_id`` behind them; a null text has the end id alone."""
    end = F.lit(int(end_id).to_bytes(4, "little"))
    pieces = token_pieces(docs, tokenizer_json, id_col, text_col, capacity=_WHOLE)
    # The pieces end with the packing's own separator.
    return pieces.select("doc_id", F.concat(F.expr("substring(ids, 1, length(ids) - 4)"), end).alias("ids"))


def stored_token_ids(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents tokenized, written to files and read back: doc_id, start, n_tokens, ids_crc32."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = json.dumps(json.load(f))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    files = write_token_files(tokenized(docs, vocabulary), new_folder(spark, "tokens"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
