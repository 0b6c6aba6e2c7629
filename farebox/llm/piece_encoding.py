"""Merge-type subword encoding by a prefix table, and decoding, over whole text columns.

The encoding of a text's prefix ends in one certain piece. An automaton finds the
pieces that end at each character, and the one that can stand next to the last piece
of the remaining prefix is it; walking back from the end then gives all ids. The work
grows with the text's length, however long a word is.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.caching import Memo

SPACE = "▁"  # stands for a space in the pieces
_NEVER = 1 << 30
_workers: dict[int, PieceEncoder] = {}

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceVocabulary:
    """A merge-type vocabulary: its pieces, the order of merges, and the two parts each piece is merged from."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.texts = ["" if model.is_control(i) else model.id_to_piece(i) for i in ids]
        self.ids = {self.texts[i]: i for i in ids if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))}
        order = sorted(self.ids, key=lambda p: (-model.get_score(self.ids[p]), self.ids[p]))
        self.rank = {p: k for k, p in enumerate(order) if len(p) > 1}
        self.parts = {p: self._last_merge(p) for p in self.rank if p.strip(SPACE)}

    def _last_merge(self, piece: str) -> tuple[str, str]:
        parts = list(piece)
        while len(parts) > 2:
            k = min(range(len(parts) - 1), key=lambda k: (self.rank.get(parts[k] + parts[k + 1], _NEVER), k))
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts[0], parts[1]


class PieceEncoder:
    """Encodes words with a vocabulary; made once in each Python worker."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.v = vocabulary
        self.automaton = ahocorasick.Automaton()
        for piece, i in vocabulary.ids.items():
            if piece.strip(SPACE) or piece == SPACE:
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.spines = Memo(self._spine, 40_000)
        self.pairs = Memo(self._compatible, 200_000)
        self.words = Memo(lambda word: self._packed(self.encode_run(SPACE + word)), 200_000)
        self.runs = {len(p) for p in vocabulary.ids if not p.strip(SPACE)}

    def _spine(self, key: tuple[int, int]) -> list[tuple[str, int]]:
        """The parts at a piece's left (0) or right (1) edge as they come about, each with the rank of the merge that ends it."""
        piece, side = self.v.texts[key[0]], key[1]
        spine = [(piece, _NEVER)]
        while len(piece) > 1:
            spine.append((self.v.parts[piece][side], self.v.rank[piece]))
            piece = spine[-1][0]
        return spine[::-1]

    def _compatible(self, pair: tuple[int, int]) -> int:
        """1 if no merge joins the edges of two neighbouring pieces before both are complete, else 2."""
        left, right = self.spines[pair[0], 1], self.spines[pair[1], 0]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            across = self.v.rank.get(a + b, _NEVER)
            if across < a_ends and across <= b_ends and across < _NEVER:
                return 2
            if a_ends == b_ends == _NEVER:
                return 1
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def encode_run(self, text: str) -> list[int]:
        """Ids of a text with a space mark at its start at most."""
        last: list[int] = [-1] * (len(text) + 1)
        pairs = self.pairs
        for end, (piece, length) in self.automaton.iter(text):
            start = end + 1 - length
            if last[end + 1] < 0 and (not start or last[start] < 0 or pairs[last[start], piece] == 1):
                last[end + 1] = piece
        ids, at = [], len(text)
        while at:
            if last[at] < 0:  # a character that no piece has is written as its bytes
                ids.extend(self.v.byte_ids[b] for b in reversed(text[at - 1].encode("utf-8", "replace")))
                at -= 1
            else:
                ids.append(last[at])
                at -= len(self.v.texts[last[at]])
        return ids[::-1]

    def _spaces(self, n: int) -> list[int]:
        """Pieces of n space marks: merges of spaces come last, from left to right."""
        sizes: list[int] = []
        while n:
            sizes.append(1)
            n -= 1
            while True:
                if len(sizes) > 1 and sizes[-2] + sizes[-1] in self.runs:
                    sizes[-2:] = [sizes[-2] + sizes[-1]]
                elif n and sizes[-1] + 1 in self.runs:
                    sizes[-1] += 1
                    n -= 1
                else:
                    break
        return [self.v.ids[SPACE * k] for k in sizes]

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as 32-bit integers; an empty text has none."""
        if not text:
            return b""
        text = text.replace(SPACE, " ")
        if text[0] != " " and text[-1] != " " and "  " not in text:
            return b"".join(map(self.words.__getitem__, text.split(" ")))
        out = []
        for spaces, word in re.findall("( +)([^ ]*)", " " + text):
            own = self.words[word]
            lone = own[:4] == self._packed([self.v.ids[SPACE]])
            out.append(own if len(spaces) == 1 else self._packed(self._spaces(len(spaces) - 1 + lone)) + own[4 * lone :])
        return b"".join(out)


def _encoder(vocabulary: PieceVocabulary, key: int) -> PieceEncoder:
    if key not in _workers:
        _workers[key] = PieceEncoder(vocabulary)
    return _workers[key]


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in smaller pieces, so that only a few texts are held in several forms at once."""
    for batch in batches:
        for k in range(0, len(batch), rows):
            yield batch.slice(k, rows)


def with_piece_ids(df: DataFrame, vocabulary: PieceVocabulary, text_col: str = "text", out_col: str = "ids") -> DataFrame:
    """``df`` with the ids of each whole text in place of the text; a null or empty text has an empty array."""
    key = hash(tuple(vocabulary.texts))
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)  # bounded by the vocabulary
    others = [c for c in df.columns if c not in (text_col, out_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(shared.value, key).encode
        for batch in _parts(batches):
            found = [encode(text.as_py() or "") for text in batch.column(text_col)]
            offsets = np.zeros(len(found) + 1, np.int32)
            np.cumsum([len(x) // 4 for x in found], out=offsets[1:])
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), ids], [*others, out_col])

    kept = df.select(*others, text_col)
    return kept.mapInArrow(run, T.StructType([*df.select(*others).schema, T.StructField(out_col, T.ArrayType(T.IntegerType()))]))


def with_decoded_text(df: DataFrame, vocabulary: PieceVocabulary, ids_col: str = "ids", out_col: str = "text") -> DataFrame:
    """``df`` with the text that an array of ids decodes to.

    The space that encoding puts before a text is taken off, byte pieces are read as
    UTF-8 with U+FFFD for each byte that is none, and control ids give nothing. A
    null array decodes to an empty text.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        octets = {i: bytes([b]) for b, i in enumerate(v.byte_ids)}
        parts = [octets.get(i, text.replace(SPACE, " ").encode()) for i, text in enumerate(v.texts)]
        sizes = np.array([len(p) for p in parts], np.int64)
        begins, pool = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(parts), np.uint8)
        spaced = np.array([p[:1] == b" " for p in parts])
        for batch in _parts(batches):
            texts: list[str] = []
            lists = batch.column(ids_col)
            ids, counts = lists.flatten().to_numpy(), np.array([len(x) if x.is_valid else 0 for x in lists], np.int64)
            length = sizes[ids]
            ends = np.cumsum(length)
            joined = pool[np.repeat(begins[ids] - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)].tobytes()
            bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
            first = np.cumsum(counts) - counts
            for a, b, at, n in zip(bounds[:-1], bounds[1:], first, counts):
                texts.append(joined[a + bool(n and spaced[ids[at]]) : b].decode("utf-8", "each_byte"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, out_col])

    return df.mapInArrow(run, T.StructType([*df.schema, T.StructField(out_col, T.StringType())]))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of all documents' ids and of the text they decode to: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    vocabulary = PieceVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    texts = with_decoded_text(with_piece_ids(docs, vocabulary), vocabulary)
    return texts.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
