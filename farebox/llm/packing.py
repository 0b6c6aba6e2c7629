"""Tokenised documents packed into training sequences by bin completion.

Only lengths decide how pieces fit together, and there are at most as many lengths
as a sequence has tokens. The search therefore runs on the histogram of lengths: it
fills a sequence around the longest piece left and repeats that filling as often as
the histogram allows. Spark numbers the pieces within each length and places them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from farebox.llm.caching import Memo
from farebox.llm.storage import stored

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
# How many further sequences the search may fill after its first complete solution.
SEARCH_STEPS = 2000

_encoders: dict[int, Memo] = {}

Filling = tuple[tuple[int, int], ...]


def _byte_alphabet() -> dict[int, int]:
    """Byte-level vocabularies write a byte as itself where it is printable, else as the next code point from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in printable]
    return {b: b if b in printable else 256 + rest.index(b) for b in range(256)}


def _word_encoder(tokenizer_json: str) -> Memo:
    """Ids of a word as little-endian 32-bit integers.

    The vocabulary lower-cases and drops white space, and no token reaches across
    it, so a text's ids are its words' ids in a row. A plain Latin word skips the
    normaliser and splitter, which leave it as it is once it is in lower case.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    model, alphabet = tokenizer.model, _byte_alphabet()

    def letters(word: str) -> bytes:
        found = model.tokenize(word if word.isascii() else word.encode().decode("latin-1").translate(alphabet))
        return np.array([t.id for t in found], "<u4").tobytes()

    plain = Memo(letters)

    def encode(word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        core = text.rstrip(".,;:!?")
        low = core.lower()
        if low.isalpha() and max(low) < "ƀ" and max(core) < "ƀ":
            return plain[low] + (tail[text[len(core) :]] if len(core) < len(text) else b"")
        return tail[text]

    tail = Memo(lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes())
    return Memo(encode)


def token_pieces(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, piece, start, length and the ids as little-endian 32-bit binary.

    A document is its tokens and one separator, so a null or empty text is one
    piece of one token. Only documents longer than ``capacity`` are cut.
    """
    separator = np.array([SEPARATOR_ID], "<u4").tobytes()
    key, size = hash(tokenizer_json), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _encoders:
            _encoders[key] = _word_encoder(tokenizer_json)
        ids_of = _encoders[key].__getitem__
        for batch in batches:
            rows, pieces, starts, parts = [], [], [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary())):
                ids = b"".join(map(ids_of, (text.as_py() or b"").split())) + separator
                for piece, start in enumerate(range(0, len(ids), size)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start // 4)
                    parts.append(ids[start : start + size])
            lengths = pa.array([len(p) // 4 for p in parts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), lengths, pa.array(parts, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def _fillings(counts: dict[int, int], room: int) -> Iterator[Filling]:
    """Undominated ways to fill ``room``, fullest first, then with the longest pieces first.

    Bit s of the k-th mask says whether pieces of the k shortest lengths can fill s
    exactly, so the walk never enters a branch without a solution. A filling is
    dominated when an unused length could replace a shorter piece of it.
    """
    lengths = sorted(n for n, c in counts.items() if c and n <= room)
    within, masks = (1 << (room + 1)) - 1, [1]
    for n in lengths:
        mask, left, step = masks[-1], min(counts[n], room // n), 1
        while left:
            take = min(step, left)
            mask |= (mask << (n * take)) & within
            left, step = left - take, step * 2
        masks.append(mask)

    def walk(k: int, fill: int) -> Iterator[Filling]:
        if not fill:
            yield ()
            return
        while k and not lengths[k - 1] <= fill:
            k -= 1
        while k and masks[k] >> fill & 1:
            n = lengths[k - 1]
            for take in range(min(counts[n], fill // n), 0, -1):
                if masks[k - 1] >> (fill - n * take) & 1:
                    for rest in walk(k - 1, fill - n * take):
                        yield ((n, take), *rest)
            k -= 1

    for fill in range(room, -1, -1):
        if masks[-1] >> fill & 1:
            for found in walk(len(lengths), fill):
                used = dict(found)
                waste = room - fill
                if not waste or not any(m not in used and n < m <= n + waste for n in used for m in lengths):
                    yield found


def _best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Fillings and repeats when each sequence takes the longest piece that still fits, again and again."""
    left, plan = {n: c for n, c in counts.items() if c}, []
    while left:
        room, taken = capacity, {}
        for n in sorted(left, reverse=True):
            if n <= room:
                taken[n] = min(left[n], room // n)
                room -= n * taken[n]
        times = min(left[n] // t for n, t in taken.items())
        plan.append((tuple(taken.items()), times))
        left = {n: c - times * taken.get(n, 0) for n, c in left.items() if c > times * taken.get(n, 0)}
    return plan


def completion_plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS, steps: int = SEARCH_STEPS) -> list[tuple[Filling, int]]:
    """Fillings ((length, how many), ...) with their repeats that use all pieces of a length histogram.

    Branch and bound: the longest piece left gets its fullest undominated filling;
    a branch ends when its waste shows that it cannot beat the best solution so
    far, at first that of best fit. The search ends with a solution at the lower
    bound, when all branches are done, or ``steps`` fillings after its first
    solution, and then returns the best one.
    """
    total = sum(n * c for n, c in counts.items())
    fewest = -(-total // capacity)
    best = _best_fit(counts, capacity)
    bins = sum(times for _, times in best)
    left = {n: c for n, c in counts.items() if c}
    stack: list[list] = []  # [next alternative to try, waste before it, (filling, times) in force]
    waste, spent = 0, 0
    descending, first_done = True, False
    while bins > fewest:
        if descending:
            stack.append([0, waste, None])
        node = stack[-1]
        if node[2]:
            filling, times = node[2]
            for n, t in filling:
                left[n] = left.get(n, 0) + t * times
            node[2], waste = None, node[1]
        longest = max(n for n, c in left.items() if c)
        left[longest] -= 1
        found = next(islice(_fillings(left, capacity - longest), node[0], None), None)
        left[longest] += 1
        node[0] += 1
        spent += first_done
        if spent > steps:
            break
        if found is not None:
            used = dict(found)
            used[longest] = used.get(longest, 0) + 1
            times = min(left[n] // t for n, t in used.items())
            gap = (capacity - sum(n * t for n, t in used.items())) * times
            if waste + gap <= (bins - 1) * capacity - total:
                for n, t in used.items():
                    left[n] -= t * times
                    if not left[n]:
                        del left[n]
                node[2], waste = (tuple(used.items()), times), waste + gap
                if left:
                    descending = True
                    continue
                best, first_done = [x[2] for x in stack], True
                bins = sum(times for _, times in best)
                descending = False
                continue
        first_done = True
        stack.pop()
        descending = False
        if not stack:
            break
    return best


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, steps: int = SEARCH_STEPS) -> DataFrame:
    """``pieces`` with sequence_id and offset: its place in a sequence of at most ``capacity`` tokens.

    Needs a column ``length`` from 1 to ``capacity``; all other columns stay, but for
    earlier ones of those two names. Places in a sequence follow each other from 0
    without gaps. Equal rows are separate pieces. ``steps`` bounds the search for fewer
    sequences, see ``completion_plan``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    whole = pieces.select("length", F.struct(*pieces.columns).alias("piece"), F.monotonically_increasing_id().alias("row"))
    rows = stored(whole, "pieces").withColumn("part", F.shiftright("row", 33))
    sizes = rows.groupBy("length", "part").count()
    before = F.coalesce(F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    ranked = rows.withColumn("rank", within).join(sizes.select("length", "part", before.alias("before")), ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most ``capacity`` rows
    slots, first, seen = [], 0, dict.fromkeys(counts, 0)
    for filling, times in completion_plan(counts, capacity, steps):
        at = 0
        for n, take in sorted(filling, reverse=True):
            slots.append((n, seen[n], take, first, at))
            seen[n] += take * times
            at += n * take
        first += times
    slots.sort()
    table = np.array(slots, np.int64).reshape(-1, 5)
    bounds = {int(n): (int(np.searchsorted(table[:, 0], n)), int(np.searchsorted(table[:, 0], n, "right"))) for n in np.unique(table[:, 0])}

    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            slot = np.zeros(len(length), np.int64)
            for n in np.unique(length):
                own, (a, b) = length == n, bounds[int(n)]
                slot[own] = a + np.searchsorted(table[a:b, 1], rank[own], "right") - 1
            _, begin, take, sequence, at = table[slot].T
            yield pa.RecordBatch.from_arrays([*batch.column("piece").flatten(), pa.array(sequence + (rank - begin) // take), pa.array(at + (rank - begin) % take * length)], [*names, "sequence_id", "offset"])

    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return ranked.select("length", "piece", "rank").mapInArrow(place, schema)


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents packed into sequences: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = json.dumps(json.load(f))
    pieces = token_pieces(docs, vocabulary)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into as few sequences of 2048 tokens as the search finds."""
    return packed_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
