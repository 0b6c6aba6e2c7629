"""Removal of long passages that repeat anywhere in a corpus, byte for byte, keeping the first one.

A *window* is a string of ``span`` bytes. Each window is assigned to its anchor, the
32-byte string in it with the smallest hash, so equal windows have equal anchors
wherever they stand. Neighbouring windows with one anchor form a *stretch*: about one
for every 35 bytes instead of one window for each.

Stretches that are equal as a whole are settled by their order alone. Where an anchor
has several different stretches, as at the edges of a copied passage, the windows of
the first stretch of each kind are compared. Most of them stand nowhere else, which
their hashes show. The others go into a suffix array; the longest previous factor of a
window, found through the previous and next smaller text positions in suffix order,
tells whether the window stands earlier in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.storage import stored
from farebox.llm.text_hashing import BLOCK_BYTES, blocks, mix, powers, prefix_hashes, span_hashes, text_buffers

SPAN = 100
ANCHOR = 32
# Stretches of one anchor that one suffix array takes; more are dealt out by the windows' distance from the anchor.
STRETCHES = 20_000

_LAST = (1 << 63) - 1
_RECORD = "gram long, id long, tag long, variant long, place long, later boolean"


def stretches(data: np.ndarray, offsets: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first window, last window, anchor position and row of each stretch of a block of texts."""
    if len(data) < span:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64, np.int64))
    width = span - ANCHOR + 1
    sums = prefix_hashes(data)
    grams = (sums[ANCHOR:] - sums[:-ANCHOR]) * powers(len(sums))[1][: len(sums) - ANCHOR]
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    least, reach = grams, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[: len(least) - (width - reach)], least[width - reach :])
    own = grams[: len(least)] == least
    ends = own.copy()
    ends[:-1] |= least[1:] != least[:-1]
    final = offsets[1:] - span
    ends[final[final >= offsets[:-1]]] = True
    last = np.flatnonzero(ends)
    row = np.searchsorted(offsets, last, "right") - 1
    whole = last + span <= offsets[row + 1]
    last, row = last[whole], row[whole]
    first = np.maximum(np.concatenate([[0], last[:-1] + 1]), offsets[row])
    anchor = last.copy()
    apart = np.flatnonzero(~own[last])
    windows = np.lib.stride_tricks.sliding_window_view(grams, width)
    for k in range(0, len(apart), 1 << 15):
        some = apart[k : k + (1 << 15)]
        anchor[some] += windows[last[some]].argmin(1)
    content = mix(span_hashes(sums, first, last + span) + (last - first).astype(np.uint64))
    return grams[anchor], content, first, last, anchor, row


def _records(span: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = batch.column("id").to_numpy(), batch.column("tag").to_numpy()
            found = []
            for a, _, data, offsets in blocks(batch.column("text")):
                gram, content, first, last, anchor, row = stretches(data, offsets, span)
                place = (first - offsets[row] << 16) | (anchor - first << 8) | (last - first)
                found.append((gram, content, place, row + a))
            gram, content, place, row = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(mix(gram) + content, kind="stable")  # copies stand together
            same = np.zeros(len(order), bool)
            same[1:] = (gram[order[1:]] == gram[order[:-1]]) & (content[order[1:]] == content[order[:-1]])
            # Of copies within a batch only the first needs comparing with other batches. The others are dealt out
            # by a key of their own, so a passage that very many documents share is no single task's work.
            later = np.zeros(len(order), bool)
            crowd = order[same | np.append(same[1:], False)]
            if len(crowd):
                key = np.cumsum(~same)[same | np.append(same[1:], False)]
                rank = np.lexsort((place[crowd], tags[row[crowd]], ids[row[crowd]], key))
                key, crowd = key[rank], crowd[rank]
                head = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1]), np.arange(len(key)), 0))
                at = [x[crowd] for x in (ids[row], tags[row], place)]
                later[crowd] = np.any([x != x[head] for x in at], 0)
            gram = np.where(later, mix(ids[row].view(np.uint64) + place.view(np.uint64)), gram)
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram.view(np.int64)), pa.array(ids[row]), pa.array(tags[row]), pa.array(content.view(np.int64)), pa.array(place), pa.array(later)],
                ["gram", "id", "tag", "variant", "place", "later"],
            )

    return run


def previous_matches(texts: np.ndarray, position: np.ndarray) -> np.ndarray:
    """For each of several equally long strings, whether an equal one has a smaller position.

    ``texts`` has a row of bytes for each string. In suffix order, the previous and
    the next string of smaller position share the longest prefixes with a string
    that any earlier one does.
    """
    n, size = texts.shape
    if n < 2:
        return np.zeros(n, bool)
    closed = np.ones((n, size + 1), np.uint8)  # numpy's byte strings must not end in a zero byte
    closed[:, :size] = texts
    order = np.argsort(closed.view(f"S{size + 1}").ravel(), kind="stable")
    ranked, at = texts[order], position[order]
    whole = (ranked[1:] == ranked[:-1]).all(1)  # a common prefix over the full length
    found = np.zeros(n, bool)
    for direction in (1, -1):
        p, full = at[::direction], np.append(False, whole[::direction])
        near = np.arange(n) - 1
        open_ = np.flatnonzero(full)
        while len(open_):
            smaller = p[near[open_]] < p[open_]
            found[::direction][open_[smaller]] = True
            open_ = open_[~smaller]
            step = near[open_]
            going = full[step]
            near[open_], full[open_] = near[step], going
            open_ = open_[going]
    out = np.empty(n, bool)
    out[order] = found
    return out


def shared_values(values: np.ndarray) -> np.ndarray:
    """Which values stand more than once in an array."""
    order = np.argsort(values)
    same = values[order[1:]] == values[order[:-1]]
    found = np.zeros(len(values), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def _factors(span: int):
    def settle(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        data, offsets = text_buffers(table.column("bytes").combine_chunks())
        place, ids, tags = (table.column(c).to_numpy() for c in ("place", "id", "tag"))
        count, anchor, start = (place & 255) + 1, place >> 8 & 255, place >> 16
        owner = np.repeat(np.arange(len(place)), count)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        share, part = table.column("parts").to_numpy()[owner], table.column("part").to_numpy()[owner]
        mine = (anchor[owner] - step) % share == part
        owner, step = owner[mine], step[mine]
        hashes = span_hashes(prefix_hashes(data), offsets[owner] + step, offsets[owner] + step + span)
        repeated = shared_values(hashes)
        owner, step = owner[repeated], step[repeated]
        position = np.empty(len(owner), np.int64)
        position[np.lexsort((start[owner] + step, tags[owner], ids[owner]))] = np.arange(len(owner))
        texts = np.lib.stride_tricks.sliding_window_view(data, span)[offsets[owner] + step]
        gone = np.flatnonzero(previous_matches(texts, position))
        owner, begin = owner[gone], start[owner[gone]] + step[gone]
        breaks = np.ones(len(gone) + 1, bool)
        breaks[1:-1] = (owner[1:] != owner[:-1]) | (begin[1:] != begin[:-1] + 1)
        first, last = np.flatnonzero(breaks[:-1]), np.flatnonzero(breaks[1:])
        return pa.RecordBatch.from_arrays([pa.array(ids[owner[first]]), pa.array(tags[owner[first]]), pa.array(begin[first]), pa.array(begin[last] + span)], ["id", "tag", "begin", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            for k in range(0, len(batch), 2000):
                piece = batch.slice(k, 2000)
                gram, part = piece.column("gram").to_numpy(), piece.column("part").to_numpy()
                if size >= BLOCK_BYTES // 2:  # settle what is held up to the next change of anchor
                    before = held[-1].column("gram")[-1].as_py(), held[-1].column("part")[-1].as_py()
                    change = np.flatnonzero((gram != before[0]) | (part != before[1]))
                    cut = int(change[0]) if len(change) else len(piece)
                    if cut:
                        held.append(piece.slice(0, cut))
                    if cut < len(piece):
                        yield settle(held)
                        held, size, piece = [], 0, piece.slice(cut)
                    else:
                        continue
                held.append(piece)
                size += piece.column("bytes").nbytes
        if held:
            yield settle(held)

    return run


def parts_with_windows() -> Column:
    """The parts that hold windows of a stretch: those of its windows' distances from the anchor, one for each window at most."""
    anchor, last = F.shiftright("place", 8).bitwiseAND(255), F.col("place").bitwiseAND(255)
    return F.transform(F.sequence(F.lit(0).cast("long"), F.least(last, F.col("parts") - 1)), lambda step: F.pmod(anchor - step, F.col("parts")))


def _without_spans(names: list[str], as_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column("__text"))
            spans = batch.column("__spans")
            pairs, sizes = spans.flatten(), np.array([len(x) if x.is_valid else 0 for x in spans], np.int64)
            begin, end = (pairs.field(k).to_numpy() for k in (0, 1))
            first = np.concatenate([[0], np.cumsum(sizes)])
            kept, removed, runs = [], [], []
            for r in range(len(batch)):
                text = data[offsets[r] : offsets[r + 1]]
                a, b = first[r], first[r + 1]
                if a == b:
                    kept.append(text.tobytes())
                    removed.append(0)
                    runs.append(0)
                    continue
                depth = np.bincount(begin[a:b], minlength=len(text) + 1) - np.bincount(end[a:b], minlength=len(text) + 1)
                gone = np.cumsum(depth)[:-1] > 0
                kept.append(text[~gone].tobytes())
                removed.append(int(gone.sum()))
                runs.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array([x.decode("utf-8", "ignore") for x in kept]) if as_text else pa.array(kept, pa.binary()), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                [*names, "kept", "n_bytes", "n_removed", "n_spans"],
            )

    return run


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = SPAN, as_text: bool = False) -> DataFrame:
    """``docs`` with kept, n_bytes, n_removed and n_spans in place of the text and of earlier columns of these names.

    A byte is removed when it lies in a string of ``span`` bytes that also starts
    earlier: in a document with a smaller id, or earlier in the same one. Strings are
    judged on the texts as given, and may overlap. A null text is empty. Rows that
    share an id count as different documents in the order of a hash of their texts;
    equal rows are one document given more than once, and get equal results. Rows
    without an id come after all others. ``kept`` is binary, or with ``as_text`` a
    string without the characters that lost some of their bytes.
    """
    if not ANCHOR < span <= 255:
        raise ValueError(f"span must be over {ANCHOR} and at most 255")
    tagged = docs.withColumns({"__id": F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)), "__text": F.coalesce(F.col(text_col).cast("string"), F.lit(""))}).withColumn("__tag", F.xxhash64("__text"))
    texts = tagged.select(F.col("__id").alias("id"), F.col("__tag").alias("tag"), F.col("__text").alias("text"))
    records = texts.mapInArrow(_records(span), _RECORD)
    kind, anchor = Window.partitionBy("gram", "variant"), Window.partitionBy("gram")
    settled = records.withColumns({
        "rank": F.rank().over(kind.orderBy("id", "tag", F.shiftright("place", 16))),
        "kinds": F.max("variant").over(anchor) != F.min("variant").over(anchor),
    }).where("later or rank > 1 or kinds")
    settled = stored(settled.select("gram", "id", "tag", "variant", "place", (F.col("later") | (F.col("rank") > 1)).alias("gone")), "stretches")
    start, count = F.shiftright("place", 16), F.col("place").bitwiseAND(255)
    copies = settled.where("gone").select("id", "tag", start.alias("begin"), (start + count + span).alias("end"))
    firsts = settled.where("not gone").dropDuplicates(["gram", "variant"])
    crowds = firsts.groupBy("gram").agg(F.ceil(F.count("*") / STRETCHES).alias("parts")).where("parts > 1")
    parts = F.least(F.coalesce("parts", F.lit(1)), F.lit(span)).cast("long")
    shared = firsts.join(crowds, "gram", "left").withColumn("parts", parts).withColumn("part", F.explode(parts_with_windows()))
    cut = F.substring(F.col("text").cast("binary"), (start + 1).cast("int"), (count + span).cast("int"))
    once = texts.dropDuplicates(["id", "tag"])  # a repeated row is one document, not a copy of itself
    snippets = shared.join(once, ["id", "tag"]).select("gram", "part", "parts", "id", "tag", "place", cut.alias("bytes"))
    ordered = snippets.repartition("gram", "part").sortWithinPartitions("gram", "part")
    factors = ordered.mapInArrow(_factors(span), "id long, tag long, begin long, end long")
    spans = copies.unionByName(factors).groupBy("id", "tag").agg(F.collect_list(F.struct("begin", "end")).alias("__spans"))
    spans = spans.withColumnsRenamed({"id": "__of", "tag": "__of_tag"})
    names = docs.drop(text_col, "kept", "n_bytes", "n_removed", "n_spans").columns
    joined = tagged.join(spans, (F.col("__id") == F.col("__of")) & (F.col("__tag") == F.col("__of_tag")), "left").select(*names, "__text", "__spans")
    added = [T.StructField("kept", T.StringType() if as_text else T.BinaryType()), *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans"))]
    return joined.mapInArrow(_without_spans(names, as_text), T.StructType([*docs.select(*names).schema, *added]))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated 100-byte strings leaves of every document: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
