"""Text operators against brute force and the tokenizer libraries, on small texts made up for the test."""

from __future__ import annotations

import itertools
import json
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from farebox.llm import minhash, ngram_lm, packing, piece_encoding, quality, repeats

WORDS = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, kept string, root string, rank int"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts() -> list[str | None]:
    r = random.Random(3)
    words = ["".join(r.choice("aeioulnrst") for _ in range(r.randint(1, 9))) for _ in range(400)]
    base = [r.choice(words) for _ in range(300)]
    found: list[str | None] = [None, "", " \n\t ", "one two", "One  two", "x" * 5000, "ab" * 3000, "é" * 300, "\x00 null \x00", "▁ a▁  b "]
    for k in range(40):  # near copies, further and further from the text they stem from
        copy = list(base)
        for at in r.sample(range(300), k // 2):
            copy[at] = r.choice(words)
        found.append(" ".join(copy))
    found += [" ".join(r.choice(words) for _ in range(n)) for n in (4, 5, 6, 80, 3000)] + [found[12]] * 3
    found += [f"{' '.join(r.choice(words) for _ in range(30))} {found[12][:400]} {k}" for k in range(5)]
    return found


@pytest.fixture(scope="module")
def docs(spark):
    """Also has columns named as some that the operators use inside."""
    return spark.createDataFrame([(k, t, "a", "b", k) for k, t in enumerate(texts())], SCHEMA).repartition(3)


def shingles(text: str | None) -> set:
    words = WORDS.findall((text or "").translate(FOLD))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs):
    sets = [shingles(t) for t in texts()]
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if x == high else x for x in root]
    got = {r["id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in minhash.near_duplicates(docs).collect()}
    assert got == {k: (len(s), root[k], root[k] == k) for k, s in enumerate(sets)}


def test_repeated_rows_and_missing_ids_stay_one_text_of_a_group(spark):
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (None, ""), (3, "q r s t u v")]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["id"] or 0, r["component_id"] or 0, r["first_of_component"]) for r in got) == [(0, 0, True), (0, 7, False), (3, 3, True), (7, 7, True), (7, 7, True)]


def test_repeated_passages_match_a_scan_of_all_windows(docs):
    seen, want = set(), {}
    for k, text in enumerate(texts()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            gone[at : at + 100] |= data[at : at + 100] in seen
            seen.add(data[at : at + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        want[k] = (len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept)
    found = repeats.without_repeats(docs)
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found.collect()} == want
    assert {"root", "rank"} <= set(found.columns)


def test_different_passages_with_nearly_equal_hashes_are_both_kept(spark):
    """Two texts made up so that the 32-byte string their windows go by is the same and half of their 64-bit hashes agree."""
    rest = " the quick brown fox jumps over the lazy dog while seven wizards mix a potion of jade and qua"
    docs = spark.createDataFrame([(1, "0031883" + rest), (2, "0043484" + rest), (3, "0043484" + rest)], "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed"] for r in repeats.without_repeats(docs).collect()} == {1: 0, 2: 0, 3: 100}


def test_a_repeated_row_is_no_copy_of_itself(spark):
    r = random.Random(5)
    passage, start, end = ("".join(r.choice("abcdefgh ") for _ in range(n)) for n in (600, 200, 200))
    rows = [(1, passage), (1, passage), (2, start + passage[150:450] + end), (None, end), (None, end)]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r["doc_id"] or 9, r["n_removed"]) for r in found) == [(1, 0), (1, 0), (2, 300), (9, 200), (9, 200)]


def test_earlier_matches_in_suffix_order():
    rows = np.frombuffer(b"aab" b"aaa" b"aab" b"\0\0\0" b"aab" b"\0\0\0", np.uint8).reshape(-1, 3)
    assert repeats.previous_matches(rows, np.array([5, 4, 2, 0, 9, 1])).tolist() == [True, False, False, False, True, True]


def test_packing_keeps_every_token_in_a_gapless_place(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        pieces = packing.token_pieces(docs, json.dumps(json.load(f)), capacity=256)
    rows = packing.pack(pieces, 256).collect()
    tokenizer = Tokenizer.from_file(path)
    by_doc, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        by_doc.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert by_doc == {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for k, t in enumerate(texts())}
    for places in by_sequence.values():
        ends = list(itertools.accumulate(n for _, n in sorted(places)))
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256


@pytest.mark.parametrize("counts,best", [({6: 2, 5: 2, 4: 2, 3: 1, 2: 1}, 4), ({7: 1, 6: 1, 3: 2, 2: 2}, 3), ({10: 3}, 3), ({1: 1}, 1), ({}, 0)])
def test_completion_plan_uses_each_piece_once_in_the_fewest_sequences(counts, best):
    plan = packing.completion_plan(counts, 10)
    used: dict[int, int] = {}
    for filling, times in plan:
        assert sum(n * t for n, t in filling) <= 10
        for n, t in filling:
            used[n] = used.get(n, 0) + t * times
    assert used == counts and sum(times for _, times in plan) == best


def test_piece_ids_and_decoded_texts_match_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, vocabulary = sentencepiece.SentencePieceProcessor(model_file=path), piece_encoding.PieceVocabulary(path)
    rows = piece_encoding.with_decoded_text(piece_encoding.with_piece_ids(docs, vocabulary), vocabulary).collect()
    for r in rows:
        want = library.encode(texts()[r["doc_id"]] or "")
        assert (r["ids"], r["text"]) == (want, library.decode(want))
    encoder, r = piece_encoding.PieceEncoder(vocabulary), random.Random(2)
    parts = ["a", " ", "  ", "the", "▁", "\n", "é", "ing", "aaa", "\U0001f600", "==", "  " * 9, "。", "\x00"]
    for _ in range(3000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 12)))
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == library.encode(text)


def test_word_pair_probabilities_sum_to_one(spark):
    model = ngram_lm.train(spark.createDataFrame([("a b a c",), ("a b b",), ("c a b",), (None,)], "text string"))
    options = spark.createDataFrame([(k, t) for k, t in enumerate(["a", "a a", "a b", "a c", "a new"])], "id long, text string")
    score = {r["id"]: r for r in ngram_lm.with_scores(options, model, "id").collect()}
    assert (model.tokens, model.vocabulary) == (14, 4)  # three words and the end
    assert [score[k]["n_known"] for k in range(5)] == [2, 3, 3, 3, 2]
    assert all(r["score"] < 0 for r in score.values()) and score[2]["score"] > score[4]["score"]
    word = lambda text: ngram_lm._tokens(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[1][0]
    every = np.array([word(b"a"), word(b"b"), word(b"c"), ngram_lm.END, word(b"new")])
    for before in (word(b"a"), word(b"c"), word(b"new"), ngram_lm.START):
        assert np.isclose((10 ** ngram_lm.probabilities(model, np.full(5, before), every)[0]).sum(), 1)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_use_all_words_of_the_order(spark, order):
    model = ngram_lm.train(spark.createDataFrame([("p a b c",), ("p a b c",), ("q a b d",), ("q a b d",), ("a b",), (None,)], "text string"), order=order)
    word = lambda text: ngram_lm._tokens(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[1][0]
    known = {k: word(k.encode()) for k in "pqabcd"} | {"end": ngram_lm.END, "new": word(b"new")}
    every = np.array([known[k] for k in (*"pqabcd", "end", "new")])
    for before in itertools.product([*known.values(), ngram_lm.START], repeat=order - 1):
        assert np.isclose((10 ** ngram_lm.probabilities(model, *(np.full(8, w) for w in before), every)[0]).sum(), 1)
    options = spark.createDataFrame([(1, "p a b c"), (2, "p a b d")], "id long, text string")
    score = {r["id"]: r["score"] for r in ngram_lm.with_scores(options, model, "id").collect()}
    assert score[1] > score[2] + 0.1 if order == 4 else np.isclose(score[1], score[2])  # only p, three words before, tells c from d


def test_three_words_are_the_usual_order(spark):
    model = ngram_lm.train(spark.createDataFrame([("p b c",), ("p b c",), ("q b d",), ("q b d",)], "text string"))
    options = spark.createDataFrame([(1, "p b c"), (2, "p b d")], "id long, text string")
    score = {r["id"]: r["score"] for r in ngram_lm.with_scores(options, model, "id").collect()}
    assert score[1] > score[2] + 0.1


def test_words_are_counted_beyond_32_bits(scratch):
    """Two rows of counts, made up as if from a very large corpus, of one pair of words."""
    pair, often = [np.array([7], np.uint64), np.array([8], np.uint64)], np.array([3_000_000_000])
    rows = ngram_lm._as_batch(ngram_lm._packed(pair, often, often, 1) * 2)
    (words,) = ngram_lm._word_files(scratch)(ngram_lm._pair_files(scratch, 1)([rows]))
    assert words.column("tokens").to_pylist() == [6_000_000_000]
    key = np.array([8], np.uint64)
    assert ngram_lm._looked_up(key, np.zeros(1, np.int64), words.column("paths").to_pylist(), ngram_lm._ENTRY)[0, 0] == 6_000_000_000


def test_quality_scores_learn_from_statistics(spark):
    r = random.Random(8)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(r.randint(2, 8)))
    rows = [(k, " ".join(word() for _ in range(40)) if k % 2 else " ".join([word()] * 40)) for k in range(600)] + [(600, None), (601, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(600)] + [(None, 1), (3, None)], "doc_id long, quality int")
    statistics = quality.document_statistics(docs)
    trees = quality.fit_quality(statistics, labels)
    held = {r["doc_id"]: r["score"] for r in quality.scored(statistics.where(quality.fold() == 1), trees).collect()}
    assert len(held) > 150 and np.mean([(s >= 0.5) == k % 2 for k, s in held.items() if k < 600]) > 0.97
    empty = quality.fit_quality(statistics, labels.where("false"))
    assert {r["score"] for r in quality.scored(statistics, empty).collect()} == {0.5}


def test_columns_with_the_operators_own_names(spark):
    # Texts and extra columns made up for the test.
    passage = "".join(chr(97 + k * k % 23) for k in range(150))
    rows = [(1, passage, "a", 1, 7, 0.5, b"x"), (2, passage + "!", "b", 2, 8, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, tag string, id long, n_bytes long, quality_score double, kept binary")
    cut = {r["doc_id"]: r.asDict() for r in repeats.without_repeats(table).collect()}
    assert cut[2]["kept"] == b"!" and cut[2]["n_bytes"] == 151 and (cut[2]["tag"], cut[2]["id"]) == ("b", 2)
    pieces = spark.createDataFrame([(5, "p", "r", 1, 2, 3), (4, "q", "s", 4, 5, 6), (9, None, None, None, None, None)], "length long, part string, row string, rank int, before int, offset int")
    packed = {r["length"]: r.asDict() for r in packing.pack(pieces, 9).collect()}
    assert {n: (r["part"], r["row"], r["rank"], r["before"]) for n, r in packed.items()} == {5: ("p", "r", 1, 2), 4: ("q", "s", 4, 5), 9: (None,) * 4}
    assert packed[5]["sequence_id"] == packed[4]["sequence_id"] and {packed[5]["offset"], packed[4]["offset"]} in ({0, 5}, {0, 4})


def test_only_windows_that_stand_twice_are_sorted(monkeypatch):
    """Three made-up stretches of 170 bytes around one anchor; 110 bytes of the last two are the same."""
    r = np.random.default_rng(3)
    rows = r.integers(97, 123, (3, 170), dtype=np.uint8)
    rows[:, 68:100] = rows[0, 68:100]
    rows[2, 30:140] = rows[1, 30:140]
    longs = {"gram": [5] * 3, "part": [0] * 3, "parts": [1] * 3, "id": [1, 2, 3], "tag": [0] * 3, "place": [68 << 8 | 68] * 3}
    batch = pa.RecordBatch.from_pydict({**{k: pa.array(v, pa.int64()) for k, v in longs.items()}, "bytes": pa.array([x.tobytes() for x in rows], pa.binary())})
    sizes, search = [], repeats.previous_matches
    monkeypatch.setattr(repeats, "previous_matches", lambda texts, position: sizes.append(len(texts)) or search(texts, position))
    (found,) = repeats._factors(100)(iter([batch]))
    assert found.to_pylist() == [{"id": 3, "tag": 0, "begin": 30, "end": 140}]
    assert sizes == [22]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert minhash.near_duplicates(none).count() == 0
    assert repeats.without_repeats(none).count() == 0
    assert packing.packed_documents(none).count() == 0
    assert ngram_lm.with_scores(none, ngram_lm.train(none)).count() == 0


def test_crowded_anchors_deal_a_stretch_only_to_parts_that_hold_its_windows(spark, monkeypatch):
    # A made-up stretch of three windows (3, 2 and 1 bytes before the anchor), and one of a single window.
    places = spark.createDataFrame([(3 << 8 | 2, 50), (3 << 8 | 2, 2), (7 << 8, 50)], "place long, parts long")
    assert [sorted(r[0]) for r in places.select(repeats.parts_with_windows()).collect()] == [[1, 2, 3], [0, 1], [7]]
    # Made-up documents that share a line between different texts.
    line = "the same line stands in very many documents, each time between other words, and is over 100 bytes long."
    rows = [(i, f"{i * 7919 % 1009} before {line} {i * 104729 % 997} after it, {i % 3} and so on") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    plain = repeats.without_repeats(docs).orderBy("doc_id").collect()
    monkeypatch.setattr(repeats, "STRETCHES", 4)
    assert repeats.without_repeats(docs).orderBy("doc_id").collect() == plain
    assert sum(r["n_removed"] > 0 for r in plain) == 59
