"""Files of token ids give back what was written, in the order of the documents; rows are made up for the test."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from farebox.llm import token_files


def test_ranks_of_every_width_come_back():
    edges = [0, 1, 255, 256, 65535, 65536, (1 << 24) - 1, 1 << 24, (1 << 32) - 1]
    for count in range(12):
        ranks = np.random.default_rng(count).choice(np.array(edges, "<u4"), count)
        control, data = token_files.encode(ranks)
        assert len(control) == -(-count // 4)
        assert token_files.decode(control, data)[:count].tolist() == ranks.tolist()
    control, data = token_files.encode(np.array([7, 300, 70_000, 1 << 30], "<u4"))
    assert control.tolist() == [0b11_10_01_00] and len(data) == 1 + 2 + 3 + 4


def test_files_hold_documents_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 50)
    monkeypatch.setattr(token_files, "FILE_IDS", 400)
    r = np.random.default_rng(3)
    rows = [(int(k), r.zipf(1.3, int(r.integers(0, 90))).astype("<u4").tobytes()) for k in r.permutation(200) - 100]
    rows += [rows[5], (None, np.array([4, 1 << 31], "<u4").tobytes()), (7, b""), (500, None)]
    table = spark.createDataFrame(rows, "doc_id long, ids binary").repartition(5)
    files = token_files.write_token_files(table, scratch)
    assert files.count() > 3 and sum(f["documents"] for f in files.collect()) == len(rows)
    got = sorted(token_files.read_token_files(files).collect(), key=lambda d: (d["start"], d["n_tokens"]))
    by_id = lambda pairs: sorted(((k is not None, k or 0), bytes(v or b"")) for k, v in pairs)
    assert by_id((d["doc_id"], d["ids"]) for d in got) == by_id(rows)
    order = [(d["doc_id"] is not None, d["doc_id"] or 0) for d in got if d["n_tokens"]]
    assert order == sorted(order)
    assert [d["start"] for d in got] == np.cumsum([0] + [d["n_tokens"] for d in got])[:-1].tolist()


def test_tokenized_texts_equal_the_library(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        vocabulary = f.read()
    library = Tokenizer.from_str(vocabulary)
    texts = ["Plain words, and MORE words.", None, "", " \n\t ", "émigré 東京 🙂 it's", "long " * 9000, "x" * 3000]
    docs = spark.createDataFrame([(k, t, b"") for k, t in enumerate(texts)], "doc_id long, text string, ids binary")
    files = token_files.write_token_files(token_files.tokenized(docs, vocabulary), scratch)
    got = {d["doc_id"]: bytes(d["ids"]) for d in token_files.read_token_files(files).collect()}
    for k, text in enumerate(texts):
        want = np.array(library.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID], "<u4").tobytes()
        assert zlib.crc32(got[k]) == zlib.crc32(want)


def test_no_documents_make_no_files(spark, scratch):
    files = token_files.write_token_files(spark.createDataFrame([], "doc_id long, ids binary"), scratch)
    assert token_files.read_token_files(files).count() == 0
