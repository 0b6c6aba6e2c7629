"""Phrases against a plain count of all sequences, on texts made up for the test."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from farebox.llm import phrases


def expected(rows, reported: int) -> list[tuple]:
    out = []
    for lang in {l or "und" for _, l in rows}:
        f: Counter = Counter()
        for text, own in rows:
            if (own or "und") == lang:
                low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
                for piece in re.split("[.,;:!?\n-\r]", low):
                    words = re.findall("[^ \t]+", piece)
                    f.update(tuple(words[k : k + n]) for n in range(1, 5) for k in range(len(words) - n + 1))
        total = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: c for p, c in f.items() if len(p) > 1 and c >= phrases.LEAST}
        inside = {}
        for p, c in candidates.items():
            for n in range(2, len(p)):
                for k in range(len(p) - n + 1):
                    inside[p[k : k + n]] = max(c, inside.get(p[k : k + n], 0))
        found = []
        for p, a in candidates.items():
            if 100 * inside.get(p, 0) < 80 * a:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:reported], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total, -score))
    return out


def made_up_texts() -> list[tuple]:
    r = np.random.default_rng(9)
    vocabulary = ["the", "The", "of", "a", "new", "york", "São", "Paulo", "东京", "x" * 300, "...", "tab\tbed", "line\nend", "it's"] + [f"w{k}" for k in range(60)]
    p = 1 / np.arange(1, len(vocabulary) + 1)
    rows = []
    for k in range(500):
        words = r.choice(vocabulary, int(r.integers(0, 60)), p=p / p.sum())
        rows.append((" ".join(words) + r.choice(["", ". ", " New York City, ", "! the end of the line"]), [None, "en", "en", "fr"][k % 4]))
    rows += [("a a a a a a", "en")] * 20 + [(None, "en"), ("", "de"), (" . ", None), ("the same words again and again here", "en")] * 40
    return rows


@pytest.mark.parametrize("reported", [2000, 5])
def test_phrases_match_a_plain_count(spark, reported):
    rows = made_up_texts()
    table = spark.createDataFrame([(t, l, 1, "x") for t, l in rows], "text string, lang string, n long, word string").repartition(6)
    got = sorted(map(tuple, phrases.mine_phrases(table, reported=reported, bucket_words=500).collect()))
    want = sorted(expected(rows, reported))
    assert len(want) > 10
    assert got == want


def test_tables_without_phrases(spark):
    for rows in ([], [(None, None)], [("once only", "en")]):
        assert phrases.mine_phrases(spark.createDataFrame(rows, "text string, lang string")).count() == 0
