"""The Merkle manifest against a plain computation, on rows made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from farebox.llm import merkle

COLUMNS = ["id", "lang", "text"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes: list[str], at: int) -> tuple[str, list[tuple[list[str], list[str]]]]:
    """The top of a tree and what stands before and behind the path of one of its nodes."""
    beside = []
    while len(nodes) > 1:
        begin = at // 8 * 8
        beside.append((nodes[begin:at], nodes[at + 1 : begin + 8]))
        nodes, at = [sha("".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)], at // 8
    return nodes[0], beside


def expected(rows) -> list[tuple]:
    null_first = lambda v: (v is not None, v)
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (null_first(r[0]), leaf(r[:3])))
    tops = [climb([leaf(r[:3]) for r in groups[n]], 0)[0] for n in names]
    out = []
    for k, name in enumerate(names):
        for at, row in enumerate(groups[name]):
            subroot, lower = climb([leaf(r[:3]) for r in groups[name]], at)
            root, upper = climb(tops, k)
            folded = leaf((*row[:2], row[3]))
            for before, after in lower + upper:
                folded = sha("".join([*before, folded, *after]))
            proof = sha("".join("".join(b + a) for b, a in lower + upper))
            out.append((row[0], leaf(row[:3]), subroot, root, proof, folded, folded == root))
    return out


def rows_of(sizes: dict) -> list[tuple]:
    found = []
    for name, n in sizes.items():
        found += [(k * 7 % n, name, f"Tëxt {k}" if k % 5 else None, (f"Tëxt {k}" if k % 4 else "changed") if k % 5 else None) for k in range(n)]
    return found


@pytest.mark.parametrize(
    "sizes",
    [{"en": 600, "fr": 65, "de": 8, "es": 1, None: 9, "": 2, "é": 1, "z": 3, "a/1": 3, "a": 64}, {"en": 513}, {"en": 1}, {None: 1, "x": 1}],
    ids=["ten groups", "one group", "one row", "two rows"],
)
def test_every_proof_matches_a_plain_computation(spark, sizes):
    rows = rows_of(sizes)
    rows += [r for r in rows if len(rows) > 100 and r[0] == 3]  # repeated rows
    rows += [(None, "fr", "no id", "no id")] if len(rows) > 600 else []
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "id long, lang string, text string, now string, leaf string, size int")
    got = merkle.verify_rows(table, COLUMNS, "id", "lang", {"text": "now"}).collect()
    order = lambda r: tuple(str(v) for v in r)
    assert sorted(map(tuple, got), key=order) == sorted(expected(rows), key=order)


def test_an_empty_table_has_no_proofs(spark):
    table = spark.createDataFrame([], "id long, lang string, text string")
    assert merkle.verify_rows(table, COLUMNS, "id", "lang").count() == 0
