"""Vector, archive and tool-call operators on small inputs made up for the test."""

from __future__ import annotations

import hashlib
import json
import math
import struct

import numpy as np

from farebox.llm import components, knn_join, near_vectors, tool_calls, warc


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(5, 5), (200, 199), (201, 200)]
    got = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(1, 31)}, **{k: 100 for k in range(101, 140)}, 200: 199, 201: 199}


def vectors() -> dict[int, list | None]:
    r = np.random.default_rng(4)
    base = r.normal(size=(40, 32))
    found = {k: (base[k % 40] + r.normal(size=32) * 0.12 * (k // 40)).tolist() for k in range(200)}
    found |= {200: None, 201: [0.0] * 32, 202: [math.nan] * 32, 203: [None] * 32, 204: found[3], 205: [2 * x for x in found[3]], 206: []}
    return found


def test_near_vectors_match_all_pairs(spark):
    rows = vectors()
    table = spark.createDataFrame([(k, v, "x") for k, v in rows.items()], "vec_id long, embedding array<double>, root string")
    got = {r["id"]: r for r in near_vectors.near_vectors(table).collect()}
    good = [k for k, v in rows.items() if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    x = np.array([rows[k] for k in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    np.fill_diagonal(near, False)
    links = dict(zip(good, near.sum(1)))
    assert len(got) == len(rows) and all(got[k]["n_links"] <= links.get(k, 0) for k in rows)
    assert sum(r["n_links"] for r in got.values()) >= 0.97 * near.sum() > 100
    assert all(got[k]["component_id"] == k and got[k]["kept"] for k in rows if k not in good)
    assert got[205]["component_id"] == got[204]["component_id"] == got[3]["component_id"]


def test_top_products_match_brute_force_with_ties(spark):
    r = np.random.default_rng(6)
    x = r.integers(-3, 4, size=(300, 5))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "id long, vector array<long>")
    got = {}
    for row in knn_join.top_products(table, table.where("id % 50 = 0"), 7).collect():
        got.setdefault(row["query_id"], []).append((row["rank"], row["vec_id"], row["score"]))
    for q in range(0, 300, 50):
        order = sorted((k for k in range(300) if k != q), key=lambda k: (-int(x[q] @ x[k]), k))[:7]
        assert sorted(got[q]) == [(n + 1, k, int(x[q] @ x[k])) for n, k in enumerate(order)]
    few = table.where("id < 3")
    assert knn_join.top_products(few, few).count() == 6
    assert knn_join.top_products(few.where("false"), few.where("false")).count() == 0


def test_archives_give_back_every_page(spark, scratch):
    long = "<p>" + "shared text " * 200
    pages = [(1, "http://a/ü b\r\nX: y", long), (5, None, long), (3, "http://c", long), (2, "http://d", "short"), (4, "http://e", "short"), (6, "http://f", None), (-7, "http://g", "é" * 900), (None, "http://h", "")]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), scratch)
    got = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
    assert len(got) == len(pages) and sum(r["records"] for r in archives.collect()) == len(pages)
    for page_id, _, html in pages:
        data, r = (html or "").encode(), got[page_id]
        again = page_id in (1, 3)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 5) if again else ("response", None))
        assert r["payload"] is None if again else bytes(r["payload"]) == data


def test_shuffled_pages_keep_their_payloads(spark, scratch):
    pages = [(k, f"http://example.org/{k}", f"<p>{k % 20}</p>" * 200) for k in range(400)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    found = warc.read_archives(warc.write_archives(table, scratch)).collect()
    stored = {r["page_id"]: bytes(r["payload"]).decode() for r in found if r["record_type"] == "response"}
    assert stored == {k: html for k, _, html in pages if k >= 380}
    assert {r["page_id"]: r["refers_to"] for r in found if r["page_id"] < 380} == {k: 380 + k % 20 for k in range(380)}


def test_archive_dictionary_knows_the_headers(spark, scratch):
    r = np.random.default_rng(7)
    pages = [(k, f"http://example.org/{k}", " ".join(map(str, r.integers(0, 500, 150)))) for k in range(400)]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), scratch)
    with warc.open_input(archives.first()["path"]) as file:
        _, size = struct.unpack("<II", file.read(8))
        assert b"WARC-Payload-Digest: sha1:" in file.read(size)


SCHEMAS = {"find": {"type": "object", "required": ["q"], "additionalProperties": False, "properties": {"q": {"type": "string"}, "n": {"type": "integer", "minimum": 1}}}}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = [
        (1, 1, "a", "find", '{"q": {"$result": "b"}, "n": 2}'),
        (1, 3, "b", "find", '{"n": 1, "q": "é"}'),
        (1, 5, "c", "find", '{"q": {"$result": "d"}}'),
        (1, 5, "d", "find", '{"q": {"$result": "c"}}'),
        (1, 6, "b", "find", '{"q": "a repeated identifier"}'),
        (2, 1, "a", "find", '{"n": 0, "x": true}'),
        (2, 2, "e", "other", "{}"),
        (2, 3, "f", "find", "not json"),
        (2, 4, None, "find", '{"q": "x"}'),
        (None, 1, "a", "find", None),
    ]
    results = [(1, 2, "a", "first"), (1, 4, "a", "second"), (1, 4, "b", 'say "b"'), (1, 6, "c", ""), (3, 1, "a", "nobody asked")]
    table = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string")
    answers = spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string")
    table, answers = table.unionByName(table.where("call_id = 'b'")), answers.unionByName(answers)  # equal rows count once
    found = tool_calls.link_tool_calls(table, answers, SCHEMAS).collect()
    further = sorted((r["conv_id"], r["call_id"], r["status"], r["record"]) for r in found if r["position"] is None)
    assert further == [
        (1, "a", "duplicate_result", '{"id":"a","result":"second"}'),
        (1, "b", "duplicate", '{"arguments":{"q":"a repeated identifier"},"id":"b","name":"find"}'),
    ]
    rows = sorted((r for r in found if r["position"] is not None), key=lambda r: (r["conv_id"] or 0, r["position"]))
    assert [(r["conv_id"], r["call_id"], r["status"]) for r in rows] == [
        (None, "a", "invalid"), (1, "b", "ok"), (1, "a", "ok"), (1, "c", "circular"), (1, "d", "circular"),
        (2, "a", "invalid"), (2, "e", "invalid"), (2, "f", "invalid"), (2, None, "unanswered"),
    ]
    assert rows[1]["record"] == '{"arguments":{"n":1,"q":"é"},"id":"b","name":"find","result":"say \\"b\\""}'
    assert json.loads(rows[2]["record"])["result"] == "first"
    assert rows[5]["errors"] == ["$.q: missing", "$.n: out of bounds", "$.x: unknown"]


def test_records_have_one_way_to_write_each_value(spark):
    # Calls made up for the test, with control characters, numbers in several forms and half a character.
    given = [r'{"q": "\u001f\n", "n": 1.0}', '{"n": 1e2, "q": ""}', '{"n": 1.5, "q": ""}', r'{"q": "\ud800"}', '{"q": NaN}']
    calls = spark.createDataFrame([(1, k, f"\x1f{k}", "find", text) for k, text in enumerate(given)], "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, 9, "\x1f0", "\x1f\n")], "conv_id long, turn long, call_id string, content string")
    found = tool_calls.link_tool_calls(calls, results, SCHEMAS).orderBy("position").collect()
    assert found[0]["record"] == r'{"arguments":{"n":1,"q":"\u001f\n"},"id":"\u001f0","name":"find","result":"\u001f\n"}'
    assert found[1]["record"].startswith('{"arguments":{"n":100,')
    assert [r["errors"] for r in found] == [[], [], ["$.n: not integer"], ["$: not JSON"], ["$: not JSON"]]
