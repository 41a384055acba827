"""Vector searches, mixing, URL lists and WARC records, on small rows made up for the tests."""

import gzip
import zlib
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from skillgrid.llm import graph_search, kdtree_search, mixing, url_lists, warc

VECTORS = "vec_id long, embedding array<float>, score string"


def vectors(spark, count=1200, width=12, stretch=1):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(count, width)).astype(np.float32)
    points[50:400] = points[7]  # one common vector
    points[3] *= stretch
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [(5000, None, None), (5020, [], None), (5040, [float("nan")] * width, None), (5060, [None] * width, None), (None, [1.0] * width, None)]
    return spark.createDataFrame([*rows, rows[20], *odd], VECTORS), points


def brute_force(points, every, k):
    found = {}
    for query in range(0, len(points), every):
        scores = points @ points[query]
        order = sorted((i for i in range(len(points)) if i != query), key=lambda i: (-scores[i], i))
        found[query] = [(i, scores[i]) for i in order[:k]]
    return found


def by_query(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return found


def test_top_products_are_exact(spark):
    table, points = vectors(spark)
    got = by_query(kdtree_search.top_products(table, F.col("vec_id") % 50 == 0, shard_rows=300).collect())
    assert got == brute_force(np.floor(256 * points.astype(float)).astype(np.int64), 50, 5)
    assert kdtree_search.top_products(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_queries_of_one_common_vector_are_searched_in_blocks(spark, monkeypatch):
    table, points = vectors(spark)
    sizes = spark.sparkContext.accumulator(0)
    search = kdtree_search._search

    def bounded(shard, queries, k):
        sizes.add(len(queries) > 100)
        return search(shard, queries, k)

    monkeypatch.setattr(kdtree_search, "_search", bounded)
    monkeypatch.setattr(kdtree_search, "QUERY_ROWS", 50, raising=False)
    got = by_query(kdtree_search.top_products(table, F.col("vec_id") < 400, shard_rows=2000).collect())
    wanted = brute_force(np.floor(256 * points.astype(float)).astype(np.int64), 1, 5)
    assert got == {q: wanted[q] for q in range(400)} and sizes.value == 0


def test_products_of_huge_components_stay_exact():
    big = np.array([[2.0**40, 3.0], [2.0**62, 1.0]])
    assert kdtree_search.integer_products(big, np.array([2.0**15, 1.0])).tolist() == [2**55 + 3, 2**63 - 1]


@pytest.mark.parametrize("stretch", [1, 1e6])  # with 1e6, one vector is far longer than all others
def test_graph_search_recall(spark, stretch):
    table, points = vectors(spark, stretch=stretch)
    got = by_query(graph_search.nearest_neighbours(table, F.col("vec_id") % 20 == 0, shard_rows=500).collect())
    wanted = brute_force(points.astype(float), 20, 20)
    assert got.keys() == wanted.keys() and all(len(found) == 20 for found in got.values())
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in wanted[q]}) / 20 for q in wanted]) > 0.95
    few = graph_search.nearest_neighbours(table.filter("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2, 3]


DOCUMENTS = "doc_id long, text string, lang string, source string, tokens long, copies string"


def test_shortages_go_to_siblings_first(spark):
    # Language a has sources x (short of text) and y; language b has plenty.
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "lang string, source string, tokens long")
    languages = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "lang string, weight double")
    sources = spark.createDataFrame([("a", "x", 3.0), ("a", "y", 1.0)], "lang string, source string, weight double")
    budgets = lambda total: {r["source"]: round(r["budget"], 6) for r in mixing.leaf_budgets(leaves, ["lang", "source"], [languages, sources], total, 2).collect()}
    assert budgets(400) == {"x": 20, "y": 180, "z": 200}
    assert budgets(4010) == {"x": 20, "y": 1990, "z": 2000}
    assert budgets(9000) == {"x": 20, "y": 2000, "z": 2000}


def test_what_has_no_weight_is_no_capacity(spark):
    leaves = spark.createDataFrame([("a", "x", 1000), ("a", "y", 10), ("b", "z", 1000)], "lang string, source string, tokens long")
    languages = spark.createDataFrame([], "lang string, weight double")
    sources = spark.createDataFrame([("a", "x", 0.0)], "lang string, source string, weight double")
    budgets = mixing.leaf_budgets(leaves, ["lang", "source"], [languages, sources], 400, 2).collect()
    assert {r["source"]: round(r["budget"], 6) for r in budgets} == {"x": 0, "y": 20, "z": 380}


def test_copies_meet_the_budget(spark):
    rows = [(i, f"t{i}", "a" if i % 10 else "b", None, 10 + i % 7, "x") for i in range(4000)]
    documents = spark.createDataFrame([*rows, (None, None, None, None, None, None)], DOCUMENTS)
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    weights = [
        spark.createDataFrame([("a", 1.0), ("b", 1.0), (None, 0.0)], "lang string, weight double"),
        spark.createDataFrame([], "lang string, source string, weight double"),
    ]
    mixed = mixing.mix_documents(documents, levels, weights, F.col("tokens"), 0.3, max_epochs=3)
    taken = {r["lang"]: r["taken"] for r in mixed.groupBy("lang").agg(F.sum(F.col("tokens") * F.col("copies")).alias("taken")).collect()}
    total = sum(r[4] for r in rows)
    assert abs(taken["a"] - 0.15 * total) <= 10 and abs(taken["b"] - 0.15 * total) <= 10
    assert mixed.count() == 4001
    assert mixing.mix_documents(documents.limit(0), levels, weights, F.col("tokens")).count() == 0


def test_entries_count_only_while_listed(spark):
    day = lambda n: datetime(2024, 1, 1) + timedelta(days=n)
    history = [
        ("ads", "Example.com", True, day(10)),
        ("ads", "example.com", True, day(15)),
        ("ads", "example.com", False, day(20)),
        ("ads", "example.com", True, day(30)),
        ("spam", "example.com/bad", True, day(0)),
        ("spam", "Example.com/Wiki/Foo", True, day(0)),
        (None, "example.com", True, day(0)),
        ("ads", "com", False, day(0)),
    ]
    captures = [
        (1, "https://www.EXAMPLE.com:8080/bad/?q=1", day(5), "x"),
        (2, "http://example.com", day(10), "x"),
        (3, "http://user@a.b.example.com./x", day(19), "x"),
        (4, "http://example.com/bad/#top", day(20), "x"),
        (5, "http://notexample.com/", day(40), "x"),
        (6, "http://example.com/", day(40), "x"),
        (6, "http://example.com/", day(40), "x"),
        (7, None, day(40), "x"),
        (8, "http://example.com/", None, "x"),
        (9, "no url", day(40), "x"),
        (10, "http://EXAMPLE.com/Wiki/Foo", day(5), "x"),
        (11, "http://example.com/wiki/foo", day(5), "x"),
    ]
    got = url_lists.judge_captures(
        spark.createDataFrame(captures, "capture_id long, url string, fetched_at timestamp, pattern string"),
        spark.createDataFrame(history, "list_name string, pattern string, listed boolean, changed_at timestamp"),
    ).collect()
    assert len(got) == 11
    assert {r["capture_id"]: r["entries"] for r in got} == {
        1: [], 2: ["ads:example.com"], 3: ["ads:example.com"], 4: ["spam:example.com/bad"], 5: [], 6: ["ads:example.com"], 7: [], 8: [], 9: [],
        10: ["spam:example.com/Wiki/Foo"], 11: [],
    }


def test_bodies_are_joined_and_unpacked():
    # Responses and damage are made up for the test.
    page = "<p>One</p><p>" + "two " * 50 + "é</p>"
    text, raw = "One\n" + "two " * 50 + "é", page.encode()
    chunked = lambda body, size=60: b"".join(b"%X;x=y\r\n%s\r\n" % (len(c), c) for c in (body[i : i + size] for i in range(0, len(body), size))) + b"0\r\n\r\n"

    def read(body, *headers):
        return warc.read_response(b"\r\n".join([b"HTTP/1.1 200 OK", b"Content-Type: text/html", *headers, b"", body]))[-1]

    joined, zipped, deflated = b"Transfer-Encoding: chunked", b"Content-Encoding: gzip", b"Content-Encoding: deflate"
    members = gzip.compress(raw[:40]) + gzip.compress(raw[40:])
    assert read(chunked(raw), joined) == text
    assert read(chunked(members), joined, zipped) == text
    assert read(chunked(members), b"Transfer-Encoding: gzip, chunked") == text
    assert read(members + b"\0\0", zipped) == text
    assert read(zlib.compress(raw), deflated) == read(zlib.compress(raw)[2:-4], deflated) == text
    assert read(raw, joined, zipped) == text  # joined and unpacked before it was stored
    assert read(chunked(raw)[:80], joined) == read(raw[:62])  # cut short within the second chunk
    assert read(chunked(raw).replace(b"\r\n3C;", b"\r\n?;", 1), joined) is None
    assert read(gzip.compress(raw)[:10] + b"\xff" * 40, zipped) is None
    assert read(bytes(range(256)), b"Content-Encoding: br") is None
    whole = warc.read_response(b"HTTP/1.1 200 OK\nTransfer-Encoding: chunked\n\n" + chunked(raw))  # bare line feeds
    assert whole[1] == [{"name": "Transfer-Encoding", "value": "chunked"}]
    assert whole[4:] == (warc.sha1_digest(raw), text)


def test_tags_end_outside_their_quoted_values():
    texts = {
        '<a title="x>y">link</a> <b class=\'>\' id=a>bold</b>': "link bold",
        "<p don't>it's</p><p x=\"open>more</p>": "it's\nmore",
        '<img alt="a > b" src=x': "",
        "1 < 2 and <i a==>3": "1 < 2 and 3",
    }
    assert {markup: warc.plain_text(markup) for markup in texts} == texts
    assert warc.plain_text("<a b='" * 50_000) == ""


def test_headers_and_digests_of_the_source_stay(spark):
    headers = [("WARC-Payload-Digest", "sha1:STATED"), ("WARC-IP-Address", "192.0.2.1"), ("X", None)]
    block = b"HTTP/1.1 200 OK\r\n\r\n<p>One"
    responses = spark.createDataFrame(
        [("<urn:0>", "http://a.example/", "2024", block, headers), ("<urn:1>", None, None, block, None), ("<urn:1>", None, None, block, None)],
        "record_id string, target_uri string, warc_date string, block binary, warc_headers array<struct<name:string,value:string>>",
    )
    got = {(r["refers_to"], r["warc_type"]): r for r in warc.derive_records(responses).collect()}
    stated, own = got["<urn:0>", "metadata"], got["<urn:1>", "metadata"]
    assert stated["source_digest"] == "sha1:STATED" and own["source_digest"] == warc.sha1_digest(b"<p>One")
    assert "source-payload-digest: sha1:STATED\r\n" in stated["block"] and "source-warc-ip-address: 192.0.2.1\r\n" in stated["block"]
    assert f"source-block-digest: {warc.sha1_digest(block)}\r\n" in stated["block"]
    assert warc.derive_records(responses).count() == 6 and warc.derive_records(responses.limit(0)).count() == 0


def test_derived_records_refer_to_their_response(spark, tmp_path):
    page = "<html><script>var t='</p>'</script><p>One &amp; <b>two</b></p><!-- x --><div>café"
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=%s\r\nX-Note: a:b\r\n%s\r\n"
    blocks = [
        head % (b"latin-1", b"") + page.encode("latin-1"),
        head % (b"utf-8", b"Content-Encoding: gzip\r\n") + gzip.compress(page.encode()),
        b"HTTP/1.1 404 Not Found\r\nContent-Type: image/png\r\n\r\n\x89PNG",
        b"",
        None,
    ]
    responses = spark.createDataFrame(
        [(f"<urn:{i}>", "http://a.example/", "2024-01-01T00:00:00Z", b, "x") for i, b in enumerate(blocks)],
        "record_id string, target_uri string, warc_date string, block binary, r string",
    )
    records = warc.derive_records(responses)
    got = records.collect()
    texts = {r["refers_to"]: r["block"] for r in got if r["warc_type"] == "conversion"}
    assert texts == {"<urn:0>": "One & two\ncafé", "<urn:1>": "One & two\ncafé"}
    about = {r["refers_to"]: r["block"] for r in got if r["warc_type"] == "metadata"}
    assert len(about) == 5 and "http-header-x-note: a:b\r\n" in about["<urn:0>"]
    assert len({r["record_id"] for r in got}) == 7
    assert f"source-payload-digest: {warc.sha1_digest(page.encode('latin-1'))}" in about["<urn:0>"]
    warc.write_records(records.coalesce(1), str(tmp_path / "out"))
    raw = next((tmp_path / "out").glob("part-*")).read_bytes()
    for _ in range(7):  # read the file record by record, by the stated lengths
        header, _, rest = raw.partition(b"\r\n\r\n")
        length = int(header.partition(b"Content-Length: ")[2].split(b"\r\n")[0])
        assert header.startswith(b"WARC/1.1") and rest[length : length + 4] == b"\r\n\r\n"
        raw = rest[length + 4 :]
    assert raw == b""
