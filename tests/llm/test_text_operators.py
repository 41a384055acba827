"""Text operators against plain definitions, on small rows made up for the tests."""

import hashlib
import os
import random
import string

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from skillgrid.llm import bpe, components, licences, quality, secret_tagger, simhash

SCHEMA = "doc_id long, text string, print string, copies int"  # the last two clash with names used inside
LONG = "word " * 60_000


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(400)]
    return lambda n: " ".join(rng.choices(words, k=n))


@pytest.fixture(scope="module")
def odd_documents(spark, prose):
    texts = [None, "", "  \n", LONG, "a", prose(80), prose(80), prose(80)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, prose(5), None, None)], SCHEMA)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_encoding_equals_the_library_on_any_text(library):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        own = bpe.WordBpe(file.read())
    rng = random.Random(1)
    letters = "abcdefghijklmnopqrstuvwxyz" * 3 + "ABC éèß'!.?<|>0123456789\n\t\x85\x1cİſKΣςǅ日本語ก็🎉́​ｆ½²٣"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += ["we'LL <|endoftext|>stop<|startoftext|>", "a" * 5000, "ththththth" * 300, LONG]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == np.array(ids, "<u4").tobytes(), text[:80]
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_encoding_does_not_depend_on_what_is_remembered(library, monkeypatch):
    monkeypatch.setattr(bpe, "PAIRS_KEPT", 3)
    monkeypatch.setattr(bpe, "WORDS_KEPT", 3)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        own = bpe.WordBpe(file.read())
    rng = random.Random(2)
    for _ in range(200):
        text = " ".join("".join(rng.choices("abcdethinrs", k=9)) for _ in range(5))
        assert own.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert len(own._compatible) <= 3


def test_token_digests_of_odd_documents(spark, odd_documents, library):
    vocabulary = bpe.load_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = {r["doc_id"]: r for r in bpe.token_digests(odd_documents, vocabulary).collect()}
    assert bpe.token_digests(odd_documents.limit(0), vocabulary).count() == 0
    for row in odd_documents.collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert got[row["doc_id"]]["n_tokens"] == len(ids)
        assert got[row["doc_id"]]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def plain_fingerprint(text):
    words = (text or "").lower().split()
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius=3):
    """Smallest reachable id by repeated comparison of all pairs."""
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
    labels = np.array(ids)
    while True:
        following = np.where(near, labels[None, :], max(ids) + 1).min(1)
        if (following == labels).all():
            return dict(zip(ids, labels.tolist()))
        labels = following


def test_near_duplicate_groups_equal_all_pairs(spark, prose):
    base = [prose(150) for _ in range(12)]
    texts = {i: t for i, t in enumerate(base)}
    for i in range(12, 60):  # copies with one word changed
        words = base[i % 12].split()
        words[i] = "changed"
        texts[i] = " ".join(words)
    texts |= {60: None, 61: "", 62: base[0].upper(), 63: LONG}
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA)
    got = {r["doc_id"]: r for r in simhash.near_duplicate_groups(documents).collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == plain_components(prints)


def test_rows_without_id_and_repeated_rows_in_groups(spark, odd_documents):
    got = simhash.near_duplicate_groups(odd_documents).collect()
    assert len(got) == 10
    assert [r["component_id"] for r in got if r["doc_id"] is None] == [None]
    assert {r["component_id"] for r in got if r["doc_id"] in (0, 1, 2)} == {0}
    assert simhash.near_duplicate_groups(odd_documents.limit(0)).count() == 0


def test_overfull_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "COMPARED_AT_ONCE", 64)
    rng = random.Random(3)
    centres = [rng.getrandbits(63) for _ in range(3)]
    values = {c for c in centres} | {c ^ (1 << a) ^ (1 << b) for c in centres for a in range(0, 60, 4) for b in range(1, 60, 7)}
    prints = {i: v for i, v in enumerate(sorted(values))}
    # Two calls by hand, as workers would not see the smaller limit.
    rows = [(m, v) for v in prints.values() for m in map(simhash._signed, simhash.covering_masks((1 << 64) - 1, 3))]
    links = []
    for _ in range(3):
        rows.sort(key=lambda r: (r[0], r[0] & r[1]))
        parts = [pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows[i : i + 50])], ["m", "p"]) for i in range(0, len(rows), 50)]
        out = [r for b in simhash._compare_buckets(iter(parts), 3) for r in zip(*(c.to_pylist() for c in b.columns))]
        links += [(p, o) for m, p, o in out if m is None]
        rows = [(m, p) for m, p, _ in out if m is not None]
    assert not rows
    number = {v: i for i, v in prints.items()}
    label = {i: i for i in prints}
    for _ in range(len(prints)):
        before = dict(label)
        for a, b in links:
            label[number[a]] = label[number[b]] = min(label[number[a]], label[number[b]])
        if before == label:
            break
    assert label == plain_components(prints)


def test_masks_leave_out_any_three_bits():
    masks = simhash.covering_masks((1 << 64) - 1, 3)
    rng = random.Random(2)
    for _ in range(5000):
        bits = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not mask & bits for mask in masks)


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_quality_separates_held_out_texts(spark, prose):
    rows = [(i, prose(120) if i % 3 else " ".join(w + "!!" for w in prose(120).upper().split()), "x", 1) for i in range(300)]
    documents = spark.createDataFrame([*rows, (900, None, None, None), (None, "", None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(900, None)], "doc_id long, quality int")
    got = quality.score_documents(documents, labels).collect()
    assert len(got) == 302 and all(0 <= r["score"] <= 1 for r in got)
    held = [r for r in got if r["held_out"] and r["doc_id"] is not None and r["doc_id"] < 300]
    assert len(held) > 30
    assert np.mean([r["predicted"] == int(r["doc_id"] % 3 > 0) for r in held]) > 0.95
    assert {r["score"] for r in quality.score_documents(documents, labels.limit(0)).collect()} == {0.5}


def test_patterns_keep_their_spans():
    # All credentials here are made up for the test.
    text = "password=short; token: 'abcdefghijkl' AKIAABCDEFGHIJKLMN x 0123456789abcdef0 secret=token=abcdefghijkl"
    found = [(secret_tagger.KINDS[k], text[a:b]) for a, k, b, _ in secret_tagger.pattern_spans(text)]
    assert found == [
        ("assign", "token: 'abcdefghijkl"),
        ("access", "AKIAABCDEFGHIJKLMN"),
        ("hex", "0123456789abcdef0"),
        ("assign", "secret=token=abcdefghijkl"),
    ]


def test_tagger_finds_secrets_without_a_pattern(spark, prose, odd_documents):
    # All credentials here are made up for the test.
    rows = [(i, f"{prose(60)} {'2024-03-0%d +1 555 0%d' % (i % 9, i)} {prose(40)}", "x", 1) for i in range(300)]
    tagger = secret_tagger.train(spark.createDataFrame(rows, SCHEMA))
    secret = "q8Zk2LmN0pXr5TvW9yB3cD7f"
    assert tagger.masked(f"{prose(20)} credential = {secret} {prose(20)}").count(secret_tagger.MASK) == 1
    assert sum(bool(tagger.spans(prose(100))) for _ in range(100)) == 0
    got = odd_documents.select(secret_tagger.secret_spans(tagger, F.col("text")).alias("s")).collect()
    assert len(got) == 10 and all(r["s"] == [] for r in got)
    assert secret_tagger.scan_documents(odd_documents.limit(0)).count() == 0


# Made up for the test, like the credentials below.
HARMLESS = """https://www.example.com/news/2024/03/05/story-12345.html
2024-03-05T12:30:45Z
IMG_20240305_final-v2.jpeg
getUserNameFromHTTPRequest2
http://localhost:8080/api/v2/users/4711/orders?page=3&size=50
spark-sql_2.13-4.1.2.jar
AbstractSingletonProxyFactoryBean
MAX_RETRY_COUNT_PER_NODE
/usr/local/lib/python3.13/site-packages/pyspark
Screenshot_2023-11-07_at_10.45.12.png
v1.2.3-beta.4+build.567
+1-202-555-0143
978-3-16-148410-0
x86_64-unknown-linux-gnu
report-2023-Q4-final_v3.docx""".splitlines()


def test_tagger_tells_secrets_from_harmless_codes(spark, prose):
    tagger = secret_tagger.train(spark.createDataFrame([(i, prose(300), "x", 1) for i in range(300)], SCHEMA))
    rng = random.Random(3)

    def tagged(code: str, cue: str) -> bool:
        before = f"{prose(40)} {cue}"
        spans = tagger.spans(f"{before}{code} {prose(40)}")
        return any(secret_tagger.KINDS[k] == "tagged" and a < len(before) + len(code) and b > len(before) for a, k, b in spans)

    false_alarms = [tagged(code, "") for code in HARMLESS for _ in range(20)]
    assert sum(false_alarms) <= 0.01 * len(false_alarms)
    letters = string.ascii_letters + string.digits
    found = [tagged("".join(rng.choices(letters, k=rng.randint(20, 44))), cue) for cue in ("auth = ", "the key is ") for _ in range(200)]
    assert sum(found) >= 0.9 * len(found)


def test_best_tags_equal_a_search_over_all_sequences():
    from itertools import product

    rng = np.random.default_rng(4)
    steps = tuple(map(tuple, rng.normal(size=(3, 3)).tolist()))
    kinds = {secret_tagger._kind(t) for t in ("aa", "x9Kd83kfLq", "=", "77")}
    names = {f for k in kinds for f in k[1:]} | {f"{w} {k[0]}" for k in kinds for w in ("before", "two before", "after")}
    tagger = secret_tagger.SecretTagger({n: tuple((rng.normal(size=3) * 4).tolist()) for n in sorted(names)}, steps)
    for _ in range(60):
        tokens = rng.choice(["aa", "x9Kd83kfLq", "=", "77"], size=6).tolist()
        roles = ["", "", *(secret_tagger._kind(t)[0] for t in tokens), ""]
        scores = [
            tagger._sum([*secret_tagger._kind(t)[1:], f"before {roles[i + 1]}", f"two before {roles[i]}", f"after {roles[i + 3]}"])
            for i, t in enumerate(tokens)
        ]
        value = lambda tags: sum(s[t] for s, t in zip(scores, tags)) + sum(steps[a][b] for a, b in zip(tags, tags[1:]))
        assert value(tagger.tag(tokens).tolist()) == pytest.approx(max(map(value, product(range(3), repeat=6))))


def test_licence_families(spark, prose):
    notices = {1: "mit", 2: "apache", 3: "gpl"}
    lines = {1: "Released under the MIT License.", 2: "Licensed under the Apache License, Version 2.0.", 3: "This work is licensed under the GNU General Public License, version 3."}
    rows = [(i, "\n".join([prose(30), lines.get(i, prose(20)), "", prose(10)]), "x", 1) for i in range(60)]
    documents = spark.createDataFrame([*rows, (90, None, None, None), (91, "", None, None)], SCHEMA)
    model = licences.train(documents)
    got = licences.find_licences(documents, model).collect()
    assert {r["doc_id"]: r["family"] for r in got} == notices
    assert all(r["paragraph_no"] == 2 and r["confirmed"] for r in got)
    assert licences.find_licences(documents.limit(0), model).count() == 0
    siblings = [
        "Licensed under CC BY-ND 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ]
    lines = [*siblings, *(n for _, n in licences.NOTICES)]
    got = licences.find_licences(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(lines)], SCHEMA), model).collect()
    assert len(got) == len(lines)
    assert {r["doc_id"]: r["family"] for r in got if r["confirmed"]} == {i + len(siblings): f for i, (f, _) in enumerate(licences.NOTICES)}
    assert {r["family"] for r in got if not r["confirmed"]} == {licences.UNKNOWN}
    # Licences that no notice of the training names.
    others = [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
        "SPDX-License-Identifier: ISC",
        "Distributed under the Boost Software License, Version 1.0.",
        "Licensed under the Zlib License.",
    ]
    wrapped = [
        "# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated documentation files.",
        "This file is licensed under the\r\nApache License, Version 2.0.",
        "Released under the MIT License.\n" + prose(50_000),
    ]
    rows = [(i, t, "x", 1) for i, t in enumerate([*others, *wrapped, wrapped[1]])]
    got = licences.find_licences(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert {r["family"] for r in got if r["doc_id"] < len(others)} == {licences.UNKNOWN}
    found = {r["doc_id"] - len(others): (r["paragraph_no"], r["family"], r["confirmed"]) for r in got if r["doc_id"] >= len(others)}
    assert found == {0: (1, "mit", True), 1: (1, "apache", True), 2: (1, "mit", True), 3: (1, "apache", True)}
