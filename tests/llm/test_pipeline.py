"""The stages from raw documents to token ids, on texts made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(400)]
    return lambda n: " ".join(rng.choices(words, k=n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


def test_near_copies_go_and_different_texts_stay(spark, prose):
    long, other, third = prose(400), prose(400), prose(400)
    docs = documents(spark, [(1, long), (1, other), (2, third), (3, long + " end"), (2, third), (None, long), (4, None), (5, "")])
    kept = pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    rows = sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr)
    assert rows == sorted([(1, long), (1, other), (2, third), (None, long), (4, None)], key=repr)


def test_all_stages_in_a_row(spark, prose, tmp_path):
    good = [(i, f"{prose(150)} https://www.example.com/2024/03/05/story-{i}.html {prose(150)}") for i in range(120)]
    noise = [(i, " ".join(f"{w}#$%" for w in prose(200).split())) for i in range(200, 260)]
    leak = (500, f"{prose(120)} password = abcDEF123456ghi {prose(120)}")
    folder = str(tmp_path)
    documents(spark, [*good, *noise, leak, (501, good[0][1])]).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1) for i, _ in good[:80]] + [(i, 0) for i, _ in noise[:40]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    coded = pipeline.run(spark, folder)
    ids = {r.doc_id for r in coded.select("doc_id").distinct().collect()}
    assert not ids & {i for i, _ in noise} and 501 not in ids
    assert ids == {i for i, _ in good} | {500}
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = dict(good) | {500: leak[1].replace("password = abcDEF123456ghi", "[secret]")}
    for r in coded.filter(F.col("doc_id").isin(0, 7, 500)).collect():
        expected = b"".join(i.to_bytes(4, "little") for i in library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert bytes(r.token_ids) == expected and r.n_tokens == len(expected) // 4
