"""From raw documents to token ids: five stages, each over all that the one before kept.

``STAGES`` lists them as (name, function).  A function takes the session, the
documents and the data folder, and returns the documents it keeps with the
columns of ``documents``; the last returns token ids instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrid.llm import bpe, quality, secret_tagger, simhash
from skillgrid.llm.queries import TOKENIZER_FILE, mix
from skillgrid.session import materialize
from skillgrid.sources.warehouse import read_table

LEAST_QUALITY = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below ``LEAST_QUALITY``."""
    labels = read_table(spark, sf_dir, "labels").filter(quality.learnable(F.col("doc_id")))
    model = quality.train(docs, labels)
    return docs.filter(quality.quality_score(model, F.col("text")) >= LEAST_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, and rows without an id.

    Rows that share this id stay once for every different text.
    """
    groups = simhash.near_duplicate_groups(docs)
    first = groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").withColumn("text_hash", F.xxhash64("text"))
    kept = kept.dropDuplicates(["doc_id", "text_hash"])
    return kept.select(*docs.columns).unionByName(docs.filter(F.col("doc_id").isNull()))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the secrets in every text; ``n_chars`` follows the new text."""
    tagger = secret_tagger.train(docs)
    masked = docs.withColumn("text", secret_tagger.mask_secrets(tagger, F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the target weights want it."""
    mixed = mix(docs, 1.0).filter(F.col("copies") > 0)
    return mixed.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copies")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every text, as little-endian unsigned 32-bit integers, and their number."""
    vocabulary = bpe.load_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    coded = docs.select("doc_id", "lang", "source", bpe.encode(vocabulary, F.col("text")).alias("token_ids"))
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
