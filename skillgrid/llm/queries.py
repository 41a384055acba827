"""The operators applied to whole tables of a data folder, with production parameters.

Each function takes a SparkSession and the folder that holds
``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrid.llm import (
    bpe,
    collocations,
    graph_search,
    kdtree_search,
    licences,
    mixing,
    quality,
    quality_rules,
    secret_tagger,
    simhash,
    source_divergence,
)
from skillgrid.sources.warehouse import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
LANGUAGE_WEIGHTS = {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0}
FORM_WEIGHTS = {"long": 2.0, "short": 1.0}
LONG_FORM_WORDS = 500


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    documents = read_table(spark, folder, "documents")
    return licences.find_licences(documents, licences.train(documents))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and positions of the secrets in every document."""
    return secret_tagger.scan_documents(read_table(spark, folder, "documents"))


def mix(documents: DataFrame, share_of_tokens: float) -> DataFrame:
    """Mix by form (long or short texts), language and source; ``copies`` says how often each document is taken."""
    spark = documents.sparkSession
    words = F.regexp_count("text", F.lit(r"\S+"))
    levels = {
        "form": F.when(F.length("text") >= 6 * LONG_FORM_WORDS, "long").otherwise("short"),
        "lang": F.col("lang"),
        "source": F.col("source"),
    }
    forms = spark.createDataFrame([*FORM_WEIGHTS.items()], "form string, weight double")
    languages = spark.createDataFrame(
        [(form, lang, w) for form in FORM_WEIGHTS for lang, w in LANGUAGE_WEIGHTS.items()],
        "form string, lang string, weight double",
    )
    sources = spark.createDataFrame([], "form string, lang string, source string, weight double")  # all alike
    return mixing.mix_documents(documents, levels, [forms, languages, sources], words, share_of_tokens)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mixture of three fifths of all tokens holds each document."""
    return mix(read_table(spark, folder, "documents"), 0.6).select("doc_id", "lang", "source", "copies")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by graph search."""
    return graph_search.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def top_vector_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest integer inner products of every fiftieth vector, exactly."""
    return kdtree_search.top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether the quality rules keep it; languages have their own cutoffs."""
    documents, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return quality_rules.judge_documents(documents, labels, F.col("lang"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two or three words that belong together most, for each language."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def source_divergence_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that mark every source."""
    return source_divergence.divergence_report(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token count and digests of every document; the tokenizer folder defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return bpe.token_digests(read_table(spark, folder, "documents"), bpe.load_vocabulary(spark, path))
