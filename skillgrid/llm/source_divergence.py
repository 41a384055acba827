"""How far the sources of a language differ in the words they use.

Every source gives each common term of its language a smoothed share.  Two
sources differ by the sum, over all common terms, of the squared difference of
their shares divided by their sum; the terms that a source uses more than its
language does are listed by the same measure.

A share depends on nothing but the source and how often the term occurs there,
its *level*.  So the comparison of two sources needs only their joint table:
how many terms have level a in one and level b in the other.  With one column
per (source, level) that is 1 where a term has that level, the product of this
matrix with its own transpose holds the joint tables of all pairs of sources.
It is computed exactly, by blocks of terms and of columns; each block prices its
tables, and the prices add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.session import materialize

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_IN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SCALE = 1_000_000_000
PRIOR = 2


def term_counts(documents: DataFrame, least_documents: int) -> DataFrame:
    """One row per language and common term: its ``total`` and ``counts``, an array of (source, count).

    A term is common if ``least_documents`` of the language's rows hold it.
    Each row sends its terms once per occurrence and once for itself, so one
    aggregation, combined before the shuffle, counts both.
    """
    texts = documents.select(
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    )
    terms = texts.select(
        "lang",
        "source",
        F.array_remove(F.split(F.translate("text", CAPITALS, SMALL), NOT_IN_TERMS), "").alias("terms"),
    )
    once = F.transform(F.array_distinct("terms"), lambda t: F.struct(t.alias("term"), F.lit(0).alias("n"), F.lit(1).alias("rows")))
    each = F.transform("terms", lambda t: F.struct(t.alias("term"), F.lit(1).alias("n"), F.lit(0).alias("rows")))
    by_source = (
        terms.select("lang", "source", F.inline(F.concat(each, once)))
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("count"), F.sum("rows").alias("rows"))
    )
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("rows").alias("rows"), F.sum("count").alias("total"), F.collect_list(F.struct("source", "count")).alias("counts")
    )
    return by_term.filter(F.col("rows") >= least_documents).drop("rows")


def _share(count: Column, whole: Column) -> Column:
    """A smoothed share in billionths; exact beyond 64 bits."""
    return F.lit(1) + F.call_function("div", (count + PRIOR).cast("decimal(25,0)") * SCALE, whole.cast("decimal(25,0)"))


def _measure(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def price_block(counts: np.ndarray, wholes: list[int], columns_at_once: int = 2048) -> np.ndarray:
    """The summed measure of every pair of sources over one block of terms.

    ``counts`` has a row per term and a column per source; ``wholes`` are the
    denominators of the sources' shares.  Sources are taken in runs of about
    ``columns_at_once`` indicator columns, which bounds the size of a product.
    """
    runs, indicators, shares, starts = [[]], [], [], []
    for source in range(counts.shape[1]):
        levels, which = np.unique(counts[:, source], return_inverse=True)
        indicators.append((which.ravel()[:, None] == np.arange(len(levels))))
        shares.append([1 + SCALE * (int(level) + PRIOR) // wholes[source] for level in levels])
        if runs[-1] and sum(len(shares[s]) for s in runs[-1]) + len(levels) > columns_at_once:
            runs.append([])
        runs[-1].append(source)
    parts = []
    for run in runs:
        widths = [len(shares[s]) for s in run]
        starts.append(np.cumsum([0, *widths[:-1]]))
        parts.append(
            (np.hstack([indicators[s] for s in run]).astype(np.float32), np.concatenate([np.array(shares[s], np.int64) for s in run]))
        )
    sums = np.zeros((counts.shape[1],) * 2, np.int64)
    for i, (x, p) in enumerate(parts):
        for j, (y, q) in enumerate(parts[: i + 1]):
            tables = (x.T @ y).astype(np.int64)  # counts below 2**24, so exact in single precision
            prices = tables * ((p[:, None] - q) ** 2 // (p[:, None] + q))
            priced = np.add.reduceat(np.add.reduceat(prices, starts[i], axis=0), starts[j], axis=1)
            sums[np.ix_(runs[i], runs[j])] = priced
            sums[np.ix_(runs[j], runs[i])] = priced.T
    return sums


def _price_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row is one block: its terms' counts and all sources of its language."""
    for batch in batches:
        for lang, terms, sources in zip(*(batch.column(c) for c in ("lang", "terms", "sources")), strict=True):
            names = sources.values.field("source")
            entries = terms.values.flatten()
            rows = np.repeat(np.arange(len(terms)), terms.values.value_lengths())
            counts = np.zeros((len(terms), len(names)), np.int64)
            counts[rows, pc.index_in(entries.field("source"), names)] = entries.field("count")
            sums = price_block(counts, sources.values.field("whole").to_pylist())
            left, right = np.nonzero(~np.eye(len(names), dtype=bool))
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(left)), names.take(pa.array(left)), names.take(pa.array(right)), pa.array(sums[left, right])],
                ["lang", "source", "item", "value"],
            )


def divergence_report(
    documents: DataFrame, least_documents: int = 10, top_terms: int = 10, terms_per_block: int = 4096
) -> DataFrame:
    """Per language and source: its difference from each other source, and the terms that mark it.

    Rows of part ``pair`` name another source, rows of part ``term`` a term that
    the source uses more than its language; ``rank`` orders each by ``value``.
    Null and empty texts have no terms but their source is still compared; null
    languages and sources count as ''.  Repeated rows count each.  An empty
    table gives no rows.
    """
    terms = materialize(term_counts(documents, least_documents), "term-counts")
    groups = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    languages = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("total").alias("lang_total"))
    uses = terms.select("lang", "term", "total", F.inline("counts"))
    totals = uses.groupBy("lang", "source").agg(F.sum("count").alias("source_total"))
    spread = groups.join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    prior = 2 * F.coalesce("n_terms", F.lit(0))
    groups = materialize(
        spread.select(
            "lang",
            "source",
            F.coalesce("n_terms", F.lit(0)).alias("n_terms"),
            (F.coalesce("source_total", F.lit(0)) + prior).alias("whole"),
            (F.coalesce("lang_total", F.lit(0)) + prior).alias("lang_whole"),
        ),
        "source-totals",
    )

    # Terms: shares beside those of the whole language.
    shares = uses.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"),
        _share(F.col("count"), F.col("whole")).alias("p"), _share(F.col("total"), F.col("lang_whole")).alias("q"),
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marking = (
        shares.filter(F.col("p") > F.col("q"))
        .select("lang", "source", F.lit("term").alias("part"), "item", _measure(F.col("p"), F.col("q")).alias("value"))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= top_terms)
    )

    # Pairs: blocks of terms, dealt by hash, each with all sources of its language.
    sources = groups.groupBy("lang", "n_terms").agg(F.sort_array(F.collect_list(F.struct("source", "whole"))).alias("sources"))
    dealt = terms.join(sources.select("lang", "n_terms"), "lang").withColumn(
        "block", F.pmod(F.xxhash64("term"), F.ceil(F.col("n_terms") / terms_per_block))
    )
    blocks = dealt.groupBy("lang", "block").agg(F.collect_list("counts").alias("terms")).join(sources, "lang")
    priced = blocks.select("lang", "terms", "sources").mapInArrow(
        _price_blocks, "lang string, source string, item string, value bigint"
    )
    sums = priced.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = sources.select("lang", F.explode("sources.source").alias("source"), F.col("sources.source").alias("items"))
    pairs = others.select("lang", "source", F.explode("items").alias("item")).filter(F.col("source") != F.col("item"))
    compared = pairs.join(sums, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")
    )
    return compared.withColumn("rank", F.row_number().over(order)).unionByName(marking)
