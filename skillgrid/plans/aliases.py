"""For wordings that the rules miss, the known wording that is closest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgrid.functions import rules as R
from skillgrid.operators.normalize import with_resolved
from skillgrid.session import materialize
from skillgrid.sources.feed import skill_items


def wordings(feed: DataFrame) -> DataFrame:
    """kind, lower-cased term, its role or skill code (null if the rules miss it) and the records with it.

    Titles count for valid records; a missed one has no role even with its
    hint.  Skill terms that name several skills are left out.
    """
    title, hint = F.coalesce(F.col("f.c_title"), F.lit("")), F.col("f.c_role_hint")
    alone, hinted = (R.classify_role(title, h)["code"] for h in (F.lit(None).cast("string"), hint))
    fallback = R.FALLBACK_ROLE[0]

    def wording(kind: str, term: Column, code: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), term.alias("term"), code.alias("code"))

    valid = F.size("errors") == 0
    role = F.when(valid & ((alone != fallback) | (hinted == fallback)), wording("role", F.lower(title), F.nullif(alone, F.lit(fallback))))
    named = F.transform(
        F.array_distinct(F.transform(skill_items(F.col("f")), F.lower)),
        lambda t: F.struct(t.alias("term"), R.matched_slugs(t).alias("slugs")),
    )
    clear = F.filter(named, lambda t: F.size(t["slugs"]) < 2)
    skills = F.transform(clear, lambda t: wording("skill", t["term"], F.get(t["slugs"], F.lit(0))))
    found = with_resolved(feed).select(F.explode(F.concat(F.array_compact(F.array(role)), skills)).alias("w"))
    return found.groupBy("w.kind", "w.term", "w.code").agg(F.count(F.lit(1)).alias("records"))


def trigrams(term: Column) -> Column:
    """The distinct runs of three characters, with a space at both ends of the term."""
    padded = F.concat(F.lit(" "), term, F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(term)), lambda i: F.substring(padded, i, F.lit(3))))


def suggest_aliases(feed: DataFrame, min_similarity: float = 0.3) -> DataFrame:
    """One row per missed wording with a known one at least ``min_similarity`` alike (shared trigrams / all).

    Two wordings that alike must share one of their rarest trigrams: all but
    the last few in order of frequency.  Only wordings that do are compared.
    Ties go to the known wording in most records, then to the first in binary
    order.
    """
    terms = materialize(wordings(feed).filter("term != ''").withColumn("grams", trigrams(F.col("term"))), "wordings")
    spread = terms.select("kind", "term", "code", F.explode("grams").alias("gram"))
    common = spread.groupBy("kind", "gram").agg(F.count(F.lit(1)).alias("uses"))
    # The small allowance keeps rounding from costing a trigram.
    needed = F.ceil(F.size("sorted") * F.lit(min_similarity) - 1e-9)
    rarest = (
        spread.join(common, ["kind", "gram"])
        .groupBy("kind", "term", "code")
        .agg(F.sort_array(F.collect_list(F.struct("uses", "gram"))).alias("sorted"))
        .select("kind", "term", "code", F.size("sorted").alias("size"),
                F.explode(F.slice("sorted", F.lit(1), F.least(F.size("sorted") - needed + 1, F.size("sorted")).cast("int"))["gram"]).alias("gram"))
    )
    missed = rarest.filter("code is null").select("kind", "gram", "term", "size")
    known = rarest.filter("code is not null").select("kind", "gram", F.col("term").alias("known_term"), F.col("size").alias("known_size"))
    near_size = F.least("size", "known_size") >= F.greatest("size", "known_size") * F.lit(min_similarity) - 1e-9
    pairs = missed.join(known, ["kind", "gram"]).filter(near_size).select("kind", "term", "known_term").distinct()

    lost = terms.filter("code is null").select("kind", "term", "records", "grams")
    found = terms.filter("code is not null").select(
        "kind", F.col("term").alias("known_term"), "code", F.col("records").alias("known_records"), F.col("grams").alias("known_grams")
    )
    similarity = F.size(F.array_intersect("grams", "known_grams")) / F.size(F.array_union("grams", "known_grams"))
    compared = pairs.join(lost, ["kind", "term"]).join(found, ["kind", "known_term"]).withColumn("similarity", similarity)
    nearest = F.struct((-F.col("similarity")).alias("s"), (-F.col("known_records")).alias("r"), "known_term", "code", "similarity")
    return (
        compared.filter(F.col("similarity") >= min_similarity)
        .groupBy("kind", "term", "records")
        .agg(F.min(nearest).alias("nearest"))
        .select("kind", "term", "records", "nearest.known_term", "nearest.code", "nearest.similarity")
    )
