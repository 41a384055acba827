"""Quality rules whose cutoffs keep a promise about good texts.

A few counts describe every text: words, their characters, symbols, repeated
lines and repeated three-word windows.  Fixed base rules reject texts that are
too short or mostly repetition.  The other rules compare a share of the text
with a cutoff, and labelled texts choose the cutoffs for every stratum:

1. One half of the good and bad texts proposes a ladder of settings.  Each step
   lets every rule reject a few more good texts than the one before, and only
   where bad texts outnumber the good ones.
2. The other half tests the steps from lenient to strict.  A step holds if so
   few good texts are rejected that a rate of ``limit`` is refuted by the exact
   binomial distribution.  Testing stops at the first step that fails, which
   keeps the error of the whole ladder at that of one test; the error is divided
   among the strata.

So with probability ``1 - error`` no stratum loses more than ``limit`` of its
good texts to these rules.  Built-in Spark functions do all of it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.session import materialize

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# Shares of good texts, in 1/10000, that each rule may reject at every step of the ladder.
STEPS = (0, 10, 20, 50, 100)


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(_without(text, characters))


def _windows(words: Column) -> Column:
    """(hash, position) of every three-word window, sorted."""
    n = F.size(words)
    triples = F.slice(F.arrays_zip(words, F.slice(words, 2, n), F.slice(words, 3, n)), 1, F.greatest(n - 2, F.lit(0)))
    return F.sort_array(
        F.transform(triples, lambda w, i: F.struct(F.xxhash64(w).alias("h"), i.alias("i")))
    )


def _covered_words(windows: Column) -> Column:
    """How many words lie in windows that occur twice or more.

    Equal windows are neighbours after sorting.  Their positions, in order, are
    joined into stretches of text, so a word shared by several counts once.
    """
    neighbours = F.zip_with(
        windows,
        F.slice(windows, 2, F.size(windows)),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
    )
    places = F.sort_array(F.flatten(F.filter(neighbours, lambda p: p.isNotNull())))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("words"))
    return F.aggregate(
        places,
        start,
        lambda done, i: F.struct(
            (i + 3).alias("end"), (done["words"] + i + 3 - F.greatest(i, done["end"])).alias("words")
        ),
        lambda done: done["words"],
    )


def text_counts(documents: DataFrame, stratum: Column) -> DataFrame:
    """doc_id, stratum and the counts of every text; a null text has no words.

    Windows are told apart by 64-bit hashes within their own text.  Also gives
    ``n_lines`` (with a word), ``n_capitals`` and ``n_shouts`` (exclamation marks).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = documents.select("doc_id", stratum.alias("stratum"), text.alias("text")).select(
        "*",
        F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    parts = parts.withColumn("windows", _windows(F.col("words")))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(_without(F.col("text"), SPACE)),
        "n_symbols": _count_of(F.col("text"), SYMBOLS),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _covered_words(F.col("windows")),
        "n_lines": F.size("lines"),
        "n_capitals": _count_of(F.col("text"), CAPITALS),
        "n_shouts": _count_of(F.col("text"), "!"),
    }
    return parts.select("doc_id", "stratum", *[c.cast("bigint").alias(name) for name, c in counts.items()])


def base_failed() -> Column:
    """Too few words, or more than half of them repeated."""
    repeated = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    return (F.col("n_words") < LEAST_WORDS) | repeated


def rule_values() -> dict[str, Column]:
    """What the rules with learned cutoffs look at, in whole thousandths; more is worse."""

    def share(part: str, whole: str) -> Column:
        return F.least(F.coalesce(F.try_divide(1000 * F.col(part), F.col(whole)), F.lit(0)), F.lit(1000)).cast("int")

    return {
        "symbols": share("n_symbols", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "capitals": share("n_capitals", "word_chars"),
        "shouts": share("n_shouts", "word_chars"),
    }


def binomial_tail(rejected: Column, texts: Column, rate: float) -> Column:
    """The exact probability of at most ``rejected`` among ``texts`` if each has the chance ``rate``.

    The largest term is built from logarithms, the smaller ones from their
    ratio to it.  Only counts below the expected one matter here; for others
    the result is 1.
    """
    odds = rate / (1 - rate)
    some = F.when(rejected > 0, F.sequence(F.lit(1), rejected)).otherwise(F.array().cast("array<bigint>"))
    log_top = F.aggregate(
        some, texts * F.log1p(F.lit(-rate)), lambda total, i: total + F.log((texts - i + 1) / i * odds)
    )
    # From the term of k = rejected down to that of k = 0.
    series = F.aggregate(
        some,
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        lambda s, i: F.struct(
            (s["term"] * (rejected - i + 1) / (texts - rejected + i) / odds).alias("term"),
            (s["total"] + s["term"] * (rejected - i + 1) / (texts - rejected + i) / odds).alias("total"),
        ),
        lambda s: s["total"],
    )
    return F.when(rejected < texts * rate, F.exp(log_top) * series).otherwise(F.lit(1.0))


def propose_ladder(labelled: DataFrame) -> DataFrame:
    """Per stratum, the cutoffs of all rules at every step (null: the rule is not in use).

    ``labelled`` has the stratum, ``good`` and one column per rule.  A rule's
    cutoff is the smallest value beyond which it rejects no larger share of the
    good texts than the step allows, and more bad texts than good ones.
    """
    rules = list(rule_values())
    values = labelled.unpivot(["stratum", "good"], rules, "rule", "value")
    counts = values.groupBy("stratum", "rule", "value").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    )
    # At most 1001 values per stratum and rule, whatever the number of texts.
    rule = Window.partitionBy("stratum", "rule")
    beyond = rule.orderBy("value").rowsBetween(1, Window.unboundedFollowing)
    cuts = counts.select(
        "stratum",
        "rule",
        "value",
        F.coalesce(F.sum("good").over(beyond), F.lit(0)).alias("good"),
        F.coalesce(F.sum("bad").over(beyond), F.lit(0)).alias("bad"),
        F.sum("good").over(rule).alias("all_good"),
    ).filter(F.col("bad") > F.col("good"))
    steps = cuts.select("*", F.explode(F.array(*[F.lit(s) for s in STEPS])).alias("allowed"))
    within = F.when(10_000 * F.col("good") <= F.col("allowed") * F.col("all_good"), F.col("value"))
    per_step = steps.groupBy("stratum", "allowed").agg(*[F.min(F.when(F.col("rule") == r, within)).alias(r) for r in rules])
    return per_step.groupBy("stratum").agg(F.sort_array(F.collect_list(F.struct("allowed", *rules))).alias("ladder"))


def steps_survived(ladder: Column) -> Column:
    """The number of leading steps whose cutoffs a text passes; every step rejects what the one before does."""

    def rejects(step: Column) -> Column:
        return reduce(Column.__or__, [F.coalesce(F.col(r) > step[r], F.lit(False)) for r in rule_values()])

    return F.size(F.filter(ladder, lambda step: ~rejects(step)))


def certify(held_out: DataFrame, limit: float, error: float) -> DataFrame:
    """Per stratum, how many steps of its ladder hold.

    ``held_out`` has the good texts that proposed nothing, with ``stratum`` and
    ``survived``.  A stratum with too few of them gets no step.
    """
    steps = held_out.groupBy("stratum", "survived").count()
    filled = steps.groupBy("stratum").agg(
        F.sum("count").alias("texts"), F.collect_list(F.struct("survived", "count")).alias("counts")
    )
    strata = F.count(F.lit(1)).over(Window.partitionBy())
    tested = filled.withColumn("strata", strata).withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(len(STEPS) - 1))))
    rejected = F.aggregate(
        F.filter("counts", lambda c: c["survived"] <= F.col("step")), F.lit(0).cast("bigint"), lambda n, c: n + c["count"]
    )
    tested = tested.withColumn("rejected", rejected)
    holds = binomial_tail(F.col("rejected"), F.col("texts"), limit) * F.col("strata") <= error
    return tested.groupBy("stratum").agg(
        F.coalesce(F.min(F.when(~holds, F.col("step"))), F.lit(len(STEPS))).cast("int").alias("steps")
    )


def judge_documents(
    documents: DataFrame, labels: DataFrame, stratum: Column, limit: float = 0.05, error: float = 0.05
) -> DataFrame:
    """The counts of every text, ``base_failed`` and ``kept``.

    ``labels`` has (doc_id, quality) with 1 for good and 0 for bad texts; all of
    them count, other values don't.  Texts that fail the base rules take no part
    in choosing cutoffs.  Without enough labels in a stratum only the base rules
    reject.  Rows without an id and repeated rows are judged each.
    """
    counted = materialize(text_counts(documents, F.coalesce(stratum.cast("string"), F.lit(""))), "text-counts")
    valued = counted.select("*", base_failed().alias("base_failed"), *[v.alias(r) for r, v in rule_values().items()])
    known = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", (F.col("quality") == 1).alias("good"))
    labelled = valued.filter(~F.col("base_failed")).join(known, "doc_id").withColumn(
        "proposes", F.xxhash64(F.col("doc_id").cast("string")) % 2 == 0
    )
    labelled = materialize(labelled.select("stratum", "good", "proposes", *rule_values()), "labelled-counts")
    ladder = materialize(propose_ladder(labelled.filter("proposes")), "cutoff-ladder")
    held_out = labelled.filter(~F.col("proposes") & F.col("good")).join(ladder, "stratum")
    certified = certify(held_out.select("stratum", steps_survived(F.col("ladder")).alias("survived")), limit, error)
    cutoffs = materialize(ladder.join(certified, "stratum"), "cutoffs")
    fails = F.coalesce(steps_survived(F.col("ladder")) < F.col("steps"), F.lit(False))
    return valued.join(cutoffs, "stratum", "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & ~fails).alias("kept")
    )
