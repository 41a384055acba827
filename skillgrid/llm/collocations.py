"""Phrases whose words belong together, mined as relations.

Every text becomes an *occurrence relation*: its words in order, one array per
row, written once.  A dot stands between two pieces (the text between two
punctuation marks), so no phrase crosses one.  Phrases grow by one word at a time:

1. merge-join the relation with itself on adjacent positions, which is one pass
   over each row because its words are already in order;
2. keep the occurrences whose shorter parts are frequent (semi-join);
3. count the groups and keep the frequent ones, which the next length builds on.

The semi-join uses a table of bits addressed by a hash of the phrase.  It has
at most ``FILTER_ROWS`` rows however many phrases are frequent, so it is always
safe to broadcast.  Phrases that pass by chance of their hash cost some counting
but never reach the result, as the joins that score a phrase need exact counts
of all its parts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.session import materialize

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_PIECES = r"[.,;:!?\x0A-\x0D]+"
FILTER_ROWS = 1 << 20  # of 64 bits each


def word_relation(documents: DataFrame) -> DataFrame:
    """``lang`` and the lower-cased ``words`` of every text, with a dot between pieces."""
    text = F.translate(F.coalesce("text", F.lit("")), CAPITALS, SMALL)
    words = F.split(F.regexp_replace(text, BETWEEN_PIECES, " . "), r"[ \t]+")
    return documents.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.array_remove(words, "").alias("words")
    )


def _columns(first: int, last: int) -> list[str]:
    return [f"w{i}" for i in range(first, last + 1)]


def occurrences(relation: DataFrame, length: int) -> DataFrame:
    """``lang`` and the words ``w1``, ``w2``... of every run of ``length`` words within a piece."""
    words, n = F.col("words"), F.size("words")
    shifted = [words, *[F.slice(words, k + 1, n) for k in range(1, length)]]
    runs = relation.filter(n >= length).select("lang", F.inline(F.arrays_zip(*shifted)))
    runs = runs.toDF("lang", *_columns(1, length))
    within = [F.coalesce(F.col(w) != ".", F.lit(False)) for w in _columns(1, length)]
    return runs.filter(reduce(Column.__and__, within))


def _slot(words: list[str]) -> Column:
    """The place of a phrase in the filter: a row and a bit of it."""
    place = F.pmod(F.xxhash64("lang", *words), F.lit(64 * FILTER_ROWS))
    return F.struct(F.shiftright(place, 6).alias("row"), place.bitwiseAND(F.lit(63)).cast("int").alias("bit"))


def filter_of(frequent: DataFrame, length: int) -> DataFrame:
    """The bits that frequent phrases of ``length`` words set, 64 to a row."""
    slots = frequent.select(_slot(_columns(1, length)).alias("slot"))
    one = F.lit(1).cast("bigint")
    return slots.groupBy(F.col("slot.row").alias("row")).agg(
        F.bit_or(F.call_function("shiftleft", one, F.col("slot.bit"))).alias("bits")
    )


def keep_frequent(runs: DataFrame, bits: DataFrame, first: int, last: int) -> DataFrame:
    """The occurrences whose words ``first`` to ``last`` may be a frequent phrase."""
    slot = _slot(_columns(first, last))
    known = F.broadcast(bits.select(F.col("row").alias("_row"), F.col("bits").alias("_bits")))
    hit = (slot["row"] == F.col("_row")) & (F.call_function("bit_get", F.col("_bits"), slot["bit"]) == 1)
    return runs.join(known, hit, "left_semi")


def frequent_phrases(relation: DataFrame, longest: int, least: int) -> list[DataFrame]:
    """For every length from 1, the phrases found at least ``least`` times, with their ``count``."""
    found: list[DataFrame] = []
    for length in range(1, longest + 1):
        runs = occurrences(relation, length)
        if found:
            bits = filter_of(found[-1], length - 1)
            runs = keep_frequent(keep_frequent(runs, bits, 1, length - 1), bits, 2, length)
        counted = runs.groupBy("lang", *_columns(1, length)).count().filter(F.col("count") >= least)
        found.append(materialize(counted, f"phrases-{length}"))
    return found


def _part(phrases: DataFrame, first: int, last: int, name: str) -> DataFrame:
    """The counts of a part, keyed by the places that it takes in the longer phrase."""
    return phrases.toDF("lang", *_columns(first, last), name)


def score_phrases(found: list[DataFrame], length: int) -> DataFrame:
    """Score the phrases of one length at their weakest cut.

    A cut after k words compares how often the phrase occurs (``a``) with how
    often both parts do (``l`` and ``r``): a * a / (l * r), in millionths.
    """
    scored, cuts = found[length - 1].withColumnRenamed("count", "a"), []
    for k in range(1, length):
        scored = scored.join(_part(found[k - 1], 1, k, f"l{k}"), ["lang", *_columns(1, k)]).join(
            _part(found[length - k - 1], k + 1, length, f"r{k}"), ["lang", *_columns(k + 1, length)]
        )
        wide = {c: F.col(c).cast("decimal(15,0)") for c in ("a", f"l{k}", f"r{k}")}
        score = F.call_function("div", wide["a"] * wide["a"] * F.lit(1_000_000), wide[f"l{k}"] * wide[f"r{k}"])
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
    cut = F.array_min(F.array(*cuts))
    return scored.select("lang", *_columns(1, length), "a", cut.alias("cut"))


def without_fragments(phrases: DataFrame, longer: list[DataFrame], length: int, percent: int) -> DataFrame:
    """Drop phrases that mostly occur inside one longer phrase.

    ``longer`` has the frequent phrases of all greater lengths; a phrase goes if
    one of them that contains it occurs at least ``percent`` of its times.
    """
    around = [
        table.select("lang", *[F.col(f"w{start + i}").alias(f"w{i}") for i in range(1, length + 1)], "count")
        for size, table in enumerate(longer, length + 1)
        for start in range(size - length + 1)
    ]
    if not around:
        return phrases
    key = ["lang", *_columns(1, length)]
    most = reduce(DataFrame.unionByName, around).groupBy(*key).agg(F.max("count").alias("_most"))
    inside = F.coalesce(100 * F.col("_most") >= percent * F.col("a"), F.lit(False))
    return phrases.join(most, key, "left").filter(~inside).drop("_most")


def collocations(
    documents: DataFrame, longest: int = 3, least: int = 10, fragment_percent: int = 50, top: int = 2000
) -> DataFrame:
    """The ``top`` best-scored phrases of 2 to ``longest`` words of each language.

    Ties go to the more frequent phrase, then by its text.  ``n`` is the number
    of all words of the language.  Null and empty texts have no words; a null
    language counts as 'und'; repeated rows count each; an empty table gives no
    rows.
    """
    relation = materialize(word_relation(documents), "words")
    totals = relation.groupBy("lang").agg(F.sum(F.size(F.array_remove("words", "."))).cast("bigint").alias("n"))
    found = frequent_phrases(relation, longest, least)
    parts = []
    for length in range(2, longest + 1):
        kept = without_fragments(score_phrases(found, length), found[length:], length, fragment_percent)
        parts.append(kept.select("lang", F.concat_ws(" ", *_columns(1, length)).alias("phrase"), "a", "cut.l", "cut.r", "cut.score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
