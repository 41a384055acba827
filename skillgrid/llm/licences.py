"""Licence notices in documents, found paragraph by paragraph.

A logistic regression over single words and word pairs tells the licence
families, notices of other licences and ordinary text apart.  It learns from
known notices, cut and set into ordinary text in many ways, from the same
notices without the words that name their family, and from paragraphs of the
corpus.  Examples kept out of training then calibrate how likely a paragraph
is to be a notice, and how likely its family is a listed one; below even odds
the family is unknown.  So it is where the words are missing that set the
family apart from licences with nearly the same notice.  A prediction counts as
confirmed if the paragraph shares enough word pairs with a notice of the family.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Known notices: the family and the wording that names it.
NOTICES = (
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."),
    ("gpl", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("bsd", "Distributed under the BSD 3-Clause License."),
    ("bsd", "SPDX-License-Identifier: BSD-3-Clause"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("reserved", "All rights reserved."),
    ("reserved", "Copyright by the author. All rights reserved. No part may be reproduced without written permission."),
    ("apache", "License: Apache 2.0"),
    ("apache", "Licence: Apache 2.0"),
    ("mit", "License: MIT"),
    ("mit", "Licence: MIT"),
    ("gpl", "License: GPLv3"),
    ("gpl", "Licence: GPLv3"),
    ("bsd", "License: BSD"),
    ("bsd", "Licence: BSD"),
    ("mpl", "License: MPL 2.0"),
    ("mpl", "Licence: MPL 2.0"),
)
ORDINARY, UNKNOWN = "ordinary", "unknown"

# A line break within a sentence: no sentence ends before it, and the next line, after a comment sign,
# goes on in lower case, with a number, or after a word that wants another.
WRAPPED = (
    r"""\n(?<=[^.!?:\s][ \t\r]{0,3}\n)[ \t]*+(?:(?:[*#%]++|//++)[ \t]*+)?(?:(?=[\p{Ll}\p{N}("'])"""
    r"""|(?<=(?:,| the| an?| of| under| and| or| by| to)[ \t\r]{0,3}\n[ \t*#%/]{0,9})(?=\p{Lu}))"""
)

# What sets a family apart, in words joined by spaces: CC BY from CC BY-ND, the GPL from the LGPL.
# Families that are not listed have no siblings with like notices.
_CC = r"\b(?:cc by|attribution)"
_NC, _SA, _ND = r"(?:nc|non ?commercial)\b", r"(?:sa|share ?alike)\b", r"(?:nd|no ?deriv\w*)\b"
SET_APART = {
    "apache": r"\bapache",
    "mit": r"\bmit\b(?! 0\b| no attribution)|\bany person obtaining\b",
    "gpl": r"\bgpl|(?<!lesser )(?<!library )(?<!affero )\bgeneral public\b",
    "bsd": r"\bbsd|\bredistribution and use\b",
    "mpl": r"\bmozilla|\bmpl",
    "cc-by": rf"{_CC}\b(?! (?:{_NC}|{_SA}|{_ND}))",
    "cc-by-sa": rf"{_CC} {_SA}",
    "cc-by-nc": rf"{_CC} {_NC}(?! (?:{_SA}|{_ND}))",
}


def words(text: Column) -> Column:
    """Lower-case words and numbers; hyphens and all other signs separate them."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def word_pairs(of: Column) -> Column:
    return F.zip_with(F.slice(of, 1, F.greatest(F.size(of) - 1, F.lit(0))), F.slice(of, 2, F.greatest(F.size(of) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))


def paragraphs(documents: DataFrame) -> DataFrame:
    """(doc_id, paragraph_no, paragraph) of every paragraph that is not blank; blank ones count too, from 1.

    A paragraph is a line, or several if its sentences are wrapped.
    """
    joined = F.regexp_replace("text", WRAPPED, " ")
    lines = documents.select("doc_id", F.posexplode(F.split(joined, "\n")).alias("line_no", "paragraph"))
    return lines.filter(F.trim("paragraph") != "").select("doc_id", (F.col("line_no") + 1).alias("paragraph_no"), "paragraph")


@dataclass(frozen=True)
class LicenceModel:
    grams: CountVectorizerModel
    families: LogisticRegressionModel
    notice: LogisticRegressionModel
    listed: LogisticRegressionModel
    names: tuple[str, ...]


def _is_apart(family: Column, said: Column) -> Column:
    """Whether words joined by spaces hold what sets the family apart."""
    apart = F.lit(True)
    for name, mark in SET_APART.items():
        apart = apart & ((family != name) | said.rlike(mark))
    return apart


def _without_names(family: Column, said: Column) -> Column:
    for name, mark in SET_APART.items():
        said = F.when(family == name, F.regexp_replace(said, mark, " ")).otherwise(said)
    return said


def _examples(spark: SparkSession, ordinary: DataFrame, variants: int) -> DataFrame:
    """Training paragraphs (family, tokens, held): notices with words missing and ordinary text around, and ordinary text.

    Every notice also comes without what names its family, as one of an unknown licence.
    """
    notices = spark.createDataFrame([(*n, i) for i, n in enumerate(NOTICES)], "family string, notice string, number int")
    texts = ordinary.select(words(F.col("paragraph")).alias("prose"), F.pmod(F.xxhash64("paragraph"), F.lit(variants)).alias("variant"))
    around = texts.groupBy("variant").agg(F.min_by("prose", F.size("prose")).alias("prose"))
    draw = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(100))
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(variants - 1).cast("long"))).alias("variant")
    made = notices.select("*", each).join(around, "variant", "left")
    # Variant 0 is the notice itself; others lose a word in twelve, and every third stands in prose.
    kept = F.filter(words(F.col("notice")), lambda w: (F.col("variant") == 0) | (draw("variant", "number", w) >= 8))
    prose = F.when(F.col("variant") % 3 == 1, F.slice(F.coalesce("prose", F.array().cast("array<string>")), 1, 12)).otherwise(F.array().cast("array<string>"))
    said = F.array_join(kept, " ")
    both = F.explode(F.array(said, _without_names(F.col("family"), said))).alias("said")
    made = made.select("family", "variant", prose.alias("before"), both)
    family = F.when(_is_apart(F.col("family"), F.col("said")), F.col("family")).otherwise(UNKNOWN)
    notice = words(F.col("said"))
    positive = made.select(family.alias("family"), F.concat("before", notice).alias("tokens"), "variant").filter((F.col("family") != UNKNOWN) | (F.size(notice) > 2))
    negative = texts.select(F.lit(ORDINARY).alias("family"), F.col("prose").alias("tokens"), "variant")
    return positive.unionByName(negative).select("family", "tokens", (F.col("variant") % 4 == 3).alias("held"))


def _with_grams(rows: DataFrame) -> DataFrame:
    return rows.withColumn("grams", F.concat("tokens", word_pairs(F.col("tokens"))))


def _with_margins(scored: DataFrame) -> DataFrame:
    """How far the best notice's score is above that of ordinary text, and the best listed family's above that of unknown ones."""
    scores = vector_to_array("rawPrediction")
    above = lambda place: array_to_vector(F.array(F.array_max(F.slice(scores, place + 2, 1000)) - scores[place]))
    return scored.withColumn("above_ordinary", above(0)).withColumn("above_unknown", above(1))


def _calibrate(held: DataFrame, margin: str, is_so: Column, named: str) -> LogisticRegressionModel:
    fit = LogisticRegression(
        featuresCol=margin, labelCol=named, probabilityCol=f"{named}_odds", rawPredictionCol=f"{named}_raw", predictionCol=f"is_{named}", regParam=0.01
    )
    return fit.fit(held.select(margin, is_so.cast("double").alias(named)))


def train(documents: DataFrame, ordinary_paragraphs: int = 2000, variants: int = 40, longest: int = 400) -> LicenceModel:
    """Fit on the known notices and at most ``ordinary_paragraphs`` of the corpus.

    A hash chooses the paragraphs from whole texts, and the stretch of
    ``longest`` words that is taken of longer ones.  Those that share two word
    pairs with a notice may be notices themselves and are left out.
    """
    spark = documents.sparkSession
    known_pairs = F.array(*(F.lit(p) for p in sorted({" ".join(p) for _, n in NOTICES for p in _pairs(n)})))
    sampled_ids = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(ordinary_paragraphs // 4)
    sample = paragraphs(documents.join(F.broadcast(sampled_ids), "doc_id")).withColumn("all", words(F.col("paragraph")))
    begin = F.pmod(F.xxhash64("paragraph"), F.greatest(F.size("all") - longest, F.lit(0)) + 1).cast("int") + 1
    sample = sample.select(F.array_join(F.slice("all", begin, longest), " ").alias("paragraph"))
    ordinary = sample.filter(F.size(F.array_intersect(word_pairs(words(F.col("paragraph"))), known_pairs)) < 2)
    ordinary = ordinary.orderBy(F.xxhash64("paragraph"), "paragraph").limit(ordinary_paragraphs)
    examples = _with_grams(_examples(spark, ordinary, variants)).cache()
    learned = examples.filter("not held")
    grams = CountVectorizer(inputCol="grams", outputCol="features", binary=True, minDF=3, vocabSize=4000).fit(
        learned.filter(F.col("family") != ORDINARY)
    )
    names = (ORDINARY, UNKNOWN, *sorted({family for family, _ in NOTICES}))
    number = F.array_position(F.array(*map(F.lit, names)), F.col("family")).cast("double") - 1
    rows = grams.transform(examples.withColumn("label", number))
    families = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.5, maxIter=60).fit(rows.filter("not held"))
    held = _with_margins(families.transform(rows.filter("held")))
    notice = _calibrate(held, "above_ordinary", F.col("family") != ORDINARY, "notice")
    listed = _calibrate(held.filter(F.col("family") != ORDINARY), "above_unknown", F.col("family") != UNKNOWN, "listed")
    examples.unpersist()
    return LicenceModel(grams, families, notice, listed, names)


def _pairs(notice: str) -> list[tuple[str, str]]:
    plain = "".join(c.lower() if c.isalnum() else " " for c in notice).split()
    return list(zip(plain, plain[1:]))


def find_licences(documents: DataFrame, model: LicenceModel, least_shared: float = 0.6) -> DataFrame:
    """Every paragraph that is a licence notice: doc_id, paragraph_no, family, probability, shared, confirmed.

    ``family`` is ``UNKNOWN`` for notices of licences that aren't listed;
    ``probability`` is that of being a notice at all.  ``shared`` is the largest
    share of word pairs in common with a notice of the family, relative to the
    shorter of the two; ``confirmed`` tells whether it reaches ``least_shared``.
    Null and empty texts have no paragraphs, and no documents give no rows;
    texts are read whole, however long; repeated rows are scanned each.
    """
    rows = paragraphs(documents).withColumn("tokens", words(F.col("paragraph"))).drop("paragraph")
    # Without any word or pair that speaks for a notice, a paragraph can only score like ordinary text.
    weights = model.families.coefficientMatrix.toArray()
    speaks = (weights[1:] > weights[0]).any(axis=0)
    rows = _with_grams(rows).filter(F.arrays_overlap("grams", F.array(*(F.lit(g) for g, s in zip(model.grams.vocabulary, speaks) if s))))
    scored = _with_margins(model.families.transform(model.grams.transform(rows)))
    scored = model.listed.transform(model.notice.transform(scored).filter("is_notice = 1"))
    by_score = F.transform(vector_to_array("rawPrediction"), lambda s, i: F.struct(s.alias("score"), i.alias("number")))
    best = F.array_max(F.filter(by_score, lambda x: x.number > 1)).number
    found = scored.select(
        "doc_id",
        "paragraph_no",
        F.array(*map(F.lit, model.names))[best].alias("likeliest"),
        "is_listed",
        vector_to_array("notice_odds")[1].alias("probability"),
        word_pairs(F.col("tokens")).alias("pairs"),
        F.array_join("tokens", " ").alias("said"),
    )
    listed = (F.col("is_listed") == 1) & _is_apart(F.col("likeliest"), F.col("said"))
    found = found.withColumn("family", F.when(listed, F.col("likeliest")).otherwise(UNKNOWN))
    templates = F.create_map(
        *(
            part
            for name in model.names[2:]
            for part in (
                F.lit(name),
                F.array(*(F.array(*(F.lit(" ".join(p)) for p in _pairs(n))) for family, n in NOTICES if family == name)),
            )
        )
    )
    shared = F.array_max(
        F.transform(
            templates[F.col("family")],
            lambda t: F.size(F.array_intersect("pairs", t)) / F.greatest(F.least(F.size(F.array_distinct("pairs")), F.size(F.array_distinct(t))), F.lit(1)),
        )
    )
    found = found.withColumn("shared", F.coalesce(shared, F.lit(0.0)))
    return found.select("doc_id", "paragraph_no", "family", "probability", "shared", (F.col("shared") >= least_shared).alias("confirmed"))
