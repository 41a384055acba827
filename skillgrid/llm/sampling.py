"""Bounded samples of documents to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_texts(documents: DataFrame, rows: int, characters: int, anywhere: bool = False) -> list[str]:
    """At most ``rows`` texts, chosen by a hash of their ids and cut to ``characters``.

    With ``anywhere``, the hash also chooses where in the text the stretch begins.

    Ids are chosen first, so no more than the sample's texts ever travel.
    Blank texts and rows without an id are left out.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    ids = documents.select("doc_id").filter(F.col("doc_id").isNotNull()).distinct().orderBy(*order).limit(rows)
    begins = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - characters, F.lit(0)) + 1) if anywhere else F.lit(0)
    chosen = (
        documents.select("doc_id", F.substring("text", (begins + 1).cast("int"), F.lit(characters)).alias("text"))
        .join(F.broadcast(ids), "doc_id")
        .filter(F.length(F.trim("text")) > 0)
        .limit(rows)
        .collect()
    )
    return [r["text"] for r in sorted(chosen, key=lambda r: (r["doc_id"], r["text"]))]
