"""Text quality scored by compression.

Two zstandard dictionaries are built, one from texts labelled good and one
from texts labelled bad.  A text resembles the class whose dictionary
compresses it better, so the difference of the two compressed sizes, divided
by their sum, separates the classes.  Labelled texts that are in neither
dictionary then calibrate that difference, together with the compression
ratio, to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 4096
LEVEL = 3


@dataclass
class QualityModel:
    """Two dictionaries and the calibration; small enough to travel with the tasks."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = ()
    share_good: float = 0.5
    _compressors: list = field(default_factory=list, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_compressors": []}

    def _sizes(self, text: str | None) -> tuple[int, int, int]:
        """Compressed bytes under the good and the bad dictionary, and plain bytes.

        The text is compressed in pieces, so the dictionaries count for all of
        a long text and not only for its beginning.
        """
        if not self._compressors:
            for raw in (self.good, self.bad):
                words = zstandard.ZstdCompressionDict(raw)
                words.precompute_compress(level=LEVEL)
                self._compressors.append(
                    zstandard.ZstdCompressor(
                        dict_data=words, level=LEVEL, write_content_size=False, write_dict_id=False
                    )
                )
        raw = (text or "").encode("utf-8", "replace")
        pieces = [raw[i : i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]
        good, bad = (sum(len(c.compress(piece)) for piece in pieces) for c in self._compressors)
        return good, bad, len(raw)

    def features(self, texts) -> np.ndarray:
        good, bad, plain = np.array([self._sizes(t) for t in texts], dtype=float).reshape(-1, 3).T
        difference = 10 * (bad - good) / (bad + good + 1)
        ratio = np.log((good + 8) / (plain + 8))
        return np.column_stack([np.ones(len(plain)), difference, ratio, ratio**2, difference * ratio])

    def score(self, texts) -> np.ndarray:
        if not self.weights:
            return np.full(len(texts), self.share_good)
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ np.array(self.weights), -500, 500)))


def _dictionary(texts: list[str], size: int) -> bytes:
    samples = [
        raw[i : i + PIECE_BYTES // 2]
        for raw in (t.encode("utf-8", "replace") for t in texts)
        for i in range(0, len(raw), PIECE_BYTES // 2)
    ]
    try:
        return zstandard.train_dictionary(size, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves as dictionary
        return b"".join(samples)[-size:]


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Newton's method on the log loss with a small ridge term."""
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -500, 500)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        step = np.linalg.solve(curvature, x.T @ (y - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def train(
    documents: DataFrame,
    labels: DataFrame,
    texts_per_class: int = 3000,
    characters_per_text: int = 20_000,
    dictionary_bytes: int = 112_640,
) -> QualityModel:
    """Fit the model on a bounded random sample of labelled documents.

    ``labels`` has (doc_id, quality); other values than 0 and 1 are ignored.
    At most ``texts_per_class`` texts of each label, cut to
    ``characters_per_text``, reach the driver.  Half of them build the
    dictionaries, the others calibrate.  With fewer than two texts of either
    label there is nothing to compare: every score is then the share of good
    labels, or 0.5 without labels.
    """
    known = labels.select("doc_id", "quality").filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    share = counts.get(1, 0) / sum(counts.values()) if counts else 0.5
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [known.filter(F.col("quality") == q).orderBy(*order).limit(texts_per_class) for q in (0, 1)]
    sample = (
        documents.select("doc_id", F.substring("text", 1, characters_per_text).alias("text"))
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
        .filter(F.length("text") > 0)
        .orderBy(*order)
        .limit(2 * texts_per_class)
        .collect()
    )
    texts = {q: [r["text"] for r in sample if r["quality"] == q] for q in (0, 1)}
    if min(map(len, texts.values())) < 2:
        return QualityModel(b"", b"", (), share)
    model = QualityModel(*(_dictionary(texts[q][::2], dictionary_bytes) for q in (1, 0)), (), share)
    held = texts[1][1::2] + texts[0][1::2]
    truth = np.repeat([1.0, 0.0], [len(texts[1][1::2]), len(texts[0][1::2])])
    weights = _fit_logistic(model.features(held), truth)
    # The sample holds the classes in other proportions than the labels do.
    weights[0] += np.log(counts[1] / counts[0]) - np.log(truth.sum() / (len(truth) - truth.sum()))
    model.weights = tuple(weights)
    return model


def quality_score(model: QualityModel, text: Column) -> Column:
    """The probability that a text is good, from the whole text; null counts as empty."""
    spread = model

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(spread.score(texts.tolist()))

    return score(text)


def learnable(doc_id: Column) -> Column:
    """True for the four fifths of the labels to learn from; the others stay for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0


def score_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Every document's quality score, whether its label was held out, and the decision.

    A missing ``doc_id`` counts as held out.  Repeated rows are scored each.
    """
    model = train(documents, labels.filter(learnable(F.col("doc_id"))))
    scored = documents.select(
        "doc_id",
        (~F.coalesce(learnable(F.col("doc_id")), F.lit(False))).alias("held_out"),
        quality_score(model, F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
