"""Grade documents with an ordinal (cumulative-link) regression on hashed text.

One linear score over hashed words and word parts is shared by all grades, and
ordered thresholds cut it: P(grade <= j) = sigmoid(threshold_j - score).  The
model gives an expected grade and the probability of reaching a wanted grade.

A few telling words decide whether a long text is toxic.  So a bucket learns at
the rate at which it tells grades apart, and buckets that do not are left out.
Otherwise the many rare words of a long text outweigh them.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrec.llm.text import WordHasher, utf8

#: log2 of the number of hashed weights.
WEIGHT_BITS = 20
#: Bytes of a word part.
PART_BYTES = 6
#: Standard errors by which a bucket must be tied to a grade to count.
LEAST_ASSOCIATION = 2.9
_BASE = np.uint32(0x9E3779B1)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def features(hasher: WordHasher, text) -> np.ndarray:
    """Buckets of a text's words and word parts, repeats included."""
    raw = utf8(text)
    data = np.frombuffer(raw, np.uint8).astype(np.uint32)
    parts = np.zeros(max(len(data) - PART_BYTES + 1, 0), np.uint32)
    for i in range(PART_BYTES if len(parts) else 0):
        parts *= _BASE
        parts += data[i:i + len(parts)]
    parts ^= parts >> np.uint32(15)
    parts *= _BASE
    words = hasher.words(raw) >> np.uint64(64 - WEIGHT_BITS)
    return np.concatenate((parts >> np.uint32(32 - WEIGHT_BITS), words.astype(np.uint32))).view(np.int32)


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def at_most(self, scores: np.ndarray) -> np.ndarray:
        """P(grade <= j) per score and threshold."""
        return _sigmoid(self.thresholds[None, :] - scores[:, None])

    def scores(self, texts) -> np.ndarray:
        """Sum of the weights of each text's distinct buckets."""
        hasher, telling = WordHasher(fold=True), self.weights != 0
        found = (features(hasher, text) for text in texts)
        return np.array([self.weights[np.unique(own[telling[own]])].sum() for own in found])


def _associations(buckets: list[np.ndarray], grades: np.ndarray) -> np.ndarray:
    """How clearly each bucket tells lower from higher grades, at the threshold where it does so best.

    This is the root of the likelihood ratio against independence, which also
    holds for buckets seen a few times only, less :data:`LEAST_ASSOCIATION`, or 0.
    """
    def weighed(counts):
        return counts * np.log(np.maximum(counts, 1))

    held = np.zeros((int(grades.max()) + 1, 1 << WEIGHT_BITS))
    for grade, own in zip(grades, buckets):
        held[grade, own] += 1
    rows, having, best = np.bincount(grades), held.sum(axis=0), np.zeros(1 << WEIGHT_BITS)
    n = len(grades)
    for cut in range(1, len(held)):
        below, low = rows[:cut].sum(), held[:cut].sum(axis=0)
        cells = weighed(low) + weighed(below - low) + weighed(having - low) + weighed(n - below - having + low)
        margins = weighed(having) + weighed(n - having) + weighed(below) + weighed(n - below) - weighed(n)
        best = np.maximum(best, cells - margins)
    return np.maximum(np.sqrt(2 * best) - LEAST_ASSOCIATION, 0)


def _fit(buckets: list[np.ndarray], grades: np.ndarray, steps: int, batch: int, rate: float) -> GradeModel:
    """AdaGrad on the ordinal likelihood; a row's gradient by score is 1 - F(upper) - F(lower)."""
    association = _associations(buckets, grades)
    telling = np.flatnonzero(association)
    place = np.cumsum(association > 0) - 1
    buckets, rates = [place[own[association[own] > 0]] for own in buckets], rate * association[telling]
    top = int(grades.max())
    share = np.cumsum(np.bincount(grades, minlength=top + 1))[:-1] / len(grades)
    model = GradeModel(np.zeros(len(telling)), np.log((share + 1e-3) / (1 - share + 1e-3)))
    squares, bend, order = np.full(len(telling), 1e-3), np.full(top, 1.0), np.random.default_rng(3)
    for _ in range(-(-steps * batch // len(grades))):
        rows = order.permutation(len(grades))
        for i in range(0, len(rows), batch):
            part = rows[i:i + batch]
            sizes = np.array([len(buckets[r]) for r in part])
            at, row, y = np.concatenate([buckets[r] for r in part]), np.repeat(np.arange(len(part)), sizes), grades[part]
            scores = np.bincount(row, model.weights[at], len(part))
            below = np.pad(model.at_most(scores), ((0, 0), (1, 1)), constant_values=(0, 1))
            below[:, 0] = 0
            upper, lower = below[np.arange(len(y)), y + 1], below[np.arange(len(y)), y]
            slope = (1 - upper - lower) / len(part)
            step = np.bincount(at, slope[row], len(squares))
            squares += step * step
            model.weights -= rates * step / np.sqrt(squares)
            odds = np.maximum(upper - lower, 1e-9) * len(part)
            pull = np.zeros(top)
            np.add.at(pull, np.minimum(y, top - 1), np.where(y < top, -upper * (1 - upper) / odds, 0))
            np.add.at(pull, np.maximum(y - 1, 0), np.where(y > 0, lower * (1 - lower) / odds, 0))
            bend += pull * pull
            model.thresholds = np.maximum.accumulate(model.thresholds - 0.5 * pull / np.sqrt(bend))
    weights = np.zeros(1 << WEIGHT_BITS)
    weights[telling] = model.weights
    return GradeModel(weights, model.thresholds)


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher = WordHasher(fold=True)
    for batch in batches:
        yield pd.DataFrame({"grade": batch["grade"],
                            "buckets": [np.unique(features(hasher, t)).tobytes() for t in batch["text"]]})


def fit_grades(documents: DataFrame, ratings: DataFrame, most_rows: int = 8000, steps: int = 1500,
               batch: int = 64, rate: float = 0.03) -> GradeModel | None:
    """Fit the grade model on documents rated in ``ratings`` (``doc_id``, ``grade`` from 0).

    At most ``most_rows`` rated documents are used, chosen by a hash of their
    id, so reruns agree.  They are the only rows that reach the driver, as
    hashed buckets.  Rows without a grade are left out.  ``steps`` batches of
    ``batch`` rows are learned from, whatever their number.  Returns None if no
    two grades remain.
    """
    chosen = (ratings.where("grade is not null").select("doc_id", F.col("grade").cast("int"))
              .orderBy(F.xxhash64(F.lit(7), "doc_id"), "doc_id", "grade").limit(most_rows))
    # at most most_rows ids are broadcast, so no text is shuffled
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInPandas(_hashed, "grade int, buckets binary").toArrow().to_pandas())
    if rows["grade"].nunique() < 2:
        return None
    rows = rows.sort_values(["grade", "buckets"])
    return _fit([np.frombuffer(b, np.int32) for b in rows["buckets"]], rows["grade"].to_numpy(), steps, batch, rate)


def grade_documents(documents: DataFrame, model: GradeModel | None, wanted: int) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, the chance of grade ``wanted`` or better.

    Keeps all rows and other columns, and replaces columns of these two names.
    Missing and empty texts are graded by the thresholds alone.  Without a
    model (too few ratings) both values are null.
    """
    kept = documents.drop("expected_grade", "tail_probability")
    if model is None:
        return kept.withColumns({c: F.lit(None).cast("double") for c in ("expected_grade", "tail_probability")})
    shared = documents.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))

    @F.pandas_udf("expected_grade double, tail_probability double")
    def grade(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted = GradeModel(*shared.value)
        for part in texts:
            above = 1 - fitted.at_most(fitted.scores(part))
            yield pd.DataFrame({"expected_grade": above.sum(axis=1), "tail_probability": above[:, wanted - 1]})

    return kept.select(F.struct("*").alias("row"), grade("text").alias("grade")).select("row.*", "grade.*")


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Grades of labelled documents: 0 toxic, 1 of low quality, 2 good.

    A label missing in either column makes the row unusable, unless the other
    already decides it.
    """
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
                         .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2).alias("grade"))
