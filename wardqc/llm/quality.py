"""Text quality by ordinal regression on graded ratings.

A cumulative-link model has one weight for each hashed feature of the text,
shared by all grades, and one threshold between each two grades.  It gives the
expected grade and the probability of reaching a chosen grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardqc.llm.common import training_sample

#: Hash buckets of each of the two kinds of character runs; one more feature tells repeated words.
BUCKETS = 1024
#: Labelled texts of each grade that training uses at most (twice as many in the worst case).
PER_GRADE = 2000


def character_classes() -> np.ndarray:
    """For each byte: a, A or 0 for letters and digits, a blank for white space, signs as they are."""
    kind = np.arange(256, dtype=np.uint8)
    kind[ord("a") : ord("z") + 1] = kind[128:] = ord("a")
    kind[ord("A") : ord("Z") + 1] = ord("A")
    kind[ord("0") : ord("9") + 1] = ord("0")
    kind[[9, 10, 11, 12, 13]] = ord(" ")
    return kind


CLASSES = character_classes()


def features(text: str | None) -> np.ndarray:
    """Root frequencies of hashed four-byte runs, of runs of character classes, and of words that repeat the last one."""
    found = np.zeros(2 * BUCKETS + 1, np.float32)
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if len(data) < 4:
        return found
    for k, codes in enumerate((data, CLASSES[data])):
        runs = np.lib.stride_tricks.sliding_window_view(codes, 4)
        hashes = np.ascontiguousarray(runs).view("<u4")[:, 0] * np.uint32(2654435761) >> np.uint32(22)
        found[k * BUCKETS : (k + 1) * BUCKETS] = np.bincount(hashes, minlength=BUCKETS) / len(hashes)
    words = text.split()
    found[-1] = sum(a == b for a, b in zip(words, words[1:], strict=False)) / max(1, len(words))
    return np.sqrt(found)


@dataclass
class GradeModel:
    """P(grade <= grades[k]) = logistic(thresholds[k] - weights . features)."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, x: np.ndarray) -> np.ndarray:
        """For each row the probabilities of reaching each grade; the first column is 1."""
        above = 1 / (1 + np.exp(self.thresholds - (x @ self.weights)[:, None]))
        return np.concatenate([np.ones((len(x), 1)), above], axis=1)


def fit(x: np.ndarray, grade: np.ndarray, weight: np.ndarray, steps: int = 200, rate: float = 0.05, ridge: float = 1e-5) -> GradeModel:
    """Maximum likelihood by gradient steps with per-parameter rates; thresholds stay in order."""
    grades, level = np.unique(grade, return_inverse=True)
    weight = weight / weight.sum()
    passed = np.cumsum(np.bincount(level, weight, len(grades)))[:-1].clip(1e-6, 1 - 1e-6)
    params = np.concatenate([np.zeros(x.shape[1]), np.log(passed / (1 - passed))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        w, cuts = params[: x.shape[1]], params[x.shape[1] :]
        below = 1 / (1 + np.exp((x @ w.astype(x.dtype))[:, None].astype(float) - np.concatenate([[-np.inf], cuts, [np.inf]])))
        row = np.arange(len(x))
        low, high = below[row, level], below[row, level + 1]
        chance = np.maximum(high - low, 1e-9)
        slope_low, slope_high = low * (1 - low) / chance * weight, high * (1 - high) / chance * weight
        by_cut = np.bincount(level, slope_low, len(grades))[1:] - np.bincount(level, slope_high, len(grades))[:-1]
        gradient = np.concatenate([(slope_high - slope_low).astype(x.dtype) @ x + ridge * w, by_cut])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        params = params - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        params[x.shape[1] :] = np.sort(params[x.shape[1] :])
    return GradeModel(grades, params[: x.shape[1]], params[x.shape[1] :])


def train(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "quality") -> GradeModel:
    """Fit the model on a bounded sample of rated texts (PER_GRADE for each grade)."""
    rated = training_sample(ratings.select(F.col(id_col).alias("rated_id"), F.col(grade_col).cast("double").alias("grade")), "grade", "rated_id", PER_GRADE)
    texts = docs.select(F.col(id_col).alias("rated_id"), F.col(text_col).cast("string").alias("text"))
    sample = texts.join(F.broadcast(rated), "rated_id").select("text", "grade", "weight")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = [features(t).tobytes() for t in batch.text]
            yield pd.DataFrame({"x": packed, "grade": batch.grade, "weight": batch.weight})

    rows = sample.mapInPandas(extract, "x binary, grade double, weight double").collect()
    if not rows:
        return GradeModel(np.zeros(1), np.zeros(2 * BUCKETS + 1), np.zeros(0))
    x = np.frombuffer(b"".join(r.x for r in rows), np.float32).reshape(len(rows), -1)
    return fit(x, np.array([r.grade for r in rows]), np.array([r.weight for r in rows]))


def grade_column(docs: DataFrame, model: GradeModel, text_col: str = "text", at_least: float | None = None) -> Column:
    """Struct of `expected_grade` and `tail`, the probability of a grade of at least `at_least` (default: the highest)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    wanted = len(model.grades) - 1 if at_least is None else int(np.searchsorted(model.grades, at_least))

    @F.pandas_udf("expected_grade double, tail double")
    def grade(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        steps = np.diff(m.grades, prepend=0)
        for part in texts:
            tails = np.concatenate([np.ones((0, len(m.grades)))] + [m.tails(features(t)[None]) for t in part])
            reached = tails[:, wanted] if wanted < len(m.grades) else np.zeros(len(tails))
            yield pd.DataFrame({"expected_grade": tails @ steps, "tail": reached})

    return grade(F.col(text_col).cast("string"))


def grade_documents(
    docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "quality", keep_from: float = 0.5,
    at_least: float | None = None,
) -> DataFrame:
    """Grades of every whole text: doc_id, expected_grade, tail (chance of a grade of `at_least`, or else the highest), selected.

    `selected` is true where the chance reaches `keep_from`.  Ratings with a
    null grade are ignored and repeated ones count again; without any rating
    every text has grade 0 and is selected.  Null and empty texts have no
    features and get the thresholds' own grade.  Rows are neither merged nor
    dropped.
    """
    model = train(docs, ratings, id_col, text_col, grade_col)
    graded = docs.select(F.col(id_col).alias("doc_id"), grade_column(docs, model, text_col, at_least).alias("g"))
    return graded.select("doc_id", "g.*").withColumn("selected", F.col("tail") >= keep_from)
