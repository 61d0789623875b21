"""Vocabulary checks: expected categories against the labels a table uses.

Observed labels are reduced to their distinct values by Spark first, so the
Python scorer only ever sees each label once.  The expected list is a small
rule-derived vocabulary whose size is checked before it is shipped to the
executors; scoring runs in Arrow batches (`mapInPandas`), each batch keeps only
its best candidate per expected label, and a final grouped minimum picks the
overall winner.  No pairs table is ever materialised.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardqc.functions import similarity
from wardqc.functions.similarity import best_matches

# The scorer is shipped to the Python workers with the task, so executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(similarity)

SIMILAR_THRESHOLD = 90

PRESENCE_SCHEMA = "location_category string, present boolean, rows bigint"
SCORES_SCHEMA = "expected string, closest string, score int"
COVERAGE_SCHEMA = "category string, status string, closest string, score int"


def category_presence(df: DataFrame, column: str, expected: list[str], name: str | None = None) -> DataFrame:
    """Per expected value: whether any row has exactly that value, and how many.

    One aggregation pass with a conditional count per expected value.
    """
    c = F.col(column)
    row = df.agg(*[F.count_if(c == F.lit(e)).alias(f"__e{i}") for i, e in enumerate(expected)])
    cells = F.array(*[
        F.struct(F.lit(e).alias(name or column), (F.col(f"__e{i}") > 0).alias("present"),
                 F.col(f"__e{i}").cast("bigint").alias("rows"))
        for i, e in enumerate(expected)
    ])
    return row.select(F.inline(cells))


def observed_labels(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null labels of a column, lower-cased, untrimmed."""
    return df.select(F.lower(F.col(column)).alias("label")).where(F.col("label").isNotNull()).distinct()


def expected_list(values: list[str]) -> list[str]:
    return sorted({v for v in values if v is not None})


def closest_category(spark: SparkSession, expected: list[str], labels: DataFrame) -> DataFrame:
    """Per expected label: the best-scoring observed label and its 0-100 score.

    Ties go to the alphabetically first label; with no labels, closest and
    score are NULL.
    """
    exp = expected_list(expected)

    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[str, tuple[str, int]] = {}
        for pdf in batches:
            cands = [x for x in pdf["label"].tolist() if x is not None]
            for e, c, s in best_matches(exp, cands):
                prev = best.get(e)
                if prev is None or s > prev[1] or (s == prev[1] and c < prev[0]):
                    best[e] = (c, s)
        rows = [(e, c, s) for e, (c, s) in best.items()]
        yield pd.DataFrame(rows, columns=["expected", "closest", "score"]).astype({"score": "int32"})

    partial = labels.select("label").mapInPandas(score_batches, SCORES_SCHEMA)
    best = partial.groupBy("expected").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), F.col("closest").alias("closest"))).alias("b")
    ).select("expected", F.col("b.closest").alias("closest"), (-F.col("b.neg")).cast("int").alias("score"))
    keys = spark.createDataFrame([(e,) for e in exp], "expected string")
    return keys.join(best, "expected", "left")


def category_coverage(spark: SparkSession, df: DataFrame, column: str, expected: list[str],
                      threshold: int = SIMILAR_THRESHOLD) -> DataFrame:
    """Classifies each expected category as present, similar or missing.

    Observed labels are lower-cased; expected ones are compared as given.  An
    exact hit is `present` (closest is itself, score 100); otherwise a best
    score of at least `threshold` over all observed labels is `similar`.
    """
    labels = observed_labels(df, column)
    scores = closest_category(spark, expected, labels)
    hits = labels.select(F.col("label").alias("expected"), F.lit(True).alias("hit"))
    joined = scores.join(hits, "expected", "left")
    present = F.coalesce(F.col("hit"), F.lit(False))
    return joined.select(
        F.col("expected").alias("category"),
        F.when(present, "present").when(F.col("score") >= threshold, "similar").otherwise("missing").alias("status"),
        F.when(present, F.col("expected")).otherwise(F.col("closest")).alias("closest"),
        F.when(present, F.lit(100)).otherwise(F.col("score")).cast("int").alias("score"),
    )
