"""From raw documents to a tokenized training corpus.

Five stages run one after another; each is written as Parquet and read again
by the next, so a lost machine costs part of one stage.  All but the last
return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardqc.llm import language_id, quality
from wardqc.llm.benchmark_leaks import benchmark_leaks
from wardqc.llm.common import materialize
from wardqc.llm.jobs import read_table, tokenizer_file
from wardqc.llm.near_duplicates import near_duplicates
from wardqc.llm.piece_codec import encode_texts

#: The lowest grade that is good enough, the least chance of it, and the least probability of the predicted language, that keep a document.
ACCEPTABLE, GOOD, CERTAIN = 1, 0.5, 0.5


def free_name(docs: DataFrame, name: str) -> str:
    """A column name that the table does not have."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def numbered(docs: DataFrame, row: str) -> DataFrame:
    """The documents with a number for each row, written down so that it stays the same."""
    return materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are unlikely to reach an acceptable quality grade; without any rating all stay."""
    model = quality.train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    if not len(model.thresholds):
        return docs
    return docs.where(quality.grade_column(docs, model, at_least=ACCEPTABLE)["tail"] >= GOOD)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language stays in doubt; without any known language all stay."""
    model = language_id.train(read_table(spark, sf_dir, "documents"))
    if not model.languages:
        return docs
    return docs.where(language_id.language_column(docs, model)["score"] >= CERTAIN)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    row = free_name(docs, "row")
    rows = numbered(docs, row)
    groups = near_duplicates(rows, id_col=row, shingle=4, max_bits=4)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(row))
    return rows.join(first, row, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    row = free_name(docs, "row")
    rows = numbered(docs, row)
    leaks = benchmark_leaks(rows, read_table(spark, sf_dir, "benchmark"), id_col=row)
    return rows.join(leaks.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids of each document."""
    return encode_texts(docs, tokenizer_file("piece_bpe_32k.model"), pieces_col=free_name(docs, "pieces"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
