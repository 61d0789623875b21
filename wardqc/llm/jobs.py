"""Corpus jobs over a folder with one <table>.parquet per table; each covers its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardqc.llm.benchmark_leaks import benchmark_leaks
from wardqc.llm.centroid_clusters import centroid_clusters
from wardqc.llm.conversation_trie import conversation_trie
from wardqc.llm.embedding_duplicates import embedding_duplicates
from wardqc.llm.language_id import identify_languages
from wardqc.llm.near_duplicates import near_duplicates
from wardqc.llm.nearest_neighbours import nearest_neighbours
from wardqc.llm.piece_codec import decode_pieces, encode_texts
from wardqc.llm.quality import grade_documents
from wardqc.llm.text_likelihood import text_likelihoods
from wardqc.llm.token_counts import token_counts
from wardqc.llm.toxicity import score_toxicity
from wardqc.llm.url_filter import judge_urls


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and byte-pair tokens of every document."""
    return token_counts(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=4, max_bits=4)


def score_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under models of the training fold."""
    return text_likelihoods(read_table(spark, folder, "documents"))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(read_table(spark, folder, "pages"))


def grade_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document and whether it is selected."""
    return grade_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out fold."""
    return identify_languages(read_table(spark, folder, "documents"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and whether they decode to its very text."""
    model = tokenizer_file("piece_bpe_32k.model")
    coded = decode_pieces(encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), model), model)
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "pieces", F.size("pieces").cast("long").alias("n_pieces"), restored.alias("restored"))


def group_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of near copies of every embedding."""
    return embedding_duplicates(read_table(spark, folder, "embeddings"))


def build_conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """The turns that conversations share, as a prefix trie."""
    return conversation_trie(read_table(spark, folder, "conversations"))


def find_nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of eight centroids for every embedding."""
    return centroid_clusters(read_table(spark, folder, "embeddings"))
