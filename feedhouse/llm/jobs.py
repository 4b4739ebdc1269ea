"""Corpus jobs over the tables of one folder: ``(spark, folder) -> DataFrame``.

Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR
names; the operators behind the jobs take paths.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm import (decontaminate, near_fingerprints, near_lines, near_sets, pieces, quality_model, quality_rules,
                           repeated_passages, sharding, shared_suffixes, token_counts)
from feedhouse.session import send_small_batches


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    send_small_batches(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 16 shuffled shards whose row counts differ by one at most."""
    return sharding.shard_documents(read(spark, folder, "documents"))


def remove_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Take out of each document the 50-byte passages that an earlier one holds."""
    return shared_suffixes.remove_shared_passages(read(spark, folder, "documents"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The best two segmentations of each text into vocabulary pieces, with their costs."""
    encoded = pieces.encode_pieces(read(spark, folder, "documents").select("doc_id", "text"),
                                   tokenizer_file("piece_bpe_32k.model"), n_best=2)
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "other_piece_ids",
                          "piece_costs", "round_trip")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage similar to a benchmark item, with its place."""
    return decontaminate.benchmark_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without lines that repeat an earlier line, one changed word allowed."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return near_lines.drop_repeated_lines(docs).select("doc_id", "n_removed_lines", "text")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Take out of each document the 35-word passages that stand anywhere else too."""
    cleaned = repeated_passages.remove_repeated_passages(read(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed",
                          F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with the model learned from labelled pairs."""
    return quality_model.score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the word-based public tokenizer."""
    return token_counts.document_tokens(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its lines."""
    return quality_rules.apply_quality_rules(read(spark, folder, "documents"))


def group_near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    return near_fingerprints.near_groups(read(spark, folder, "documents"))


def group_similar_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their four-word shingles."""
    return near_sets.set_groups(read(spark, folder, "documents"))
