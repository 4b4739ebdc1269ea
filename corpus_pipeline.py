"""From raw documents to encoded training text, stage by stage.

Each stage gets the documents that the one before kept, read back from Parquet, so a stage
can be run again by itself and no plan grows over the whole pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.decontaminate import drop_contaminated
from feedhouse.llm.jobs import read, tokenizer_file
from feedhouse.llm.near_fingerprints import keep_one_per_group
from feedhouse.llm.near_lines import drop_repeated_lines
from feedhouse.llm.pieces import encode_pieces
from feedhouse.llm.quality_model import keep_good
from feedhouse.session import run_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return keep_good(docs, read(spark, sf_dir, "labels"), read(spark, sf_dir, "documents"))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out repeated lines, and documents of which nothing is left."""
    cleaned = drop_repeated_lines(docs).filter((F.col("n_removed_lines") == 0) | (F.trim("text", F.lit(" \t\n\r")) != ""))
    return cleaned.withColumn("n_chars", F.when(F.col("n_removed_lines") == 0, F.col("n_chars"))
                              .otherwise(F.length("text"))).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the vocabulary pieces of each text."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), n_best=2)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_lines),
    ("near-duplicate documents", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of ``sf_dir``; intermediate results go to the shared folder."""
    docs, folder = read(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
