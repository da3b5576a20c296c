"""Prepare a training corpus from `documents`: filter, deduplicate, mix, and encode.

Each stage takes the documents that its predecessor kept and returns those it
keeps, with the same columns; the last returns them encoded. `run` applies the
stages to the table `documents` and writes every result to the session's shared
folder before the next stage reads it.

Defined cases, in every stage: NULL texts count as empty ones, which are kept like
others; very long texts are read whole; rows that repeat an id are documents of
their own; of equal or nearly equal texts, the one with the smallest id stays, and
NULL sorts last; an empty table gives an empty one. Other columns pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavespark.llm import bpe, exact_dedup, jobs, mixing, simhash_dedup, toxicity
from wavespark.sources.workspace import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    rows = docs.select(F.struct("*").alias("row"), toxicity.score(jobs.toxicity_model(docs, sf_dir), F.col("text")).alias("score"))
    return rows.where(F.col("score") < jobs.TOXIC_FROM).select("row.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as many times as the mix of sources takes it."""
    return mixing.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source, n_tokens and ids (little-endian unsigned 32-bit) of each document of the mix."""
    pairs = bpe.BytePairs(spark, os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE))
    tokens = docs.select("doc_id", "source", pairs.encode(F.col("text")).alias("ids"))
    return tokens.select("doc_id", "source", bpe.token_count(F.col("ids")).alias("n_tokens"), "ids")


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_exact_duplicates", drop_exact_duplicates),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus made from the folder's documents."""
    docs = jobs.documents(spark, sf_dir)
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
