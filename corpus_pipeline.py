"""Prepares a corpus for training: filters, deduplicates, mixes and encodes documents.

``run`` applies all stages to the ``documents`` table. Each stage is written as
Parquet and read again before the next, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import jobs, pieces, repeated_text, simhash, source_mixing, toxicity
from ledgerwatch.llm.common import read_documents, stored


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(docs, spark, sf_dir))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that start earlier in the corpus."""
    return repeated_text.remove_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Copies of documents, shuffled, in which sources have their target weights."""
    return source_mixing.mix_sources(docs, jobs.SOURCE_WEIGHTS)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each copy's vocabulary pieces."""
    vocabulary = pieces.read_vocabulary(jobs.tokenizer_file("piece_bpe_32k.model"))
    return pieces.encode_pieces(docs.select("doc_id", "source", "lang", "text"), vocabulary).drop("text")


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_duplicates),
    ("repeated passages", without_repeats),
    ("source mixing", mixed),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
