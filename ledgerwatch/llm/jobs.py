"""Named corpus jobs: each takes the session and a folder of tables and covers every document in it."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import (
    infilling, languages, line_quality, merkle, pieces, repeated_text, secret_scan, sharding, simhash, source_mixing,
    token_counts, toxicity, vector_clusters,
)
from ledgerwatch.llm.common import read_documents, stored

# The largest source is held to a fifth of the mixture, and a small curated one is
# raised to a tenth; all others keep their proportions.
SOURCE_WEIGHTS = {"src0": 0.2, "src1": 0.1}
SHARDS = 40


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remainder(divisor: int) -> Column:
    """A document's part in a split by id; a null id is in part 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(0))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of documents, shuffled, in which sources have their target weights."""
    return source_mixing.mix_sources(read_documents(spark, tables_dir), SOURCE_WEIGHTS)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its near-duplicate group."""
    return simhash.near_duplicate_groups(read_documents(spark, tables_dir)).select("doc_id", "fingerprint", "component_id")


def encoded_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's vocabulary pieces, and whether decoding them restores the text."""
    vocabulary = pieces.read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return pieces.encode_pieces(read_documents(spark, tables_dir).select("doc_id", "text"), vocabulary).drop("text")


def counted_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's bytes and tokens, and whether it exceeds the context length."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json")).drop("text")


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's Merkle fingerprint, compared with an edited form's and the next document's."""
    return merkle.fingerprint_edits(read_documents(spark, tables_dir))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's main language, by a model learned from three quarters of the documents."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text", "lang")
    held_out = remainder(4) == 2
    model = languages.learn_languages(docs.where(~held_out))
    return languages.identify_languages(docs.drop("lang"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages", "shares")


def toxicity_model(docs: DataFrame, spark: SparkSession, tables_dir: str) -> tuple[np.ndarray, float]:
    """The toxicity model learned from two thirds of the labels."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return toxicity.train(*toxicity.training_sample(docs, labels.where(remainder(3) != 1)))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of being toxic."""
    docs = read_documents(spark, tables_dir)
    scored = docs.select("doc_id", toxicity.score_column(docs, toxicity_model(docs, spark, tables_dir)).alias("score"))
    return scored.select("doc_id", (remainder(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    return repeated_text.remaining_digest(repeated_text.with_ranges(read_documents(spark, tables_dir).select("doc_id", "text")))


def shard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard and slot in a uniform shuffle whose shards differ by one row at most."""
    text = F.coalesce("text", F.lit(""))
    rows = read_documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shuffle_into_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality measures and verdict after cleaning it line by line."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return line_quality.clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "kept_share")


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's cluster and distance, with the totals and a digest of its cluster."""
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    found, centroids = vector_clusters.cluster_vectors(vectors)
    found = stored(found, "clustered-vectors")
    # One row for each centroid, however many vectors there are.
    totals = {row.cluster: int(row.total) for row in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    clusters = spark.createDataFrame(
        [(cluster, total, sum(totals.values()), hashlib.sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest())
         for cluster, total in totals.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.withColumnRenamed("id", "vec_id").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document was cut for infilling, with digests of the result and of the text restored from it."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return infilling.rotate_texts(docs).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("rotated", 256).alias("output_sha256"),
        F.sha2(infilling.restored(), 256).alias("restored_sha256"))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    found = secret_scan.find_secrets(read_documents(spark, tables_dir).select("doc_id", "text"))
    spans = F.col("secrets")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in secret_scan.KNOWN_KINDS]
    known = F.filter(spans, lambda s: s["kind"].isin(*secret_scan.KNOWN_KINDS))
    return found.select("doc_id", *counts, F.sha2(secret_scan.listed(known), 256).alias("base_sha256"),
                        secret_scan.listed(spans).alias("spans"))
