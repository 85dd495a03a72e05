"""Isolation forest behaviour, CSV exchange round trips and typed ingest."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from ledgerwatch.operators.scoring import final_score, score_transactions
from ledgerwatch.plans import pipeline
from ledgerwatch.settings import MODEL_FEATURES


def _matrix(spark, n=600, outliers=6, seed=3):
    """Made-up feature rows: a Gaussian cloud plus a few far-away points."""
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 1, size=(n, len(MODEL_FEATURES)))
    x[:outliers] += 12
    rows = [(i, *map(float, r)) for i, r in enumerate(x)]
    schema = "transaction_id long, " + ", ".join(f"{c} double" for c in MODEL_FEATURES)
    return spark.createDataFrame(rows, schema)


def test_final_score_lifts_but_never_lowers(spark):
    rows = [(62.0, 78.54, True), (80.0, 63.46, True), (65.0, 38.0, True), (50.0, None, True),
            (30.0, 90.0, False)]
    df = spark.createDataFrame(rows, "rule double, anomaly double, available boolean")
    got = [r[0] for r in df.select(final_score(F.col("rule"), F.col("anomaly"), F.col("available"))).collect()]
    assert got == [71.92, 80.0, 65.0, 50.0, 30.0]


def test_ingest_adds_missing_columns_with_defaults(spark, small_tables):
    src = tempfile.mkdtemp(prefix="ingest-src-")
    for name in ("customers", "accounts", "merchants", "fraud_alerts", "case_reviews"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").write.parquet(f"{src}/{name}.parquet")
    spark.read.parquet(f"{small_tables}/bank_transactions.parquet").drop(
        "is_card_present", "currency_code").write.parquet(f"{src}/bank_transactions.parquet")
    out = tempfile.mkdtemp(prefix="ingest-out-")
    counts = {r.table_name: r.record_count for r in pipeline.ingest_banking_tables(spark, src, out).collect()}
    raw = spark.read.parquet(f"{small_tables}/bank_transactions.parquet").count()
    assert counts["bank_transactions"] == raw
    loaded = spark.read.parquet(f"{out}/bank_transactions.parquet")
    assert loaded.filter(~F.col("is_card_present") | (F.col("currency_code") != "USD")).count() == 0
    again = pipeline.ingest_banking_tables(spark, src, out).collect()
    assert {r.table_name: r.record_count for r in again} == counts


def test_scoring_run_writes_every_stage(spark, small_tables):
    out = tempfile.mkdtemp(prefix="run-")
    summary = {r.stage: r.row_count for r in pipeline.run_scoring(spark, small_tables, out, use_model=False).collect()}
    assert len(set(summary.values())) == 1 and set(summary) == {"clean", "features", "scored"}
    high = spark.read.parquet(f"{out}/high_risk")
    assert high.filter(~F.col("risk_band").isin("Critical", "High")).count() == 0
    rerun = {r.stage: r.row_count for r in pipeline.run_scoring(spark, small_tables, out, use_model=False).collect()}
    assert rerun == summary
