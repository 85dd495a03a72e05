"""Mixing sources, sharding, and the pipeline as a whole."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerwatch.llm import sharding, source_mixing


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows: two sources, one of them with no text, and a column named like a result.
    return spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 100 > 0, F.lit("ten chars.")).alias("text"),
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, "rare").alias("source"), F.lit("x").alias("shard"))


def test_poisson_numbers():
    for mean in (0.0, 0.3, 5.0):
        steps = source_mixing.distribution(mean)
        chances = np.diff(steps, prepend=0)
        assert steps[-1] == pytest.approx(1) and (np.arange(len(steps)) * chances).sum() == pytest.approx(mean)


def test_sources_reach_their_weights(rows):
    mixed = source_mixing.mix_sources(rows, {"hot": 0.1, "rare": 0.6, "absent": 0.0}, epochs=30)
    assert mixed.columns == rows.columns
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    total = sum(counts.values())
    assert total == pytest.approx(180_000, rel=0.02)
    assert counts["hot"] / total == pytest.approx(0.1, abs=0.01) and counts["rare"] / total == pytest.approx(0.6, abs=0.01)
    order = [r.doc_id for r in mixed.limit(2000).collect()]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.1
    assert source_mixing.mix_sources(rows.limit(0), {"hot": 0.1}).count() == 0
    with pytest.raises(ValueError):
        source_mixing.mix_sources(rows, {"hot": 1.5})


def test_hypergeometric_numbers(spark):
    u = source_mixing.uniform(3, F.col("id"))
    drawn = spark.range(40000).select(sharding.hypergeometric(F.lit(30), F.lit(70), F.lit(20), u).alias("k"))
    mean, spread = drawn.agg(F.avg("k"), F.var_pop("k")).first()
    assert mean == pytest.approx(6, abs=0.05) and spread == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.05)
    edge = spark.range(10).select(sharding.hypergeometric(F.lit(5), F.lit(0), F.lit(3), u).alias("k"))
    assert {r.k for r in edge.collect()} == {3}


def test_shards_are_exact_and_uniform(rows):
    placed = sharding.shuffle_into_shards(rows, 7).toPandas()
    sizes = placed.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert len(placed) == 6000 and placed.doc_id.nunique() == 6000
    assert sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["count"] - 1).all() and (sizes["nunique"] == sizes["count"]).all()
    table = np.histogram2d(placed.doc_id, placed["shard"], [20, 7])[0]
    assert ((table - table.mean()) ** 2 / table.mean()).sum() < 2 * table.size
    assert sharding.shuffle_into_shards(rows.limit(0)).count() == 0


def test_sharding_repeated_rows_and_nulls(spark):
    frame = spark.createDataFrame([(1, None), (1, None), (None, "a"), (None, None)], "doc_id long, row_key string")
    placed = sharding.shuffle_into_shards(frame, 3)
    assert placed.columns == ["doc_id", "row_key", "shard", "slot"] and placed.count() == 4


def test_pipeline_stages(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_tables)
        assert after.columns == columns, name
        if name != "source mixing":
            assert 0 < after.count() <= docs.count()
        docs = after
    encoded = corpus_pipeline.run(spark, small_tables)
    assert encoded.count() > 100 and encoded.where("not restored").count() == 0
