"""Plan shape: history work stays in JVM operators and is partitioned by key."""

from __future__ import annotations
from ledgerwatch.operators.views import register_views, transaction_risk_features
from ledgerwatch.sources.tables import read_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_view_plan_prunes_and_pushes_filters(spark, small_tables):
    t = read_tables(spark, small_tables)
    view = transaction_risk_features(t["bank_transactions"], t["accounts"], t["customers"],
                                     t["merchants"])
    plan = _plan(view)
    assert "EvalPython" not in plan and "SinglePartition" not in plan
    assert "PushedFilters: [IsNotNull(transaction_ts)" in plan
    # Besides the rows themselves, only their totals per chunk of time read the transactions.
    assert plan.count("bank_transactions.parquet") <= 2


def test_registering_views_runs_no_job(spark, small_tables):
    tracker = spark.sparkContext.statusTracker()
    tables = read_tables(spark, small_tables)
    spark.sparkContext.setJobGroup("registering views", "")
    try:
        register_views(spark, tables)
        assert list(tracker.getJobIdsForGroup("registering views")) == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
