"""Audits, profiles and exports on small tables whose answers are worked out by hand. All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerwatch.operators import quality
from ledgerwatch.plans import jobs, pipeline
from ledgerwatch.sources.tables import table_path
from tests.rows import account, customer, merchant, tables, txn


def messy(spark):
    """Two customers share an e-mail address; ids repeat, references dangle and codes are too long."""
    twin = list(customer(2, first="B" * 51, country="USA", kyc="Medium?"))
    twin[3] = "c1@example.com"
    return tables(
        spark, [customer(1), tuple(twin), customer(3, last=None)], [account(10, 1), account(11, 99), account(11, 2, status="open")],
        [merchant(5), merchant(6, name="")],
        [txn(1, 10, 0, 5, mid=5), txn(1, 10, 1, 5, mid=7), txn(2, 12, 2, -1), txn(3, 11, None, None), txn(4, 10, 3, 0)])


def test_constraint_violations(spark):
    found = {(r.table_name, r.column_name, r.rule): r.violation_count for r in quality.dq_constraints(messy(spark)).collect()}
    expected = {
        ("customers", "email", "unique"): 2, ("customers", "first_name", "max_length"): 1, ("customers", "country_code", "max_length"): 1,
        ("customers", "kyc_risk_rating", "allowed_values"): 1, ("customers", "last_name", "not_null"): 1,
        ("accounts", "customer_id", "foreign_key"): 1, ("accounts", "account_id", "unique"): 2, ("accounts", "account_number", "unique"): 2,
        ("accounts", "account_status", "allowed_values"): 1, ("bank_transactions", "transaction_id", "unique"): 2,
        ("bank_transactions", "account_id", "foreign_key"): 1, ("bank_transactions", "merchant_id", "foreign_key"): 1,
        ("bank_transactions", "amount", "range"): 2, ("bank_transactions", "amount", "not_null"): 1,
        ("bank_transactions", "transaction_ts", "not_null"): 1}
    assert {k: n for k, n in found.items() if n} == expected
    assert found["fraud_alerts", "risk_score", "range"] == 0 and ("customers", "phone_number", "not_null") not in found


def write_tables(frames, folder) -> str:
    for name, df in frames.items():
        df.write.parquet(table_path(str(folder), name))
    return str(folder)


def test_audit_counts_each_check(spark, tmp_path):
    source = write_tables(messy(spark), tmp_path / "in")
    found = {r.check_name: (r.issue_count, r.passed) for r in pipeline.data_quality_audit(spark, source, str(tmp_path / "out")).collect()}
    assert found["dq_duplicate_ids"] == (1, False) and found["dq_invalid_amounts"] == (3, False)
    assert found["dq_missing_timestamps"] == (1, False) and found["dq_orphan_cases"] == (0, True)
    assert spark.read.parquet(f"{tmp_path}/out/dq_duplicate_ids").count() == 1


def plain(spark):
    return tables(spark, [customer(1)], [account(10, 1)], [merchant(5)], [txn(i, 10, 60 * i, 10 * i, mid=5) for i in range(1, 6)])


def test_exported_reports(spark, tmp_path):
    source = write_tables(plain(spark), tmp_path / "in")
    found = {r.dataset: r.row_count for r in pipeline.export_report_tables(spark, source, str(tmp_path / "out")).collect()}
    assert found == {"executive_summary": 6, "high_risk_queue": 0, "customer_risk_summary": 1, "merchant_category_summary": 1,
                     "daily_risk_summary": 1, "feature_sample": 5, "clean_sample": 5}
    customers = spark.read.parquet(f"{tmp_path}/out/customer_risk_summary").first()
    assert (customers.customer_id, customers.transaction_count, customers.total_amount) == (1, 5, 150)
    written = {r.dataset: r.row_count for r in pipeline.export_dashboard_csv(spark, source, str(tmp_path / "csv")).collect()}
    assert written == {"clean": 5, "features": 5, "scored": 5, "high_risk": 0}
    assert len((spark.read.option("header", True).csv(f"{tmp_path}/csv/clean")).collect()) == 5


def test_approximate_profiles(spark, tmp_path):
    source = write_tables(plain(spark), tmp_path)
    amounts = jobs.numeric_profile_approx(spark, source).where(F.col("column_name") == "amount").first().asDict()
    assert 30.0 in amounts.values()
    day = jobs.approx_daily_distinct_accounts(spark, source).first()
    assert tuple(day)[1:] == (5, 1, 1, 1)


def test_two_runs_stay_readable(spark, tmp_path, small_tables):
    source = write_tables(plain(spark), tmp_path)
    for job in (pipeline.clean_transactions, pipeline.engineer_account_features, pipeline.reload_stage_csv):
        first = job(spark, source)
        second = job(spark, small_tables)
        assert first.count() == 5 and second.count() > 5, job.__name__
