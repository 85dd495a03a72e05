"""Each query against its reference SQL in DuckDB, on the small and odd table sets."""

from __future__ import annotations

import os

import pytest

from ledgerwatch.operators import (
     reports,
)
from ledgerwatch.plans import jobs
from tests.compare import assert_matches_sql
from tests.conftest import data_root


SCORED_CASES = [
    (jobs.score_transactions_rules_only, reports.SCORED_STAGE_SQL),
    (jobs.executive_summary, reports.EXECUTIVE_SUMMARY_SQL),
    (jobs.risk_band_distribution, reports.RISK_BAND_DISTRIBUTION_SQL),
    (jobs.review_priority_counts, reports.REVIEW_PRIORITY_COUNTS_SQL),
    (jobs.band_fraud_precision, reports.BAND_FRAUD_PRECISION_SQL),
    (jobs.customer_risk_summary, reports.CUSTOMER_RISK_SUMMARY_SQL),
    (jobs.merchant_category_summary, reports.MERCHANT_CATEGORY_SUMMARY_SQL),
    (jobs.daily_risk_summary, reports.DAILY_RISK_SUMMARY_SQL),
    (jobs.daily_trend, reports.DAILY_TREND_SQL),
    (jobs.top_risk_categories, reports.TOP_RISK_CATEGORIES_SQL),
    (jobs.top_risk_transactions, reports.TOP_RISK_TRANSACTIONS_SQL),
    (jobs.headline_insights, reports.HEADLINE_INSIGHTS_SQL),
    (jobs.category_score_summary, reports.CATEGORY_SCORE_SUMMARY_SQL),
    (jobs.kpi_measures, reports.KPI_MEASURES_SQL),
    (jobs.slice_review_queue, reports.SLICE_REVIEW_QUEUE_SQL),
    (jobs.top_risk_customers, reports.TOP_RISK_CUSTOMERS_SQL),
    (jobs.rule_flag_matrix, reports.RULE_FLAG_MATRIX_SQL),
    (jobs.merchant_risk_ranking, reports.MERCHANT_RISK_RANKING_SQL),
    (jobs.monthly_fraud_trend, reports.MONTHLY_FRAUD_TREND_SQL),
    (jobs.fraud_by_country_channel, reports.FRAUD_BY_COUNTRY_CHANNEL_SQL),
    (jobs.alert_score_agreement, reports.ALERT_SCORE_AGREEMENT_SQL),
    (jobs.case_outcome_rates, reports.CASE_OUTCOME_RATES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", SCORED_CASES, ids=[job.__name__ for job, _ in SCORED_CASES])
def test_scored_report_matches_reference_sql(spark, job, sql, folder):
    tables_dir = os.path.join(data_root(), folder)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)
