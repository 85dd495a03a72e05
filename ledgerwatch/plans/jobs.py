"""Named jobs: each takes a session and the folder holding the raw tables.

Every job reads the six raw tables (or the subset it needs) lazily, builds its
answer with the operators, and returns a DataFrame. Jobs that must leave
tables behind (stages, exports, audits) live in ``ledgerwatch.plans.pipeline``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import (
    anomaly, behaviour, drift, investigation, monitoring, profiling, quality, ranking, reports, sessions, summaries, timed_joins, views,
)
from ledgerwatch.operators.scoring import scored_order
from ledgerwatch.operators.scoring import high_risk_queue as high_risk_rows
from ledgerwatch.plans.stages import clean_by_activity, stored_stage
from ledgerwatch.session import stored
from ledgerwatch.settings import MODEL_FEATURES
from ledgerwatch.sources.tables import read_tables

# ---------------------------------------------------------------- dashboard views


def transaction_risk_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return views.transaction_risk_features(t["bank_transactions"], t["accounts"], t["customers"], t["merchants"])


def fraud_overview_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return views.fraud_overview_daily(t["bank_transactions"], t["fraud_alerts"]).orderBy("transaction_date")


def customer_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return views.customer_risk_profile(t["customers"], t["accounts"], t["bank_transactions"], t["fraud_alerts"])


def merchant_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return views.merchant_risk_summary(t["merchants"], t["bank_transactions"], t["fraud_alerts"])


def case_review_tracker(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir)
    return views.case_review_tracker(t["case_reviews"], t["fraud_alerts"], t["bank_transactions"], t["accounts"],
                                     t["customers"], t["merchants"])


# ---------------------------------------------------------------- monitoring queries


# Queries over the risk-features view read its stored copy (see plans.stages).


def _risk_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_stage(spark, tables_dir, "risk_view")


def open_alert_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    alerts = read_tables(spark, tables_dir, ("fraud_alerts",))["fraud_alerts"]
    return monitoring.open_alert_queue(alerts, _risk_view(spark, tables_dir))


def multi_rule_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.multi_rule_hits(_risk_view(spark, tables_dir))


def customer_alert_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.customer_alert_concentration(customer_risk_profile(spark, tables_dir))


def category_fraud_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.category_fraud_exposure(_risk_view(spark, tables_dir))


def cross_border_card_not_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.cross_border_card_not_present(_risk_view(spark, tables_dir))


def rapid_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_tables(spark, tables_dir, ("bank_transactions", "merchants"))
    return monitoring.rapid_repeats(t["bank_transactions"], t["merchants"])


def analyst_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.analyst_performance(case_review_tracker(spark, tables_dir))


# ---------------------------------------------------------------- data quality


def _raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, tables_dir)


def dq_duplicate_ids(spark, tables_dir):
    return quality.dq_duplicate_ids(_raw(spark, tables_dir)["bank_transactions"])


def dq_invalid_amounts(spark, tables_dir):
    return quality.dq_invalid_amounts(_raw(spark, tables_dir)["bank_transactions"])


def dq_missing_timestamps(spark, tables_dir):
    return quality.dq_missing_timestamps(_raw(spark, tables_dir)["bank_transactions"])


def dq_inactive_accounts(spark, tables_dir):
    t = _raw(spark, tables_dir)
    return quality.dq_inactive_accounts(t["bank_transactions"], t["accounts"])


def dq_orphan_accounts(spark, tables_dir):
    t = _raw(spark, tables_dir)
    return quality.dq_orphan_accounts(t["accounts"], t["customers"])


def dq_orphan_alerts(spark, tables_dir):
    t = _raw(spark, tables_dir)
    return quality.dq_orphan_alerts(t["fraud_alerts"], t["bank_transactions"])


def dq_orphan_cases(spark, tables_dir):
    t = _raw(spark, tables_dir)
    return quality.dq_orphan_cases(t["case_reviews"], t["fraud_alerts"])


def dq_incomplete_closed_cases(spark, tables_dir):
    return quality.dq_incomplete_closed_cases(_raw(spark, tables_dir)["case_reviews"])


def dq_closed_before_opened(spark, tables_dir):
    return quality.dq_closed_before_opened(_raw(spark, tables_dir)["case_reviews"])


def dq_score_range(spark, tables_dir):
    return quality.dq_score_range(_raw(spark, tables_dir)["fraud_alerts"])


def dq_country_codes(spark, tables_dir):
    t = _raw(spark, tables_dir)
    return quality.dq_country_codes(t["customers"], t["merchants"], t["bank_transactions"])


def dq_record_counts(spark, tables_dir):
    return quality.dq_record_counts(_raw(spark, tables_dir))


def dq_constraints(spark, tables_dir):
    return quality.dq_constraints(_raw(spark, tables_dir))


def dq_reference_values(spark, tables_dir):
    t = _raw(spark, tables_dir)
    return quality.dq_reference_values(t["accounts"], t["bank_transactions"])


# ---------------------------------------------------------------- scored-batch reports
# Stage-based jobs start from the stored payments of the table folder (see plans.stages).
# Those that read a stage several times store the columns that they need first.


def clean_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_stage(spark, tables_dir, "clean")


def feature_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_stage(spark, tables_dir, "features")


def rules_scored_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_stage(spark, tables_dir, "scored")


def high_risk_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_risk_rows(rules_scored_stage(spark, tables_dir))


def score_transactions_rules_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules_scored_stage(spark, tables_dir).orderBy(*scored_order())


def high_risk_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_risk_stage(spark, tables_dir).orderBy(*scored_order())


def executive_summary(spark, tables_dir):
    return reports.executive_summary(rules_scored_stage(spark, tables_dir))


def risk_band_distribution(spark, tables_dir):
    return reports.risk_band_distribution(rules_scored_stage(spark, tables_dir))


def review_priority_counts(spark, tables_dir):
    return reports.review_priority_counts(rules_scored_stage(spark, tables_dir))


def band_fraud_precision(spark, tables_dir):
    return reports.band_fraud_precision(rules_scored_stage(spark, tables_dir))


def customer_risk_summary(spark, tables_dir):
    return reports.customer_risk_summary(rules_scored_stage(spark, tables_dir))


def merchant_category_summary(spark, tables_dir):
    return reports.merchant_category_summary(rules_scored_stage(spark, tables_dir))


def daily_risk_summary(spark, tables_dir):
    return reports.daily_risk_summary(rules_scored_stage(spark, tables_dir))


def daily_trend(spark, tables_dir):
    return reports.daily_trend(rules_scored_stage(spark, tables_dir))


def top_risk_categories(spark, tables_dir):
    return reports.top_risk_categories(rules_scored_stage(spark, tables_dir))


def top_risk_transactions(spark, tables_dir):
    return reports.top_risk_transactions(rules_scored_stage(spark, tables_dir))


def headline_insights(spark, tables_dir):
    return reports.headline_insights(rules_scored_stage(spark, tables_dir))


def category_score_summary(spark, tables_dir):
    return reports.category_score_summary(rules_scored_stage(spark, tables_dir))


def kpi_measures(spark, tables_dir):
    return reports.kpis(rules_scored_stage(spark, tables_dir))


def slice_review_queue(spark, tables_dir):
    return reports.slice_queue(high_risk_stage(spark, tables_dir))


def top_risk_customers(spark, tables_dir):
    return reports.top_risk_customers(reports.customer_risk_summary(rules_scored_stage(spark, tables_dir)))


def rule_flag_matrix(spark, tables_dir):
    return reports.rule_flag_matrix(feature_stage(spark, tables_dir))


def merchant_risk_ranking(spark, tables_dir):
    return reports.merchant_risk_ranking(rules_scored_stage(spark, tables_dir))


def monthly_fraud_trend(spark, tables_dir):
    return reports.monthly_fraud_trend(rules_scored_stage(spark, tables_dir))


def fraud_by_country_channel(spark, tables_dir):
    return reports.fraud_by_country_channel(rules_scored_stage(spark, tables_dir))


def alert_score_agreement(spark, tables_dir):
    alerts = read_tables(spark, tables_dir, ("fraud_alerts",))["fraud_alerts"]
    return reports.alert_score_agreement(alerts, rules_scored_stage(spark, tables_dir))


def case_outcome_rates(spark, tables_dir):
    return reports.case_outcome_rates(read_tables(spark, tables_dir, ("case_reviews",))["case_reviews"])


# ---------------------------------------------------------------- profiles


def column_profile(spark, tables_dir):
    return profiling.column_profile(clean_stage(spark, tables_dir))


def numeric_profile(spark, tables_dir):
    return profiling.numeric_profile(clean_stage(spark, tables_dir))


def numeric_profile_approx(spark, tables_dir):
    return profiling.numeric_profile_approx(clean_stage(spark, tables_dir))


def channel_status_counts(spark, tables_dir):
    return profiling.channel_status_counts(clean_stage(spark, tables_dir))


def flag_counts(spark, tables_dir):
    return profiling.flag_counts(feature_stage(spark, tables_dir))


def category_rule_profile(spark, tables_dir):
    return profiling.category_rule_profile(feature_stage(spark, tables_dir))


def top_rule_hits(spark, tables_dir):
    return profiling.top_rule_hits(feature_stage(spark, tables_dir))


def stage_sample(spark, tables_dir):
    return profiling.stage_sample(clean_stage(spark, tables_dir))


def score_breakdown(spark, tables_dir):
    return profiling.score_breakdown(high_risk_stage(spark, tables_dir))


def approx_daily_distinct_accounts(spark, tables_dir):
    return profiling.approx_daily_distinct(clean_stage(spark, tables_dir))


# ---------------------------------------------------------------- behaviour


def spending_velocity(spark, tables_dir):
    return behaviour.spending_velocity(clean_stage(spark, tables_dir), parts=clean_by_activity(spark, tables_dir))


def customer_spend_baseline(spark, tables_dir):
    return behaviour.customer_spend_baseline(clean_stage(spark, tables_dir))


def novelty_flags(spark, tables_dir):
    return behaviour.novelty_flags(clean_stage(spark, tables_dir))


def near_duplicate_transactions(spark, tables_dir):
    paid = clean_stage(spark, tables_dir).select("transaction_id", "account_id", "merchant_id", "transaction_ts", "amount")
    return behaviour.near_duplicate_transactions(stored(paid, "paid"))


def late_arrival_report(spark, tables_dir):
    txns = read_tables(spark, tables_dir, ("bank_transactions",))["bank_transactions"]
    return behaviour.late_arrival_report(txns)


# ---------------------------------------------------------------- investigation


def shared_device_rings(spark, tables_dir):
    return investigation.shared_device_rings(clean_stage(spark, tables_dir))


def merchant_burst_alerts(spark, tables_dir):
    return investigation.merchant_burst_alerts(clean_stage(spark, tables_dir))


def account_velocity_by_channel(spark, tables_dir):
    return investigation.account_velocity_by_channel(
        clean_stage(spark, tables_dir), parts=clean_by_activity(spark, tables_dir))


def false_positive_feedback(spark, tables_dir):
    t = read_tables(spark, tables_dir, ("fraud_alerts", "case_reviews"))
    return investigation.false_positive_feedback(
        feature_stage(spark, tables_dir), t["fraud_alerts"], t["case_reviews"])


def monthly_detection_performance(spark, tables_dir):
    alerts = read_tables(spark, tables_dir, ("fraud_alerts",))["fraud_alerts"]
    return investigation.monthly_detection_performance(clean_stage(spark, tables_dir), alerts)


def common_purchase_points(spark, tables_dir):
    return investigation.common_purchase_points(clean_stage(spark, tables_dir))


def feature_drift_report(spark, tables_dir):
    inputs = feature_stage(spark, tables_dir).select("transaction_date", *MODEL_FEATURES)
    return drift.feature_drift(stored(inputs, "model-features"))


def forest_holdout_accuracy(spark, tables_dir):
    inputs = feature_stage(spark, tables_dir).select("transaction_id", "transaction_ts", "fraud_label", *MODEL_FEATURES)
    return anomaly.holdout_accuracy(stored(inputs, "model-features"))


# ---------------------------------------------------------------- activity over time


def account_sessions(spark, tables_dir):
    return sessions.account_sessions(clean_stage(spark, tables_dir))


def alert_last_activity(spark, tables_dir):
    alerts = read_tables(spark, tables_dir, ("fraud_alerts",))["fraud_alerts"]
    return timed_joins.alert_last_activity(alerts, clean_stage(spark, tables_dir))


def case_open_activity(spark, tables_dir):
    t = read_tables(spark, tables_dir, ("fraud_alerts", "case_reviews"))
    return timed_joins.case_open_activity(t["case_reviews"], t["fraud_alerts"], clean_stage(spark, tables_dir))


def impossible_travel(spark, tables_dir):
    return timed_joins.impossible_travel(clean_stage(spark, tables_dir))


def fraud_exposure_subtotals(spark, tables_dir):
    """All subtotals; the clean stage has no nulls in these columns, so null means all values."""
    return summaries.fraud_exposure(clean_stage(spark, tables_dir)).drop("subtotal_keys")


def case_backlog_daily(spark, tables_dir):
    return summaries.case_backlog_daily(read_tables(spark, tables_dir, ("case_reviews",))["case_reviews"])


def customer_risk_percentile(spark, tables_dir):
    return ranking.risk_percentiles(reports.customer_risk_summary(rules_scored_stage(spark, tables_dir)))
