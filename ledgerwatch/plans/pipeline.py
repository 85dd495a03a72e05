"""Jobs that leave tables behind: ingest, stage runs, exports and audits.

Outputs go under ``output_dir`` when given; writes there use overwrite mode, so
rerunning a job after a stop replaces its earlier output. Otherwise each run gets
a folder of its own under the session's shared checkpoint folder
(``ledgerwatch.session.output_location``), and earlier results stay readable.
Each job returns a small summary DataFrame of what it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import anomaly, explanations, fraud_model, investigation, profiling, quality, reports, summaries
from ledgerwatch.operators.cleaning import clean_transactions as clean_operator
from ledgerwatch.operators.features import engineer_features
from ledgerwatch.operators.scoring import (
    high_risk_queue, score_transactions as score_operator, score_transactions_rules_only,
    scored_order,
)
from ledgerwatch.plans.stages import (
    clean_stage, feature_stage, read_stage, stage_order, stored_stage, write_stage,
)
from ledgerwatch.session import output_location, stored
from ledgerwatch.settings import DEFAULT_SETTINGS, RuleSettings
from ledgerwatch.sources.files import read_csv, write_csv
from ledgerwatch.sources.schemas import CLEAN_COLUMNS, RAW_TABLES, stage_schema
from ledgerwatch.sources.tables import conform, read_tables, table_path


def _where(spark: SparkSession, output_dir: str | None, job: str) -> str:
    return output_dir.rstrip("/") if output_dir else output_location(spark, job, uuid.uuid4().hex)


def _summary(spark: SparkSession, rows: list[tuple[str, int]], name: str, count: str) -> DataFrame:
    return spark.createDataFrame(rows, f"{name} string, {count} bigint")


# ---------------------------------------------------------------- ingest


def ingest_banking_tables(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the six raw tables with their declared schemas into typed Parquet tables.

    Nothing is dropped or deduplicated; columns missing from a source file get
    the source default. Returns table_name and record_count per table.
    """
    target = _where(spark, output_dir, "ingest")
    rows = []
    for name in RAW_TABLES:
        typed = conform(spark.read.parquet(table_path(tables_dir, name)), name)
        path = f"{target}/{name}.parquet"
        typed.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return _summary(spark, rows, "table_name", "record_count")


# ---------------------------------------------------------------- stages


def clean_transactions(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the clean stage ordered by time and id; returns the stored table."""
    path = _where(spark, output_dir, "clean_transactions")
    return write_stage(clean_stage(spark, tables_dir), path, "clean").orderBy(*stage_order("clean"))


def engineer_account_features(spark: SparkSession, tables_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """Write the feature stage ordered by time and id; returns the stored table."""
    path = _where(spark, output_dir, "engineer_account_features")
    return write_stage(feature_stage(spark, tables_dir), path, "features").orderBy(
        *stage_order("features"))


def score_transactions(spark: SparkSession, tables_dir: str, contamination: float = 0.15,
                       use_model: bool = True) -> DataFrame:
    """Scored stage with the isolation forest; features are materialised once first."""
    features_path = f"{_where(spark, None, 'score_transactions')}/features"
    features = write_stage(feature_stage(spark, tables_dir), features_path, "features")
    return score_operator(features, DEFAULT_SETTINGS, contamination, use_model).orderBy(*scored_order())


def isolation_forest_model(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit the forest on the feature rows and store its nodes and feature statistics."""
    target = _where(spark, output_dir, "isolation_forest_model")
    features = write_stage(feature_stage(spark, tables_dir), f"{target}/features", "features")
    model = anomaly.fit_forest(features, DEFAULT_SETTINGS)
    if model is None:
        return spark.createDataFrame([], anomaly.NODE_SCHEMA)
    anomaly.model_statistics_frame(spark, model).write.mode("overwrite").parquet(f"{target}/statistics")
    anomaly.model_nodes_frame(spark, model).write.mode("overwrite").parquet(f"{target}/nodes")
    return spark.read.parquet(f"{target}/nodes")


def fraud_probability_model(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                            share: float = 0.2) -> DataFrame:
    """Learn fraud from all but the latest ``share`` of the rows, store the model, and score those rows with it."""
    target = _where(spark, output_dir, "fraud_probability_model")
    inputs = stored_stage(spark, tables_dir, "features").select(
        "transaction_id", "transaction_ts", "fraud_label", *fraud_model.FEATURES)
    learned, later = anomaly.split_latest(stored(inputs, "model-features"), share)
    fraud_model.fit_fraud_model(learned, target)
    return fraud_model.fraud_probabilities(later, target)


def run_scoring(spark: SparkSession, tables_dir: str, output_dir: str,
                contamination: float = 0.15, use_model: bool = True,
                settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Clean, features, scores and the high-risk queue, each written before the next starts.

    Each stage reads the previous stage's stored table, so a failure stops the
    run at that stage and a rerun overwrites every output. Returns stage and
    row_count for the clean, features and scored tables.
    """
    out = output_dir.rstrip("/")
    t = read_tables(spark, tables_dir, ("bank_transactions", "accounts", "customers", "merchants"))
    clean = write_stage(
        clean_operator(t["bank_transactions"], t["accounts"], t["customers"], t["merchants"]),
        f"{out}/clean", "clean")
    features = write_stage(engineer_features(clean, settings), f"{out}/features", "features")
    if use_model:
        scored_df = score_operator(features, settings, contamination, True)
    else:
        scored_df = score_transactions_rules_only(features, settings)
    scored = write_stage(scored_df, f"{out}/scored", "scored")
    write_stage(high_risk_queue(scored), f"{out}/high_risk", "high_risk")
    rows = [(stage, read_stage(spark, f"{out}/{stage}", stage).count())
            for stage in ("clean", "features", "scored")]
    return _summary(spark, rows, "stage", "row_count")


def scoring_run_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_scoring(spark, tables_dir, _where(spark, None, "scoring_run"))


# ---------------------------------------------------------------- exports and audits


def export_report_tables(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the seven report datasets from the rules-only scored batch."""
    target = _where(spark, output_dir, "report_tables")
    features = stored(stored_stage(spark, tables_dir, "features"), "features")
    clean = features.select(*CLEAN_COLUMNS)
    scored = score_transactions_rules_only(features)
    datasets = {
        "executive_summary": reports.executive_summary(scored),
        "high_risk_queue": high_risk_queue(scored).orderBy(*scored_order()),
        "customer_risk_summary": reports.customer_risk_summary(scored),
        "merchant_category_summary": reports.merchant_category_summary(scored),
        "daily_risk_summary": reports.daily_risk_summary(scored),
        "feature_sample": profiling.stage_sample(features),
        "clean_sample": profiling.stage_sample(clean),
    }
    rows = []
    for name, df in datasets.items():
        path = f"{target}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return _summary(spark, rows, "dataset", "row_count")


def data_quality_audit(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every row-level check's findings and the record counts; summarise them."""
    target = _where(spark, output_dir, "data_quality_audit")
    tables = read_tables(spark, tables_dir)
    counts = {}
    for name, df in quality.row_checks(tables).items():
        path = f"{target}/{name}"
        df.write.mode("overwrite").parquet(path)
        counts[name] = spark.read.parquet(path).count()
    quality.dq_record_counts(tables).write.mode("overwrite").parquet(f"{target}/dq_record_counts")
    return quality.issue_summary(spark, counts)


def reconcile_transactions(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Account for every received record; write the dropped ones with their reason for review."""
    target = _where(spark, output_dir, "reconcile_transactions")
    t = read_tables(spark, tables_dir, ("bank_transactions", "accounts", "customers"))
    outcomes = stored(investigation.record_outcomes(t["bank_transactions"], t["accounts"], t["customers"]), "outcomes")
    outcomes.where("outcome <> 'kept'").write.mode("overwrite").parquet(f"{target}/dropped")
    return investigation.outcome_totals(outcomes)


def score_explanations(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The points of each rule in every score; also writes each rule's totals."""
    target = _where(spark, output_dir, "score_explanations")
    explained = explanations.explain_scores(stored_stage(spark, tables_dir, "scored"))
    explanations.rule_totals(explained).write.mode("overwrite").parquet(f"{target}/rule_totals")
    return explained


def rolling_month_activity(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store one summary row per day; answer the 30 days up to each date from these rows alone."""
    target = _where(spark, output_dir, "rolling_month_activity")
    daily = summaries.daily_activity(stored_stage(spark, tables_dir, "clean"))
    daily.write.mode("overwrite").parquet(f"{target}/daily_activity")
    return summaries.rolling_activity(spark.read.parquet(f"{target}/daily_activity")).orderBy("transaction_date")


def clean_text_extract(transactions: DataFrame, accounts: DataFrame, customers: DataFrame,
                       merchants: DataFrame) -> DataFrame:
    """Clean tables delivered as text; a value that doesn't parse becomes null."""
    return clean_operator(conform(transactions, "bank_transactions"), conform(accounts, "accounts"),
                          conform(customers, "customers"), conform(merchants, "merchants"))


def export_dashboard_csv(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the clean, feature, scored and high-risk stages as headered CSV datasets."""
    target = _where(spark, output_dir, "dashboard_csv")
    features = stored(stored_stage(spark, tables_dir, "features"), "features")
    clean = features.select(*CLEAN_COLUMNS)
    scored = score_transactions_rules_only(features)
    frames = {"clean": clean.orderBy(*stage_order("clean")),
              "features": features.orderBy(*stage_order("features")),
              "scored": scored.orderBy(*scored_order()),
              "high_risk": high_risk_queue(scored).orderBy(*scored_order())}
    rows = [(name, write_csv(df, f"{target}/{name}")) for name, df in frames.items()]
    return _summary(spark, rows, "dataset", "row_count")


def reload_stage_csv(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export the clean stage as CSV and read it back with the declared clean schema."""
    target = _where(spark, output_dir, "reload_stage_csv")
    clean_stage(spark, tables_dir).write.mode("overwrite").parquet(f"{target}/_clean")
    clean = read_stage(spark, f"{target}/_clean", "clean")
    write_csv(clean.orderBy(*stage_order("clean")), f"{target}/clean_csv")
    return read_csv(spark, f"{target}/clean_csv", stage_schema("clean"))
