"""Data-quality checks over the raw tables.

Row-level checks return the offending rows, so an empty result means the
check passes. ``dq_constraints`` audits the source schema's keys, required
columns, references, value sets, ranges and length limits as violation counts,
with one aggregation pass per table plus one per uniqueness or reference rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import timestamp_text, whole_match
from ledgerwatch.sources.schemas import RAW_TABLES

TS = "transaction_ts"


def dq_duplicate_ids(transactions: DataFrame) -> DataFrame:
    return (
        transactions.groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
    )


def dq_invalid_amounts(transactions: DataFrame) -> DataFrame:
    return transactions.filter(F.col("amount").isNull() | (F.col("amount") <= 0)).select(
        "transaction_id", "amount")


def dq_missing_timestamps(transactions: DataFrame) -> DataFrame:
    return transactions.filter(F.col(TS).isNull()).select("transaction_id", TS)


def dq_inactive_accounts(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions on a missing account or one whose status is not exactly 'Open'."""
    status = accounts.select("account_id", "account_status")
    return (
        transactions.select("transaction_id", "account_id")
        .join(status, "account_id", "left")
        .filter(F.col("account_status").isNull() | (F.col("account_status") != "Open"))
        .select("transaction_id", "account_id", "account_status")
    )


def _orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
             columns: list[str]) -> DataFrame:
    parents = parent.select(F.col(parent_key).alias(child_key)).filter(F.col(child_key).isNotNull())
    return child.select(*columns).join(parents, child_key, "left_anti").select(*columns)


def dq_orphan_accounts(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    return _orphans(accounts, customers, "customer_id", "customer_id", ["account_id", "customer_id"])


def dq_orphan_alerts(alerts: DataFrame, transactions: DataFrame) -> DataFrame:
    return _orphans(alerts, transactions, "transaction_id", "transaction_id",
                    ["alert_id", "transaction_id"])


def dq_orphan_cases(cases: DataFrame, alerts: DataFrame) -> DataFrame:
    return _orphans(cases, alerts, "alert_id", "alert_id", ["case_id", "alert_id"])


def dq_incomplete_closed_cases(cases: DataFrame) -> DataFrame:
    return cases.filter(
        (F.col("case_status") == "Closed")
        & (F.col("case_closed_ts").isNull() | F.col("disposition").isNull())
    ).select("case_id", "case_status", "case_closed_ts", "disposition")


def dq_closed_before_opened(cases: DataFrame) -> DataFrame:
    return cases.filter(F.col("case_closed_ts") < F.col("case_opened_ts")).select(
        "case_id", "case_opened_ts", "case_closed_ts")


def dq_score_range(alerts: DataFrame) -> DataFrame:
    return alerts.filter((F.col("risk_score") < 0) | (F.col("risk_score") > 100)).select(
        "alert_id", "risk_score")


def dq_country_codes(customers: DataFrame, merchants: DataFrame, transactions: DataFrame) -> DataFrame:
    """Country codes that are not exactly two capital letters A-Z (null passes)."""
    parts = [
        ("customers", customers, "customer_id"),
        ("merchants", merchants, "merchant_id"),
        ("bank_transactions", transactions, "transaction_id"),
    ]
    found = [
        df.filter(~whole_match("country_code", "[A-Z]{2}")).select(
            F.lit(name).alias("table_name"), F.col(key).alias("record_id"), "country_code")
        for name, df, key in parts
    ]
    return reduce(DataFrame.unionByName, found)


def dq_record_counts(tables: dict[str, DataFrame]) -> DataFrame:
    counts = [
        tables[name].agg(F.count(F.lit(1)).alias("record_count")).select(
            F.lit(name).alias("table_name"), "record_count")
        for name in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, counts).orderBy("table_name")


def dq_reference_values(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Malformed currency codes, and transactions timed after their arrival."""
    currency = [
        df.filter(~whole_match("currency_code", "[A-Z]{3}")).select(
            F.lit(name).alias("table_name"), F.col(key).alias("record_id"),
            F.lit("currency_code").alias("check_name"), F.col("currency_code").alias("value"))
        for name, df, key in (("accounts", accounts, "account_id"),
                              ("bank_transactions", transactions, "transaction_id"))
    ]
    late = transactions.filter(F.col(TS) > F.col("created_at")).select(
        F.lit("bank_transactions").alias("table_name"), F.col("transaction_id").alias("record_id"),
        F.lit("event_after_arrival").alias("check_name"), timestamp_text(TS).alias("value"))
    return reduce(DataFrame.unionByName, [*currency, late])


# Source-schema rules audited by dq_constraints.
NULLABLE = {"phone_number", "merchant_id", "device_id", "ip_address", "fraud_label",
            "case_closed_ts", "disposition", "analyst_notes"}

UNIQUE = {
    "customers": ("customer_id", "email"),
    "accounts": ("account_id", "account_number"),
    "merchants": ("merchant_id",),
    "bank_transactions": ("transaction_id",),
    "fraud_alerts": ("alert_id",),
    "case_reviews": ("case_id",),
}

FOREIGN_KEYS = (
    ("accounts", "customer_id", "customers", "customer_id"),
    ("bank_transactions", "account_id", "accounts", "account_id"),
    ("bank_transactions", "merchant_id", "merchants", "merchant_id"),
    ("fraud_alerts", "transaction_id", "bank_transactions", "transaction_id"),
    ("case_reviews", "alert_id", "fraud_alerts", "alert_id"),
)

# Allowed values of the enumerated columns.
ALLOWED_VALUES = {
    ("customers", "customer_segment"): ("Retail", "Premier", "Small Business", "Student"),
    ("customers", "kyc_risk_rating"): ("Low", "Medium", "High"),
    ("accounts", "account_type"): ("Checking", "Savings", "Credit Card", "Business Checking"),
    ("accounts", "account_status"): ("Open", "Frozen", "Closed"),
    ("merchants", "merchant_risk_rating"): ("Low", "Medium", "High"),
    ("bank_transactions", "transaction_type"): ("Purchase", "Withdrawal", "Transfer", "Payment"),
    ("bank_transactions", "transaction_channel"): (
        "Card Present", "Card Not Present", "ATM", "Online Banking", "Mobile Banking"),
    ("bank_transactions", "transaction_status"): ("Approved", "Declined", "Reversed"),
    ("fraud_alerts", "alert_severity"): ("Low", "Medium", "High", "Critical"),
    ("fraud_alerts", "alert_status"): ("Open", "In Review", "Closed"),
    ("case_reviews", "case_status"): ("Open", "Pending Customer Contact", "Closed"),
    ("case_reviews", "disposition"): (
        "Confirmed Fraud", "False Positive", "Authorized Activity", "Needs Follow-up"),
}

RANGES = {
    ("bank_transactions", "amount"): lambda c: c <= 0,
    ("fraud_alerts", "risk_score"): lambda c: (c < 0) | (c > 100),
    ("case_reviews", "recovery_amount"): lambda c: c < 0,
}

# Maximum length in characters of the limited text columns.
MAX_LENGTHS = {
    "first_name": 50, "last_name": 50, "email": 120, "phone_number": 30, "country_code": 2,
    "city": 80, "account_number": 30, "currency_code": 3, "merchant_name": 120,
    "merchant_category": 60, "device_id": 80, "alert_type": 60, "assigned_analyst": 80,
}


def dq_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts per (table, column, rule), zero counts included."""
    results = []
    for table in RAW_TABLES:
        df = tables[table]
        checks: list[tuple[str, str, F.Column]] = []
        for column in df.columns:
            c = F.col(column)
            if column not in NULLABLE:
                checks.append((column, "not_null", c.isNull()))
            if (table, column) in ALLOWED_VALUES:
                checks.append((column, "allowed_values",
                               c.isNotNull() & ~c.isin(*ALLOWED_VALUES[(table, column)])))
            if (table, column) in RANGES:
                checks.append((column, "range", c.isNotNull() & RANGES[(table, column)](c)))
            if column in MAX_LENGTHS:
                checks.append((column, "max_length", F.char_length(c) > MAX_LENGTHS[column]))
        # One pass over the table counts every row-level rule.
        counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_{i}")
                          for i, (_, _, cond) in enumerate(checks)])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                     F.lit(rule).alias("rule"), F.col(f"_{i}").alias("violation_count"))
            for i, (col, rule, _) in enumerate(checks)
        ])).alias("v")).select("v.*")
        results.append(stacked)

        for column in UNIQUE[table]:
            repeated = (
                df.filter(F.col(column).isNotNull())
                .groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1)
                .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violation_count"))
            )
            results.append(repeated.select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.lit("unique").alias("rule"), F.col("violation_count").cast("long")))

    for child, column, parent, parent_key in FOREIGN_KEYS:
        parents = tables[parent].select(F.col(parent_key).alias(column)).filter(
            F.col(column).isNotNull())
        missing = (
            tables[child].select(column).filter(F.col(column).isNotNull())
            .join(parents, column, "left_anti")
            .agg(F.count(F.lit(1)).alias("violation_count"))
        )
        results.append(missing.select(
            F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit("foreign_key").alias("rule"), F.col("violation_count").cast("long")))
    out = reduce(DataFrame.unionByName, results)
    return out.withColumn("violation_count", F.col("violation_count").cast("long")).orderBy(
        "table_name", "column_name", "rule")


ROW_CHECKS = (
    "dq_duplicate_ids", "dq_invalid_amounts", "dq_missing_timestamps", "dq_inactive_accounts",
    "dq_orphan_accounts", "dq_orphan_alerts", "dq_orphan_cases", "dq_incomplete_closed_cases",
    "dq_closed_before_opened", "dq_score_range", "dq_country_codes",
)


def row_checks(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every row-level check by name, over the raw tables."""
    t = tables
    return {
        "dq_duplicate_ids": dq_duplicate_ids(t["bank_transactions"]),
        "dq_invalid_amounts": dq_invalid_amounts(t["bank_transactions"]),
        "dq_missing_timestamps": dq_missing_timestamps(t["bank_transactions"]),
        "dq_inactive_accounts": dq_inactive_accounts(t["bank_transactions"], t["accounts"]),
        "dq_orphan_accounts": dq_orphan_accounts(t["accounts"], t["customers"]),
        "dq_orphan_alerts": dq_orphan_alerts(t["fraud_alerts"], t["bank_transactions"]),
        "dq_orphan_cases": dq_orphan_cases(t["case_reviews"], t["fraud_alerts"]),
        "dq_incomplete_closed_cases": dq_incomplete_closed_cases(t["case_reviews"]),
        "dq_closed_before_opened": dq_closed_before_opened(t["case_reviews"]),
        "dq_score_range": dq_score_range(t["fraud_alerts"]),
        "dq_country_codes": dq_country_codes(t["customers"], t["merchants"], t["bank_transactions"]),
    }


def issue_summary(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """check_name, issue_count, passed for a finished audit."""
    rows = [(name, int(counts[name]), int(counts[name]) == 0) for name in ROW_CHECKS]
    return spark.createDataFrame(rows, "check_name string, issue_count bigint, passed boolean")


# Reference SQL (DuckDB, over the raw tables registered under their names),
# stating what each row-level check returns.

DUPLICATE_IDS_SQL = """
SELECT transaction_id, count(*) AS duplicate_count
FROM bank_transactions GROUP BY transaction_id HAVING count(*) > 1
"""

INVALID_AMOUNTS_SQL = """
SELECT transaction_id, amount FROM bank_transactions WHERE amount IS NULL OR amount <= 0
"""

MISSING_TIMESTAMPS_SQL = """
SELECT transaction_id, transaction_ts FROM bank_transactions WHERE transaction_ts IS NULL
"""

INACTIVE_ACCOUNTS_SQL = """
SELECT t.transaction_id, t.account_id, a.account_status
FROM bank_transactions t LEFT JOIN accounts a ON t.account_id = a.account_id
WHERE a.account_id IS NULL OR a.account_status IS DISTINCT FROM 'Open'
"""

ORPHAN_ACCOUNTS_SQL = """
SELECT a.account_id, a.customer_id FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = a.customer_id)
"""

ORPHAN_ALERTS_SQL = """
SELECT f.alert_id, f.transaction_id FROM fraud_alerts f
WHERE NOT EXISTS (SELECT 1 FROM bank_transactions t WHERE t.transaction_id = f.transaction_id)
"""

ORPHAN_CASES_SQL = """
SELECT r.case_id, r.alert_id FROM case_reviews r
WHERE NOT EXISTS (SELECT 1 FROM fraud_alerts f WHERE f.alert_id = r.alert_id)
"""

INCOMPLETE_CLOSED_CASES_SQL = """
SELECT case_id, case_status, case_closed_ts, disposition FROM case_reviews
WHERE case_status = 'Closed' AND (case_closed_ts IS NULL OR disposition IS NULL)
"""

CLOSED_BEFORE_OPENED_SQL = """
SELECT case_id, case_opened_ts, case_closed_ts FROM case_reviews
WHERE case_closed_ts < case_opened_ts
"""

SCORE_RANGE_SQL = """
SELECT alert_id, risk_score FROM fraud_alerts WHERE risk_score < 0 OR risk_score > 100
"""

COUNTRY_CODES_SQL = """
SELECT 'customers' AS table_name, customer_id AS record_id, country_code FROM customers
WHERE NOT regexp_full_match(country_code, '[A-Z]{2}')
UNION ALL
SELECT 'merchants', merchant_id, country_code FROM merchants
WHERE NOT regexp_full_match(country_code, '[A-Z]{2}')
UNION ALL
SELECT 'bank_transactions', transaction_id, country_code FROM bank_transactions
WHERE NOT regexp_full_match(country_code, '[A-Z]{2}')
"""

RECORD_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'customers' AS table_name, count(*) AS record_count FROM customers
  UNION ALL SELECT 'accounts', count(*) FROM accounts
  UNION ALL SELECT 'merchants', count(*) FROM merchants
  UNION ALL SELECT 'bank_transactions', count(*) FROM bank_transactions
  UNION ALL SELECT 'fraud_alerts', count(*) FROM fraud_alerts
  UNION ALL SELECT 'case_reviews', count(*) FROM case_reviews
) ORDER BY table_name
"""

REFERENCE_VALUES_SQL = """
SELECT 'accounts' AS table_name, account_id AS record_id, 'currency_code' AS check_name,
       currency_code AS value
FROM accounts WHERE NOT regexp_full_match(currency_code, '[A-Z]{3}')
UNION ALL
SELECT 'bank_transactions', transaction_id, 'currency_code', currency_code
FROM bank_transactions WHERE NOT regexp_full_match(currency_code, '[A-Z]{3}')
UNION ALL
SELECT 'bank_transactions', transaction_id, 'event_after_arrival',
       strftime(transaction_ts, '%Y-%m-%d %H:%M:%S')
FROM bank_transactions WHERE transaction_ts > created_at
"""
