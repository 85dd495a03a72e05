"""Declared schemas of the six raw tables and of the three pipeline stages.

Schemas are written as DDL strings so that they read like the table
descriptions; ``schema(name)`` turns one into a ``StructType``.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAW_TABLE_DDL = {
    "customers": (
        "customer_id BIGINT, first_name STRING, last_name STRING, email STRING, "
        "phone_number STRING, date_of_birth DATE, country_code STRING, city STRING, "
        "customer_segment STRING, kyc_risk_rating STRING, onboarding_date DATE, "
        "is_active BOOLEAN"
    ),
    "accounts": (
        "account_id BIGINT, customer_id BIGINT, account_number STRING, account_type STRING, "
        "opened_date DATE, account_status STRING, current_balance DECIMAL(14,2), "
        "currency_code STRING"
    ),
    "merchants": (
        "merchant_id BIGINT, merchant_name STRING, merchant_category STRING, "
        "country_code STRING, city STRING, merchant_risk_rating STRING, is_online BOOLEAN"
    ),
    "bank_transactions": (
        "transaction_id BIGINT, account_id BIGINT, merchant_id BIGINT, "
        "transaction_ts TIMESTAMP_NTZ, amount DECIMAL(14,2), currency_code STRING, "
        "transaction_type STRING, transaction_channel STRING, transaction_status STRING, "
        "country_code STRING, city STRING, device_id STRING, ip_address STRING, "
        "is_international BOOLEAN, is_card_present BOOLEAN, fraud_label BOOLEAN, "
        "created_at TIMESTAMP_NTZ"
    ),
    "fraud_alerts": (
        "alert_id BIGINT, transaction_id BIGINT, alert_created_ts TIMESTAMP_NTZ, "
        "alert_type STRING, alert_severity STRING, risk_score DECIMAL(5,2), "
        "alert_status STRING, rule_description STRING"
    ),
    "case_reviews": (
        "case_id BIGINT, alert_id BIGINT, assigned_analyst STRING, "
        "case_opened_ts TIMESTAMP_NTZ, case_closed_ts TIMESTAMP_NTZ, case_status STRING, "
        "disposition STRING, analyst_notes STRING, recovery_amount DECIMAL(14,2)"
    ),
}

RAW_TABLES = tuple(RAW_TABLE_DDL)

# Source defaults for columns a loaded file may lack ("now" means the load time).
COLUMN_DEFAULTS = {
    "customers": {"is_active": True},
    "accounts": {"current_balance": 0, "currency_code": "USD"},
    "merchants": {"is_online": False},
    "bank_transactions": {
        "currency_code": "USD",
        "is_international": False,
        "is_card_present": True,
        "created_at": "now",
    },
    "case_reviews": {"recovery_amount": 0},
}

CLEAN_DDL = (
    "transaction_id BIGINT, transaction_ts TIMESTAMP_NTZ, transaction_date DATE, "
    "transaction_hour INT, amount DECIMAL(14,2), currency_code STRING, "
    "transaction_type STRING, transaction_channel STRING, transaction_status STRING, "
    "transaction_country STRING, transaction_city STRING, device_id STRING, "
    "ip_address STRING, is_international BOOLEAN, is_card_present BOOLEAN, "
    "account_id BIGINT, account_type STRING, account_status STRING, "
    "current_balance DECIMAL(14,2), account_currency STRING, customer_id BIGINT, "
    "customer_name STRING, customer_country STRING, customer_city STRING, "
    "customer_segment STRING, kyc_risk_rating STRING, days_since_onboarding INT, "
    "merchant_id BIGINT, merchant_name STRING, merchant_category STRING, "
    "merchant_country STRING, merchant_city STRING, merchant_risk_rating STRING, "
    "merchant_is_online BOOLEAN, fraud_label BOOLEAN"
)

FEATURE_DDL = CLEAN_DDL + (
    ", prior_account_avg_amount DOUBLE, prior_account_std_amount DOUBLE, "
    "prior_account_max_amount DECIMAL(14,2), account_transaction_sequence BIGINT, "
    "transactions_last_hour BIGINT, transactions_last_24h BIGINT, amount_z_score DOUBLE, "
    "amount_to_prior_avg_ratio DOUBLE, merchant_risk_score INT, kyc_risk_score INT, "
    "country_mismatch_flag BOOLEAN, night_transaction_flag BOOLEAN, "
    "high_risk_merchant_flag BOOLEAN, card_not_present_flag BOOLEAN, "
    "international_card_not_present_flag BOOLEAN, velocity_flag BOOLEAN, "
    "sudden_spend_increase_flag BOOLEAN, above_prior_max_flag BOOLEAN, "
    "prior_unique_merchant_count BIGINT, new_merchant_flag BOOLEAN, "
    "triggered_rule_count INT"
)

SCORED_DDL = FEATURE_DDL + (
    ", rule_based_risk_score DOUBLE, isolation_forest_score DOUBLE, "
    "isolation_forest_anomaly_flag BOOLEAN, isolation_forest_available BOOLEAN, "
    "final_risk_score DOUBLE, risk_band STRING, review_priority STRING, "
    "recommended_action STRING"
)

STAGE_DDL = {"clean": CLEAN_DDL, "features": FEATURE_DDL, "scored": SCORED_DDL,
             "high_risk": SCORED_DDL}


_SIMPLE_TYPES = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "DOUBLE": DoubleType(),
    "STRING": StringType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}
_COLUMN = re.compile(r"\s*(\w+)\s+(DECIMAL\((\d+),(\d+)\)|\w+)\s*(?:,|$)")


def _type(name: str, precision: str | None, scale: str | None) -> DataType:
    if precision is not None:
        return DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def schema(ddl: str) -> StructType:
    """Turn a ``name TYPE, ...`` column list into a ``StructType`` (all nullable)."""
    return StructType(
        [StructField(m.group(1), _type(m.group(2), m.group(3), m.group(4)), True)
         for m in _COLUMN.finditer(ddl)]
    )


def raw_schema(table: str) -> StructType:
    return schema(RAW_TABLE_DDL[table])


def stage_schema(stage: str) -> StructType:
    return schema(STAGE_DDL[stage])


def column_names(ddl: str) -> list[str]:
    return [f.name for f in schema(ddl).fields]


CLEAN_COLUMNS = column_names(CLEAN_DDL)
FEATURE_COLUMNS = column_names(FEATURE_DDL)
SCORED_COLUMNS = column_names(SCORED_DDL)
