"""How rows travel between tasks: no needless sorts and copies, and the same history however accounts are split."""

from __future__ import annotations

import re
from ledgerwatch.operators.cleaning import clean_transactions
from ledgerwatch.operators.features import engineer_features
from ledgerwatch.operators.investigation import account_velocity_by_channel
from ledgerwatch.operators.views import transaction_risk_features
from ledgerwatch.plans import jobs
from ledgerwatch.settings import RuleSettings
from tests.rows import account, customer, merchant, tables, txn


def _tables(spark):
    busy = [txn(100 + i, 10, 7 * (i // 2), 20 + i % 9, mid=5 + i % 2) for i in range(40)]
    quiet = [txn(200 + i, 11, 400 * i, 30 + i, mid=None) for i in range(6)]
    return tables(spark, [customer(1)], [account(10, 1), account(11, 1)], [merchant(5), merchant(6)], busy + quiet)


def test_cleaning_does_not_sort_transactions_for_their_merchants(spark):
    t = _tables(spark)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        clean = clean_transactions(t["bank_transactions"], t["accounts"], t["customers"], t["merchants"])
        plan = clean._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "ShuffledHashJoin [merchant_id" in plan and "SortMergeJoin [merchant_id" not in plan


def test_cleaning_does_not_sort_transactions_before_they_move(spark):
    """Input splits are not sorted as a whole to find the first copy of each id."""
    t = _tables(spark)
    clean = clean_transactions(t["bank_transactions"], t["accounts"], t["customers"], t["merchants"])
    assert "WindowGroupLimit" not in clean._jdf.queryExecution().executedPlan().toString()


def test_channel_velocity_is_the_same_for_whole_and_split_accounts(spark):
    channels = ("Card Present", "Online Banking", "ATM")
    busy = [txn(100 + i, 10, 180 * (i // 3), 20 + i % 9, channel=channels[i * i % 3]) for i in range(40)]
    quiet = [txn(200 + i, 11, 30 * i, 30 + i, channel=channels[i // 2 % 3]) for i in range(9)]
    t = tables(spark, [customer(1)], [account(10, 1), account(11, 1)], [merchant(5)], busy + quiet)
    clean = clean_transactions(t["bank_transactions"], t["accounts"], t["customers"], t["merchants"])
    split, mixed, whole = (
        sorted(account_velocity_by_channel(clean, RuleSettings(busy_rows=n)).collect(), key=lambda r: r["transaction_id"]) for n in (0, 20, 1000))
    assert len(split) == 49 and split == mixed == whole


def test_channel_velocity_moves_each_row_once_for_ordinary_accounts(spark, small_tables):
    """No further rows are made for the starts and ends of time ranges."""
    plan = jobs.account_velocity_by_channel(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and "Generate explode" not in plan


def test_account_history_is_the_same_for_whole_and_split_accounts(spark):
    t = _tables(spark)
    clean = clean_transactions(t["bank_transactions"], t["accounts"], t["customers"], t["merchants"])
    split, mixed, whole = (
        sorted(engineer_features(clean, RuleSettings(busy_rows=n)).collect(), key=lambda r: r["transaction_id"]) for n in (0, 20, 1000))
    assert len(split) == 46 and split == mixed == whole


def test_risk_view_is_the_same_for_whole_and_split_accounts(spark):
    t = _tables(spark)
    split, mixed, whole = (
        sorted(transaction_risk_features(t["bank_transactions"], t["accounts"], t["customers"], t["merchants"], RuleSettings(busy_rows=n), whole_accounts=True).collect(),
               key=lambda r: r["transaction_id"]) for n in (0, 20, 1000))
    assert len(split) == 46 and split == mixed == whole


def _moves_by_account(df):
    """How often rows are sent to the task of their account."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"Exchange hashpartitioning\(account_id#\d+L?, \d+\)", plan))
