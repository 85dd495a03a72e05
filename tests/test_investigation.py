"""Rings, channel switches, outcomes, ranks and revised scores, on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerwatch.operators import investigation
from ledgerwatch.operators.cleaning import clean_transactions
from ledgerwatch.operators.scoring import score_transactions_rules_only
from ledgerwatch.plans import pipeline
from ledgerwatch.settings import MODEL_FEATURES
from tests.rows import T0, account, customer, merchant, tables, txn


def _clean(t):
    return clean_transactions(t["bank_transactions"], t["accounts"], t["customers"], t["merchants"])


def test_rings_follow_chains_and_skip_blank_devices(spark):
    rows = [(1, "a", True), (2, "a", None), (2, "b", False), (3, "b", True), (3, None, True), (4, " \t", True),
            (5, "", True), (6, None, True), (7, "A", True), (9, "c", False), (8, "c", False), (8, "c", False)]
    clean = spark.createDataFrame(rows, "account_id long, device_id string, fraud_label boolean")
    found = sorted(map(tuple, investigation.shared_device_rings(clean).collect()))
    assert found == [(1, 1, 3, 3), (2, 1, 3, 3), (3, 1, 3, 3), (8, 8, 2, 0), (9, 8, 2, 0)]
    assert investigation.shared_device_rings(clean.limit(0)).count() == 0


def test_channels_in_use_lapse_after_the_range(spark):
    # (id, minute, channel): B is last used exactly an hour before id 4, and over an hour before id 5.
    rows = [(1, 0, "A"), (2, 0, "B"), (3, 10, "A"), (4, 60, "A"), (5, 61, "A"), (6, 61, "")]
    clean = spark.createDataFrame([(i, 7, c, T0 + dt.timedelta(minutes=m), Decimal(i)) for i, m, c in rows],
                                  "transaction_id long, account_id long, transaction_channel string, "
                                  "transaction_ts timestamp_ntz, amount decimal(14,2)")
    found = {r.transaction_id: r for r in investigation.account_velocity_by_channel(clean).collect()}
    assert [found[i].channels_last_hour for i in range(1, 7)] == [1, 2, 2, 2, 1, 2]
    assert [found[i].channels_last_24h for i in range(1, 7)] == [1, 2, 2, 2, 2, 3]
    assert [found[i].channel_transactions_last_hour for i in range(1, 7)] == [1, 1, 2, 3, 3, 1]
    assert found[5].channel_amount_last_hour == 12 and found[5].channel_amount_last_24h == 13


def test_every_record_has_one_outcome_and_dropped_ones_are_written(spark, tmp_path):
    t = tables(spark, [customer(1)], [account(10, 1), account(11, 99)], [merchant(5)], [
        txn(1, 10, 0, 5), txn(1, 10, 0, 5), txn(2, 10, 9, 7), txn(2, 10, 3, 0), txn(3, 10, None, 4),
        txn(4, 10, 1, None), txn(5, 11, 1, 2), txn(6, 77, 1, 3), txn(7, 77, 0, 1), txn(7, 10, 5, 1)])
    for name, frame in t.items():
        frame.write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r.outcome: (r.record_count, r.total_amount) for r in
             pipeline.reconcile_transactions(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert found == {"missing_account": (2, 4), "missing_customer": (1, 2), "repeated_id": (2, 12),
                     "missing_time": (1, 4), "missing_amount": (1, 0), "non_positive_amount": (1, 0), "kept": (2, 6)}
    assert spark.read.parquet(f"{tmp_path}/out/dropped").count() == 8
    assert _clean(t).count() == 2


def test_bursts_compare_with_the_latest_busy_hours(spark):
    counts = {0: 1, 1: 1, 30: 3, 31: 4}
    rows = [(1, "Shop", T0 + dt.timedelta(hours=h, seconds=i)) for h, n in counts.items() for i in range(n)]
    clean = spark.createDataFrame(rows + [(None, "none", T0)] * 9,
                                  "merchant_id long, merchant_name string, transaction_ts timestamp_ntz")
    found = [(r.hour_start, r.transaction_count, r.baseline_count) for r in investigation.merchant_burst_alerts(clean).collect()]
    assert found == [(T0 + dt.timedelta(hours=30), 3, 1.0)]


def _feature_rows(spark, n, fraud=lambda i: False):
    names = [c for c in MODEL_FEATURES if c != "amount"]
    rows = [(i, T0 + dt.timedelta(minutes=i), fraud(i), 1000.0 if fraud(i) else float(i % 10), *[float(i * k % 7) for k in range(len(names))])
            for i in range(n)]
    return spark.createDataFrame(rows, "transaction_id long, transaction_ts timestamp_ntz, fraud_label boolean, amount double, "
                                 + ", ".join(f"{c} double" for c in names))
