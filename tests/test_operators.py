"""Edge cases of cleaning, history features, scoring and the view, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from ledgerwatch.operators.cleaning import clean_transactions
from ledgerwatch.operators.features import engineer_features
from ledgerwatch.operators.scoring import score_transactions_rules_only
from ledgerwatch.operators.views import transaction_risk_features
from ledgerwatch.settings import RuleSettings
from ledgerwatch.sources.tables import conform
from tests.rows import T0, account, customer, merchant, tables, txn

SPLIT_EVERYTHING = RuleSettings(chunk_seconds=600, busy_rows=0)


def _clean(t):
    return clean_transactions(t["bank_transactions"], t["accounts"], t["customers"], t["merchants"])


def _by_id(df):
    return {r["transaction_id"]: r for r in df.collect()}


@pytest.fixture(params=["whole", "split"])
def settings(request):
    return RuleSettings(chunk_seconds=10 ** 10) if request.param == "whole" else SPLIT_EVERYTHING


def test_cleaning_strips_defaults_and_resolves_repeats(spark):
    t = tables(
        spark,
        [customer(1, first="\tAna ", last=" Lopez\n", city=" Springfield ")],
        [account(10, 1), account(11, 99)],
        [merchant(5, name="   ", category=" Grocery "), merchant(6)],
        [
            txn(100, 10, 0, 25.5, mid=5, city=" Spring\tfield\t", ip="192.0.2.1"),
            txn(101, 10, 5, 40, mid=None, ip="2001:db8::1"),
            txn(102, 10, 6, 0, mid=6),               # earliest copy has amount 0
            txn(102, 10, 9, 30, mid=6),              # later copy is valid but loses
            txn(103, 11, 7, 10),                     # account of a missing customer
            txn(104, 10, None, 12),                  # no event time
            txn(105, 10, 8, 12, mid=777, ip="10.0.0.1/24"),  # unknown merchant
        ],
    )
    rows = _by_id(_clean(t))
    assert set(rows) == {100, 101, 105}
    a = rows[100]
    assert a.customer_name == "Ana Lopez"
    assert a.customer_city == "Springfield"
    assert a.transaction_city == "Spring\tfield"
    assert a.merchant_name == "Peer / Bank Transfer" and a.merchant_category == "Grocery"
    assert a.ip_address == "192.0.2.1/32"
    b = rows[101]
    assert (b.merchant_name, b.merchant_category, b.merchant_risk_rating) == (
        "Peer / Bank Transfer", "Transfer", "Low")
    assert b.merchant_country == "US" and b.merchant_city == "Springfield"
    assert b.ip_address == "2001:db8::1/128" and b.merchant_is_online is False
    assert rows[105].ip_address == "10.0.0.1/24" and rows[105].merchant_id == 777


def test_history_ties_and_ranges(spark, settings):
    t = tables(
        spark, [customer(1)], [account(10, 1)], [merchant(5), merchant(6, rating="High")],
        [
            txn(1, 10, 0, 1200, mid=5), txn(2, 10, 60 * 24, 1200, mid=5),
            txn(3, 10, 60 * 48, 7600, mid=6),
            txn(4, 10, 60 * 48, 10, mid=None), txn(5, 10, 60 * 48, 20, mid=None),
        ],
    )
    f = _by_id(engineer_features(_clean(t), settings))
    first = f[1]
    assert first.prior_account_avg_amount is None and first.prior_account_std_amount is None
    assert first.transactions_last_hour == 1 and first.new_merchant_flag
    assert f[2].transactions_last_24h == 2          # exactly 24 hours apart
    third = f[3]
    assert third.prior_account_std_amount == 0.0 and third.amount_z_score is None
    assert third.amount_to_prior_avg_ratio == pytest.approx(6.333333333, rel=1e-9)
    assert third.sudden_spend_increase_flag and third.above_prior_max_flag
    assert [f[i].transactions_last_hour for i in (3, 4, 5)] == [1, 2, 3]   # ties count up to the row
    assert f[4].prior_unique_merchant_count == 2 and not f[4].new_merchant_flag
    assert [f[i].account_transaction_sequence for i in (1, 2, 3, 4, 5)] == [1, 2, 3, 4, 5]


def test_view_counts_every_tied_row(spark, settings):
    t = tables(spark, [customer(1)], [account(10, 1)], [merchant(5)],
               [txn(i, 10, 0, 10 * i, mid=5) for i in (1, 2, 3)])
    v = _by_id(transaction_risk_features(t["bank_transactions"], t["accounts"], t["customers"],
                                         t["merchants"], settings))
    assert [v[i].transactions_last_hour for i in (1, 2, 3)] == [3, 3, 3]
    assert v[3].velocity_flag and v[1].prior_avg_amount is None
    assert v[3].prior_avg_amount == pytest.approx(15.0)


def test_sudden_spend_is_exact_at_the_boundary(spark):
    t = tables(spark, [customer(1)], [account(10, 1)], [merchant(5)],
               [txn(1, 10, 0, 0.10, mid=5), txn(2, 10, 600, 0.30, mid=5)])
    f = _by_id(engineer_features(_clean(t)))
    assert f[2].sudden_spend_increase_flag
    scored = _by_id(score_transactions_rules_only(engineer_features(_clean(t))))
    # 10 base + 15 sudden spend + 8 above prior max + ratio tier 5 (exactly 3x)
    assert scored[2].rule_based_risk_score == 38.0


def test_rule_score_first_transaction_and_clip(spark):
    t = tables(
        spark, [customer(1, country="US")], [account(10, 1)],
        [merchant(5), merchant(6, rating="High")],
        [
            txn(1, 10, 0, 18.40, mid=5), txn(2, 10, 60, 1120, mid=5),
            txn(3, 10, 60 * 30 + 2, 6500, mid=6, country="FR", international=True,
                card_present=False, channel="Card Not Present"),
        ],
    )
    scored = _by_id(score_transactions_rules_only(engineer_features(_clean(t))))
    assert scored[1].rule_based_risk_score == 17.0      # base 10 + new merchant 7
    assert scored[3].rule_based_risk_score == 100.0     # raw score above 100 is clipped
    assert scored[3].risk_band == "Critical"
    assert scored[3].review_priority == "Immediate Review"


def test_history_counts_rows_of_the_first_hour_of_1970(spark, settings):
    minutes = int((dt.datetime(1970, 1, 1, 0, 5) - T0).total_seconds() // 60)
    t = tables(spark, [customer(1)], [account(10, 1)], [merchant(5)],
               [txn(1, 10, minutes, "20.00", 5), txn(2, 10, 0, "30.00", 5), txn(3, 10, 90, "40.00", 5)])
    f = _by_id(engineer_features(_clean(t), settings))
    assert [f[i]["account_transaction_sequence"] for i in (1, 2, 3)] == [1, 2, 3]
    view = transaction_risk_features(t["bank_transactions"], t["accounts"], t["customers"], t["merchants"], settings)
    assert sorted(r["transaction_id"] for r in view.collect()) == [1, 2, 3]


def test_unparsable_raw_values_become_null(spark):
    # Made-up rows as text, one of them corrupted on purpose.
    raw = spark.createDataFrame([("1", "12.50", "2026-01-05 12:00:00"), ("2", "12,5x", "yesterday")],
                                "transaction_id string, amount string, transaction_ts string")
    found = {r.transaction_id: (r.amount, r.transaction_ts) for r in conform(raw, "bank_transactions").collect()}
    assert found == {1: (Decimal("12.50"), dt.datetime(2026, 1, 5, 12)), 2: (None, None)}

