"""Builders of small raw tables for unit tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerwatch.sources.schemas import raw_schema

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)


def customer(cid, first="Ana", last="Lopez", country="US", city="Springfield", kyc="Low"):
    return (cid, first, last, f"c{cid}@example.com", None, dt.date(1990, 1, 1), country, city,
            "Retail", kyc, dt.date(2020, 1, 1), True)


def account(aid, cid, status="Open"):
    return (aid, cid, f"A-{aid}", "Checking", dt.date(2020, 1, 1), status, Decimal("100.00"), "USD")


def merchant(mid, name="Shop", category="Grocery", rating="Low", country="US", city="Springfield"):
    return (mid, name, category, country, city, rating, False)


def txn(tid, aid, minutes, amount, mid=None, country="US", city="Springfield", created=None,
        channel="Card Present", international=False, card_present=True, fraud=False, ip=None):
    ts = None if minutes is None else T0 + dt.timedelta(minutes=minutes)
    created_at = created or (ts or T0) + dt.timedelta(seconds=5)
    amt = None if amount is None else Decimal(str(amount))
    return (tid, aid, mid, ts, amt, "USD", "Purchase", channel, "Approved", country, city,
            "dev-1", ip, international, card_present, fraud, created_at)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, raw_schema(table))


def tables(spark, customers, accounts, merchants, transactions, alerts=(), cases=()):
    return {
        "customers": frame(spark, "customers", customers),
        "accounts": frame(spark, "accounts", accounts),
        "merchants": frame(spark, "merchants", merchants),
        "bank_transactions": frame(spark, "bank_transactions", transactions),
        "fraud_alerts": frame(spark, "fraud_alerts", list(alerts)),
        "case_reviews": frame(spark, "case_reviews", list(cases)),
    }
