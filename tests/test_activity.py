"""Sessions, joins by time, subtotals, sketches, ranks, run comparison and explanations on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import comparison, explanations, sessions, summaries, timed_joins
from ledgerwatch.operators.reports import customer_risk_summary
from ledgerwatch.plans import pipeline
from tests.compare import assert_matches_sql
from tests.rows import T0

PAYMENT = ("transaction_id long, account_id long, customer_id long, transaction_ts timestamp_ntz, amount decimal(14,2), "
           "merchant_id long, fraud_label boolean")


@pytest.fixture(scope="module")
def payments():
    """3,000 payments; half of them belong to account 1, many at equal times."""
    draw = random.Random(11)
    return [(i, 1 if i % 2 else draw.randint(2, 9), 1 if i % 2 else draw.randint(2, 4), T0 + dt.timedelta(minutes=draw.randint(0, 40_000)),
             Decimal(draw.randint(1, 9999)) / 100, draw.choice([None, 5, 6, 7]), draw.choice([None, True, False])) for i in range(3000)]


@pytest.fixture(scope="module")
def clean(spark, payments):
    return spark.createDataFrame(payments, PAYMENT)


def test_sessions_by_walking_through_each_account(clean, payments):
    expected, last = {}, {}
    for row in sorted(payments, key=lambda p: (p[3], p[0])):
        _, account, _, ts, amount, merchant, fraud = row
        start, before = last.get(account, (ts, None))
        if before is None or ts - before > dt.timedelta(minutes=30):
            start = ts
        last[account] = start, ts
        expected.setdefault((account, start), []).append((ts, amount, merchant, fraud))
    found = sessions.account_sessions(clean).collect()
    assert len(found) == len(expected) > 1000
    for r in found:
        rows = expected[r.account_id, r.session_start]
        assert (r.session_end, r.transaction_count, r.total_amount) == (rows[-1][0], len(rows), sum(a for _, a, _, _ in rows))
        assert r.merchant_count == len({m for *_, m, _ in rows} - {None}) and r.confirmed_fraud_count == sum(f is True for *_, f in rows)


def test_a_pause_as_long_as_the_gap_keeps_a_session(spark):
    times = [0, 30, 60, 91, 91]
    rows = [(i, 1, 1, T0 + dt.timedelta(minutes=m), Decimal(1), None, None) for i, m in enumerate(times)]
    found = sessions.account_sessions(spark.createDataFrame(rows, PAYMENT)).orderBy("session_start").collect()
    assert [r.transaction_count for r in found] == [3, 2]
    assert sessions.account_sessions(spark.createDataFrame([], PAYMENT)).count() == 0


def test_last_before_by_brute_force(spark, clean, payments):
    draw = random.Random(12)
    events = [(i, draw.randint(1, 10), draw.choice(payments)[3] + dt.timedelta(seconds=draw.choice([-1, 0, 1, 86_400]))) for i in range(400)]
    frame = spark.createDataFrame(events, "event long, account_id long, at timestamp_ntz")
    found = timed_joins.with_last_before(frame, "at", clean, "transaction_ts", "account_id", ["transaction_id"])
    assert found.count() == 400
    for r in found.collect():
        before = [(ts, i) for i, account, _, ts, *_ in payments if account == r.account_id and ts < r.at]
        assert (tuple(r["last"]) if r["last"] else None) == (max(before) if before else None)


def test_totals_of_overlapping_and_open_intervals(spark, clean, payments):
    draw = random.Random(13)
    intervals = []
    for i in range(400):
        start = draw.choice(payments)[3]
        end = draw.choice([None, start, start - dt.timedelta(days=1), draw.choice(payments)[3]])
        intervals.append((i, draw.randint(1, 5), start, end))
    frame = spark.createDataFrame(intervals, "id long, customer_id long, start timestamp_ntz, end timestamp_ntz")
    found = timed_joins.with_totals_between(frame, "start", "end", clean, "transaction_ts", "customer_id",
                                            {"n": F.lit(1).cast("long"), "total": F.col("amount")}).collect()
    assert len(found) == 400
    for r in found:
        inside = [p[4] for p in payments if p[2] == r.customer_id and p[3] >= r.start and (r.end is None or p[3] <= r.end)]
        assert (r.n, r.total) == (len(inside), sum(inside))


def test_subtotals_differ_from_null_groups(spark):
    rows = [("US", None, "Shop", Decimal(1), True), ("US", "ATM", "Shop", Decimal(2), False), (None, None, "Shop", Decimal(4), None)]
    frame = spark.createDataFrame(rows, "transaction_country string, transaction_channel string, merchant_category string, "
                                        "amount decimal(14,2), fraud_label boolean")
    found = {(r.transaction_country, r.transaction_channel, r.merchant_category, r.subtotal_keys): (int(r.total_amount), r.fraud_rate)
             for r in summaries.fraud_exposure(frame).collect()}
    assert found[None, None, None, 0b111] == (7, 1 / 3)
    assert found["US", None, "Shop", 0b010] == (3, 0.5) and found["US", None, "Shop", 0b000] == (1, 1.0)
    assert sum(total for (*_, keys), (total, _) in found.items() if keys == 0b011) == 7
    assert summaries.fraud_exposure(frame.limit(0)).count() == 0


def test_runs_compared_both_ways(spark):
    schema = "transaction_id long, final_risk_score double, risk_band string"
    old = spark.createDataFrame([(1, 5.0, "Low"), (1, 5.0, "Low"), (2, 9.0, None), (3, 1.0, "Low"), (4, None, None), (6, 2.0, "Low")], schema)
    new = spark.createDataFrame([(1, 5.0, "Low"), (2, 9.0, None), (3, 2.0, "Low"), (4, None, None), (4, None, None), (5, 7.0, "High")], schema)
    found = {tuple(r) for r in comparison.compare_runs(old, new).collect()}
    assert found == {(1, 5.0, "Low", 2, 1, "changed"), (3, 1.0, "Low", 1, 0, "changed"), (3, 2.0, "Low", 0, 1, "changed"),
                     (4, None, None, 1, 2, "changed"), (5, 7.0, "High", 0, 1, "added"), (6, 2.0, "Low", 1, 0, "removed")}
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {tuple(r) for r in comparison.compare_runs(new, old).collect()} == {(*r[:3], r[4], r[3], swapped[r[5]]) for r in found}


def test_points_add_up_to_the_score(spark, medium_tables, tmp_path):
    explained = pipeline.score_explanations(spark, medium_tables, str(tmp_path))
    wrong = F.least("raw_score", F.lit(100)) != F.col("rule_based_risk_score")
    added = F.aggregate(F.map_values("rule_points"), F.lit(0), lambda total, points: total + points)
    assert explained.where(wrong | (added != F.col("raw_score"))).count() == 0
    assert explained.where("rule_points['base'] = 10").count() == explained.count() > 0
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/rule_totals"), explanations.RULE_TOTALS_SQL, medium_tables)


def test_cases_that_never_were_open(spark):
    def at(day: int | None) -> dt.datetime | None:
        return None if day is None else dt.datetime(2026, 1, day, 9)

    # Opened, closed: same day, before the opening, open until the end, and five days long.
    spans = [(1, 1), (4, 2), (6, None), (3, 8)]
    rows = [("Open", at(a), at(b)) for a, b in spans] + [("Closed", at(1), None)]
    frame = spark.createDataFrame(rows, "case_status string, case_opened_ts timestamp_ntz, case_closed_ts timestamp_ntz")
    found = {r.backlog_date.day: tuple(r)[1:] for r in summaries.case_backlog_daily(frame).collect()}
    assert sorted(found) == list(range(1, 9))
    assert found[1] == (1, 1, 0, None) and found[2] == (0, 1, 0, None) and found[4] == (1, 0, 1, at(3))
    assert found[7] == (0, 0, 2, at(3)) and found[8] == (0, 1, 1, at(6))
    assert summaries.case_backlog_daily(frame.limit(0)).count() == 0
