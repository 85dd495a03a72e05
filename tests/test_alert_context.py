"""The stream join of alerts and transactions, on records made up for the tests."""

from __future__ import annotations

import datetime as dt

from ledgerwatch.streaming import alert_context
from tests.rows import T0, frame, txn

DAY = 24 * 60


def alert(aid, tid, minutes, score=50):
    return (aid, tid, T0 + dt.timedelta(minutes=minutes), "Velocity", "High", score, "Open", "rule")


def land(spark, folder, table, rows):
    frame(spark, table, rows).coalesce(1).write.mode("append").parquet(folder)


def run(spark, base):
    query = alert_context.start_alert_context(
        alert_context.read_stream(spark, "bank_transactions", f"{base}/transactions"),
        alert_context.read_stream(spark, "fraud_alerts", f"{base}/alerts"), f"{base}/out", f"{base}/checkpoint")
    query.awaitTermination()
    return query


def test_late_records_are_joined_and_old_ones_forgotten(spark, tmp_path):
    base = str(tmp_path)
    from decimal import Decimal

    score = Decimal("50.00")
    late = T0 + dt.timedelta(days=4)
    # The alert of transaction 1 is there first; its record arrives four days late.
    land(spark, f"{base}/alerts", "fraud_alerts", [alert(1, 1, 60, score), alert(2, 2, 5, score), alert(3, 3, DAY + 10, score)])
    land(spark, f"{base}/transactions", "bank_transactions", [
        txn(2, 10, 0, 5), txn(2, 10, 0, 5), txn(3, 10, 10, 7), txn(4, 10, None, 7)])
    run(spark, base)
    land(spark, f"{base}/transactions", "bank_transactions", [txn(5, 11, 4 * DAY - 1, 9)])
    land(spark, f"{base}/alerts", "fraud_alerts", [alert(5, 5, 4 * DAY, score)])
    run(spark, base)
    land(spark, f"{base}/transactions", "bank_transactions", [
        txn(1, 12, 0, 3, created=late), txn(6, 12, 0, 3, created=late + dt.timedelta(seconds=1))])
    land(spark, f"{base}/alerts", "fraud_alerts", [alert(6, 6, 5 * DAY - 5, score), alert(7, 3, DAY + 11, score)])
    run(spark, base)
    found = sorted((r.alert_id, r.transaction_id, r.complete_ts) for r in spark.read.parquet(f"{base}/out").collect())
    minute = dt.timedelta(minutes=1)
    second = T0 + 5 * minute
    assert found == [(1, 1, late), (2, 2, second), (2, 2, second), (3, 3, T0 + (DAY + 10) * minute), (5, 5, T0 + 4 * DAY * minute)]
    # Weeks later nothing of this is kept in the state any more.
    for week in (3, 4, 5):
        land(spark, f"{base}/transactions", "bank_transactions", [txn(100 + week, 13, week * 7 * DAY, 1)])
        land(spark, f"{base}/alerts", "fraud_alerts", [alert(100 + week, 1, week * 7 * DAY, score)])
    query = run(spark, base)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 4
