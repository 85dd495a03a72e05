"""Joins by time: the last record before an event, and totals over an interval.

Both tables are put into one order of time per key, and each event picks up what
came before it (see ``timeline``). No pair of rows is ever formed, and a busy key
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import is_true
from ledgerwatch.operators.reports import over_stages
from ledgerwatch.operators.timeline import running_totals
from ledgerwatch.settings import DEFAULT_SETTINGS, RuleSettings

TS = "transaction_ts"


def with_last_before(events: DataFrame, time: str, history: DataFrame, history_time: str, key: str,
                     columns: list[str], settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """``events`` with ``last``: time and ``columns`` of the key's last ``history`` row strictly before ``time``.

    Of several rows at that time, the one with the largest ``columns`` counts.
    ``last`` is null if there is none.
    """
    found = F.struct(F.col(history_time), *columns)
    rows = history.select(key, F.col(history_time).alias("_at"), F.lit(1).alias("_kind"), found.alias("_row")).unionByName(
        events.select(F.col(key), F.col(time).alias("_at"), F.lit(0).alias("_kind"), F.struct("*").alias("_event")),
        allowMissingColumns=True)
    joined = running_totals(rows, key, "_at", ["_kind"], {"last": ("max", F.col("_row"))}, settings)
    return joined.where("_kind = 0").select("_event.*", "last")


def with_totals_between(intervals: DataFrame, start: str, end: str, history: DataFrame, history_time: str, key: str,
                        measures: dict[str, Column], settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """``intervals`` with the sum of each measure over the key's ``history`` rows timed in [``start``, ``end``].

    A null ``end`` leaves the interval open. Intervals may overlap; one that ends
    before it starts has totals of 0. Rows of ``intervals`` must differ.
    """
    # At equal times an interval's start comes before the records and its end after them.
    ends = F.explode(F.array(
        F.struct(F.col(start).alias("_at"), F.lit(0).alias("_kind")),
        F.struct(F.coalesce(F.col(end), F.lit("9999-12-31").cast("timestamp_ntz")).alias("_at"), F.lit(2).alias("_kind"))))
    probes = intervals.select(key, F.struct(*intervals.columns).alias("_interval"), ends.alias("_end")).select(key, "_interval", "_end.*")
    rows = history.select(key, F.col(history_time).alias("_at"), F.lit(1).alias("_kind"), *[
        value.alias(name) for name, value in measures.items()]).unionByName(probes, allowMissingColumns=True)
    totals = running_totals(rows, key, "_at", ["_kind"], {f"_{name}": ("sum", F.col(name)) for name in measures}, settings)
    sign = F.when(F.col("_kind") == 2, 1).otherwise(-1)
    return totals.where("_kind <> 1").groupBy("_interval").agg(*[
        F.greatest(F.sum(F.col(f"_{name}") * sign), F.lit(0)).alias(name) for name in measures]).select("_interval.*", *measures)


def alert_last_activity(alerts: DataFrame, clean: DataFrame) -> DataFrame:
    """Each alert on a known transaction with the account's last transaction before the alert."""
    alerted = clean.select("transaction_id", "account_id", TS)
    events = alerts.select("alert_id", "transaction_id", "alert_created_ts").join(alerted, "transaction_id")
    found = with_last_before(events, "alert_created_ts", clean, TS, "account_id", ["transaction_id", "amount"])
    last = F.struct(f"last.{TS}", "last.transaction_id")
    return found.select(
        "alert_id", "transaction_id", "account_id", "alert_created_ts",
        F.col("last.transaction_id").alias("last_transaction_id"), F.col(f"last.{TS}").alias("last_transaction_ts"),
        F.col("last.amount").alias("last_amount"),
        (F.col("last").isNotNull() & (last > F.struct(TS, "transaction_id"))).alias("used_since"))


def case_open_activity(cases: DataFrame, alerts: DataFrame, clean: DataFrame) -> DataFrame:
    """What a case's customer spent on all accounts while the case was open.

    Closed cases without a closing time are left out; others without one are still open.
    """
    known = cases.where(~(F.col("case_status").eqNullSafe("Closed") & F.col("case_closed_ts").isNull()))
    intervals = known.select("case_id", "alert_id", "case_opened_ts", "case_closed_ts").join(
        alerts.select("alert_id", "transaction_id"), "alert_id").join(
        clean.select("transaction_id", "customer_id"), "transaction_id").select(
        "case_id", "customer_id", "case_opened_ts", "case_closed_ts")
    found = with_totals_between(intervals, "case_opened_ts", "case_closed_ts", clean, TS, "customer_id", {
        "transaction_count": F.lit(1).cast("long"), "total_amount": F.col("amount"),
        "confirmed_fraud_count": is_true("fraud_label").cast("long")})
    return found.withColumn("total_amount", F.col("total_amount").cast("decimal(24,2)"))


def impossible_travel(clean: DataFrame, within_hours: int = 2, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Card-present payments in another country than the account's last one, at most ``within_hours`` before."""
    country = F.upper("transaction_country")
    used = clean.where(is_true("is_card_present") & F.col("transaction_country").rlike(r"\A[A-Za-z]{2}\z")).select(
        "transaction_id", "account_id", TS, "transaction_country")
    prior = F.struct(TS, "transaction_id", "transaction_country")
    rows = running_totals(used, "account_id", TS, ["transaction_id"], {"prior": ("max", prior)}, settings)
    near = F.col(f"prior.{TS}") >= F.col(TS) - F.make_dt_interval(hours=F.lit(within_hours))
    return rows.where(near & (F.upper("prior.transaction_country") != country)).select(
        "transaction_id", "account_id", TS, "transaction_country", F.col("prior.transaction_id").alias("prior_transaction_id"),
        F.col(f"prior.{TS}").alias("prior_transaction_ts"), F.col("prior.transaction_country").alias("prior_country"))


# Reference SQL (DuckDB, over the raw tables registered under their names).
ALERT_LAST_ACTIVITY_SQL = over_stages("""
SELECT f.alert_id, f.transaction_id, c.account_id, f.alert_created_ts, l.transaction_id AS last_transaction_id,
  l.transaction_ts AS last_transaction_ts, l.amount AS last_amount,
  coalesce((l.transaction_ts, l.transaction_id) > (c.transaction_ts, c.transaction_id), false) AS used_since
FROM fraud_alerts f JOIN clean c ON f.transaction_id = c.transaction_id
LEFT JOIN LATERAL (
  SELECT * FROM clean b WHERE b.account_id = c.account_id AND b.transaction_ts < f.alert_created_ts
  ORDER BY b.transaction_ts DESC, b.transaction_id DESC LIMIT 1) l ON true
""")

CASE_OPEN_ACTIVITY_SQL = over_stages("""
SELECT r.case_id, c.customer_id, r.case_opened_ts, r.case_closed_ts, count(b.transaction_id) AS transaction_count,
  CAST(coalesce(sum(b.amount), 0) AS DECIMAL(24,2)) AS total_amount, count(*) FILTER (WHERE b.fraud_label) AS confirmed_fraud_count
FROM case_reviews r JOIN fraud_alerts f ON r.alert_id = f.alert_id JOIN clean c ON f.transaction_id = c.transaction_id
LEFT JOIN clean b ON b.customer_id = c.customer_id AND b.transaction_ts >= r.case_opened_ts
  AND (r.case_closed_ts IS NULL OR b.transaction_ts <= r.case_closed_ts)
WHERE NOT (r.case_status = 'Closed' AND r.case_closed_ts IS NULL)
GROUP BY r.case_id, c.customer_id, r.case_opened_ts, r.case_closed_ts
""")

IMPOSSIBLE_TRAVEL_SQL = over_stages("""
, used AS (
  SELECT transaction_id, account_id, transaction_ts, transaction_country, lag(transaction_id) OVER w AS prior_transaction_id,
    lag(transaction_ts) OVER w AS prior_transaction_ts, lag(transaction_country) OVER w AS prior_country
  FROM clean WHERE is_card_present AND regexp_full_match(transaction_country, '[A-Za-z]{2}')
  WINDOW w AS (PARTITION BY account_id ORDER BY transaction_ts, transaction_id))
SELECT * FROM used WHERE upper(transaction_country) <> upper(prior_country)
  AND transaction_ts - prior_transaction_ts <= INTERVAL 2 HOUR
""")
