"""Sessions of account activity: transactions with no long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import count_true, micros_between
from ledgerwatch.operators.reports import over_stages
from ledgerwatch.operators.timeline import epoch


def account_sessions(clean: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session; a pause of more than ``gap_minutes`` starts a new one.

    Time is cut into slots as long as the gap. Rows of one slot always belong
    together, so only whole slots are put in order: an account has no more of
    them than the covered period holds, however many transactions it has.
    """
    gap = gap_minutes * 60_000_000
    slot = F.floor(micros_between(epoch(), "transaction_ts") / gap).alias("slot")
    rows = clean.select("account_id", slot, "transaction_ts", "amount", "merchant_id", "fraud_label")
    slots = rows.groupBy("account_id", "slot").agg(
        F.min("transaction_ts").alias("first"), F.max("transaction_ts").alias("last"))
    in_order = Window.partitionBy("account_id").orderBy("slot")
    pause = micros_between(F.lag("last").over(in_order), "first")
    starts = slots.withColumn("start", F.when(F.coalesce(pause > gap, F.lit(True)), F.col("first")))
    sessions = starts.select("account_id", "slot", F.last("start", ignorenulls=True).over(in_order).alias("session_start"))
    # Merchants are counted after each became one row per slot.
    visits = rows.groupBy("account_id", "slot", "merchant_id").agg(
        F.max("transaction_ts").alias("last"), F.count("*").alias("n"), F.sum("amount").alias("amount"),
        count_true("fraud_label").alias("fraud"))
    return visits.join(sessions, ["account_id", "slot"]).groupBy("account_id", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("n").alias("transaction_count"),
        F.sum("amount").cast("decimal(24,2)").alias("total_amount"),
        F.countDistinct("merchant_id").alias("merchant_count"),
        F.sum("fraud").alias("confirmed_fraud_count"))


# Reference SQL (DuckDB, over the raw tables registered under their names).
ACCOUNT_SESSIONS_SQL = over_stages("""
, marked AS (
  SELECT *, coalesce(transaction_ts - lag(transaction_ts) OVER (PARTITION BY account_id ORDER BY transaction_ts, transaction_id)
                     > INTERVAL 30 MINUTE, true) AS starts
  FROM clean
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY account_id ORDER BY transaction_ts, transaction_id ROWS UNBOUNDED PRECEDING) AS session
  FROM marked)
SELECT account_id, min(transaction_ts) AS session_start, max(transaction_ts) AS session_end, count(*) AS transaction_count,
  CAST(sum(amount) AS DECIMAL(24,2)) AS total_amount, count(DISTINCT merchant_id) AS merchant_count,
  count(*) FILTER (WHERE fraud_label) AS confirmed_fraud_count
FROM numbered GROUP BY account_id, session
""")
