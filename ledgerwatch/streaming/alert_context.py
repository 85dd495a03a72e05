"""Joins arriving alerts to arriving transactions, whichever comes first.

Both streams are joined on the transaction id within a span of event time. A
record waits in the join's state until the watermark shows that no partner can
arrive any more; then it is forgotten. The checkpoint keeps state and progress,
and the file sink writes every result once, so a restart loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.sources.schemas import raw_schema

COLUMNS = ("alert_id", "transaction_id", "account_id", "alert_severity", "risk_score", "alert_created_ts",
           "transaction_ts", "amount", "complete_ts")

# A record of exactly the greatest delay is still in time.
SLACK = "1 second"


def read_stream(spark: SparkSession, table: str, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Records of ``table`` dropped as Parquet files into ``landing_dir``, oldest file first."""
    return spark.readStream.schema(raw_schema(table)).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def alerts_with_transactions(transactions: DataFrame, alerts: DataFrame, within_hours: int = 24, late_days: int = 4,
                             clock_ahead_hours: int = 24) -> DataFrame:
    """One row per alert and transaction record with the same id, timed at most ``within_hours`` apart.

    Transactions without a time, or that arrived more than ``late_days`` after it,
    are left out. ``complete_ts`` is when both records were there. A device's clock
    may run up to ``clock_ahead_hours`` ahead of the arrival; records beyond that
    are left out too, as one of them would move the watermark past all others.
    """
    delay = F.col("created_at") - F.col("transaction_ts")
    on_time = transactions.where((delay <= F.make_dt_interval(days=F.lit(late_days))) & (delay >= -F.make_dt_interval(hours=F.lit(clock_ahead_hours))))
    # Watermarks need times with a zone; the session's is UTC.
    paid = on_time.select(
        F.col("transaction_id").alias("paid_id"), "account_id", "transaction_ts", "amount", "created_at",
        F.col("transaction_ts").cast("timestamp").alias("paid_at")).withWatermark("paid_at", f"{24 * late_days + clock_ahead_hours} hours {SLACK}")
    raised = alerts.withColumn("raised_at", F.col("alert_created_ts").cast("timestamp")).withWatermark("raised_at", f"{late_days} days {SLACK}")
    span = F.expr(f"INTERVAL {within_hours} HOURS")
    near = (F.col("raised_at") >= F.col("paid_at") - span) & (F.col("raised_at") <= F.col("paid_at") + span)
    joined = raised.join(paid, (F.col("transaction_id") == F.col("paid_id")) & near)
    return joined.withColumn("complete_ts", F.greatest("created_at", "alert_created_ts")).select(*COLUMNS)


def start_alert_context(transactions: DataFrame, alerts: DataFrame, output_dir: str, checkpoint_dir: str,
                        available_now: bool = True, **limits: int) -> StreamingQuery:
    """Start writing alerts with their transactions to ``output_dir``; returns the running query."""
    writer = alerts_with_transactions(transactions, alerts, **limits).writeStream.format("parquet").option(
        "path", output_dir).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


# Reference SQL (DuckDB, over the raw tables registered under their names).
ALERT_CONTEXT_SQL = """
SELECT a.alert_id, a.transaction_id, t.account_id, a.alert_severity, a.risk_score, a.alert_created_ts, t.transaction_ts, t.amount,
  greatest(t.created_at, a.alert_created_ts) AS complete_ts
FROM fraud_alerts a JOIN bank_transactions t ON a.transaction_id = t.transaction_id
WHERE t.created_at - t.transaction_ts <= INTERVAL 4 DAY
  AND a.alert_created_ts BETWEEN t.transaction_ts - INTERVAL 24 HOUR AND t.transaction_ts + INTERVAL 24 HOUR
"""
