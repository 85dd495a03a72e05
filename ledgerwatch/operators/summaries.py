"""Summaries that answer many later questions: subtotals, daily sketches and the case backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import count_true, safe_ratio
from ledgerwatch.operators.reports import over_stages

EXPOSURE_KEYS = ("transaction_country", "transaction_channel", "merchant_category")

# Sizes of the daily sketches: distinct counts within about 1 %, quantile
# positions within about 0.5 %. A sketch takes some 20 kB, however busy the day.
DISTINCT_LOG_SIZE = 14
QUANTILE_SIZE = 800


def fraud_exposure(clean: DataFrame, keys: tuple[str, ...] = EXPOSURE_KEYS) -> DataFrame:
    """Volume, value and fraud for every combination of ``keys``, with all subtotals.

    ``subtotal_keys`` has one bit for each key, the first one highest: 1 where all
    values are added up. It tells a subtotal from a group whose value is null.
    Rows are added up once per full combination; subtotals are built from these.
    """
    groups = clean.groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum("amount").alias("amount"), count_true("fraud_label").alias("fraud"))
    return groups.cube(*keys).agg(
        F.sum("n").alias("transaction_count"), F.sum("amount").cast("decimal(24,2)").alias("total_amount"),
        F.sum("fraud").alias("confirmed_fraud_count"), F.grouping_id().alias("subtotal_keys")).where(
        "transaction_count > 0").withColumn("fraud_rate", safe_ratio("confirmed_fraud_count", "transaction_count"))


def daily_activity(clean: DataFrame) -> DataFrame:
    """One row per date with its row count and sketches of its accounts and amounts."""
    return clean.groupBy("transaction_date").agg(
        F.count("*").alias("transaction_count"),
        F.hll_sketch_agg("account_id", DISTINCT_LOG_SIZE).alias("accounts"),
        F.kll_sketch_agg_double(F.col("amount").cast("double"), QUANTILE_SIZE).alias("amounts"))


def rolling_activity(daily: DataFrame, days: int = 30) -> DataFrame:
    """Active accounts and typical amounts of the ``days`` up to each date, from ``daily_activity`` rows alone."""
    later = F.explode(F.sequence("transaction_date", F.date_add("transaction_date", days - 1)))
    dates = daily.select("transaction_date")
    merged = daily.withColumn("transaction_date", later).join(dates, "transaction_date", "left_semi").groupBy("transaction_date").agg(
        F.sum("transaction_count").alias("transaction_count"), F.hll_union_agg("accounts").alias("accounts"),
        F.kll_merge_agg_double("amounts", QUANTILE_SIZE).alias("amounts"))
    return merged.select(
        "transaction_date", "transaction_count", F.hll_sketch_estimate("accounts").alias("active_accounts"),
        F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)).alias("median_amount"),
        F.kll_sketch_get_quantile_double("amounts", F.lit(0.95)).alias("p95_amount"))


def case_backlog_daily(cases: DataFrame) -> DataFrame:
    """Cases opened, closed and still open at the end of each date, and since when the oldest is open.

    Closed cases without a closing time are left out. A case closed on a date
    before its opening is never open.
    """
    known = cases.where(~(F.col("case_status").eqNullSafe("Closed") & F.col("case_closed_ts").isNull())).select(
        "case_opened_ts", F.to_date("case_opened_ts").alias("opened"), F.to_date("case_closed_ts").alias("closed"))
    was_open = F.coalesce(F.col("closed") > F.col("opened"), F.col("opened").isNotNull())
    changes = known.select("case_opened_ts", was_open.alias("was_open"), F.inline(F.array(
        F.struct(F.col("opened").alias("backlog_date"), F.lit(1).alias("change")),
        F.struct(F.col("closed").alias("backlog_date"), F.lit(-1).alias("change"))))).where("backlog_date IS NOT NULL")
    per_date = changes.groupBy("backlog_date").agg(
        F.count_if(F.col("change") == 1).alias("opened_count"), F.count_if(F.col("change") == -1).alias("closed_count"),
        F.sum(F.when(F.col("was_open"), F.col("change")).otherwise(0)).alias("change"))
    # From here on there is at most one row per date.
    calendar = per_date.agg(F.min("backlog_date").alias("first"), F.max("backlog_date").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("backlog_date"))
    # Of all cases closed on one date, the one opened first is the oldest on every
    # day before. It stays the oldest of all until a yet older one's date is past.
    oldest = known.where(was_open).groupBy(F.coalesce("closed", F.lit("9999-12-31").cast("date")).alias("until")).agg(
        F.min("case_opened_ts").alias("oldest_opened_ts"))
    older = Window.orderBy("oldest_opened_ts", F.desc("until")).rowsBetween(Window.unboundedPreceding, -1)
    spans = oldest.withColumn("from", F.greatest(F.to_date("oldest_opened_ts"), F.max("until").over(older)))
    so_far = Window.orderBy("backlog_date").rowsBetween(Window.unboundedPreceding, 0)
    days = calendar.join(per_date, "backlog_date", "left").select(
        "backlog_date", F.coalesce("opened_count", F.lit(0)).alias("opened_count"), F.coalesce("closed_count", F.lit(0)).alias("closed_count"),
        F.coalesce(F.sum("change").over(so_far), F.lit(0)).alias("open_count"))
    return days.join(F.broadcast(spans), (F.col("backlog_date") >= F.col("from")) & (F.col("backlog_date") < F.col("until")), "left").select(
        *days.columns, "oldest_opened_ts").orderBy("backlog_date")


# Reference SQL (DuckDB, over the raw tables registered under their names).
FRAUD_EXPOSURE_SUBTOTALS_SQL = over_stages("""
SELECT transaction_country, transaction_channel, merchant_category, count(*) AS transaction_count,
  CAST(sum(amount) AS DECIMAL(24,2)) AS total_amount, count(*) FILTER (WHERE fraud_label) AS confirmed_fraud_count,
  (count(*) FILTER (WHERE fraud_label))::DOUBLE / count(*) AS fraud_rate
FROM clean GROUP BY CUBE (transaction_country, transaction_channel, merchant_category) HAVING count(*) > 0
""")

CASE_BACKLOG_DAILY_SQL = """
WITH r AS (
  SELECT case_opened_ts, CAST(case_opened_ts AS DATE) AS opened, CAST(case_closed_ts AS DATE) AS closed
  FROM case_reviews WHERE NOT (case_status = 'Closed' AND case_closed_ts IS NULL)
), days AS (
  SELECT CAST(unnest(generate_series(least(min(opened), min(closed)), greatest(max(opened), max(closed)), INTERVAL 1 DAY)) AS DATE) AS backlog_date
  FROM r)
SELECT backlog_date, count(*) FILTER (WHERE opened = backlog_date) AS opened_count,
  count(*) FILTER (WHERE closed = backlog_date) AS closed_count,
  count(*) FILTER (WHERE opened <= backlog_date AND (closed IS NULL OR closed > backlog_date)) AS open_count,
  min(case_opened_ts) FILTER (WHERE opened <= backlog_date AND (closed IS NULL OR closed > backlog_date)) AS oldest_opened_ts
FROM days, r GROUP BY backlog_date ORDER BY backlog_date
"""
