"""Report aggregates and dashboard measures over the scored stage.

All of them are grouped aggregations that Spark combines map-side; top-k
reports use ``orderBy(...).limit(k)``, which plans as a per-partition top-k
followed by a single small merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import count_true, decimal_mean, is_high_risk, safe_ratio
from ledgerwatch.operators.features import ALL_FLAGS
from ledgerwatch.settings import REVIEW_ROUTING, RISK_BANDS

BAND_ORDER = tuple(label for label, _ in RISK_BANDS) + ("Low",)


def five_measures() -> list[Column]:
    """Volume, value, mean final score, high-risk and fraud-labelled counts."""
    return [
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast("decimal(24,2)").alias("total_amount"),
        F.avg("final_risk_score").alias("avg_risk_score"),
        F.count_if(is_high_risk()).alias("high_risk_count"),
        count_true("fraud_label").alias("confirmed_fraud_count"),
    ]


def executive_summary(scored: DataFrame) -> DataFrame:
    """Six headline figures as metric / value rows."""
    totals = scored.agg(
        F.count(F.lit(1)).cast("double").alias("Total transactions"),
        F.round(F.coalesce(F.sum("amount"), F.lit(0)), 2).cast("double").alias("Total transaction value"),
        count_true("fraud_label").cast("double").alias("Confirmed fraud transactions"),
        F.count_if(is_high_risk()).cast("double").alias("High-risk transactions"),
        F.round(F.avg("final_risk_score"), 2).alias("Average final risk score"),
        F.count_if(F.col("risk_band") == "Critical").cast("double").alias("Critical transactions"),
    )
    names = totals.columns
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(f"`{n}`").alias("value")) for n in names
    ])).alias("m")).select("m.metric", "m.value")


def _fixed_rows(spark: SparkSession, column: str, labels) -> DataFrame:
    rows = [(label, i) for i, label in enumerate(labels)]
    return spark.createDataFrame(rows, f"{column} string, _pos int")


def risk_band_distribution(scored: DataFrame) -> DataFrame:
    """Rows per band, Critical to Low, zero-filled."""
    counts = scored.groupBy("risk_band").agg(F.count(F.lit(1)).alias("transaction_count"))
    bands = _fixed_rows(scored.sparkSession, "risk_band", BAND_ORDER)
    return (
        bands.join(counts, "risk_band", "left")
        .select("risk_band", F.coalesce(F.col("transaction_count"), F.lit(0)).cast("long")
                .alias("transaction_count"), "_pos")
        .orderBy("_pos").drop("_pos")
    )


def review_priority_counts(scored: DataFrame) -> DataFrame:
    """Rows per review priority, most urgent first, zero-filled."""
    labels = [REVIEW_ROUTING[b][0] for b in BAND_ORDER]
    counts = scored.groupBy("review_priority").agg(F.count(F.lit(1)).alias("transaction_count"))
    rows = _fixed_rows(scored.sparkSession, "review_priority", labels)
    return (
        rows.join(counts, "review_priority", "left")
        .select("review_priority", F.coalesce(F.col("transaction_count"), F.lit(0)).cast("long")
                .alias("transaction_count"), "_pos")
        .orderBy("_pos").drop("_pos")
    )


def band_fraud_precision(scored: DataFrame) -> DataFrame:
    """Per band: rows, fraud-labelled rows and their share."""
    counts = scored.groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("transactions"), count_true("fraud_label").alias("confirmed_fraud"))
    bands = _fixed_rows(scored.sparkSession, "risk_band", BAND_ORDER)
    joined = bands.join(counts, "risk_band", "left").select(
        "risk_band", "_pos",
        F.coalesce(F.col("transactions"), F.lit(0)).cast("long").alias("transactions"),
        F.coalesce(F.col("confirmed_fraud"), F.lit(0)).cast("long").alias("confirmed_fraud"),
    )
    return joined.withColumn("fraud_share", safe_ratio("confirmed_fraud", "transactions")).orderBy(
        "_pos").drop("_pos")


def customer_risk_summary(scored: DataFrame) -> DataFrame:
    return (
        scored.groupBy("customer_id", "customer_name", "customer_segment", "kyc_risk_rating")
        .agg(*five_measures())
        .orderBy(F.col("high_risk_count").desc(), F.col("avg_risk_score").desc(), "customer_id")
    )


def merchant_category_summary(scored: DataFrame) -> DataFrame:
    return (
        scored.groupBy("merchant_category", "merchant_risk_rating")
        .agg(*five_measures())
        .orderBy(F.col("high_risk_count").desc(), F.col("avg_risk_score").desc())
    )


def daily_risk_summary(scored: DataFrame) -> DataFrame:
    grouped = scored.groupBy("transaction_date").agg(*five_measures())
    return grouped.select("transaction_date", "transaction_count", "total_amount",
                          "high_risk_count", "confirmed_fraud_count", "avg_risk_score").orderBy(
        "transaction_date")


def daily_trend(scored: DataFrame) -> DataFrame:
    return (
        scored.groupBy("transaction_date")
        .agg(F.count(F.lit(1)).alias("transactions"),
             F.count_if(is_high_risk()).alias("high_risk"),
             count_true("fraud_label").alias("confirmed_fraud"))
        .orderBy("transaction_date")
    )


def top_risk_categories(scored: DataFrame, k: int = 10) -> DataFrame:
    return (
        scored.groupBy("merchant_category")
        .agg(F.count(F.lit(1)).alias("transaction_count"),
             F.avg("final_risk_score").alias("avg_risk_score"))
        .orderBy(F.col("avg_risk_score").desc(), F.col("merchant_category").asc())
        .limit(k)
    )


def top_risk_transactions(scored: DataFrame, k: int = 10) -> DataFrame:
    return (
        scored.select(
            "transaction_id",
            F.concat(F.col("customer_name"), F.lit(" #"), F.col("transaction_id").cast("string"))
            .alias("label"),
            "final_risk_score",
        )
        .orderBy(F.col("final_risk_score").desc(), F.col("transaction_id").asc())
        .limit(k)
    )


def _top_group(scored: DataFrame, column: str) -> DataFrame:
    """The value of ``column`` with the highest mean final score (ties: first value)."""
    return (
        scored.groupBy(column).agg(F.avg("final_risk_score").alias("_avg"))
        .orderBy(F.col("_avg").desc(), F.col(column).asc())
        .limit(1)
    )


def headline_insights(scored: DataFrame) -> DataFrame:
    """Totals, fraud rate, and the top customer name and category by mean score."""
    totals = scored.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(24,2)").alias("total_value"),
        F.count_if(is_high_risk()).alias("high_risk_transactions"),
        count_true("fraud_label").alias("confirmed_fraud"),
    ).withColumn("fraud_rate", F.coalesce(safe_ratio("confirmed_fraud", "total_transactions"), F.lit(0.0)))
    customer = _top_group(scored, "customer_name").select(
        F.col("customer_name").alias("top_customer_name"), F.col("_avg").alias("top_customer_avg_score"))
    category = _top_group(scored, "merchant_category").select(
        F.col("merchant_category").alias("top_category"), F.col("_avg").alias("top_category_avg_score"))
    # Each side has at most one row; left joins on true keep the totals on empty input.
    return (
        totals.join(customer, F.lit(True), "left")
        .join(category, F.lit(True), "left")
    )


def category_score_summary(scored: DataFrame) -> DataFrame:
    return (
        scored.groupBy("merchant_category")
        .agg(F.count(F.lit(1)).alias("transactions"),
             F.avg("final_risk_score").alias("avg_risk_score"),
             count_true("fraud_label").alias("confirmed_fraud"))
        .orderBy(F.col("avg_risk_score").desc())
    )


def kpis(scored: DataFrame, by: tuple[str, ...] = (), where: Column | None = None) -> DataFrame:
    """Dashboard key figures, optionally grouped and filtered."""
    rows = scored if where is None else scored.filter(where)
    measures = [
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").cast("decimal(24,2)").alias("total_transaction_value"),
        F.count_if(is_high_risk()).alias("high_risk_transactions"),
        count_true("fraud_label").alias("confirmed_fraud_transactions"),
        F.avg("final_risk_score").alias("average_risk_score"),
        F.count_if(F.col("risk_band") == "Critical").alias("critical_transaction_count"),
    ]
    grouped = rows.groupBy(*by).agg(*measures) if by else rows.agg(*measures)
    return grouped.select(
        *by, "total_transactions", "total_transaction_value", "high_risk_transactions",
        "confirmed_fraud_transactions",
        safe_ratio("confirmed_fraud_transactions", "total_transactions").alias("fraud_rate"),
        "average_risk_score", "critical_transaction_count",
        safe_ratio("high_risk_transactions", "total_transactions").alias("high_risk_review_share"),
    )


def slice_queue(queue: DataFrame, risk_band=None, merchant_category=None,
                transaction_country=None, transaction_channel=None) -> DataFrame:
    """The high-risk queue narrowed by optional exact-value filters."""
    rows = queue
    for column, values in (("risk_band", risk_band), ("merchant_category", merchant_category),
                           ("transaction_country", transaction_country),
                           ("transaction_channel", transaction_channel)):
        if values is not None:
            rows = rows.filter(F.col(column).isin(list(values)))
    return rows.select(
        "transaction_id", "customer_name", "amount", "merchant_category", "final_risk_score",
        "risk_band", "recommended_action",
    ).orderBy(F.col("final_risk_score").desc(), F.col("transaction_id").asc())


def top_risk_customers(customer_summary: DataFrame, k: int = 10) -> DataFrame:
    return customer_summary.orderBy(F.col("avg_risk_score").desc(), F.col("customer_id").asc()).limit(k)


def rule_flag_matrix(features: DataFrame) -> DataFrame:
    return features.groupBy("merchant_category", "transaction_channel").agg(
        F.count(F.lit(1)).alias("transactions"),
        *[count_true(flag).alias(flag[: -len("_flag")] + "_count") for flag in ALL_FLAGS],
    )


def merchant_risk_ranking(scored: DataFrame) -> DataFrame:
    return (
        scored.filter(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id", "merchant_name", "merchant_category", "merchant_risk_rating")
        .agg(*five_measures())
        .orderBy(F.col("high_risk_count").desc(), F.col("avg_risk_score").desc(),
                 F.col("merchant_id").asc())
    )


def monthly_fraud_trend(scored: DataFrame) -> DataFrame:
    """Per calendar month: volume, value, fraud, high-risk, mean score, volume change."""
    monthly = scored.groupBy(F.trunc("transaction_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast("decimal(24,2)").alias("total_amount"),
        count_true("fraud_label").alias("confirmed_fraud_count"),
        F.count_if(is_high_risk()).alias("high_risk_count"),
        F.avg("final_risk_score").alias("avg_risk_score"),
    )
    # A single global ordering over months: one row per month, so tiny.
    by_month = Window.orderBy("month_start")
    previous_month = F.lag("month_start").over(by_month)
    previous_count = F.lag("transaction_count").over(by_month)
    change = F.when(previous_month == F.add_months(F.col("month_start"), -1),
                    F.col("transaction_count") - previous_count)
    return monthly.select(
        "month_start", "transaction_count", "total_amount", "confirmed_fraud_count",
        safe_ratio("confirmed_fraud_count", "transaction_count").alias("fraud_rate"),
        "high_risk_count", "avg_risk_score", change.cast("long").alias("transaction_count_change"),
    ).orderBy("month_start")


def fraud_by_country_channel(scored: DataFrame) -> DataFrame:
    return scored.groupBy("transaction_country", "transaction_channel").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast("decimal(24,2)").alias("total_amount"),
        count_true("fraud_label").alias("confirmed_fraud_count"),
        F.count_if(is_high_risk()).alias("high_risk_count"),
    ).select("transaction_country", "transaction_channel", "transaction_count", "total_amount",
             "confirmed_fraud_count",
             safe_ratio("confirmed_fraud_count", "transaction_count").alias("fraud_rate"),
             "high_risk_count")


def alert_score_agreement(alerts: DataFrame, scored: DataFrame) -> DataFrame:
    """Per alert severity: alerted scored transactions and how many score high-risk."""
    joined = alerts.select("transaction_id", "alert_severity", "risk_score").join(
        scored.select("transaction_id", "risk_band", "final_risk_score"), "transaction_id", "inner")
    return joined.groupBy("alert_severity").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.count_if(is_high_risk()).alias("high_risk_count"),
        F.avg("final_risk_score").alias("avg_final_risk_score"),
        F.sum("risk_score").alias("_score_total"),
        F.count("risk_score").alias("_scores"),
    ).select(
        "alert_severity", "alert_count", "high_risk_count",
        safe_ratio("high_risk_count", "alert_count").alias("agreement_share"),
        "avg_final_risk_score",
        decimal_mean("_score_total", "_scores").alias("avg_alert_risk_score"),
    )


def case_outcome_rates(cases: DataFrame) -> DataFrame:
    """Monthly case completion and false-positive rates."""
    closed = F.col("case_status") == "Closed"
    monthly = cases.groupBy(F.trunc(F.to_date("case_opened_ts"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(closed).alias("closed_cases"),
        F.count_if(closed & (F.col("disposition") == "False Positive")).alias("false_positive_cases"),
        F.count_if(closed & (F.col("disposition") == "Confirmed Fraud")).alias("confirmed_fraud_cases"),
    )
    return monthly.select(
        "month_start", "cases", "closed_cases",
        safe_ratio("closed_cases", "cases").alias("completion_rate"),
        "false_positive_cases", "confirmed_fraud_cases",
        safe_ratio("false_positive_cases", "closed_cases").alias("false_positive_rate"),
    ).orderBy("month_start")



# Reference SQL (DuckDB, over the raw tables registered under their names). Each
# report reads the rules-only scored stage, built by the chain below.
def over_stages(select: str) -> str:
    from ledgerwatch.operators.cleaning import CLEAN_TRANSACTIONS_SQL
    from ledgerwatch.operators.features import ENGINEER_FEATURES_SQL
    from ledgerwatch.operators.scoring import RULES_SCORED_SQL

    return (f"WITH clean AS ({CLEAN_TRANSACTIONS_SQL}), features AS ({ENGINEER_FEATURES_SQL}), "
            f"scored AS ({RULES_SCORED_SQL}) {select}")



_FIVE = """count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(24,2)) AS total_amount,
  avg(final_risk_score) AS avg_risk_score,
  count(*) FILTER (WHERE risk_band IN ('Critical', 'High')) AS high_risk_count,
  count(*) FILTER (WHERE fraud_label) AS confirmed_fraud_count"""

_BANDS = "(VALUES ('Critical', 0), ('High', 1), ('Medium', 2), ('Low', 3)) AS b(risk_band, pos)"

EXECUTIVE_SUMMARY_SQL = over_stages("""
SELECT metric, value FROM (
  SELECT 'Total transactions' AS metric, count(*)::DOUBLE AS value, 1 AS pos FROM scored
  UNION ALL SELECT 'Total transaction value', round(coalesce(sum(amount), 0), 2)::DOUBLE, 2 FROM scored
  UNION ALL SELECT 'Confirmed fraud transactions', (count(*) FILTER (WHERE fraud_label))::DOUBLE, 3 FROM scored
  UNION ALL SELECT 'High-risk transactions',
    (count(*) FILTER (WHERE risk_band IN ('Critical', 'High')))::DOUBLE, 4 FROM scored
  UNION ALL SELECT 'Average final risk score',
    round(CAST(avg(final_risk_score) AS DECIMAL(38,10)), 2)::DOUBLE, 5 FROM scored
  UNION ALL SELECT 'Critical transactions', (count(*) FILTER (WHERE risk_band = 'Critical'))::DOUBLE, 6
    FROM scored
) ORDER BY pos
""")

RISK_BAND_DISTRIBUTION_SQL = over_stages(f"""
SELECT b.risk_band, count(s.transaction_id) AS transaction_count
FROM {_BANDS} LEFT JOIN scored s ON s.risk_band = b.risk_band
GROUP BY b.risk_band, b.pos ORDER BY b.pos
""")

REVIEW_PRIORITY_COUNTS_SQL = over_stages("""
SELECT p.review_priority, count(s.transaction_id) AS transaction_count
FROM (VALUES ('Immediate Review', 0), ('Same Day Review', 1), ('Standard Review', 2), ('Monitor', 3))
  AS p(review_priority, pos)
LEFT JOIN scored s ON s.review_priority = p.review_priority
GROUP BY p.review_priority, p.pos ORDER BY p.pos
""")

BAND_FRAUD_PRECISION_SQL = over_stages(f"""
SELECT b.risk_band, count(s.transaction_id) AS transactions,
  count(s.transaction_id) FILTER (WHERE s.fraud_label) AS confirmed_fraud,
  CASE WHEN count(s.transaction_id) > 0 THEN
    (count(s.transaction_id) FILTER (WHERE s.fraud_label))::DOUBLE / count(s.transaction_id) END
    AS fraud_share
FROM {_BANDS} LEFT JOIN scored s ON s.risk_band = b.risk_band
GROUP BY b.risk_band, b.pos ORDER BY b.pos
""")

CUSTOMER_RISK_SUMMARY_SQL = over_stages(f"""
SELECT customer_id, customer_name, customer_segment, kyc_risk_rating, {_FIVE}
FROM scored GROUP BY ALL ORDER BY high_risk_count DESC, avg_risk_score DESC
""")

MERCHANT_CATEGORY_SUMMARY_SQL = over_stages(f"""
SELECT merchant_category, merchant_risk_rating, {_FIVE}
FROM scored GROUP BY ALL ORDER BY high_risk_count DESC, avg_risk_score DESC
""")

DAILY_RISK_SUMMARY_SQL = over_stages("""
SELECT transaction_date, count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(24,2)) AS total_amount,
  count(*) FILTER (WHERE risk_band IN ('Critical', 'High')) AS high_risk_count,
  count(*) FILTER (WHERE fraud_label) AS confirmed_fraud_count,
  avg(final_risk_score) AS avg_risk_score
FROM scored GROUP BY transaction_date ORDER BY transaction_date
""")

DAILY_TREND_SQL = over_stages("""
SELECT transaction_date, count(*) AS transactions,
  count(*) FILTER (WHERE risk_band IN ('Critical', 'High')) AS high_risk,
  count(*) FILTER (WHERE fraud_label) AS confirmed_fraud
FROM scored GROUP BY transaction_date ORDER BY transaction_date
""")

TOP_RISK_CATEGORIES_SQL = over_stages("""
SELECT merchant_category, count(*) AS transaction_count, avg(final_risk_score) AS avg_risk_score
FROM scored GROUP BY merchant_category
ORDER BY avg_risk_score DESC, merchant_category LIMIT 10
""")

TOP_RISK_TRANSACTIONS_SQL = over_stages("""
SELECT transaction_id, customer_name || ' #' || CAST(transaction_id AS VARCHAR) AS label, final_risk_score
FROM scored ORDER BY final_risk_score DESC, transaction_id LIMIT 10
""")

HEADLINE_INSIGHTS_SQL = over_stages("""
SELECT t.*, c.customer_name AS top_customer_name, c.avg_score AS top_customer_avg_score,
  g.merchant_category AS top_category, g.avg_score AS top_category_avg_score
FROM (SELECT count(*) AS total_transactions,
        CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)) AS total_value,
        count(*) FILTER (WHERE risk_band IN ('Critical', 'High')) AS high_risk_transactions,
        count(*) FILTER (WHERE fraud_label) AS confirmed_fraud,
        coalesce((count(*) FILTER (WHERE fraud_label))::DOUBLE / nullif(count(*), 0), 0) AS fraud_rate
      FROM scored) t
LEFT JOIN (SELECT customer_name, avg(final_risk_score) AS avg_score FROM scored
           GROUP BY customer_name ORDER BY avg_score DESC, customer_name LIMIT 1) c ON true
LEFT JOIN (SELECT merchant_category, avg(final_risk_score) AS avg_score FROM scored
           GROUP BY merchant_category ORDER BY avg_score DESC, merchant_category LIMIT 1) g ON true
""")

CATEGORY_SCORE_SUMMARY_SQL = over_stages("""
SELECT merchant_category, count(*) AS transactions, avg(final_risk_score) AS avg_risk_score,
  count(*) FILTER (WHERE fraud_label) AS confirmed_fraud
FROM scored GROUP BY merchant_category ORDER BY avg_risk_score DESC
""")

KPI_MEASURES_SQL = over_stages("""
SELECT count(*) AS total_transactions,
  CAST(sum(amount) AS DECIMAL(24,2)) AS total_transaction_value,
  count(*) FILTER (WHERE risk_band IN ('Critical', 'High')) AS high_risk_transactions,
  count(*) FILTER (WHERE fraud_label) AS confirmed_fraud_transactions,
  (count(*) FILTER (WHERE fraud_label))::DOUBLE / nullif(count(*), 0) AS fraud_rate,
  avg(final_risk_score) AS average_risk_score,
  count(*) FILTER (WHERE risk_band = 'Critical') AS critical_transaction_count,
  (count(*) FILTER (WHERE risk_band IN ('Critical', 'High')))::DOUBLE / nullif(count(*), 0)
    AS high_risk_review_share
FROM scored
""")

SLICE_REVIEW_QUEUE_SQL = over_stages("""
SELECT transaction_id, customer_name, amount, merchant_category, final_risk_score, risk_band,
  recommended_action
FROM scored WHERE risk_band IN ('Critical', 'High')
ORDER BY final_risk_score DESC, transaction_id
""")

TOP_RISK_CUSTOMERS_SQL = over_stages(f"""
SELECT * FROM (
  SELECT customer_id, customer_name, customer_segment, kyc_risk_rating, {_FIVE}
  FROM scored GROUP BY ALL)
ORDER BY avg_risk_score DESC, customer_id LIMIT 10
""")

RULE_FLAG_MATRIX_SQL = over_stages("""
SELECT merchant_category, transaction_channel, count(*) AS transactions,
  count(*) FILTER (WHERE country_mismatch_flag) AS country_mismatch_count,
  count(*) FILTER (WHERE night_transaction_flag) AS night_transaction_count,
  count(*) FILTER (WHERE high_risk_merchant_flag) AS high_risk_merchant_count,
  count(*) FILTER (WHERE card_not_present_flag) AS card_not_present_count,
  count(*) FILTER (WHERE international_card_not_present_flag) AS international_card_not_present_count,
  count(*) FILTER (WHERE velocity_flag) AS velocity_count,
  count(*) FILTER (WHERE sudden_spend_increase_flag) AS sudden_spend_increase_count,
  count(*) FILTER (WHERE above_prior_max_flag) AS above_prior_max_count,
  count(*) FILTER (WHERE new_merchant_flag) AS new_merchant_count
FROM features GROUP BY merchant_category, transaction_channel
""")

MERCHANT_RISK_RANKING_SQL = over_stages(f"""
SELECT merchant_id, merchant_name, merchant_category, merchant_risk_rating, {_FIVE}
FROM scored WHERE merchant_id IS NOT NULL GROUP BY ALL
ORDER BY high_risk_count DESC, avg_risk_score DESC, merchant_id
""")

MONTHLY_FRAUD_TREND_SQL = over_stages("""
, m AS (
  SELECT date_trunc('month', transaction_date)::DATE AS month_start, count(*) AS transaction_count,
    CAST(sum(amount) AS DECIMAL(24,2)) AS total_amount,
    count(*) FILTER (WHERE fraud_label) AS confirmed_fraud_count,
    count(*) FILTER (WHERE risk_band IN ('Critical', 'High')) AS high_risk_count,
    avg(final_risk_score) AS avg_risk_score
  FROM scored GROUP BY 1)
SELECT m.month_start, m.transaction_count, m.total_amount, m.confirmed_fraud_count,
  m.confirmed_fraud_count::DOUBLE / m.transaction_count AS fraud_rate, m.high_risk_count,
  m.avg_risk_score, m.transaction_count - p.transaction_count AS transaction_count_change
FROM m LEFT JOIN m p ON p.month_start = m.month_start - INTERVAL 1 MONTH
ORDER BY m.month_start
""")

FRAUD_BY_COUNTRY_CHANNEL_SQL = over_stages("""
SELECT transaction_country, transaction_channel, count(*) AS transaction_count,
  CAST(sum(amount) AS DECIMAL(24,2)) AS total_amount,
  count(*) FILTER (WHERE fraud_label) AS confirmed_fraud_count,
  (count(*) FILTER (WHERE fraud_label))::DOUBLE / count(*) AS fraud_rate,
  count(*) FILTER (WHERE risk_band IN ('Critical', 'High')) AS high_risk_count
FROM scored GROUP BY transaction_country, transaction_channel
""")

ALERT_SCORE_AGREEMENT_SQL = over_stages("""
SELECT f.alert_severity, count(*) AS alert_count,
  count(*) FILTER (WHERE s.risk_band IN ('Critical', 'High')) AS high_risk_count,
  (count(*) FILTER (WHERE s.risk_band IN ('Critical', 'High')))::DOUBLE / count(*) AS agreement_share,
  avg(s.final_risk_score) AS avg_final_risk_score,
  avg(f.risk_score)::DOUBLE AS avg_alert_risk_score
FROM fraud_alerts f JOIN scored s ON f.transaction_id = s.transaction_id
GROUP BY f.alert_severity
""")

CASE_OUTCOME_RATES_SQL = """
SELECT date_trunc('month', case_opened_ts)::DATE AS month_start, count(*) AS cases,
  count(*) FILTER (WHERE case_status = 'Closed') AS closed_cases,
  (count(*) FILTER (WHERE case_status = 'Closed'))::DOUBLE / count(*) AS completion_rate,
  count(*) FILTER (WHERE case_status = 'Closed' AND disposition = 'False Positive') AS false_positive_cases,
  count(*) FILTER (WHERE case_status = 'Closed' AND disposition = 'Confirmed Fraud') AS confirmed_fraud_cases,
  (count(*) FILTER (WHERE case_status = 'Closed' AND disposition = 'False Positive'))::DOUBLE
    / nullif(count(*) FILTER (WHERE case_status = 'Closed'), 0) AS false_positive_rate
FROM case_reviews GROUP BY 1 ORDER BY 1
"""

SCORED_STAGE_SQL = over_stages("SELECT * FROM scored")
HIGH_RISK_QUEUE_SQL = over_stages("SELECT * FROM scored WHERE risk_band IN ('Critical', 'High')")
FEATURE_STAGE_SQL = over_stages("SELECT * FROM features")
CLEAN_STAGE_SQL = over_stages("SELECT * FROM clean")
STREAMING_RESULT_SQL = over_stages("""
SELECT transaction_id, account_id, transaction_ts, triggered_rule_count, rule_based_risk_score, risk_band
FROM scored
""")
