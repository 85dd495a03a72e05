"""Dashboard views over the raw tables.

``transaction_risk_features`` is the per-transaction monitoring view: it reads
raw transaction rows (repeated ids included), so it has its own account history
with a last-ten-row baseline and time-range counts that include every row tied
at the current time. The summary views aggregate alerts per transaction and
transactions per account or merchant before joining the dimensions, so the
large tables are combined map-side instead of being multiplied by joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import exact_mean, exact_ratio, hours_between, is_true
from ledgerwatch.operators.timeline import (
    ROWS, SQUARES, TOTAL, VALS, busy_keys, epoch, mean, money_measures, running_totals, sample_std,
)
from ledgerwatch.settings import (
    DEFAULT_SETTINGS, NO_MERCHANT_CATEGORY, NO_MERCHANT_NAME, NO_MERCHANT_RATING, RuleSettings,
)

TS = "transaction_ts"
ID = "transaction_id"
KEY = "account_id"

RISK_FEATURE_COLUMNS = (
    "transaction_id", "transaction_ts", "transaction_date", "customer_id", "customer_name",
    "customer_segment", "kyc_risk_rating", "account_id", "account_type", "merchant_id",
    "merchant_name", "merchant_category", "merchant_risk_rating", "amount", "currency_code",
    "transaction_type", "transaction_channel", "transaction_status", "transaction_country",
    "customer_country", "transaction_city", "device_id", "is_international", "is_card_present",
    "amount_z_score", "prior_avg_amount", "transactions_last_hour", "transactions_last_24h",
    "country_mismatch_flag", "night_transaction_flag", "high_risk_merchant_flag",
    "sudden_spend_increase_flag", "velocity_flag", "fraud_label",
)

# Columns that order raw rows tied on time, id and arrival (ascending, nulls first).
RAW_TIEBREAK = (
    "amount", "merchant_id", "currency_code", "transaction_type", "transaction_channel",
    "transaction_status", "country_code", "city", "device_id", "ip_address",
    "is_international", "is_card_present", "fraud_label",
)

# Successive rows of an account that one task reads for the last-rows baseline.
BLOCK_ROWS = 10_000

VIEW_FLAGS = ("country_mismatch_flag", "night_transaction_flag", "high_risk_merchant_flag",
              "sudden_spend_increase_flag", "velocity_flag")


def recent_account_history(transactions: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS,
                           whole_accounts: bool = False) -> DataFrame:
    """Raw transactions with a time, plus their account's recent history.

    Rows of an account are ordered by time, id and arrival time. Adds
    ``prior_avg_amount`` and ``prior_std_amount`` over the up to
    ``settings.recent_window_rows`` preceding rows (null amounts ignored),
    ``_recent_values`` and ``_recent_total`` (their count and sum), and
    ``transactions_last_hour`` / ``transactions_last_24h``: rows timed in
    [t - 1 h, t] or [t - 24 h, t], every row tied at t included.

    Every account is cut into chunks and blocks. With ``whole_accounts``, those of up to
    ``settings.busy_rows`` rows are each read whole by one task instead: the transactions
    are read more often, but far less is shuffled.
    """
    raw = transactions.filter(F.col(TS).isNotNull())
    if whole_accounts:
        busy = busy_keys(raw, KEY, settings)
        h = _whole_accounts(raw.join(busy, KEY, "left_anti"), settings).unionByName(
            _split_accounts(raw.join(busy, KEY, "left_semi"), settings))
    else:
        h = _split_accounts(raw, settings)
    values = F.coalesce(F.col(VALS), F.lit(0))
    return h.select(
        *raw.columns, values.alias("_recent_values"), F.coalesce(F.col(TOTAL), F.lit(0)).alias("_recent_total"),
        mean(values, F.col(TOTAL)).alias("prior_avg_amount"), sample_std(values, F.col(TOTAL), F.col(SQUARES)).alias("prior_std_amount"),
        "transactions_last_hour", "transactions_last_24h",
    )


def _recent_measures(window) -> dict[str, Column]:
    return {name: F.sum(value).over(window) for name, (_, value) in money_measures(F.col("amount"), F.lit(True)).items() if name in (VALS, TOTAL, SQUARES)}


def _whole_accounts(raw: DataFrame, settings: RuleSettings) -> DataFrame:
    """Last rows and trailing counts from windows over all rows of an account."""
    order = [TS, ID, "created_at", *[F.col(c).asc_nulls_first() for c in RAW_TIEBREAK]]
    recent = Window.partitionBy(KEY).orderBy(*order).rowsBetween(-settings.recent_window_rows, -1)
    by_time = Window.partitionBy(KEY).orderBy("_at")
    since = {name: F.count(F.lit(1)).over(by_time.rangeBetween(-hours * 3_600_000_000, 0))
             for name, hours in (("transactions_last_hour", 1), ("transactions_last_24h", 24))}
    rows = raw.withColumn("_at", F.timestamp_diff("MICROSECOND", epoch(), F.col(TS)))
    measures = _recent_measures(recent)
    return rows.withColumns(measures).withColumns(since).select(*raw.columns, *measures, *since)


def _split_accounts(raw: DataFrame, settings: RuleSettings) -> DataFrame:
    """The same from running totals over chunks, so that no account fills a task.

    Each row comes with two probes (``_kind`` 0) that count the rows before
    t - 1 h and t - 24 h. Windows then read them: first over all rows of one
    account and time, then over blocks of successive rows, each of which also
    holds the last rows of the block before.
    """
    columns = raw.columns
    copies = [F.struct(F.lit(int(hours == 0)).alias("_kind"), F.lit(hours).alias("_hours"),
                       (F.col(TS) - F.make_dt_interval(hours=F.lit(hours))).alias("_time")) for hours in (0, 1, 24)]
    is_row = F.col("_kind") == 1
    rows = raw.withColumn("_tie", F.xxhash64(*columns)).select("*", F.inline(F.array(*copies))).select(
        KEY, TS, "_kind", "_hours", "_time", *[F.when(is_row, F.col(c)).alias(c) for c in (*columns, "_tie") if c not in (KEY, TS)])
    order = ["_kind", ID, "created_at", *[F.col(c).asc_nulls_first() for c in RAW_TIEBREAK], "_tie"]
    counted = running_totals(rows, KEY, "_time", order, {ROWS: ("sum", is_row.cast("long"))}, settings)

    tied = Window.partitionBy(KEY, TS)
    upto = F.min(F.when(is_row, F.col(ROWS))).over(tied) + F.count_if(is_row).over(tied)

    def since(hours: int) -> Column:
        return upto - F.max(F.when(F.col("_hours") == hours, F.col(ROWS))).over(tied)

    timed = counted.withColumns({"transactions_last_hour": since(1), "transactions_last_24h": since(24)}).where(is_row)
    n = settings.recent_window_rows
    block = F.floor(F.col(ROWS) / BLOCK_ROWS)
    next_too = F.when(F.col(ROWS) % BLOCK_ROWS >= BLOCK_ROWS - n, F.array(block, block + 1)).otherwise(F.array(block))
    recent = Window.partitionBy(KEY, "_block").orderBy(ROWS).rowsBetween(-n, -1)
    measures = _recent_measures(recent)
    h = timed.withColumn("_block", F.explode(next_too)).withColumns(measures).where(F.col("_block") == block)
    return h.select(*columns, *measures, "transactions_last_hour", "transactions_last_24h")


def transaction_risk_features(transactions: DataFrame, accounts: DataFrame, customers: DataFrame,
                              merchants: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS,
                              whole_accounts: bool = False) -> DataFrame:
    """Per-transaction monitoring view with context, baseline, counts and five flags."""
    h = recent_account_history(transactions, settings, whole_accounts)
    acct = accounts.select(KEY, "customer_id", "account_type")
    cust = customers.select(
        "customer_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        "customer_segment", "kyc_risk_rating", F.col("country_code").alias("customer_country"),
    )
    merch = merchants.select(
        "merchant_id", F.col("merchant_name").alias("_m_name"),
        F.col("merchant_category").alias("_m_category"),
        F.col("merchant_risk_rating").alias("_m_rating"),
    )
    joined = (
        h.join(merch.hint("shuffle_hash"), "merchant_id", "left")
        .join(acct.join(cust, "customer_id", "inner").hint("shuffle_hash"), KEY, "inner")
    )
    cnt = F.col("_recent_values")
    diff = (F.col("amount")
            - F.col("_recent_total").cast("decimal(24,2)") / cnt.cast("decimal(20,0)")).cast("double")
    std = F.col("prior_std_amount")
    rating = F.coalesce(F.col("_m_rating"), F.lit(NO_MERCHANT_RATING))
    out = joined.withColumns({
        "transaction_date": F.to_date(TS),
        "merchant_name": F.coalesce(F.col("_m_name"), F.lit(NO_MERCHANT_NAME)),
        "merchant_category": F.coalesce(F.col("_m_category"), F.lit(NO_MERCHANT_CATEGORY)),
        "merchant_risk_rating": rating,
        "transaction_country": F.col("country_code"),
        "transaction_city": F.col("city"),
        "amount_z_score": F.when(std.isNotNull() & (std != 0), F.round(diff / std, 2)),
        "country_mismatch_flag": F.coalesce(F.col("country_code") != F.col("customer_country"), F.lit(False)),
        "night_transaction_flag": F.coalesce(F.hour(TS).between(0, settings.night_last_hour), F.lit(False)),
        "high_risk_merchant_flag": rating == "High",
        "sudden_spend_increase_flag": F.coalesce(
            (cnt > 0) & (F.col("amount") * cnt.cast("decimal(20,0)")
                         >= F.lit(settings.sudden_spend_multiple) * F.col("_recent_total")),
            F.lit(False)),
        "velocity_flag": F.coalesce(F.col("transactions_last_hour") >= settings.velocity_min_count, F.lit(False)),
    })
    return out.select(*RISK_FEATURE_COLUMNS)


def alerts_per_transaction(alerts: DataFrame) -> DataFrame:
    """Alert count and risk-score totals per transaction id (map-side combined)."""
    return alerts.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("_alerts"),
        F.sum("risk_score").alias("_score_total"),
        F.count("risk_score").alias("_scores"),
    )


def _with_alert_weights(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Each transaction row with its alerts aggregated; ``_weight`` is the number of
    rows the row would make in a left join with the alerts (alerts, or 1)."""
    return (
        transactions.join(alerts_per_transaction(alerts), "transaction_id", "left")
        .withColumn("_alerts", F.coalesce(F.col("_alerts"), F.lit(0)))
        .withColumn("_weight", F.greatest(F.col("_alerts"), F.lit(1)))
    )


def _joined_measures() -> list:
    """Measures of transaction rows left-joined to alerts, from weighted rows."""
    w = F.col("_weight")
    return [
        F.sum(F.when(F.col("transaction_id").isNotNull(), w).otherwise(0)).alias("_tx_rows"),
        F.sum(F.col("amount") * w).alias("_amount"),
        F.sum("_alerts").alias("_alert_rows"),
        F.sum(F.when(is_true("fraud_label"), w).otherwise(0)).alias("_fraud_rows"),
        F.sum("_score_total").alias("_score_total"),
        F.sum("_scores").alias("_scores"),
    ]


def fraud_overview_daily(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Daily volume, value, alerted and fraud counts, rates and mean alert score."""
    rows = _with_alert_weights(transactions, alerts).withColumn("transaction_date", F.to_date(TS))
    return overview_rows(rows.groupBy("transaction_date").agg(*_joined_measures()))


def overview_rows(daily: DataFrame) -> DataFrame:
    """The daily overview from each date's totals over transactions left-joined to alerts."""
    return daily.select(
        "transaction_date",
        F.col("_tx_rows").cast("long").alias("transaction_count"),
        F.col("_amount").cast("decimal(24,2)").alias("total_transaction_amount"),
        F.col("_alert_rows").cast("long").alias("flagged_transaction_count"),
        F.col("_fraud_rows").cast("long").alias("confirmed_fraud_transaction_count"),
        exact_ratio("_alert_rows", "_tx_rows", 4).alias("alert_rate"),
        exact_ratio("_fraud_rows", "_tx_rows", 4).alias("fraud_rate"),
        exact_mean("_score_total", "_scores", 2).alias("avg_alert_risk_score"),
    )


def customer_risk_profile(customers: DataFrame, accounts: DataFrame, transactions: DataFrame,
                          alerts: DataFrame) -> DataFrame:
    """Every customer with accounts, volume, value, alerts, fraud labels and latest activity."""
    per_account = (
        _with_alert_weights(transactions, alerts)
        .groupBy("account_id")
        .agg(*_joined_measures(), F.max(TS).alias("_latest"))
    )
    per_customer = (
        accounts.select("account_id", "customer_id")
        .join(per_account, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            F.countDistinct("account_id").alias("account_count"),
            F.sum("_tx_rows").alias("_tx_rows"),
            F.sum("_amount").alias("_amount"),
            F.sum("_alert_rows").alias("_alert_rows"),
            F.sum("_fraud_rows").alias("_fraud_rows"),
            F.sum("_score_total").alias("_score_total"),
            F.sum("_scores").alias("_scores"),
            F.max("_latest").alias("latest_transaction_ts"),
        )
    )
    joined = customers.join(per_customer, "customer_id", "left")
    zero = F.lit(0)
    return joined.select(
        "customer_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        "country_code", "city", "customer_segment", "kyc_risk_rating",
        F.coalesce(F.col("account_count"), zero).cast("long").alias("account_count"),
        F.coalesce(F.col("_tx_rows"), zero).cast("long").alias("transaction_count"),
        F.coalesce(F.col("_amount"), zero).cast("decimal(24,2)").alias("total_transaction_amount"),
        F.coalesce(F.col("_alert_rows"), zero).cast("long").alias("alert_count"),
        F.coalesce(F.col("_fraud_rows"), zero).cast("long").alias("confirmed_fraud_count"),
        exact_mean("_score_total", "_scores", 2).alias("avg_alert_risk_score"),
        "latest_transaction_ts",
    )


def merchant_risk_summary(merchants: DataFrame, transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Every merchant with volume, value, alerts, fraud labels and mean alert score."""
    per_merchant = (
        _with_alert_weights(transactions.filter(F.col("merchant_id").isNotNull()), alerts)
        .groupBy("merchant_id")
        .agg(*_joined_measures())
    )
    joined = merchants.join(per_merchant, "merchant_id", "left")
    zero = F.lit(0)
    return joined.select(
        "merchant_id", "merchant_name", "merchant_category", "country_code", "city",
        "merchant_risk_rating", "is_online",
        F.coalesce(F.col("_tx_rows"), zero).cast("long").alias("transaction_count"),
        F.coalesce(F.col("_amount"), zero).cast("decimal(24,2)").alias("total_transaction_amount"),
        F.coalesce(F.col("_alert_rows"), zero).cast("long").alias("alert_count"),
        F.coalesce(F.col("_fraud_rows"), zero).cast("long").alias("confirmed_fraud_count"),
        exact_mean("_score_total", "_scores", 2).alias("avg_alert_risk_score"),
    )


def case_review_tracker(cases: DataFrame, alerts: DataFrame, transactions: DataFrame,
                        accounts: DataFrame, customers: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every analyst case with alert, transaction, customer and merchant context."""
    chain = (
        cases.join(alerts, "alert_id", "inner")
        .join(transactions.select("transaction_id", "account_id", "merchant_id", TS, "amount",
                                  "currency_code"), "transaction_id", "inner")
        .join(accounts.select("account_id", "customer_id"), "account_id", "inner")
        .join(customers.select("customer_id", "first_name", "last_name"), "customer_id", "inner")
        .join(merchants.select("merchant_id", "merchant_name"), "merchant_id", "left")
    )
    return chain.select(
        "case_id", "alert_id", "transaction_id", "customer_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        F.coalesce(F.col("merchant_name"), F.lit(NO_MERCHANT_NAME)).alias("merchant_name"),
        TS, "amount", "currency_code", "alert_type", "alert_severity", "risk_score",
        "alert_status", "assigned_analyst", "case_opened_ts", "case_closed_ts", "case_status",
        "disposition",
        hours_between("case_opened_ts", "case_closed_ts").alias("hours_to_close"),
        "recovery_amount",
    )


def register_views(spark: SparkSession, tables: dict[str, DataFrame],
                   settings: RuleSettings = DEFAULT_SETTINGS) -> dict[str, DataFrame]:
    """Register the raw tables and the five dashboard views as temporary views."""
    t = tables
    views = {
        "vw_transaction_risk_features": transaction_risk_features(
            t["bank_transactions"], t["accounts"], t["customers"], t["merchants"], settings),
        "vw_fraud_overview_daily": fraud_overview_daily(t["bank_transactions"], t["fraud_alerts"]),
        "vw_customer_risk_profile": customer_risk_profile(
            t["customers"], t["accounts"], t["bank_transactions"], t["fraud_alerts"]),
        "vw_merchant_risk_summary": merchant_risk_summary(
            t["merchants"], t["bank_transactions"], t["fraud_alerts"]),
        "vw_case_review_tracker": case_review_tracker(
            t["case_reviews"], t["fraud_alerts"], t["bank_transactions"], t["accounts"],
            t["customers"], t["merchants"]),
    }
    for name, df in {**tables, **views}.items():
        df.createOrReplaceTempView(name)
    return views



# Reference SQL (DuckDB, over the raw tables registered under their names).
# Rounding goes through DECIMAL so that halves round away from zero.

RISK_FEATURES_SQL = """
WITH h AS (
  SELECT t.*,
    sum(amount) OVER w10 AS recent_total,
    count(amount) OVER w10 AS recent_values,
    stddev_samp(amount) OVER w10 AS recent_std,
    count(*) OVER (PARTITION BY account_id ORDER BY transaction_ts
                   RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS transactions_last_hour,
    count(*) OVER (PARTITION BY account_id ORDER BY transaction_ts
                   RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW) AS transactions_last_24h
  FROM bank_transactions t
  WHERE transaction_ts IS NOT NULL
  WINDOW w10 AS (PARTITION BY account_id ORDER BY transaction_ts, transaction_id, created_at,
                   amount NULLS FIRST, merchant_id NULLS FIRST, currency_code NULLS FIRST,
                   transaction_type NULLS FIRST, transaction_channel NULLS FIRST,
                   transaction_status NULLS FIRST, country_code NULLS FIRST, city NULLS FIRST,
                   device_id NULLS FIRST, ip_address NULLS FIRST, is_international NULLS FIRST,
                   is_card_present NULLS FIRST, fraud_label NULLS FIRST
                 ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT h.transaction_id, h.transaction_ts, CAST(h.transaction_ts AS DATE) AS transaction_date,
  c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.customer_segment,
  c.kyc_risk_rating, a.account_id, a.account_type, h.merchant_id,
  coalesce(m.merchant_name, 'Peer / Bank Transfer') AS merchant_name,
  coalesce(m.merchant_category, 'Transfer') AS merchant_category,
  coalesce(m.merchant_risk_rating, 'Low') AS merchant_risk_rating,
  h.amount, h.currency_code, h.transaction_type, h.transaction_channel, h.transaction_status,
  h.country_code AS transaction_country, c.country_code AS customer_country,
  h.city AS transaction_city, h.device_id, h.is_international, h.is_card_present,
  CASE WHEN h.recent_std IS NULL OR h.recent_std = 0 THEN NULL
       ELSE round(CAST((h.amount - h.recent_total / h.recent_values) / h.recent_std AS DECIMAL(38,10)), 2)
  END::DOUBLE AS amount_z_score,
  CASE WHEN h.recent_values > 0 THEN h.recent_total / h.recent_values END AS prior_avg_amount,
  h.transactions_last_hour, h.transactions_last_24h,
  coalesce(h.country_code <> c.country_code, false) AS country_mismatch_flag,
  coalesce(hour(h.transaction_ts) BETWEEN 0 AND 5, false) AS night_transaction_flag,
  coalesce(m.merchant_risk_rating, 'Low') = 'High' AS high_risk_merchant_flag,
  coalesce(h.recent_values > 0 AND h.amount * h.recent_values >= 3 * h.recent_total, false)
    AS sudden_spend_increase_flag,
  h.transactions_last_hour >= 3 AS velocity_flag,
  h.fraud_label
FROM h
JOIN accounts a ON h.account_id = a.account_id
JOIN customers c ON a.customer_id = c.customer_id
LEFT JOIN merchants m ON h.merchant_id = m.merchant_id
"""

FRAUD_OVERVIEW_DAILY_SQL = """
SELECT CAST(t.transaction_ts AS DATE) AS transaction_date,
  count(*) AS transaction_count,
  CAST(sum(t.amount) AS DECIMAL(24,2)) AS total_transaction_amount,
  count(f.alert_id) AS flagged_transaction_count,
  count(*) FILTER (WHERE t.fraud_label) AS confirmed_fraud_transaction_count,
  round(CAST(count(f.alert_id) / count(*) AS DECIMAL(38,10)), 4)::DOUBLE AS alert_rate,
  round(CAST(count(*) FILTER (WHERE t.fraud_label) / count(*) AS DECIMAL(38,10)), 4)::DOUBLE AS fraud_rate,
  round(CAST(avg(f.risk_score) AS DECIMAL(38,10)), 2)::DOUBLE AS avg_alert_risk_score
FROM bank_transactions t LEFT JOIN fraud_alerts f ON t.transaction_id = f.transaction_id
GROUP BY 1 ORDER BY 1
"""

CUSTOMER_RISK_PROFILE_SQL = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.country_code, c.city,
  c.customer_segment, c.kyc_risk_rating,
  count(DISTINCT a.account_id) AS account_count,
  count(t.transaction_id) AS transaction_count,
  CAST(coalesce(sum(t.amount), 0) AS DECIMAL(24,2)) AS total_transaction_amount,
  count(f.alert_id) AS alert_count,
  count(*) FILTER (WHERE t.fraud_label) AS confirmed_fraud_count,
  round(CAST(avg(f.risk_score) AS DECIMAL(38,10)), 2)::DOUBLE AS avg_alert_risk_score,
  max(t.transaction_ts) AS latest_transaction_ts
FROM customers c
LEFT JOIN accounts a ON c.customer_id = a.customer_id
LEFT JOIN bank_transactions t ON a.account_id = t.account_id
LEFT JOIN fraud_alerts f ON t.transaction_id = f.transaction_id
GROUP BY ALL
"""

MERCHANT_RISK_SUMMARY_SQL = """
SELECT m.merchant_id, m.merchant_name, m.merchant_category, m.country_code, m.city,
  m.merchant_risk_rating, m.is_online,
  count(t.transaction_id) AS transaction_count,
  CAST(coalesce(sum(t.amount), 0) AS DECIMAL(24,2)) AS total_transaction_amount,
  count(f.alert_id) AS alert_count,
  count(*) FILTER (WHERE t.fraud_label) AS confirmed_fraud_count,
  round(CAST(avg(f.risk_score) AS DECIMAL(38,10)), 2)::DOUBLE AS avg_alert_risk_score
FROM merchants m
LEFT JOIN bank_transactions t ON m.merchant_id = t.merchant_id
LEFT JOIN fraud_alerts f ON t.transaction_id = f.transaction_id
GROUP BY ALL
"""

CASE_REVIEW_TRACKER_SQL = """
SELECT r.case_id, r.alert_id, f.transaction_id, c.customer_id,
  c.first_name || ' ' || c.last_name AS customer_name,
  coalesce(m.merchant_name, 'Peer / Bank Transfer') AS merchant_name,
  t.transaction_ts, t.amount, t.currency_code, f.alert_type, f.alert_severity, f.risk_score,
  f.alert_status, r.assigned_analyst, r.case_opened_ts, r.case_closed_ts, r.case_status,
  r.disposition,
  round(CAST(epoch_us(r.case_closed_ts) - epoch_us(r.case_opened_ts) AS DECIMAL(38,6))
        / 3600000000, 2)::DOUBLE AS hours_to_close,
  r.recovery_amount
FROM case_reviews r
JOIN fraud_alerts f ON r.alert_id = f.alert_id
JOIN bank_transactions t ON f.transaction_id = t.transaction_id
JOIN accounts a ON t.account_id = a.account_id
JOIN customers c ON a.customer_id = c.customer_id
LEFT JOIN merchants m ON t.merchant_id = m.merchant_id
"""
