"""Queries that help analysts investigate: rings, bursts, channel switches, and how
well alerts, rules and reviews work.

All of them aggregate before they join. Groups that a single busy account, device
or merchant could fill are cut by time or reduced to distinct values first.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import count_true, is_true, micros_between, safe_ratio, strip_text
from ledgerwatch.functions.links import components
from ledgerwatch.operators.features import DAY, HOUR
from ledgerwatch.operators.timed_joins import with_last_before
from ledgerwatch.operators.timeline import busy_keys, epoch, running_totals
from ledgerwatch.settings import DEFAULT_SETTINGS, RuleSettings

TS = "transaction_ts"
ID = "transaction_id"


def shared_device_rings(clean: DataFrame) -> DataFrame:
    """Accounts tied together by shared devices, directly or through other accounts.

    Every account of a device is linked to the device's smallest account, so a
    device adds one link an account, however many accounts use it. A blank
    device links nothing. ``ring_id`` is the ring's smallest account.
    """
    used = clean.where(strip_text("device_id") != "").select("account_id", "device_id").distinct()
    first = used.groupBy("device_id").agg(F.min("account_id").alias("b"))
    links = used.join(first, "device_id").select(F.col("account_id").alias("a"), "b")
    found = components(links)
    members = found.union(found.select("root", "root").distinct()).toDF("account_id", "ring_id")
    fraud = clean.groupBy("account_id").agg(count_true("fraud_label").alias("_fraud"))
    members = members.join(fraud, "account_id")
    rings = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_account_count"), F.sum("_fraud").alias("ring_fraud_count"))
    return members.join(rings, "ring_id").select(
        "account_id", "ring_id", "ring_account_count", "ring_fraud_count")


def merchant_burst_alerts(clean: DataFrame, hours: int = 10, factor: str | Decimal = "3") -> DataFrame:
    """Merchant hours with at least ``factor`` times the merchant's usual volume.

    The baseline is the mean count of the merchant's ``hours`` latest earlier
    clock hours with transactions, or of all earlier ones if there are fewer.
    The comparison is exact: count x hours >= factor x total.
    """
    per_hour = clean.where("merchant_id IS NOT NULL").groupBy(
        "merchant_id", F.date_trunc("hour", TS).cast("timestamp_ntz").alias("hour_start"),
    ).agg(F.max("merchant_name").alias("merchant_name"), F.count("*").alias("transaction_count"))
    earlier = Window.partitionBy("merchant_id").orderBy("hour_start").rowsBetween(-hours, -1)
    compared = per_hour.withColumns({
        "_total": F.sum("transaction_count").over(earlier), "_hours": F.count("*").over(earlier)})
    burst = (F.col("transaction_count") * F.col("_hours")).cast("decimal(20,0)") >= (
        F.lit(Decimal(str(factor))) * F.col("_total").cast("decimal(20,0)"))
    return compared.where((F.col("_hours") > 0) & burst).select(
        "merchant_id", "merchant_name", "hour_start", "transaction_count",
        safe_ratio("_total", "_hours").alias("baseline_count"))


def account_velocity_by_channel(clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS,
                                parts: tuple[DataFrame, DataFrame | None] | None = None) -> DataFrame:
    """Counts and value per account and channel in the hour and the day up to each row.

    Also the number of channels that the account used in that time. Rows tied in
    time count up to the current one, by transaction id.

    Accounts of up to ``settings.busy_rows`` rows are each read whole by one task; busier
    ones are cut into chunks. ``parts`` may give the clean rows parted that way (None if no
    account is busy).
    """
    if not parts:
        busy = busy_keys(clean, "account_id", settings)
        parts = clean.join(busy, "account_id", "left_anti"), clean.join(busy, "account_id", "left_semi")
    ordinary, split = parts
    velocity = _whole_velocity(ordinary)
    return velocity if split is None else velocity.unionByName(_split_velocity(split, settings))


def _whole_velocity(clean: DataFrame) -> DataFrame:
    """The velocity from windows over all rows of an account.

    A row without a predecessor in its channel within s seconds brings the channel into
    use; one without a successor within s lets it lapse s seconds later.
    """
    ranges = (HOUR, DAY)
    account, channel = Window.partitionBy("account_id"), Window.partitionBy("account_id", "transaction_channel")
    upto, zero = (Window.unboundedPreceding, 0), F.lit(0)

    def before(keys, s: int):
        return keys.orderBy("_at").rangeBetween(Window.unboundedPreceding, -s * 1_000_000 - 1)

    in_turn = channel.orderBy("_at", ID)
    rows = clean.select(ID, "account_id", "transaction_channel", TS, "amount").withColumn(
        "_at", F.timestamp_diff("MICROSECOND", epoch(), F.col(TS)))
    rows = rows.withColumns({
        "_n": F.count(F.lit(1)).over(in_turn.rowsBetween(*upto)), "_sum": F.sum("amount").over(in_turn.rowsBetween(*upto)),
        "_last": F.lag("_at").over(in_turn), "_next": F.lead("_at").over(in_turn),
        **{f"_old_n_{s}": F.count(F.lit(1)).over(before(channel, s)) for s in ranges},
        **{f"_old_sum_{s}": F.coalesce(F.sum("amount").over(before(channel, s)), zero) for s in ranges}})

    def opens(s: int):
        return F.coalesce(F.col("_at") - F.col("_last") > s * 1_000_000, F.lit(True)).cast("long")

    def lapses(s: int):
        return F.coalesce(F.col("_next") - F.col("_at") > s * 1_000_000, F.lit(True)).cast("long")

    def channels(s: int):
        return (F.sum(opens(s)).over(account.orderBy("_at", ID).rowsBetween(*upto))
                - F.coalesce(F.sum(lapses(s)).over(before(account, s)), zero))

    return rows.select(
        ID, "account_id", "transaction_channel", TS,
        (F.col("_n") - F.col(f"_old_n_{HOUR}")).alias("channel_transactions_last_hour"),
        (F.col("_n") - F.col(f"_old_n_{DAY}")).alias("channel_transactions_last_24h"),
        (F.col("_sum") - F.col(f"_old_sum_{HOUR}")).cast("decimal(24,2)").alias("channel_amount_last_hour"),
        (F.col("_sum") - F.col(f"_old_sum_{DAY}")).cast("decimal(24,2)").alias("channel_amount_last_24h"),
        channels(HOUR).alias("channels_last_hour"), channels(DAY).alias("channels_last_24h"))


def _split_velocity(clean: DataFrame, settings: RuleSettings) -> DataFrame:
    """The same from running totals over chunks, so that no account fills a task.

    Two ordered passes. The first, by account and channel, looks up the totals
    before t - s and up to t + s for each range s. A row without a predecessor
    within s brings its channel into use; one without a successor within s lets
    it lapse at t + s. The second pass, by account, counts both kinds of events.
    """
    ranges = (HOUR, DAY)
    moment, kind = F.col(TS), F.col("_kind")
    rows = clean.select(ID, "account_id", "transaction_channel", TS, "amount")
    # In order of time: what precedes a range, the transactions, what ends a range.
    places = [F.struct(moment.alias("at"), F.lit("row").alias("kind"), F.lit(1).alias("place"))]
    for s in ranges:
        width = F.make_dt_interval(secs=F.lit(s))
        places += [F.struct((moment - width).alias("at"), F.lit(f"back_{s}").alias("kind"), F.lit(0).alias("place")),
                   F.struct((moment + width).alias("at"), F.lit(f"ahead_{s}").alias("kind"), F.lit(2).alias("place"))]
    spread = rows.select("*", F.explode(F.array(*places)).alias("_p")).select(
        ID, F.struct("account_id", "transaction_channel").alias("_key"), "amount",
        F.when(F.col("_p.kind") == "row", moment).alias(TS),
        F.col("_p.at").alias("_at"), F.col("_p.kind").alias("_kind"), F.col("_p.place").alias("_place"))
    is_row = kind == "row"
    totals = running_totals(spread, "_key", "_at", ["_place", ID], {
        "_n": ("sum", is_row.cast("long")), "_sum": ("sum", F.when(is_row, F.col("amount")))}, settings)

    def found(name: str, value: str):
        return F.coalesce(F.max(F.when(kind == name, F.col(value))), F.lit(0))

    one = totals.groupBy(ID).agg(
        F.first("_key").alias("_key"), F.max(TS).alias(TS), F.first("amount").alias("amount"),
        (found("row", "_n") + 1).alias("_seq"), found("row", "_sum").alias("_before"),
        *[(found("row", "_n") + 1 - found(f"back_{s}", "_n")).alias(f"_rows_{s}") for s in ranges],
        *[found(f"back_{s}", "_sum").alias(f"_old_{s}") for s in ranges],
        *[found(f"ahead_{s}", "_n").alias(f"_ahead_{s}") for s in ranges])

    events = [F.struct(moment.alias("at"), F.lit(0).alias("place"), F.lit(True).alias("fact"),
                       *[(F.col(f"_rows_{s}") == 1).cast("long").alias(f"open_{s}") for s in ranges])]
    for s in ranges:
        lapse = F.struct((moment + F.make_dt_interval(secs=F.lit(s))).alias("at"), F.lit(1).alias("place"),
                         F.lit(False).alias("fact"),
                         *[F.lit(-1 if r == s else 0).cast("long").alias(f"open_{r}") for r in ranges])
        events.append(F.when(F.col(f"_ahead_{s}") == F.col("_seq"), lapse))
    changes = one.select("*", F.explode(F.array_compact(F.array(*events))).alias("_e")).select(
        "*", F.col("_key.account_id").alias("account_id"), F.col("_e.at").alias("_at"), F.col("_e.place").alias("_place"))
    counted = running_totals(changes, "account_id", "_at", ["_place", ID], {
        f"_open_{s}": ("sum", F.col(f"_e.open_{s}")) for s in ranges}, settings).where("_e.fact")

    def value(s: int):
        return (F.col("_before") + F.col("amount") - F.col(f"_old_{s}")).cast("decimal(24,2)")

    def channels(s: int):
        return F.col(f"_open_{s}") + F.col(f"_e.open_{s}")

    return counted.select(
        ID, "account_id", F.col("_key.transaction_channel").alias("transaction_channel"), TS,
        F.col(f"_rows_{HOUR}").alias("channel_transactions_last_hour"),
        F.col(f"_rows_{DAY}").alias("channel_transactions_last_24h"),
        value(HOUR).alias("channel_amount_last_hour"), value(DAY).alias("channel_amount_last_24h"),
        channels(HOUR).alias("channels_last_hour"), channels(DAY).alias("channels_last_24h"))


def false_positive_feedback(features: DataFrame, alerts: DataFrame, cases: DataFrame,
                            settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per scoring rule, how reviews of the transactions that it flagged ended.

    A transaction counts once, however many closed cases it has; one closed both
    as False Positive and as Confirmed Fraud counts in both.
    """
    closed = cases.where("case_status = 'Closed'").select("alert_id", "disposition")
    reviewed = closed.join(alerts.select("alert_id", ID), "alert_id").groupBy(ID).agg(
        F.max(F.col("disposition").eqNullSafe("False Positive")).alias("_false_positive"),
        F.max(F.col("disposition").eqNullSafe("Confirmed Fraud")).alias("_fraud"))
    rules = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule_flag"), F.lit(weight).cast("int").alias("rule_weight"), is_true(rule).alias("hit"))
        for rule, weight in settings.rule_weights.items()]))
    # One row per rule in any case, so that a rule without reviews is listed.
    always = features.sparkSession.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule_flag"), F.lit(weight).cast("int").alias("rule_weight"))
        for rule, weight in settings.rule_weights.items()])).alias("_r")).select("_r.*")
    counts = features.select(ID, *settings.rule_weights).join(reviewed, ID).select(
        rules.alias("_r"), "_false_positive", "_fraud").where("_r.hit").groupBy("_r.rule_flag").agg(
        F.count("*").alias("_n"), F.count_if("_false_positive").alias("_fp"), F.count_if("_fraud").alias("_cf"))
    zero = F.lit(0).cast("long")
    return always.join(counts, "rule_flag", "left").select(
        "rule_flag", "rule_weight", F.coalesce("_n", zero).alias("reviewed_count"),
        F.coalesce("_fp", zero).alias("false_positive_count"),
        F.coalesce("_cf", zero).alias("confirmed_fraud_count"),
        safe_ratio("_fp", "_n").alias("false_positive_rate"))


def monthly_detection_performance(clean: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per month: share of fraud alerted, share of alerted rows that are fraud, hours to the first alert."""
    first = alerts.groupBy(ID).agg(F.min("alert_created_ts").alias("_alert"), F.lit(True).alias("_alerted"))
    rows = clean.select(ID, TS, "transaction_date", "fraud_label").join(first, ID, "left")
    detected = is_true("fraud_label") & is_true("_alerted")
    monthly = rows.groupBy(F.trunc("transaction_date", "month").alias("month_start")).agg(
        count_true("fraud_label").alias("fraud_count"), count_true("_alerted").alias("alerted_count"),
        F.count_if(detected).alias("detected_count"),
        F.avg(F.when(detected, micros_between(TS, "_alert"))).alias("_micros"))
    return monthly.select(
        "month_start", "fraud_count", "alerted_count", "detected_count",
        safe_ratio("detected_count", "fraud_count").alias("detection_rate"),
        safe_ratio("detected_count", "alerted_count").alias("alert_precision"),
        (F.col("_micros") / F.lit(3_600_000_000.0)).alias("avg_hours_to_alert"),
    ).orderBy("month_start")


# What happens to a received record, in the order in which the reasons are tried.
OUTCOMES = ("missing_account", "missing_customer", "repeated_id", "missing_time", "missing_amount",
            "non_positive_amount", "kept")


def record_outcomes(transactions: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Every received record with its ``outcome``: kept by cleaning, or why it is dropped."""
    owners = customers.select("customer_id").distinct().withColumn("_owner", F.lit(True))
    known = accounts.select("account_id", "customer_id").join(owners, "customer_id", "left").groupBy(
        "account_id").agg(F.max(F.coalesce("_owner", F.lit(False))).alias("_owned"))
    rows = transactions.join(known.hint("shuffle_hash"), "account_id", "left")
    copies = Window.partitionBy(ID, is_true("_owned")).orderBy(
        F.col(TS).asc_nulls_last(), F.col("created_at").asc_nulls_last(), F.col("amount").asc_nulls_last())
    amount = F.col("amount")
    outcome = (
        F.when(F.col("_owned").isNull(), "missing_account").when(~F.col("_owned"), "missing_customer")
        .when(F.col("_copy") > 1, "repeated_id").when(F.col(TS).isNull(), "missing_time")
        .when(amount.isNull(), "missing_amount").when(amount <= 0, "non_positive_amount").otherwise("kept"))
    return rows.withColumn("_copy", F.row_number().over(copies)).select(
        *transactions.columns, outcome.alias("outcome"))


def outcome_totals(outcomes: DataFrame) -> DataFrame:
    """Records and money per outcome, always all seven."""
    always = outcomes.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, OUTCOMES))).alias("outcome"))
    totals = outcomes.groupBy("outcome").agg(F.count("*").alias("_n"), F.sum("amount").alias("_sum"))
    return always.join(totals, "outcome", "left").select(
        "outcome", F.coalesce("_n", F.lit(0).cast("long")).alias("record_count"),
        F.coalesce("_sum", F.lit(0)).cast("decimal(24,2)").alias("total_amount"))


def common_purchase_points(clean: DataFrame, within_days: int = 30) -> DataFrame:
    """Per merchant, how many of the accounts that visited it had fraud within ``within_days`` afterwards.

    A visit looks for its account's last fraud up to the end of that time, so no
    pair of a visit and a fraud is formed.
    """
    visits = clean.where(F.col("merchant_id").isNotNull() & F.col("fraud_label").eqNullSafe(False)).select(
        "account_id", "merchant_id", "merchant_name", TS,
        (F.col(TS) + F.make_dt_interval(days=F.lit(within_days), secs=F.lit(0.000001))).alias("until"))
    checked = with_last_before(visits, "until", clean.where(is_true("fraud_label")), TS, "account_id", [])
    visitors = checked.groupBy("merchant_id", "account_id").agg(
        F.max("merchant_name").alias("merchant_name"), F.max(F.coalesce(F.col(f"last.{TS}") > F.col(TS), F.lit(False))).alias("later_fraud"))
    return visitors.groupBy("merchant_id").agg(
        F.max("merchant_name").alias("merchant_name"), F.count("*").alias("account_count"),
        F.count_if("later_fraud").alias("later_fraud_account_count")).withColumn(
        "later_fraud_share", safe_ratio("later_fraud_account_count", "account_count"))


# Reference SQL (DuckDB, over the raw tables registered under their names).
def _over_stages(select: str) -> str:
    from ledgerwatch.operators.reports import over_stages

    return over_stages(select)


MERCHANT_BURST_ALERTS_SQL = _over_stages("""
, h AS (
  SELECT merchant_id, max(merchant_name) AS merchant_name,
    CAST(date_trunc('hour', transaction_ts) AS TIMESTAMP) AS hour_start, count(*) AS transaction_count
  FROM clean WHERE merchant_id IS NOT NULL GROUP BY merchant_id, date_trunc('hour', transaction_ts)
), b AS (
  SELECT *, sum(transaction_count) OVER w AS total, count(*) OVER w AS hours FROM h
  WINDOW w AS (PARTITION BY merchant_id ORDER BY hour_start ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT merchant_id, merchant_name, hour_start, transaction_count, total::DOUBLE / hours AS baseline_count
FROM b WHERE hours > 0 AND transaction_count * hours >= 3 * total
""")

ACCOUNT_VELOCITY_BY_CHANNEL_SQL = _over_stages("""
SELECT a.transaction_id, a.account_id, a.transaction_channel, a.transaction_ts,
  count(*) FILTER (WHERE same AND recent) AS channel_transactions_last_hour,
  count(*) FILTER (WHERE same) AS channel_transactions_last_24h,
  CAST(sum(amount) FILTER (WHERE same AND recent) AS DECIMAL(24,2)) AS channel_amount_last_hour,
  CAST(sum(amount) FILTER (WHERE same) AS DECIMAL(24,2)) AS channel_amount_last_24h,
  count(DISTINCT channel) FILTER (WHERE recent) AS channels_last_hour,
  count(DISTINCT channel) AS channels_last_24h
FROM (
  SELECT a.transaction_id, a.account_id, a.transaction_channel, a.transaction_ts, b.amount,
    b.transaction_channel AS channel, b.transaction_channel = a.transaction_channel AS same,
    b.transaction_ts >= a.transaction_ts - INTERVAL 1 HOUR AS recent
  FROM clean a JOIN clean b ON a.account_id = b.account_id
   AND b.transaction_ts >= a.transaction_ts - INTERVAL 24 HOUR
   AND (b.transaction_ts, b.transaction_id) <= (a.transaction_ts, a.transaction_id)
) a
GROUP BY ALL
""")

FALSE_POSITIVE_FEEDBACK_SQL = _over_stages("""
, reviewed AS (
  SELECT f.transaction_id, bool_or(disposition IS NOT DISTINCT FROM 'False Positive') AS fp,
    bool_or(disposition IS NOT DISTINCT FROM 'Confirmed Fraud') AS cf
  FROM case_reviews r JOIN fraud_alerts f ON r.alert_id = f.alert_id
  WHERE r.case_status = 'Closed' GROUP BY f.transaction_id
), hits AS (
  UNPIVOT (SELECT transaction_id, fp, cf, country_mismatch_flag, night_transaction_flag,
      high_risk_merchant_flag, international_card_not_present_flag, velocity_flag,
      sudden_spend_increase_flag, above_prior_max_flag, new_merchant_flag
    FROM features JOIN reviewed USING (transaction_id))
  ON COLUMNS(* EXCLUDE (transaction_id, fp, cf)) INTO NAME rule_flag VALUE hit
)
SELECT w.rule_flag, w.rule_weight, count(h.hit) AS reviewed_count,
  count(*) FILTER (WHERE h.fp) AS false_positive_count,
  count(*) FILTER (WHERE h.cf) AS confirmed_fraud_count,
  CASE WHEN count(h.hit) > 0 THEN (count(*) FILTER (WHERE h.fp))::DOUBLE / count(h.hit) END
    AS false_positive_rate
FROM (VALUES ('country_mismatch_flag', 10), ('night_transaction_flag', 8),
        ('high_risk_merchant_flag', 15), ('international_card_not_present_flag', 15),
        ('velocity_flag', 12), ('sudden_spend_increase_flag', 15), ('above_prior_max_flag', 8),
        ('new_merchant_flag', 7)) AS w(rule_flag, rule_weight)
LEFT JOIN hits h ON h.rule_flag = w.rule_flag AND h.hit
GROUP BY w.rule_flag, w.rule_weight
""")

MONTHLY_DETECTION_PERFORMANCE_SQL = _over_stages("""
, a AS (SELECT transaction_id, min(alert_created_ts) AS alert FROM fraud_alerts GROUP BY transaction_id),
m AS (
  SELECT CAST(date_trunc('month', c.transaction_date) AS DATE) AS month_start,
    count(*) FILTER (WHERE fraud_label) AS fraud_count,
    count(a.transaction_id) AS alerted_count,
    count(a.transaction_id) FILTER (WHERE fraud_label) AS detected_count,
    avg(epoch_us(a.alert) - epoch_us(c.transaction_ts)) FILTER (WHERE fraud_label) / 3600000000.0
      AS avg_hours_to_alert
  FROM clean c LEFT JOIN a ON c.transaction_id = a.transaction_id GROUP BY 1)
SELECT month_start, fraud_count, alerted_count, detected_count,
  CASE WHEN fraud_count > 0 THEN detected_count::DOUBLE / fraud_count END AS detection_rate,
  CASE WHEN alerted_count > 0 THEN detected_count::DOUBLE / alerted_count END AS alert_precision,
  avg_hours_to_alert
FROM m ORDER BY month_start
""")

COMMON_PURCHASE_POINTS_SQL = _over_stages("""
SELECT v.merchant_id, any_value(v.merchant_name) AS merchant_name, count(DISTINCT v.account_id) AS account_count,
  count(DISTINCT f.account_id) AS later_fraud_account_count,
  count(DISTINCT f.account_id)::DOUBLE / count(DISTINCT v.account_id) AS later_fraud_share
FROM clean v LEFT JOIN clean f ON f.account_id = v.account_id AND f.fraud_label
  AND f.transaction_ts > v.transaction_ts AND f.transaction_ts <= v.transaction_ts + INTERVAL 30 DAY
WHERE v.merchant_id IS NOT NULL AND v.fraud_label = false
GROUP BY v.merchant_id
""")
