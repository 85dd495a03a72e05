"""Per-account history features and the eight rule flags of the feature stage.

``ordered_history`` is the shared engine: for one key (account or customer) it
orders rows by event time then transaction id and returns, per transaction,
the totals of everything earlier, the row's position, first use of a value,
and counts and sums over trailing time ranges. ``engineer_features`` lets it carry
the other clean columns along, so that rows travel once, to their account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import flag_sum, is_true, rating_score
from ledgerwatch.operators.timeline import (
    PEAK, ROWS, SQUARES, TOTAL, VALS, busy_keys, epoch, mean, money_measures, running_totals, sample_std,
)
from ledgerwatch.settings import DEFAULT_SETTINGS, RuleSettings
from ledgerwatch.sources.schemas import FEATURE_COLUMNS

TS = "transaction_ts"
ID = "transaction_id"

# The eight flags that count towards triggered_rule_count (card_not_present does not).
COUNTED_FLAGS = (
    "country_mismatch_flag", "night_transaction_flag", "high_risk_merchant_flag",
    "international_card_not_present_flag", "velocity_flag", "sudden_spend_increase_flag",
    "above_prior_max_flag", "new_merchant_flag",
)

ALL_FLAGS = (
    "country_mismatch_flag", "night_transaction_flag", "high_risk_merchant_flag",
    "card_not_present_flag", "international_card_not_present_flag", "velocity_flag",
    "sudden_spend_increase_flag", "above_prior_max_flag", "new_merchant_flag",
)

HOUR = 3_600
DAY = 86_400


# Kinds of rows in one ordered history pass.
PROBE, FACT, FIRST = 0, 1, 2


def ordered_history(df: DataFrame, key: str, settings: RuleSettings = DEFAULT_SETTINGS,
                    ranges: tuple[int, ...] = (), first_value: str | None = None,
                    carried: tuple[str, ...] = (), parts: tuple[DataFrame, DataFrame | None] | None = None) -> DataFrame:
    """History of each transaction within its ``key``, one row per transaction id.

    Rows of a key are ordered by event time, then transaction id. Output
    columns: ``seq`` (position from 1); ``prior_rows``, ``prior_values``,
    ``prior_total``, ``prior_squares``, ``prior_peak`` over earlier rows; with
    ``first_value``, ``is_first`` (first row of the key with that non-null
    value) and ``prior_firsts`` (earlier first uses, i.e. distinct earlier
    values); for each range of ``s`` seconds, ``rows_{s}`` and ``total_{s}``:
    rows of the key not after this one whose time is at most ``s`` seconds
    before it, and their amount. The ``carried`` columns of the row follow.

    Keys of up to ``settings.busy_rows`` rows are each read whole by one task; busier
    keys are cut into chunks, and their carried columns are joined by transaction id.
    ``parts`` gives the rows of the ordinary and of the busy keys (None if there are none),
    where the caller has parted them already.
    """
    own = list(dict.fromkeys([key, TS, ID, "amount", *([first_value] if first_value else [])]))
    carried = tuple(c for c in carried if c not in (key, TS, ID, "amount"))
    columns = list(dict.fromkeys([*own, *carried]))
    if parts:
        ordinary, split = parts
    else:
        rows = df.select(*columns)
        busy = busy_keys(rows, key, settings)
        ordinary, split = rows.join(busy, key, "left_anti"), rows.join(busy, key, "left_semi")
    out = _whole_history(ordinary.select(*columns), key, ranges, first_value, carried)
    if split is not None:
        chunked = _chunked_history(split.select(*own), key, settings, ranges, first_value)
        if carried:
            chunked = chunked.join(split.select(ID, *carried), ID)
        out = out.unionByName(chunked)
    out = out.withColumn("seq", F.col("prior_rows") + 1)
    for s in ranges:
        out = out.withColumns({
            f"rows_{s}": F.col("seq") - F.coalesce(F.col(f"_before_rows_{s}"), F.lit(0)),
            f"total_{s}": F.coalesce(F.col("prior_total"), F.lit(0)) + F.col("amount")
            - F.coalesce(F.col(f"_before_total_{s}"), F.lit(0)),
        }).drop(f"_before_rows_{s}", f"_before_total_{s}")
    if not first_value:
        out = out.drop("prior_firsts", "is_first")
    return out


def _whole_history(df: DataFrame, key: str, ranges: tuple[int, ...], first_value: str | None,
                   carried: tuple[str, ...]) -> DataFrame:
    """History from windows over all rows of a key."""
    first = F.lit(False)
    if first_value:
        uses = Window.partitionBy(key, first_value).orderBy("_at", ID)
        first = F.col(first_value).isNotNull() & (F.row_number().over(uses) == 1)
    rows = df.withColumn("_at", F.timestamp_diff("MICROSECOND", epoch(), F.col(TS))).withColumn("is_first", first)
    earlier = Window.partitionBy(key).orderBy("_at", ID).rowsBetween(Window.unboundedPreceding, -1)
    measures = money_measures(F.col("amount"), F.lit(True))
    names = {ROWS: "prior_rows", VALS: "prior_values", TOTAL: "prior_total", SQUARES: "prior_squares"}
    history = {name: F.coalesce(F.sum(measures[m][1]).over(earlier), F.lit(0)) for m, name in names.items()}
    history["prior_peak"] = F.max("amount").over(earlier)
    history["prior_firsts"] = F.coalesce(F.sum(F.col("is_first").cast("long")).over(earlier), F.lit(0))
    before = {}
    for s in ranges:
        past = Window.partitionBy(key).orderBy("_at").rangeBetween(Window.unboundedPreceding, -s * 1_000_000 - 1)
        before |= {f"_before_rows_{s}": F.count(F.lit(1)).over(past), f"_before_total_{s}": F.sum("amount").over(past)}
    return rows.withColumns(history).withColumns(before).select(
        ID, key, TS, "amount", *history, "is_first", *before, *carried)


def _chunked_history(df: DataFrame, key: str, settings: RuleSettings, ranges: tuple[int, ...],
                     first_value: str | None) -> DataFrame:
    """The same history from running totals over chunks, so that no key fills a task.

    One ordered pass holds three kinds of rows: the transactions, a marker at
    each first use of a value (from an aggregation, placed right after its
    transaction), and a probe per transaction and range at ``t - s`` (placed
    before any transaction of equal time). One aggregation by transaction id
    then gathers every result.
    """
    cols = [key, TS, ID, "amount"]
    facts = df.select(*cols).withColumn("_kind", F.lit(FACT)).withColumn("_probe", F.lit(0))
    parts = [facts]
    if first_value:
        first = (
            df.filter(F.col(first_value).isNotNull())
            .groupBy(key, first_value)
            .agg(F.min(F.struct(F.col(TS), F.col(ID))).alias("_first"))
        )
        parts.append(first.select(
            key, F.col("_first")[TS].alias(TS), F.col("_first")[ID].alias(ID),
            F.lit(None).cast("decimal(14,2)").alias("amount"),
            F.lit(FIRST).alias("_kind"), F.lit(0).alias("_probe")))
    for s in ranges:
        parts.append(df.select(
            key, (F.col(TS) - F.make_dt_interval(secs=F.lit(s))).alias(TS), ID,
            F.lit(None).cast("decimal(14,2)").alias("amount"),
            F.lit(PROBE).alias("_kind"), F.lit(s).alias("_probe")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)

    kind = F.col("_kind")
    measures = money_measures(F.col("amount"), kind == FACT)
    measures["_firsts"] = ("sum", (kind == FIRST).cast("long"))
    order = [F.when(kind == PROBE, 0).otherwise(1), ID, kind]
    totals = running_totals(rows, key, TS, order, measures, settings)

    def fact_value(c: str) -> Column:
        return F.max(F.when(kind == FACT, F.col(c)))

    def probe_value(s: int, c: str) -> Column:
        return F.max(F.when((kind == PROBE) & (F.col("_probe") == s), F.col(c)))

    return totals.groupBy(ID).agg(
        fact_value(key).alias(key), fact_value(TS).alias(TS), fact_value("amount").alias("amount"),
        fact_value(ROWS).alias("prior_rows"), fact_value(VALS).alias("prior_values"),
        fact_value(TOTAL).alias("prior_total"), fact_value(SQUARES).alias("prior_squares"),
        fact_value(PEAK).alias("prior_peak"), fact_value("_firsts").alias("prior_firsts"),
        F.max(kind == FIRST).alias("is_first"),
        *[probe_value(s, ROWS).alias(f"_before_rows_{s}") for s in ranges],
        *[probe_value(s, TOTAL).alias(f"_before_total_{s}") for s in ranges],
    )


def _ratio(amount: Column, n: Column, total: Column) -> Column:
    """amount / (total / n) = amount * n / total, divided exactly in decimals."""
    numerator = (amount * n.cast("decimal(20,0)")).cast("decimal(24,2)")
    denominator = total.cast("decimal(18,2)")
    return F.when(n > 0, F.try_divide(numerator, F.nullif(denominator, F.lit(0))).cast("double"))


def history_statistics(h: DataFrame) -> DataFrame:
    """Prior mean, deviation, maximum, z-score and ratio from exact history totals."""
    n = F.col("prior_values")
    avg = mean(n, F.col("prior_total"))
    std = sample_std(n, F.col("prior_total"), F.col("prior_squares"))
    diff = (F.col("amount")
            - F.col("prior_total").cast("decimal(24,2)") / n.cast("decimal(20,0)")).cast("double")
    return h.withColumns({
        "prior_avg": avg,
        "prior_std": std,
        "z_score": F.when((n >= 2) & (std != 0), diff / std),
        "ratio": _ratio(F.col("amount"), n, F.col("prior_total")),
    })


def account_history(clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS,
                    parts: tuple[DataFrame, DataFrame | None] | None = None) -> DataFrame:
    """Clean rows with their account history: totals, one-hour and one-day ranges, merchants."""
    h = ordered_history(clean, "account_id", settings, ranges=(HOUR, DAY), first_value="merchant_id",
                        carried=tuple(clean.columns), parts=parts)
    return history_statistics(h)


def engineer_features(clean: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS,
                      parts: tuple[DataFrame, DataFrame | None] | None = None) -> DataFrame:
    """The 56-column feature stage: clean rows plus 21 history and rule columns.

    ``parts`` may give the clean rows parted into ordinary and busy accounts (see ``ordered_history``).
    """
    joined = account_history(clean, settings, parts).select(
        *clean.columns,
        F.col("prior_avg").alias("prior_account_avg_amount"),
        F.col("prior_std").alias("prior_account_std_amount"),
        F.col("prior_peak").cast("decimal(14,2)").alias("prior_account_max_amount"),
        F.col("seq").cast("long").alias("account_transaction_sequence"),
        F.col(f"rows_{HOUR}").cast("long").alias("transactions_last_hour"),
        F.col(f"rows_{DAY}").cast("long").alias("transactions_last_24h"),
        F.col("z_score").alias("amount_z_score"),
        F.col("ratio").alias("amount_to_prior_avg_ratio"),
        F.col("prior_firsts").cast("long").alias("prior_unique_merchant_count"),
        F.col("is_first").alias("new_merchant_flag"),
        F.col("prior_values").alias("_n"),
        F.col("prior_total").alias("_total"),
    )
    n = F.col("_n")
    sudden = (n > 0) & (
        F.col("amount") * n.cast("decimal(20,0)")
        >= F.lit(settings.sudden_spend_multiple) * F.col("_total")
    )
    flags = {
        "merchant_risk_score": rating_score("merchant_risk_rating"),
        "kyc_risk_score": rating_score("kyc_risk_rating"),
        "country_mismatch_flag": F.coalesce(
            F.col("transaction_country") != F.col("customer_country"), F.lit(False)),
        "night_transaction_flag": F.coalesce(
            F.col("transaction_hour").between(0, settings.night_last_hour), F.lit(False)),
        "high_risk_merchant_flag": F.col("merchant_risk_rating").eqNullSafe("High"),
        "card_not_present_flag": ~is_true("is_card_present"),
        "international_card_not_present_flag": is_true("is_international") & ~is_true("is_card_present"),
        "velocity_flag": F.col("transactions_last_hour") >= settings.velocity_min_count,
        "sudden_spend_increase_flag": F.coalesce(sudden, F.lit(False)),
        "above_prior_max_flag": F.coalesce(F.col("amount") > F.col("prior_account_max_amount"), F.lit(False)),
    }
    out = joined.withColumns(flags).withColumn("triggered_rule_count", flag_sum(COUNTED_FLAGS))
    return out.select(*FEATURE_COLUMNS)


# Reference SQL (DuckDB): the feature stage over the clean stage (a relation named ``clean``).
ENGINEER_FEATURES_SQL = """
WITH w AS (
  SELECT c.*,
    sum(amount) OVER prior AS _total, count(amount) OVER prior AS _n,
    stddev_samp(amount) OVER prior AS prior_account_std_amount,
    max(amount) OVER prior AS prior_account_max_amount,
    row_number() OVER seq AS account_transaction_sequence,
    count(*) OVER (PARTITION BY account_id ORDER BY transaction_ts
                   RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)
      - count(*) OVER (PARTITION BY account_id, transaction_ts)
      + row_number() OVER (PARTITION BY account_id, transaction_ts ORDER BY transaction_id)
      AS transactions_last_hour,
    count(*) OVER (PARTITION BY account_id ORDER BY transaction_ts
                   RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW)
      - count(*) OVER (PARTITION BY account_id, transaction_ts)
      + row_number() OVER (PARTITION BY account_id, transaction_ts ORDER BY transaction_id)
      AS transactions_last_24h,
    merchant_id IS NOT NULL AND row_number() OVER (
      PARTITION BY account_id, merchant_id ORDER BY transaction_ts, transaction_id) = 1
      AS new_merchant_flag
  FROM clean c
  WINDOW seq AS (PARTITION BY account_id ORDER BY transaction_ts, transaction_id),
         prior AS (PARTITION BY account_id ORDER BY transaction_ts, transaction_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), f AS (
  SELECT w.*,
    CASE WHEN _n > 0 THEN _total / _n END AS prior_account_avg_amount,
    coalesce(sum(new_merchant_flag::INT) OVER (PARTITION BY account_id
      ORDER BY transaction_ts, transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
      AS prior_unique_merchant_count,
    coalesce(transaction_country <> customer_country, false) AS country_mismatch_flag,
    coalesce(transaction_hour BETWEEN 0 AND 5, false) AS night_transaction_flag,
    merchant_risk_rating IS NOT DISTINCT FROM 'High' AS high_risk_merchant_flag,
    NOT is_card_present AS card_not_present_flag,
    is_international AND NOT is_card_present AS international_card_not_present_flag,
    transactions_last_hour >= 3 AS velocity_flag,
    coalesce(_n > 0 AND amount * _n >= 3 * _total, false) AS sudden_spend_increase_flag,
    coalesce(amount > prior_account_max_amount, false) AS above_prior_max_flag
  FROM w
)
SELECT transaction_id, transaction_ts, transaction_date, transaction_hour, amount, currency_code,
  transaction_type, transaction_channel, transaction_status, transaction_country,
  transaction_city, device_id, ip_address, is_international, is_card_present, account_id,
  account_type, account_status, current_balance, account_currency, customer_id, customer_name,
  customer_country, customer_city, customer_segment, kyc_risk_rating, days_since_onboarding,
  merchant_id, merchant_name, merchant_category, merchant_country, merchant_city,
  merchant_risk_rating, merchant_is_online, fraud_label,
  prior_account_avg_amount, prior_account_std_amount, prior_account_max_amount,
  account_transaction_sequence, transactions_last_hour, transactions_last_24h,
  CASE WHEN prior_account_std_amount IS NULL OR prior_account_std_amount = 0 THEN NULL
       ELSE (amount - prior_account_avg_amount) / prior_account_std_amount END AS amount_z_score,
  CASE WHEN _n > 0 THEN amount * _n / _total END AS amount_to_prior_avg_ratio,
  CASE merchant_risk_rating WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 ELSE 1 END AS merchant_risk_score,
  CASE kyc_risk_rating WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 ELSE 1 END AS kyc_risk_score,
  country_mismatch_flag, night_transaction_flag, high_risk_merchant_flag, card_not_present_flag,
  international_card_not_present_flag, velocity_flag, sudden_spend_increase_flag,
  above_prior_max_flag, prior_unique_merchant_count, new_merchant_flag,
  (country_mismatch_flag::INT + night_transaction_flag::INT + high_risk_merchant_flag::INT
   + international_card_not_present_flag::INT + velocity_flag::INT
   + sudden_spend_increase_flag::INT + above_prior_max_flag::INT + new_merchant_flag::INT)
   AS triggered_rule_count
FROM f
"""
