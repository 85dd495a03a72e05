"""Cleaning: enrich raw transactions with their account, customer and merchant.

``clean_transactions`` produces the 35-column clean stage, one row per
transaction id. Repeated ids are resolved on the transactions' own columns; only
the rows that stay get their merchant's columns, and last those of the account
and its customer, so that wide rows are not moved again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import clean_text, strip_text
from ledgerwatch.settings import NO_MERCHANT_CATEGORY, NO_MERCHANT_NAME, NO_MERCHANT_RATING
from ledgerwatch.sources.schemas import CLEAN_COLUMNS

# Text columns of the joined extract that are normalised (device and ip are not).
TEXT_COLUMNS = (
    "currency_code", "transaction_type", "transaction_channel", "transaction_status",
    "transaction_country", "transaction_city", "account_type", "account_status",
    "account_currency", "customer_country", "customer_city", "customer_segment",
    "kyc_risk_rating", "merchant_name", "merchant_category", "merchant_country",
    "merchant_city", "merchant_risk_rating",
)

BOOLEAN_DEFAULT_FALSE = ("merchant_is_online", "fraud_label", "is_international", "is_card_present")


def account_dimension(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Accounts with their owning customer's attributes (inner join)."""
    return accounts.select(
        "account_id", "customer_id", "account_type", "account_status", "current_balance",
        F.col("currency_code").alias("account_currency"),
    ).join(
        customers.select(
            "customer_id", "first_name", "last_name",
            F.col("country_code").alias("customer_country"),
            F.col("city").alias("customer_city"),
            "customer_segment", "kyc_risk_rating", "onboarding_date",
        ),
        "customer_id",
        "inner",
    )


def merchant_dimension(merchants: DataFrame) -> DataFrame:
    return merchants.select(
        "merchant_id", "merchant_name", "merchant_category",
        F.col("country_code").alias("merchant_country"),
        F.col("city").alias("merchant_city"),
        "merchant_risk_rating",
        F.col("is_online").alias("merchant_is_online"),
    )


def payment_columns(transactions: DataFrame) -> DataFrame:
    """The transactions' own columns; country and city are renamed by their table."""
    return transactions.select(
        "transaction_id", "account_id", "merchant_id", "transaction_ts", "amount",
        "currency_code", "transaction_type", "transaction_channel", "transaction_status",
        F.col("country_code").alias("transaction_country"),
        F.col("city").alias("transaction_city"),
        "device_id", "ip_address", "is_international", "is_card_present", "fraud_label",
        "created_at",
    )


def with_known_account(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions whose account is in ``accounts``, without moving the others' rows.

    Only the ids of unknown accounts are sent to every task; a feed has few of them.
    """
    unknown = transactions.select("account_id").distinct().join(accounts, "account_id", "left_anti")
    return transactions.where(F.col("account_id").isNotNull()).join(F.broadcast(unknown), "account_id", "left_anti")


def normalize_text(df: DataFrame) -> DataFrame:
    """Null text becomes '' and Unicode edge white space is removed; case is kept."""
    return df.withColumns({c: clean_text(c) for c in TEXT_COLUMNS if c in df.columns})


def fill_merchant_defaults(df: DataFrame) -> DataFrame:
    """A transaction without a usable merchant gets the transfer defaults."""
    def default(column: str, value) -> F.Column:
        return F.when(F.coalesce(F.col(column), F.lit("")) == "", value).otherwise(F.col(column))

    return df.withColumns({
        "merchant_name": default("merchant_name", F.lit(NO_MERCHANT_NAME)),
        "merchant_category": default("merchant_category", F.lit(NO_MERCHANT_CATEGORY)),
        "merchant_risk_rating": default("merchant_risk_rating", F.lit(NO_MERCHANT_RATING)),
        "merchant_country": default("merchant_country", F.col("transaction_country")),
        "merchant_city": default("merchant_city", F.col("transaction_city")),
    })


def fill_booleans(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(False)) for c in BOOLEAN_DEFAULT_FALSE if c in df.columns})


def customer_name(first: str = "first_name", last: str = "last_name") -> F.Column:
    """Stripped first name, a space, stripped last name, stripped again."""
    return strip_text(F.concat_ws(" ", clean_text(first), clean_text(last)))


def mask_ip_address(column: str = "ip_address") -> F.Column:
    """Add the host mask a network address type shows: /32 for IPv4, /128 for IPv6."""
    ip = F.col(column)
    return (
        F.when(ip.isNull() | ip.contains("/"), ip)
        .when(ip.contains(":"), F.concat(ip, F.lit("/128")))
        .when(ip.contains("."), F.concat(ip, F.lit("/32")))
        .otherwise(ip)
    )


# Columns that break remaining ties between copies of a transaction id, in order
# (each ascending, nulls first), so that the kept copy is always the same one.
COPY_TIEBREAK = (
    "account_id", "merchant_id", "currency_code", "transaction_type", "transaction_channel",
    "transaction_status", "transaction_country", "transaction_city", "device_id", "ip_address",
    "is_international", "is_card_present", "fraud_label",
)


def dedupe_transactions(df: DataFrame) -> DataFrame:
    """Keep one row per transaction id: earliest event time (nulls last), then
    earliest arrival, then smallest amount; remaining ties are broken by the
    other transaction columns so that the choice is repeatable.

    The kept row is the one without a row before it. Filtering on a row number
    instead would sort each input split as a whole before the shuffle, too.
    """
    order = Window.partitionBy("transaction_id").orderBy(
        F.col("transaction_ts").asc_nulls_last(),
        F.col("created_at").asc_nulls_last(),
        F.col("amount").asc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in COPY_TIEBREAK],
    )
    return (
        df.withColumn("_earlier", F.lag(F.lit(True)).over(order))
        .filter(F.col("_earlier").isNull())
        .drop("_earlier")
    )


def drop_invalid(df: DataFrame) -> DataFrame:
    """Drop rows without an event time or amount, and non-positive amounts."""
    return df.filter(
        F.col("transaction_ts").isNotNull() & F.col("amount").isNotNull() & (F.col("amount") > 0)
    )


def add_calendar_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "transaction_date": F.to_date("transaction_ts"),
        "transaction_hour": F.hour("transaction_ts").cast("int"),
        "days_since_onboarding": F.datediff(F.to_date("transaction_ts"), F.col("onboarding_date")).cast("int"),
    })


def valid_payments(transactions: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """The transactions' own columns: one valid row per transaction id, on known accounts."""
    owned = account_dimension(accounts, customers)
    return (
        with_known_account(payment_columns(transactions), owned.select("account_id"))
        .transform(normalize_text)
        .transform(fill_booleans)
        .withColumn("ip_address", mask_ip_address())
        .transform(dedupe_transactions)
        .transform(drop_invalid)
        .drop("created_at")
    )


def attach_parties(payments: DataFrame, accounts: DataFrame, customers: DataFrame, merchants: DataFrame,
                   few_accounts: bool = False) -> DataFrame:
    """Valid payments with the columns of their merchant, account and customer: the 35-column clean stage.

    Merchants and accounts are the hash-build side of shuffled joins: the
    payments stream past them unsorted, and busy keys are split. A query that needs few
    columns moves only those. With ``few_accounts``, ``accounts`` are sent to every task instead, so
    that the payments of a busy account stay spread over many tasks.
    """
    owned = account_dimension(accounts, customers).withColumn("customer_name", customer_name())
    return (
        payments.join(merchant_dimension(merchants).transform(normalize_text).hint("shuffle_hash"), "merchant_id", "left")
        .transform(fill_merchant_defaults)
        .transform(fill_booleans)
        .join(owned.drop("first_name", "last_name").transform(normalize_text).hint("broadcast" if few_accounts else "shuffle_hash"),
              "account_id", "inner")
        .transform(add_calendar_columns)
        .select(*CLEAN_COLUMNS)
    )


def clean_transactions(transactions: DataFrame, accounts: DataFrame, customers: DataFrame,
                       merchants: DataFrame) -> DataFrame:
    """The 35-column clean stage: one valid row per transaction id."""
    return attach_parties(valid_payments(transactions, accounts, customers), accounts, customers, merchants)


# Reference SQL (DuckDB, over the raw tables registered under their names): the clean stage.
_STRIP = r"'^[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]+$'"


def _clean_sql_text(column: str) -> str:
    return f"regexp_replace(coalesce({column}, ''), {_STRIP}, '', 'g')"


CLEAN_TRANSACTIONS_SQL = f"""
WITH joined AS (
  SELECT t.transaction_id, t.transaction_ts, t.amount, t.created_at,
    {_clean_sql_text('t.currency_code')} AS currency_code,
    {_clean_sql_text('t.transaction_type')} AS transaction_type,
    {_clean_sql_text('t.transaction_channel')} AS transaction_channel,
    {_clean_sql_text('t.transaction_status')} AS transaction_status,
    {_clean_sql_text('t.country_code')} AS transaction_country,
    {_clean_sql_text('t.city')} AS transaction_city,
    t.device_id,
    CASE WHEN t.ip_address IS NULL OR contains(t.ip_address, '/') THEN t.ip_address
         WHEN contains(t.ip_address, ':') THEN t.ip_address || '/128'
         WHEN contains(t.ip_address, '.') THEN t.ip_address || '/32'
         ELSE t.ip_address END AS ip_address,
    coalesce(t.is_international, false) AS is_international,
    coalesce(t.is_card_present, false) AS is_card_present,
    a.account_id,
    {_clean_sql_text('a.account_type')} AS account_type,
    {_clean_sql_text('a.account_status')} AS account_status,
    a.current_balance,
    {_clean_sql_text('a.currency_code')} AS account_currency,
    c.customer_id,
    regexp_replace({_clean_sql_text('c.first_name')} || ' ' || {_clean_sql_text('c.last_name')},
                   {_STRIP}, '', 'g') AS customer_name,
    {_clean_sql_text('c.country_code')} AS customer_country,
    {_clean_sql_text('c.city')} AS customer_city,
    {_clean_sql_text('c.customer_segment')} AS customer_segment,
    {_clean_sql_text('c.kyc_risk_rating')} AS kyc_risk_rating,
    c.onboarding_date,
    t.merchant_id,
    {_clean_sql_text('m.merchant_name')} AS merchant_name,
    {_clean_sql_text('m.merchant_category')} AS merchant_category,
    {_clean_sql_text('m.country_code')} AS merchant_country,
    {_clean_sql_text('m.city')} AS merchant_city,
    {_clean_sql_text('m.merchant_risk_rating')} AS merchant_risk_rating,
    coalesce(m.is_online, false) AS merchant_is_online,
    coalesce(t.fraud_label, false) AS fraud_label
  FROM bank_transactions t
  JOIN accounts a ON t.account_id = a.account_id
  JOIN customers c ON a.customer_id = c.customer_id
  LEFT JOIN merchants m ON t.merchant_id = m.merchant_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
      ORDER BY transaction_ts NULLS LAST, created_at NULLS LAST, amount NULLS LAST,
        account_id NULLS FIRST, merchant_id NULLS FIRST, currency_code NULLS FIRST,
        transaction_type NULLS FIRST, transaction_channel NULLS FIRST,
        transaction_status NULLS FIRST, transaction_country NULLS FIRST,
        transaction_city NULLS FIRST, device_id NULLS FIRST, ip_address NULLS FIRST,
        is_international NULLS FIRST, is_card_present NULLS FIRST, fraud_label NULLS FIRST) AS copy
  FROM joined
)
SELECT transaction_id, transaction_ts, CAST(transaction_ts AS DATE) AS transaction_date,
  CAST(hour(transaction_ts) AS INTEGER) AS transaction_hour, amount, currency_code,
  transaction_type, transaction_channel, transaction_status, transaction_country,
  transaction_city, device_id, ip_address, is_international, is_card_present, account_id,
  account_type, account_status, current_balance, account_currency, customer_id, customer_name,
  customer_country, customer_city, customer_segment, kyc_risk_rating,
  CAST(date_diff('day', onboarding_date, CAST(transaction_ts AS DATE)) AS INTEGER) AS days_since_onboarding,
  merchant_id,
  CASE WHEN merchant_name = '' THEN 'Peer / Bank Transfer' ELSE merchant_name END AS merchant_name,
  CASE WHEN merchant_category = '' THEN 'Transfer' ELSE merchant_category END AS merchant_category,
  CASE WHEN merchant_country = '' THEN transaction_country ELSE merchant_country END AS merchant_country,
  CASE WHEN merchant_city = '' THEN transaction_city ELSE merchant_city END AS merchant_city,
  CASE WHEN merchant_risk_rating = '' THEN 'Low' ELSE merchant_risk_rating END AS merchant_risk_rating,
  merchant_is_online, fraud_label
FROM ranked
WHERE copy = 1 AND transaction_ts IS NOT NULL AND amount IS NOT NULL AND amount > 0
"""
