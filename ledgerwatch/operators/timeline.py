"""Per-key running statistics that stay balanced when one key is huge.

Account history features are running aggregates over an account's rows in
time order. A plain ``Window.partitionBy("account_id")`` puts every row of an
account into one task, and a single busy account (a settlement business, say)
can hold a large share of all rows. Here every account's rows are cut into short
chunks of time:

1. Each row gets its chunk, a time bucket of fixed width.
2. Per-chunk totals are aggregated (map-side combined), and an exclusive
   prefix over each key's chunks gives what came before the chunk. A key has
   no more chunks than the covered period has buckets, however busy it is.
3. A window partitioned by (key, chunk) adds the running totals within the
   chunk; the chunk prefix is added on top. The join with the chunk prefix and
   the window share one exchange on (key, chunk).

Counts over time ranges ("rows in the hour before t") are answered with probe
rows: a probe at time x placed among the facts collects the totals of the facts
before it, so ``count in [t - d, t] = running count at t - count before t - d``.
Callers union probes (and any other marker rows) into the same ordered pass and
gather each row's results afterwards with one aggregation, instead of joining
results back one by one.

Money is summed exactly in cents (decimals), so sample variances are computed
as ``(n * sum(x^2) - sum(x)^2) / (n (n - 1))`` without cancellation error, and
a constant history gives a deviation of exactly 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.settings import DEFAULT_SETTINGS, RuleSettings


def epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


# Column names used internally; all start with an underscore and are dropped.
CHUNK = "_chunk"
ROWS = "_rows"          # number of fact rows
VALS = "_vals"          # number of non-null amounts
TOTAL = "_total"        # sum of amounts (decimal)
SQUARES = "_squares"    # sum of squared cents (decimal(38,0))
PEAK = "_peak"          # maximum amount


def with_chunks(df: DataFrame, ts: str, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Add ``_chunk``, the time bucket of each row."""
    seconds = F.timestamp_diff("SECOND", epoch(), F.col(ts))
    return df.withColumn(CHUNK, F.floor(seconds / F.lit(settings.chunk_seconds)).cast("long"))


def busy_keys(rows: DataFrame, key: str, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Keys with more than ``settings.busy_rows`` rows, for a broadcast join.

    There are never more of them than all rows divided by that number.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias(ROWS))
    return F.broadcast(counts.where(F.col(ROWS) > settings.busy_rows).select(key))


def cents(amount: Column) -> Column:
    return (amount * F.lit(100)).cast("decimal(16,0)")


def money_measures(amount: Column, counted: Column) -> dict[str, tuple[str, Column]]:
    """Row count, value count, exact total, exact sum of squared cents and maximum of
    ``amount`` over the rows where ``counted`` holds."""
    value = F.when(counted, amount)
    return {
        ROWS: ("sum", counted.cast("long")),
        VALS: ("sum", value.isNotNull().cast("long")),
        TOTAL: ("sum", value),
        SQUARES: ("sum", (cents(value) * cents(value)).cast("decimal(38,0)")),
        PEAK: ("max", value),
    }


def _agg(kind: str, expr: Column) -> Column:
    return F.max(expr) if kind == "max" else F.sum(expr)


def _combine(kind: str, prefix: Column, within: Column) -> Column:
    if kind == "max":
        return F.greatest(prefix, within)
    return F.coalesce(prefix, F.lit(0)) + F.coalesce(within, F.lit(0))


def running_totals(rows: DataFrame, key: str, ts: str, order: list,
                   measures: dict[str, tuple[str, Column]],
                   settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Add, for every measure, its running aggregate over the rows strictly before
    each row of its key, in the order (``ts``, ``*order``).

    ``measures`` maps an output column to ("sum" or "max", expression); rows that
    should not contribute give the expression null or 0.
    """
    chunked = with_chunks(rows, ts, settings)
    # Every chunk holding any row gets a prefix row, so a row in a chunk without
    # contributing rows still sees the totals of all earlier chunks.
    per_chunk = (
        chunked.groupBy(key, CHUNK)
        .agg(*[_agg(kind, e).alias(n) for n, (kind, e) in measures.items()])
    )
    earlier_chunks = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(
        Window.unboundedPreceding, -1)
    chunk_prefix = per_chunk.select(
        key, CHUNK,
        *[_agg(kind, F.col(n)).over(earlier_chunks).alias("_pre" + n)
          for n, (kind, _) in measures.items()],
    )
    within = (
        Window.partitionBy(key, CHUNK)
        .orderBy(ts, *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = chunked.join(chunk_prefix, [key, CHUNK], "left")
    running = {
        n: _combine(kind, F.col("_pre" + n), _agg(kind, e).over(within))
        for n, (kind, e) in measures.items()
    }
    return joined.withColumns(running).drop(CHUNK, *["_pre" + n for n in measures])


def sample_std(n: Column, total: Column, squares: Column) -> Column:
    """Sample standard deviation from exact totals; null below two values."""
    total_cents = (total * F.lit(100)).cast("decimal(26,0)")
    numerator = n.cast("decimal(20,0)") * squares - total_cents * total_cents
    variance = numerator.cast("double") / (n * (n - 1)).cast("double") / F.lit(10_000.0)
    return F.when(n >= 2, F.sqrt(F.greatest(variance, F.lit(0.0))))


def mean(n: Column, total: Column) -> Column:
    """Mean as double from an exact decimal total; null at n = 0.

    The total is narrowed to decimal(24,2) first so the quotient keeps 16 places.
    """
    return F.when(n > 0, (total.cast("decimal(24,2)") / n.cast("decimal(20,0)")).cast("double"))
