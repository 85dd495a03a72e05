"""How far the distributions of model features have moved since the first month."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.anomaly import model_value
from ledgerwatch.operators.ranking import rows_at
from ledgerwatch.settings import MODEL_FEATURES

# A share counts as this one at least, so that an empty bin has a logarithm.
LEAST_SHARE = 0.0001


def deciles(values: DataFrame) -> dict[str, list[float]]:
    """Distinct deciles of each ``feature``: values with a tenth, two tenths, ... of all at or below them."""
    known = values.where("value IS NOT NULL")
    sizes = {r.feature: r["count"] for r in known.groupBy("feature").count().collect()}
    starts = dict(zip(sorted(sizes), itertools.accumulate([sizes[f] for f in sorted(sizes)], initial=0)))
    places = {f: [starts[f] + math.ceil(k * n / 10) - 1 for k in range(1, 10)] for f, n in sizes.items()}
    found = rows_at(known, ["feature", "value"], sorted({p for row in places.values() for p in row}))
    return {f: sorted({found[p].value for p in row}) for f, row in places.items()}


def bin_number(cuts: dict[str, list[float]]) -> Column:
    """Number of the feature's cuts below ``value``; -1 for a null."""
    table = F.create_map(*[F.lit(x) for f, row in cuts.items() for x in (f, row)]) if cuts else F.lit(None).cast("map<string,array<double>>")
    below = F.size(F.filter(table[F.col("feature")], lambda cut: cut < F.col("value")))
    return F.when(F.col("value").isNull(), -1).otherwise(F.greatest(below, F.lit(0)))


def feature_drift(features: DataFrame, columns: tuple[str, ...] = MODEL_FEATURES) -> DataFrame:
    """Stability index and share of nulls of each feature in each month after the first.

    The first month's deciles cut a feature's values into bins; nulls are a bin of
    their own. The index adds up (share - first share) * ln(share / first share).
    ``features`` should be a stored table, as it is read several times.
    """
    first = features.agg(F.min(F.trunc("transaction_date", "month"))).first()[0]
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns]))
    values = features.select(F.trunc("transaction_date", "month").alias("month_start"), *map(model_value, columns)).select("month_start", pairs)
    cuts = deciles(values.where(F.col("month_start") == F.lit(first)))
    counts = values.groupBy("feature", "month_start", bin_number(cuts).alias("bin")).agg(F.count("*").alias("n"))
    # At most eleven bins for each feature and month from here on.
    monthly = Window.partitionBy("feature", "month_start")
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(monthly))
    months = shares.groupBy("feature", "month_start").agg(F.map_from_entries(F.collect_list(F.struct("bin", "share"))).alias("shares"))
    base = months.where(F.col("month_start") == F.lit(first)).select("feature", F.col("shares").alias("base"))

    def share(of: str, number: Column) -> Column:
        return F.greatest(F.coalesce(F.try_element_at(of, number), F.lit(0.0)), F.lit(LEAST_SHARE))

    index = F.aggregate(F.sequence(F.lit(-1), F.lit(9)), F.lit(0.0), lambda total, b: total + (
        share("shares", b) - share("base", b)) * F.log(share("shares", b) / share("base", b)))
    return months.where(F.col("month_start") > F.lit(first)).join(base, "feature").select(
        "feature", "month_start", index.alias("stability_index"),
        F.coalesce(F.try_element_at("shares", F.lit(-1)), F.lit(0.0)).alias("null_share")).orderBy("feature", "month_start")
