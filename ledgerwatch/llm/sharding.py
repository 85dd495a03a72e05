"""A uniform shuffle of all rows into shards of exact sizes.

How many rows of each partition go to each shard is drawn first, from the
distribution that a uniform shuffle of all rows would give (a communication
matrix with fixed row and column sums, whose entries are hypergeometric). Each
partition then permutes its rows, deals them out by its row of the matrix, and
each shard permutes what it receives. Only SQL functions are used.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.common import free_name, quoted, stored
from ledgerwatch.llm.source_mixing import uniform

# Rows that one task permutes, and the least number of partitions.
ROWS_PER_PARTITION = 1_000_000
LEAST_PARTITIONS = 64
LEAST_BLOCKS = 8


def hypergeometric(marked: Column, others: Column, drawn: Column, u: Column) -> Column:
    """How many of ``drawn`` balls are marked, by inversion at ``u`` in [0, 1).

    The probabilities follow from each other by their ratios. They are summed 12
    deviations to either side of the mode; all beyond is less than a double's step.
    """
    total = marked + others
    least, most = F.greatest(F.lit(0), drawn - others), F.least(marked, drawn)
    mode = F.floor((drawn + 1.0) * (marked + 1) / (total + 2))
    deviation = F.sqrt(drawn * (marked / F.greatest(total, F.lit(1))) * (others / F.greatest(total, F.lit(1)))
                       * (total - drawn) / F.greatest(total - 1, F.lit(1)))
    reach = F.ceil(12 * deviation) + 12
    first, last = F.greatest(least, mode - reach), F.least(most, mode + reach)

    def ratio(k: Column) -> Column:
        return (marked - k) * (drawn - k).cast("double") / ((k + 1) * F.greatest(others - drawn + k + 1, F.lit(1)))

    def walk(limit: Column) -> Column:
        """The sum of the weights, and how many of its steps don't exceed ``limit``."""
        start = F.struct(limit.alias("limit"), F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"),
                         F.lit(0).cast("long").alias("below"))
        return F.aggregate(F.sequence(first, last), start, lambda s, k: F.struct(
            s["limit"].alias("limit"), (s["weight"] * ratio(k)).alias("weight"),
            (s["sum"] + s["weight"]).alias("sum"),
            (s["below"] + F.when(s["sum"] + s["weight"] <= s["limit"], 1).otherwise(0)).alias("below")))

    return F.least(last, first + walk(u * walk(F.lit(0.0))["sum"])["below"])


def communication_matrix(counts: DataFrame, sizes: Column, seed: int) -> DataFrame:
    """For each partition, how many of its rows each shard gets.

    ``counts`` has one row with ``rows``, the row counts of the partitions;
    ``sizes`` are the shards' sizes, with the same sum. All partitions are halved
    again and again; each time the shards' places are drawn for the left half.
    Returns ``part`` and ``shares``.
    """
    nodes = counts.select(F.lit(0).alias("part"), "rows", sizes.alias("room"))
    levels = math.ceil(math.log2(max(1, counts.select(F.size("rows")).first()[0])))
    for level in range(levels):
        half = F.ceil(F.size("rows") / 2).cast("int")
        left_rows = F.aggregate(F.slice("rows", F.lit(1), half), F.lit(0).cast("long"), lambda a, n: a + n)
        start = F.struct(F.col("left_rows").alias("drawn"), F.col("all_rows").alias("total"),
                         F.array().cast("array<bigint>").alias("shares"))

        def deal(state: Column, shard: Column) -> Column:
            room = F.get("room", shard)
            share = hypergeometric(room, state["total"] - room, state["drawn"],
                                   uniform(seed, F.col("level"), F.col("part"), shard))
            return F.struct((state["drawn"] - share).alias("drawn"), (state["total"] - room).alias("total"),
                            F.concat(state["shares"], F.array(share)).alias("shares"))

        drawn = (
            nodes.withColumn("level", F.lit(level)).withColumn("left_rows", left_rows)
            .withColumn("all_rows", F.aggregate("room", F.lit(0).cast("long"), lambda a, n: a + n))
            .withColumn("taken", F.aggregate(F.sequence(F.lit(0), F.size("room") - 1), start, deal)["shares"]))
        right = F.struct((F.col("part") + half).alias("part"),
                         F.slice("rows", half + 1, F.size("rows")).alias("rows"),
                         F.zip_with("room", "taken", lambda a, b: a - b).alias("room"))
        left = F.struct(F.col("part"), F.slice("rows", F.lit(1), half).alias("rows"), F.col("taken").alias("room"))
        nodes = drawn.select(F.inline(F.array(left, right))).where(F.size("rows") > 0)
    return nodes.select("part", F.col("room").alias("shares"))


def shuffle_into_shards(df: DataFrame, shards: int = 40, seed: int = 1) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot`` (the row's place in its shard, gapless from 0).

    Every order of all rows is equally likely; shard sizes differ by one row at
    most. Rows equal in all columns are interchangeable. Nulls are values like
    any other, and an empty table gives an empty result.
    """
    data = [quoted(c) for c in df.columns if c not in ("shard", "slot")]
    hashed = [quoted(f.name) for f in df.schema.fields if not re.search("map<|variant", f.dataType.simpleString())]
    key, part, rank, block, upto = (free_name(df, n) for n in ("row_key", "row_part", "row_rank", "row_block", "upto"))
    total = df.count()
    parts = max(LEAST_PARTITIONS, math.ceil(total / ROWS_PER_PARTITION))
    keyed = df.withColumn(key, F.xxhash64(F.lit(seed), *hashed)).withColumn(part, F.pmod(F.col(key), F.lit(parts)).cast("int"))

    counted = keyed.groupBy(part).count()
    counts = counted.agg(F.map_from_entries(F.collect_list(F.struct(part, "count"))).alias("by_part")).select(
        F.transform(F.sequence(F.lit(0), F.lit(parts - 1)),
                    lambda p: F.coalesce(F.try_element_at("by_part", p), F.lit(0).cast("long"))).alias("rows"))
    sizes = F.array(*[F.lit(total // shards + (s < total % shards)).cast("long") for s in range(shards)])
    matrix = stored(communication_matrix(counts, sizes, seed), "matrix")

    # Each partition permutes its rows and deals them out, so many to each shard.
    ends = matrix.select(F.col("part").alias(part), F.transform(
        "shares", lambda _, i: F.aggregate(F.slice("shares", F.lit(1), i + 1), F.lit(0).cast("long"), lambda a, n: a + n)).alias(upto))
    permuted = keyed.withColumn(rank, F.row_number().over(Window.partitionBy(part).orderBy(key)))
    dealt = stored(permuted.join(ends, part).select(
        *data, key, F.size(F.filter(upto, lambda end: end < F.col(rank))).alias("shard")), "dealt")

    # Each shard permutes what it received, in blocks of a hash so that many tasks share the work.
    blocks = max(LEAST_BLOCKS, math.ceil(total / shards / ROWS_PER_PARTITION))
    again = dealt.withColumn(key, F.xxhash64(F.lit(seed + 1), key)).withColumn(block, F.pmod(F.col(key), F.lit(blocks)))
    starts = again.groupBy("shard", block).count().select(
        "shard", block, (F.sum("count").over(Window.partitionBy("shard").orderBy(block)) - F.col("count")).alias(upto))
    placed = again.withColumn(rank, F.row_number().over(Window.partitionBy("shard", block).orderBy(key)))
    return placed.join(starts, ["shard", block]).select(*data, "shard", (F.col(upto) + F.col(rank) - 1).alias("slot"))
