"""Connected components of links between keys, by shuffles only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.session import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest key that each linked key can reach: ``key``, ``root``.

    ``links`` has two columns of one type, ``a`` and ``b``. Each round hangs the
    larger neighbours of every key on its smallest neighbour, then the smaller
    ones, until every key hangs on its root directly. The number of rounds grows
    with the logarithm of the longest chain. Rounds are stored, so a lost
    executor repeats one round at most.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(links.where("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        # Larger neighbours move to the smallest key around.
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        # So do smaller neighbours, and the key itself.
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
            F.struct(F.col("a"), F.col("low").alias("b")))).alias("link"))
        edges = stored(small.select("link.*").where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("key"), F.col("b").alias("root"))
        before = now
