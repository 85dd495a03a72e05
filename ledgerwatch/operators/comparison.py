"""Differences between two stored runs of the same job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN_COLUMNS = ("transaction_id", "final_risk_score", "risk_band")


def compare_runs(old: DataFrame, new: DataFrame, key: str = "transaction_id",
                 columns: tuple[str, ...] = RUN_COLUMNS) -> DataFrame:
    """Rows that two runs hold a different number of times, null equal to null.

    ``change`` is ``added`` if the old run has no row with this ``key``, ``removed``
    if the new run has none, else ``changed``; a changed row shows up in its old
    and in its new form. Both runs are counted in one aggregation.
    """
    rows = old.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new")))
    counts = rows.groupBy(*columns).agg(F.sum("_old").alias("old_count"), F.sum("_new").alias("new_count"))
    same_key = Window.partitionBy(key)
    change = F.when(F.sum("old_count").over(same_key) == 0, "added").when(F.sum("new_count").over(same_key) == 0, "removed")
    return counts.withColumn("change", change.otherwise("changed")).where("old_count <> new_count")
