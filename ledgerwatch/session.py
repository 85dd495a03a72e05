"""Session settings and shared storage locations.

Jobs that write tables put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach. A session without
that setting is only accepted in local mode, where a fresh private folder is
created and registered for the rest of the session.
"""

from __future__ import annotations

import tempfile
import uuid
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

# Session settings every job relies on: UTC wall-clock time, adaptive execution
# with skew-join splitting, and Arrow batches for the few pandas steps.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "ledgerwatch",
                  shuffle_partitions: int = 8, driver_memory: str = "8g",
                  **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.driver.memory", driver_memory)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in {**SESSION_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the context).
    Only a local-mode session without one gets a new private folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for job outputs"
            )
        root = tempfile.mkdtemp(prefix="ledgerwatch-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_location(spark: SparkSession, *parts: str) -> str:
    """A folder for job outputs under the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), "ledgerwatch", *parts])


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint storage and read it back.

    What follows starts from the stored table, so a lost executor costs no
    recomputation of what came before, and nothing is computed twice.
    """
    path = output_location(df.sparkSession, "intermediate", uuid.uuid4().hex, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_with_tasks(module: ModuleType) -> None:
    """Serialise ``module``'s functions by value into Python tasks.

    Code that runs inside ``applyInPandas`` / ``mapInPandas`` then works even
    where the package is not installed on the executors.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
