"""Session helpers: a tuned local session and the shared folders jobs write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every session of this library should carry.  AQE re-plans joins
# (broadcast when a side turns out small), coalesces small shuffle partitions
# and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def local_session(app: str = "barsignals", cores: int | str = "*",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "16g"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none (a local run), a folder below the warehouse
    directory is used and registered, so that ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = os.path.join(_warehouse(spark), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _warehouse(spark: SparkSession) -> str:
    path = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def store_root(spark: SparkSession) -> str:
    """Root folder for the tables the jobs write.

    ``spark.barsignals.store`` wins; otherwise a ``barsignals`` folder in the
    warehouse directory, which a cluster places on shared storage.
    """
    root = spark.conf.get("spark.barsignals.store", None)
    return root or os.path.join(_warehouse(spark), "barsignals")


def fresh_store_path(spark: SparkSession, label: str) -> str:
    """A new, empty folder name under the store root for one run."""
    return os.path.join(store_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
