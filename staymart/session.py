"""Session helpers: a tuned SparkSession and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library expects. Adaptive execution re-plans joins
# and coalesces small shuffle partitions at runtime, and splits skewed join
# partitions (one listing can hold a large share of all reviews).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "staymart",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for tables and lineage cuts.

    Taken from the session's checkpoint folder (``spark.checkpoint.dir``), which
    a cluster points at shared storage. Without one, a local session gets a fresh
    local folder; on a cluster, whose executors could not see it, this is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            current = tempfile.mkdtemp(prefix="staymart-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared folder for one run's tables."""
    return join_path(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    base = base.rstrip("/")
    return "/".join([base, *[p.strip("/") for p in parts]])


def table_path(root: str, name: str) -> str:
    """Location of a named Parquet table under a data folder."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else join_path(root, f"{name}.parquet")


def spread_for_cpu(df):
    """Spread a CPU-heavy stage over every core when the input has fewer
    partitions than the cluster has task slots (few large files or row
    groups). Inputs that are already split finely are left as they are."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
