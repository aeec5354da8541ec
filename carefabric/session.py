"""Spark session helpers shared by jobs, tests and the command line."""

from __future__ import annotations

import os
import re
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that matter for every job of the library.  Adaptive execution picks
# broadcast joins from measured sizes, splits skewed join partitions and
# coalesces small shuffle partitions at run time.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "carefabric", extra: dict | None = None,
                  local_memory: str = "12g") -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    In local mode the driver JVM runs every task, so it gets ``local_memory``.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        conf["spark.driver.memory"] = local_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach; the
    library keeps lineage cuts, streaming checkpoints and staged tables under
    it.  Local runs and tests may leave it unset and get a folder of this machine; on a
    cluster a missing setting is an error, since executors do not share local folders.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to storage that every executor can reach")
        root = os.path.join(os.environ.get("TMPDIR", "/tmp"), "carefabric-checkpoints")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark).rstrip("/"), f"{purpose}-{uuid.uuid4().hex}")


def materialize(df, name: str = "stage"):
    """Write a DataFrame as a table under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``: later rounds of an iterative
    job start from stored files, and a lost executor's output is read again
    rather than recomputed from the start.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def spread(df):
    """The table, to be joined by shuffling and never by sending it whole to every executor.

    Spark judges a stored table by the size of its files.  Narrow rows of numbers take many times
    as much in memory, so a table that looks small enough to send can fill the driver.
    """
    return df.hint("merge")


@contextmanager
def as_dealt(spark: SparkSession):
    """Tables written inside are joined where their rows lie, if both sides are dealt by one of the join's columns.

    Otherwise Spark shuffles them again by all columns of the join.
    """
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def scale_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 128 << 20) -> dict:
    """Shuffle and scan settings for a cluster, sized from the input volume.

    Shuffle partitions are chosen so that each holds about
    ``target_partition_bytes`` of input (at least two waves of the cores, so
    stragglers and lost executors cost one small task, not a large one), and
    scan splits match that size.  Adaptive execution then coalesces
    partitions that turn out small and splits skewed ones.
    """
    by_volume = -(-input_bytes // target_partition_bytes)
    partitions = max(2 * total_cores, by_volume)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }
