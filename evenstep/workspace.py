"""Cluster utilities: shared storage for results that must survive executor loss, and parallelism helpers."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use where adaptive query execution (AQE) cannot choose one.

    Uses the configured value if set. Otherwise uses one partition per core, but at least Spark's default on a cluster.
    """
    key = "spark.sql.shuffle.partitions"
    n_cores = spark.sparkContext.defaultParallelism
    configured = spark.conf.get(key, None)
    if configured:
        return int(configured)
    return n_cores if _is_local(spark) else max(n_cores, int(spark.conf.get(key)))


def get_shared_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, or else the context's checkpoint directory.

    If neither is set, only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="evenstep-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` eagerly. Use this for results that are reused or must not change between reads."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Run independent ``actions`` concurrently to use otherwise idle cores, and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
