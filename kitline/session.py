"""SparkSession setup, configuration accessors, shared scratch storage and concurrent actions."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance, cleanup and diagnostics, never results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("kitline").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """The most bytes that may be broadcast: ``spark.sql.autoBroadcastJoinThreshold``, negative if none."""
    return spark._jconf.autoBroadcastJoinThreshold()


def is_skew_join_forced(spark: SparkSession) -> bool:
    """Return whether AQE optimizes skewed joins even when that introduces an extra shuffle."""
    return (
        spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin").lower() == "true"
    )


def get_hot_group_threshold(spark: SparkSession) -> int:
    """The number of rows beyond which a group is split over tasks: ``spark.kitline.hotGroupRows``."""
    return int(spark.conf.get("spark.kitline.hotGroupRows", "100000"))


def get_rows_per_task(spark: SparkSession) -> int:
    """The number of rows that one task should group in memory: ``spark.kitline.rowsPerTask``."""
    return int(spark.conf.get("spark.kitline.rowsPerTask", "250000"))


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory under ``spark.checkpoint.dir``.

    Local mode falls back to a directory in the warehouse. There is no fallback on a cluster, because the default
    warehouse is a local directory that executors cannot access.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(
            configured_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
        )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = 6,
) -> list[Result]:
    """Run independent Spark actions concurrently, inheriting the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
