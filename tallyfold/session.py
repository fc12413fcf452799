"""Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset when using spark-submit."""
    builder = SparkSession.builder.appName("tallyfold").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, from ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyfold-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/tallyfold/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Limit the codegen method size for queries and streams started in this block, unless a limit is already set.

    Whole-stage codegen fuses operators over a wide row into one method, and the JVM does not JIT-compile methods
    larger than 8,000 bytes.
    """
    if spark.conf.get(_METHOD_LIMIT, None) is not None:
        yield
        return
    spark.conf.set(_METHOD_LIMIT, "8000")
    try:
        yield
    finally:
        spark.conf.unset(_METHOD_LIMIT)


def free_unused(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark cleans up unreferenced shuffle files and checkpoints.

    Spark only detects them during GC, which rarely runs on a driver that mostly waits for executors.
    """
    gc.collect()
    spark._jvm.System.gc()


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to one partition per task slot if it would otherwise use at most half of the slots."""
    parallelism = task_slots(df.sparkSession)
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    width: int = 5,
) -> list[Result]:
    """Apply ``action`` to each item using ``width`` threads, so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(width) as pool:
        # Wrapping per item gives each thread its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions, len(actions))
