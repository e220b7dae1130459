"""Scratch storage shared by all executors, and concurrent execution of independent writes.

Intermediate results are written to files rather than cached. They survive executor loss, have known
sizes, and still benefit from adaptive query execution, which skips a cached plan's final stage.
"""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from hoopmart.folders import TemporaryFolder

T = TypeVar("T")

# Writes a DataFrame and returns a new one that reads the written files.
Materializer = Callable[[DataFrame], DataFrame]

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_LOCAL_TEMP_DIR_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (a single process)."""
    return bool(_LOCAL_MASTER_PATTERN.fullmatch(spark.sparkContext.master))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    with _LOCAL_TEMP_DIR_LOCK:
        return f"file:{_get_local_temp_dir().name}"


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/hoopmart/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once into the checkpoint directory, keeping the files for later reads."""
    return _written(rows, new_checkpoint_path(rows.sparkSession, label))


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also collect aggregate metrics in the same pass."""
    return store_with_metrics(partial(materialize, label=label), rows, **metrics)


def store_with_metrics(
    materializer: Materializer, rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Write ``rows`` with ``materializer`` and collect aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materializer(observed_df), observation.get


@contextmanager
def staging(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose output is only valid inside the block."""
    with TemporaryFolder(spark, f"{get_checkpoint_dir(spark)}/hoopmart") as staging_dir:
        yield lambda rows: _written(rows, f"{staging_dir}/{uuid.uuid4().hex}")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each action in the block as soon as it completes.

    By default they remain until driver garbage collection, so a chain of materialized steps would
    need disk space for all its shuffles at once. The setting is session-wide until the block exits.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently; return their results or raise the first error."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="hoopmart-", ignore_cleanup_errors=True)


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
