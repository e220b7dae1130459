"""Detect leaked shuffle files in Spark's local directories."""

import os
import time
from collections.abc import Callable

from pyspark.sql import SparkSession


def find_leaked_shuffle_files(
    spark: SparkSession, job: Callable[[], object]
) -> set[str]:
    """Run the job and return the names of its shuffle files left after a cleanup grace period."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[str]:
        names = (
            name
            for local_dir in local_dirs
            for *_, names in os.walk(local_dir)
            for name in names
        )
        return {
            name
            for name in names
            if name.startswith("shuffle_") and name.endswith(".data")
        }

    existing_files = list_shuffle_files()
    job()
    deadline = time.monotonic() + 3
    while (
        leaked_files := list_shuffle_files() - existing_files
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    return leaked_files
