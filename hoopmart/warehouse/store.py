"""Parquet table storage with unique keys and immutable files.

Loads append new keys. Merges append changed rows, and reads resolve the latest row per key
(merge-on-read). Each file uses small pages and is sorted by key, which for facts starts with the
game ID. Scans filtered by game therefore skip most other data, even if a game spans many files.
"""

import logging
import re
import secrets
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hoopmart.folders import Folder
from hoopmart.operators.joins import (
    filter_by_parent_keys,
    missing_from,
    union_by_name,
    filter_by_batch_keys,
)
from hoopmart.warehouse.table import Table
from hoopmart.warehouse.versions import VersionStore
from hoopmart.workspace import new_checkpoint_path, run_concurrently, staging

log = logging.getLogger(__name__)

_RUN_FOLDER_PATTERN = re.compile(r"load_run=([0-9]+)")

# Run 0 holds a zero-row file so that any Parquet reader can infer the table's schema.
_DECLARATION_RUN = 0

# A page is the smallest unit that a scan can skip.
PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2000}


class Warehouse:
    """Manages tables under ``root/<layer>/<table>/load_run=<n>``, each with one writer at a time.

    If ``root`` is omitted, a new warehouse is created in the shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or new_checkpoint_path(spark, "warehouse")

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def create(self, *tables: Table) -> None:
        """Create any missing tables as empty tables with their declared schemas."""
        missing_tables = [table for table in tables if not self._runs(table)]
        run_concurrently(
            self.spark, *(partial(self._declare, table) for table in missing_tables)
        )

    def last_run(self, *tables: Table) -> int:
        """Return the latest run that added rows to any of the tables, or 0 if there is none."""
        return max((run for table in tables for run in self._runs(table)), default=0)

    def read(self, table: Table, with_run: bool = False) -> DataFrame:
        """Read the current rows. ``with_run`` adds ``load_run``, which is null for merged rows.

        The result is a snapshot and is unaffected by later writes.
        """
        df = self._appended(table)
        if self.versions(table).latest():
            changes_df = self.changes(table)
            key = list(table.key)
            superseding_changes = changes_df.filter("change <> 'inserted'").groupBy(key)
            df = (
                union_by_name(
                    [
                        df.withColumn("version", F.lit(0)),
                        changes_df.filter("change <> 'deleted'"),
                    ]
                )
                .join(
                    superseding_changes.agg(F.max("version").alias("latest")),
                    key,
                    "left",
                )
                .filter("version >= coalesce(latest, 0)")
                .select(df.columns)
            )
        return df if with_run else df.drop("load_run")

    def versions(self, table: Table) -> VersionStore:
        """Return the version store for a table's merges, kept separate from its appended rows."""
        return VersionStore(
            self.spark, f"{self.root}/changes/{table.layer}/{table.name}"
        )

    def changes(self, table: Table) -> DataFrame:
        """Read a table's merge change log, with ``version``, ``change`` and the ``old`` row."""
        versions = self.versions(table)
        metadata_schema = (
            f"old struct<{table.schema}>, version int, attempt string, change string"
        )
        reader = self.spark.read.schema(f"{table.schema}, {metadata_schema}")
        return reader.option("basePath", versions.path).parquet(
            *versions.committed().values()
        )

    def append_new(
        self,
        table: Table,
        df: DataFrame,
        *,
        within: Sequence[Table] = (),
        load_run: int | None = None,
        known_unique: bool = False,
        small_batch: bool = False,
        staged: bool = False,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> int:
        """Append rows with new keys, matching columns by name, and return the number written.

        A duplicate key or a null required value fails the whole batch before it is committed.
        The duplicate check requires a shuffle by key; set ``known_unique`` to skip it. Keys deleted
        by a merge are not reinserted.

        Rows without a parent in every ``within`` table are dropped. Existing keys are filtered out
        first, so only new rows are joined to those parents. With ``small_batch``, the input is
        materialized first (unless already ``staged`` in files) and the scan of existing keys is
        pruned using the batch's keys. If the input has been filtered by key, pass that filter as
        ``narrow`` to apply it to the existing keys too. An empty batch writes nothing, because a
        run's partition directory is only created when it has rows.
        """
        new_df = table.conform(df)
        if not known_unique:
            new_df = table.failing_on_repeats(new_df)
        with ExitStack() as stack:
            if (existing_keys_df := self._keys_ever(table)) is not None:
                existing_keys_df = (
                    narrow(existing_keys_df) if narrow else existing_keys_df
                )
                if small_batch:
                    stage = stack.enter_context(staging(self.spark))
                    new_df = new_df if staged else stage(new_df)
                    # Staging tells Spark the key set is small, which avoids shuffling full rows.
                    existing_keys_df = stage(
                        filter_by_batch_keys(existing_keys_df, new_df, table.key)
                    )
                new_df = missing_from(new_df, existing_keys_df, table.key)
            for parent in within:
                new_df = filter_by_parent_keys(new_df, self.read(parent), parent.key)
            run_partition = {"load_run": F.lit(load_run or self.last_run(table) + 1)}
            row_count = write_partitioned_files(
                table.failing_on_nulls(new_df),
                self.path(table),
                run_partition,
                table.key,
            )
        log.info("%s: %d rows added", table, row_count)
        return row_count

    def row_counts(self, tables: Iterable[Table]) -> DataFrame:
        """Return each table's ``layer``, ``table_name`` and ``row_count``, counted from its files."""
        return union_by_name(
            self.read(table).selectExpr(
                f"'{table.layer}' AS layer",
                f"'{table.name}' AS table_name",
                "count(*) AS row_count",
            )
            for table in tables
        )

    def _appended(self, table: Table) -> DataFrame:
        if not self.last_run(table):
            return table.empty(self.spark).selectExpr("*", "int(NULL) AS load_run")
        return self.spark.read.schema(f"{table.schema}, load_run int").parquet(
            self.path(table)
        )

    def _keys_ever(self, table: Table) -> DataFrame | None:
        """Return all keys ever appended or inserted, or None if nothing has been written."""
        dfs = [self._appended(table)] if self.last_run(table) else []
        if self.versions(table).latest():
            dfs.append(self.changes(table).filter("change = 'inserted'"))
        return union_by_name(df.select(*table.key) for df in dfs) if dfs else None

    def _runs(self, table: Table) -> list[int]:
        matches = map(
            _RUN_FOLDER_PATTERN.fullmatch, Folder(self.spark, self.path(table)).names()
        )
        return [int(match[1]) for match in matches if match]

    def _declare(self, table: Table) -> None:
        partition_path = f"{self.path(table)}/load_run={_DECLARATION_RUN}"
        table.empty(self.spark).write.parquet(partition_path, mode="append")


def write_partitioned_files(
    df: DataFrame, path: str, partition_cols: Mapping[str, Column], key: Sequence[str]
) -> int:
    """Append key-sorted Parquet files and return the row count. Empty input adds no partition."""
    # Hadoop's committer publishes every completed task under its attempt ID, which defaults to 0.
    # A random ID prevents leftover output from a failed job from being committed with this one.
    options = {
        "mapreduce.job.application.attempt.id": secrets.randbits(31),
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    observation = Observation()
    observed_df = df.withColumns(dict(partition_cols)).observe(
        observation, F.count("*").alias("rows")
    )
    writer = observed_df.sortWithinPartitions(*partition_cols, *key).write.options(
        **options, **PARQUET_PAGE_OPTIONS
    )
    writer.parquet(path, mode="append", partitionBy=list(partition_cols))
    return observation.get["rows"]
