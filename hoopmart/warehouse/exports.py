"""Dataset exports for external tools that read a directory and ignore keys and commit markers."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from hoopmart.warehouse.store import PARQUET_PAGE_OPTIONS, Warehouse
from hoopmart.warehouse.table import Table
from hoopmart.warehouse.versions import VersionStore


class Export:
    """Publishes each version as a full snapshot in plain Parquet, with one row per key.

    Snapshots are immutable, so a dashboard can keep reading the directory it has open.
    """

    def __init__(
        self, warehouse: Warehouse, table: Table, folders_by: Sequence[str] = ()
    ) -> None:
        self.spark = warehouse.spark
        self.table = table
        self.folders_by = list(folders_by)
        self._versions = VersionStore(self.spark, warehouse.path(table))

    def folder(self) -> str | None:
        """Return the path of the latest snapshot, or None if nothing has been published."""
        return self._versions.committed().get(self._versions.latest())

    def read(self) -> DataFrame:
        if not (snapshot_path := self.folder()):
            return self.table.empty(self.spark)
        return (
            self.spark.read.schema(self.table.schema)
            .parquet(snapshot_path)
            .select(self.table.columns)
        )

    def publish(self, df: DataFrame, replacing: Column | None = None) -> None:
        """Publish a snapshot where ``df`` replaces all rows, or only those matching ``replacing``.

        The remaining rows are copied unchanged, without a shuffle.
        """
        df = self.table.conform(df)
        if self.folders_by:
            # Rebalance so small partitions get one file each and skewed ones are split across tasks.
            df = df.hint("rebalance", *self.folders_by)
        if replacing is not None:
            df = df.unionByName(self.read().filter(~replacing))
        version = self._versions.latest() + 1
        attempt_id = uuid.uuid4().hex
        writer = df.sortWithinPartitions(
            *self.folders_by, *self.table.key
        ).write.options(**PARQUET_PAGE_OPTIONS)
        writer.parquet(
            self._versions.folder(version, attempt_id), partitionBy=self.folders_by
        )
        self._versions.add(version, attempt_id)
