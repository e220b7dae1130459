"""Base class for streaming jobs that read landed files and merge each micro-batch.

Feeds may arrive weeks late, so no watermark could safely evict a key, and a state store would only
duplicate each table. The target tables serve as the state instead. Every merge keeps a minimum,
a maximum or a union, so the result does not depend on batch boundaries, arrival order or replayed
batches.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hoopmart.season import SEASON, Season
from hoopmart.sources.feeds import Feeds
from hoopmart.warehouse.merging import MergedTable, Resolve
from hoopmart.warehouse.store import Warehouse
from hoopmart.warehouse.table import Table
from hoopmart.workspace import run_concurrently


class StreamJob(ABC):
    """A streaming job that writes to a warehouse and resumes from a checkpoint stored there."""

    name: str

    def __init__(
        self,
        feeds: Feeds,
        warehouse: Warehouse,
        season: Season = SEASON,
        max_bytes_per_batch: int | None = None,
    ) -> None:
        self.feeds = feeds
        self.warehouse = warehouse
        self.season = season
        self.max_bytes_per_batch = max_bytes_per_batch

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the input stream. Only projections and filters applied here are pushed down."""

    @abstractmethod
    def store(self, batch: DataFrame) -> None:
        """Merge a micro-batch from :meth:`source` into the tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the target tables."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Run at an interval such as "10 minutes", or by default process available files and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.source()
            .writeStream.foreachBatch(lambda batch, _: self.store(batch))
            .option(
                "checkpointLocation", f"{self.warehouse.root}/checkpoints/{self.name}"
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process the files that have landed since the last run and return :meth:`result`."""
        self.start().awaitTermination()
        return self.result()

    def arriving(self, feed: str) -> DataFrame:
        return self.feeds.stream(feed, self.max_bytes_per_batch)

    def table(self, table: Table) -> MergedTable:
        return MergedTable(self.warehouse, table)

    def merge_each(self, updates: Mapping[Table, DataFrame], resolve: Resolve) -> None:
        """Merge updates into independent tables concurrently."""
        merges = (
            partial(self.table(table).merge, df, resolve)
            for table, df in updates.items()
        )
        run_concurrently(self.feeds.spark, *merges)
