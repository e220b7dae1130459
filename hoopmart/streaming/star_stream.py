"""Streaming job that incrementally loads the star schema from all feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.operators.joins import count_rows_per_key, union_by_name
from hoopmart.plans import incremental
from hoopmart.plans.incremental import FEED_FLATTENERS, IncrementalLoad
from hoopmart.season import SEASON, Season
from hoopmart.sources.feeds import Feeds
from hoopmart.streaming.job import StreamJob
from hoopmart.warehouse import star
from hoopmart.warehouse.store import Warehouse
from hoopmart.workspace import staging

_PENDING_TABLES = {
    "waiting_lines": incremental.PENDING_LINES,
    "waiting_scores": incremental.PENDING_SCORES,
    "waiting_shots": incremental.PENDING_SHOTS,
}


class StarStream(StreamJob):
    """Reads five feeds in one query, so each micro-batch writes parent rows before their facts."""

    name = "star"

    def source(self) -> DataFrame:
        return union_by_name(
            flatten(self.arriving(feed)).select(
                F.lit(feed).alias("feed"), F.struct("*").alias(feed)
            )
            for feed, flatten in FEED_FLATTENERS.items()
        )

    def store(self, batch_df: DataFrame) -> None:
        # Stage the batch to avoid rereading and flattening all five feeds' files on every use.
        with staging(self.feeds.spark) as stage:
            staged_df = stage(batch_df)
            dfs_by_feed = {
                f: staged_df.filter(F.col("feed") == f).select(f"{f}.*")
                for f in FEED_FLATTENERS
            }
            IncrementalLoad(self.feeds, self.warehouse, self.season).take(dfs_by_feed)

    def result(self) -> DataFrame:
        tables = {"game_stored": star.GAMES, **star.FACT_COUNTS, **_PENDING_TABLES}
        counts_df = count_rows_per_key(
            {name: self.warehouse.read(t) for name, t in tables.items()}, "game_id"
        )
        return counts_df.withColumn("game_stored", F.col("game_stored") > 0)


def stream_star_load(
    spark: SparkSession, folder: str, root: str | None = None, season: Season = SEASON
) -> DataFrame:
    """Load all new files into the star schema and return stored and pending row counts per game."""
    return StarStream(Feeds(spark, folder), Warehouse(spark, root), season).catch_up()
