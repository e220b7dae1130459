"""Apply revised box scores. The daily load keeps a game's first version; this keeps the latest."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.operators.joins import (
    filter_by_parent_keys,
    join_dimension,
    missing_from,
    filter_by_batch_keys,
)
from hoopmart.operators.ranking import first_per_key, drop_null_rows
from hoopmart.plans import entities
from hoopmart.plans.entities import LINE_KEY
from hoopmart.sources.feeds import Feeds
from hoopmart.warehouse.merging import MergedTable, action
from hoopmart.warehouse.store import Warehouse
from hoopmart.warehouse.table import Table
from hoopmart.workspace import staging

STAT_COLUMNS = ("pts", "reb", "assists")

CORRECTED_LINES = Table(
    "corrections",
    "box_scores",
    "Each player's main figures in the latest box score of a game",
    "game_id string, player_id string, pts smallint, reb smallint, assists smallint, seq bigint",
    key=LINE_KEY,
)
CHANGE_LOG = Table(
    "corrections",
    "change_log",
    "What a merge did to each line of the games it was given",
    """merge_number int, game_id string, player_id string, action string,
    old_pts smallint, old_reb smallint, old_assists smallint,
    new_pts smallint, new_reb smallint, new_assists smallint""",
    key=("merge_number", *LINE_KEY),
)


def select_document_lines(
    feeds: Feeds, seq_agg: Column, columns: Sequence[str] = STAT_COLUMNS
) -> DataFrame:
    """Return one document's lines per game; ``seq_agg`` picks among documents with a player ID."""
    entries = drop_null_rows(
        entities.read_box_score_entries(feeds, *columns), "player_id"
    )
    entry_keys = drop_null_rows(entities.read_box_score_entries(feeds), "player_id")
    selected_documents = entry_keys.groupBy("game_id").agg(seq_agg.alias("seq"))
    return first_per_key(
        filter_by_parent_keys(entries, selected_documents, ["seq"]),
        LINE_KEY,
        ["row_position"],
    )


def drop_stale_revisions(revisions: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop revisions for games whose stored lines come from a later document."""
    matching_lines = filter_by_batch_keys(
        stored, revisions.select("game_id").distinct(), ["game_id"]
    )
    stored_versions = matching_lines.groupBy("game_id").agg(
        F.max("seq").alias("stored_seq")
    )
    joined = join_dimension(revisions, stored_versions, ["game_id"], optional=True)
    return joined.filter("stored_seq IS NULL OR seq >= stored_seq").drop("stored_seq")


def apply_corrections(revisions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace all stored lines of the revised games and return this merge's change log.

    A document older than the stored one is ignored, regardless of when it arrives. The log is
    written first, so no change can take effect without being logged. A merge interrupted between
    the two writes is logged again, under a new merge number, when it is retried.
    """
    target_table = MergedTable(warehouse, CORRECTED_LINES)
    merge_number = warehouse.last_run(CHANGE_LOG) + 1
    versions = {version: F.col(version).dropFields("seq") for version in ("old", "new")}
    stat_columns = {
        f"{version}_{name}": F.col(version)[name]
        for version in versions
        for name in STAT_COLUMNS
    }
    with staging(warehouse.spark) as stage:
        current_revisions = drop_stale_revisions(stage(revisions), target_table.read())
        diff = stage(
            target_table.compare(stage(current_revisions), replacing="game_id")
        )
        change_log = diff.withColumns(versions).withColumns(
            {"merge_number": F.lit(merge_number), "action": action(), **stat_columns}
        )
        warehouse.append_new(
            CHANGE_LOG, change_log, known_unique=True, small_batch=True
        )
        target_table.apply(diff)
    return (
        warehouse.read(CHANGE_LOG)
        .filter(F.col("merge_number") == merge_number)
        .drop("merge_number")
    )


def box_score_corrections_merge(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Insert each new game's first box score, merge in the latest, and return the change log."""
    feeds = Feeds(spark, folder)
    warehouse = Warehouse(spark, root)
    target_table = MergedTable(warehouse, CORRECTED_LINES)
    stored_games = target_table.read().select("game_id").distinct()
    initial_lines = select_document_lines(feeds, F.min("seq"))
    target_table.merge(missing_from(initial_lines, stored_games, ["game_id"], hot=True))
    return apply_corrections(select_document_lines(feeds, F.max("seq")), warehouse)
