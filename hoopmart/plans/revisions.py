"""Apply trades and revised box scores to the star schema, which the loads only append to.

The latest version of every player and game is stored separately, with its ``seq``, so revisions can
arrive in any batches and in any order. A revision for a game or player that is not yet loaded takes
effect in the first run after it is. If a run fails between two tables, the next run completes it.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.operators.joins import filter_by_parent_keys, join_dimension
from hoopmart.plans import entities
from hoopmart.plans.corrections import select_document_lines, drop_stale_revisions
from hoopmart.plans.daily import load_star
from hoopmart.plans.entities import LINE_KEY
from hoopmart.plans.rosters import get_latest_listings
from hoopmart.season import SEASON, Season
from hoopmart.sources.feeds import Feeds
from hoopmart.sources.records import ARRIVAL_ORDER, ARRIVAL_SCHEMA
from hoopmart.sources.schemas import STAT_COLUMNS, INJURY_COLUMNS
from hoopmart.warehouse import star
from hoopmart.warehouse.merging import MergedTable, keep_highest
from hoopmart.warehouse.store import Warehouse
from hoopmart.warehouse.table import Table
from hoopmart.workspace import run_concurrently, staging

LATEST_PLAYERS = Table(
    "revisions",
    "players",
    "Each player's latest roster row for a known team",
    f"{star.PLAYERS.schema}, {ARRIVAL_SCHEMA}",
    key=star.PLAYERS.key,
)
LATEST_LINES = Table(
    "revisions",
    "lines",
    "The entries of each game's latest box score that names a player",
    f"{star.FULL_LINE_SCHEMA}, seq bigint",
    key=LINE_KEY,
)


def revise_star(feeds: Feeds, warehouse: Warehouse) -> None:
    """Apply the revisions in ``feeds`` to the star schema, writing only the changed rows."""
    steps = (
        partial(step, feeds, warehouse) for step in (_revise_players, _revise_lines)
    )
    run_concurrently(feeds.spark, *steps)


def star_apply_revisions(
    spark: SparkSession, folder: str, root: str | None = None, season: Season = SEASON
) -> DataFrame:
    """Load and revise the star schema; return box score lines with source, team and injury note."""
    feeds = Feeds(spark, folder)
    warehouse = Warehouse(spark, root)
    load_star(feeds, warehouse, season, [star.INJURY_REPORT, star.GAME_PLAYERS])
    revise_star(feeds, warehouse)
    return read_revised_lines(warehouse)


def read_revised_lines(warehouse: Warehouse) -> DataFrame:
    """Return the stored box score lines joined with details from the other revised tables."""
    read, join_keys = warehouse.read, list(LINE_KEY)
    source_seqs = read(LATEST_LINES).selectExpr(*join_keys, "seq AS source_seq")
    absence_reasons = read(star.INJURY_REPORT).select(*join_keys, "not_playing_reason")
    bridge = read(star.GAME_PLAYERS).withColumn("bridged", F.lit(True))
    lines = read(star.BOX_SCORES)
    for details in (source_seqs, absence_reasons, bridge):
        lines = lines.join(details, join_keys, "left")
    players = read(star.PLAYERS).select("player_id", "team_id", "jersey_number")
    return join_dimension(lines, players, ["player_id"]).selectExpr(
        *star.BOX_SCORES.columns,
        "source_seq",
        "team_id AS current_team_id",
        "jersey_number",
        "not_playing_reason",
        "bridged IS NOT NULL AS in_bridge",
    )


def _revise_players(feeds: Feeds, warehouse: Warehouse) -> None:
    latest_players, players = (
        MergedTable(warehouse, table) for table in (LATEST_PLAYERS, star.PLAYERS)
    )
    latest_players.merge(
        entities.with_picture_url(get_latest_listings(feeds)),
        keep_highest(*ARRIVAL_ORDER),
    )
    players.merge(
        filter_by_parent_keys(latest_players.read(), players.read(), star.PLAYERS.key)
    )


def _revise_lines(feeds: Feeds, warehouse: Warehouse) -> None:
    latest_lines = MergedTable(warehouse, LATEST_LINES)
    with staging(feeds.spark) as stage:
        incoming = stage(
            select_document_lines(feeds, F.max("seq"), STAT_COLUMNS + INJURY_COLUMNS)
        )
        latest_lines.merge(
            drop_stale_revisions(incoming, latest_lines.read()), replacing="game_id"
        )

        entries = filter_by_parent_keys(
            latest_lines.read(), warehouse.read(star.GAMES), star.GAMES.key
        )
        game_ids = stage(entries.select("game_id").distinct())
        lines = filter_by_parent_keys(
            entries, warehouse.read(star.PLAYERS), star.PLAYERS.key
        )
        revisions_by_table = {
            star.BOX_SCORES: lines,
            star.INJURY_REPORT: lines,
            star.GAME_PLAYERS: entities.drop_excluded_games(lines, feeds),
        }
        merge_tasks = (
            partial(MergedTable(warehouse, table).merge, df, replacing=game_ids)
            for table, df in revisions_by_table.items()
        )
        run_concurrently(feeds.spark, *merge_tasks)
