"""Load the star schema from the normalised tables, and rebuild a season through both layers."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.functions.stats import legacy_team_points
from hoopmart.plans import entities
from hoopmart.plans.backfill import Backfill, join_location_tables, create_backfill
from hoopmart.season import SEASON, Season
from hoopmart.sources.feeds import Feeds
from hoopmart.warehouse import normalised, star, views
from hoopmart.warehouse.store import Warehouse
from hoopmart.warehouse.table import Table
from hoopmart.workspace import run_concurrently


@dataclass(frozen=True)
class StarLoad:
    """Loads the star schema tables. Each load inserts by column name and is idempotent."""

    warehouse: Warehouse

    def run(self, feeds: Feeds) -> None:
        """Load all ten tables, parents first. ``feeds`` is used only to read the excluded games."""
        spark = self.warehouse.spark
        self.warehouse.create(*star.TABLES)
        self.load_teams()
        run_concurrently(
            spark, self.load_players, self.load_games, self.load_shot_descriptions
        )
        run_concurrently(
            spark,
            self.load_team_stats,
            self.load_box_scores,
            partial(self._copy_facts, normalised.INJURY_REPORT, star.INJURY_REPORT),
            partial(self._copy_facts, normalised.SCORE_TIMELINE, star.SCORE_TIMELINE),
            partial(self._copy_facts, normalised.SHOT_EVENTS, star.SHOT_EVENTS),
        )
        box_scores = self.warehouse.read(star.BOX_SCORES)
        self._insert(star.GAME_PLAYERS, entities.drop_excluded_games(box_scores, feeds))

    def load_teams(self) -> None:
        source_tables = (normalised.TEAMS, normalised.TEAM_CITY, normalised.TEAM_STATE)
        teams, cities, states = map(self.warehouse.read, source_tables)
        self._insert(star.TEAMS, teams.join(cities, "team_id").join(states, "team_id"))

    def load_players(self) -> None:
        self._insert(star.PLAYERS, self.warehouse.read(normalised.PLAYERS))

    def load_games(self) -> None:
        """Load games with known home and visiting teams. Facts are loaded for these games only."""
        games, matchups = map(
            self.warehouse.read, (normalised.GAMES, normalised.HOME_VISITING)
        )
        self._insert(star.GAMES, games.join(matchups, "game_id"))

    def load_team_stats(self) -> None:
        self._insert(
            star.TEAM_STATS,
            _narrowed(views.team_stats_view(self.warehouse)),
            star.GAMES,
        )

    def load_box_scores(self) -> None:
        self._insert(
            star.BOX_SCORES,
            _narrowed(views.box_scores_view(self.warehouse)),
            star.GAMES,
        )

    def load_shot_descriptions(self) -> None:
        self._insert(star.SHOT_DESCRIPTIONS, join_location_tables(self.warehouse))

    def _copy_facts(self, source: Table, target: Table) -> None:
        self._insert(target, self.warehouse.read(source), star.GAMES)

    def _insert(self, table: Table, df: DataFrame, *within: Table) -> None:
        """Append new rows. Key uniqueness was already checked when writing the normalised layer."""
        self.warehouse.append_new(table, df, within=within, known_unique=True)


def rebuild(feeds: Feeds, warehouse: Warehouse, season: Season = SEASON) -> DataFrame:
    """Load a season into the normalised layer, then the star schema; count each table's rows."""
    Backfill(feeds, warehouse, season).run()
    StarLoad(warehouse).run(feeds)
    return warehouse.row_counts(normalised.TABLES + star.TABLES)


def season_rebuild(
    spark: SparkSession, folder: str, root: str | None = None, season: Season = SEASON
) -> DataFrame:
    """Rebuild a season from the feeds in ``folder`` and return the row counts of all 26 tables."""
    return rebuild(Feeds(spark, folder), Warehouse(spark, root), season)


def star_load_teams(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Build the team dimension via the three normalised team tables."""
    backfill = create_backfill(spark, folder, root)
    backfill.load_teams()
    backfill.load_team_places()
    StarLoad(backfill.warehouse).load_teams()
    return backfill.warehouse.read(star.TEAMS)


def backfill_players(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Backfill the players on known teams, then load and return the player dimension."""
    backfill = create_backfill(spark, folder, root)
    backfill.load_teams()
    backfill.load_players()
    StarLoad(backfill.warehouse).load_players()
    return backfill.warehouse.read(star.PLAYERS)


def star_load_games(
    spark: SparkSession, folder: str, root: str | None = None, season: Season = SEASON
) -> DataFrame:
    """Build the game dimension via the normalised games and their home and visiting teams."""
    backfill = create_backfill(spark, folder, root, season)
    backfill.load_teams()
    backfill.load_games()
    backfill.load_home_visiting()
    StarLoad(backfill.warehouse).load_games()
    return backfill.warehouse.read(star.GAMES)


def star_load_team_stats(
    spark: SparkSession, folder: str, root: str | None = None, season: Season = SEASON
) -> DataFrame:
    """Build the team stats facts, deriving percentages, rebounds and points from the raw counts."""
    backfill = create_backfill(spark, folder, root, season)
    backfill.load_teams()
    backfill.load_games()
    run_concurrently(spark, backfill.load_home_visiting, backfill.load_team_stats)
    star_load = StarLoad(backfill.warehouse)
    star_load.load_games()
    star_load.load_team_stats()
    *leading_columns, plus_minus = star.TEAM_STATS.columns
    legacy_points = legacy_team_points(F.col("fgm"), F.col("fg3m"), F.col("ftm")).alias(
        "pts_as_written"
    )
    return backfill.warehouse.read(star.TEAM_STATS).select(
        *leading_columns, legacy_points, plus_minus
    )


def star_load_box_scores(
    spark: SparkSession, folder: str, root: str | None = None, season: Season = SEASON
) -> DataFrame:
    """Build the box score facts and return the key and the columns derived from the raw counts."""
    backfill = create_backfill(spark, folder, root, season)
    backfill.load_dimensions()
    run_concurrently(spark, backfill.load_home_visiting, backfill.load_box_scores)
    star_load = StarLoad(backfill.warehouse)
    star_load.load_games()
    star_load.load_box_scores()
    box_scores = backfill.warehouse.read(star.BOX_SCORES)
    return box_scores.select(*star.BOX_SCORES.key, *normalised.DERIVED_STAT_COLUMNS)


def _narrowed(df: DataFrame) -> DataFrame:
    """Cast derived totals to the star schema's smallint; overflows from bad counts become null."""
    return df.withColumns(
        {name: F.col(name).try_cast("smallint") for name in ("reb", "pts")}
    )
