"""Load a whole season from the feeds into the normalised tables.

Every write inserts only the keys missing from its table, so a backfill is idempotent and can be
safely rerun after an interruption.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.functions.labels import AWAY, HOME
from hoopmart.operators.joins import join_dimension
from hoopmart.plans import entities
from hoopmart.plans.entities import LINE_KEY, LOCATION_KEY
from hoopmart.season import SEASON, Season
from hoopmart.sources.feeds import Feeds
from hoopmart.sources.schemas import DESCRIPTION_COLUMNS, INJURY_COLUMNS
from hoopmart.warehouse import normalised
from hoopmart.warehouse.store import Warehouse
from hoopmart.warehouse.table import Table
from hoopmart.workspace import run_concurrently, staging

_GAME_AND_PLAYER_TABLES = (normalised.GAMES, normalised.PLAYERS)


@dataclass(frozen=True)
class Backfill:
    """The load steps of a backfill. Each step reads its parent tables from the warehouse."""

    feeds: Feeds
    warehouse: Warehouse
    season: Season = SEASON

    def run(self) -> None:
        """Load all sixteen tables in dependency order."""
        self.warehouse.create(*normalised.TABLES)
        self.load_dimensions()
        run_concurrently(
            self.feeds.spark,
            self.load_team_places,
            self.load_home_visiting,
            self.load_team_stats,
            self.load_box_scores,
            self.load_injury_report,
            self.load_score_timeline,
            self.load_shot_events,
            self.load_locations,
        )

    def load_dimensions(self) -> None:
        """Load teams, then the players and games that depend on them."""
        self.load_teams()
        run_concurrently(self.feeds.spark, self.load_players, self.load_games)

    def load_teams(self) -> None:
        self.warehouse.append_new(normalised.TEAMS, entities.teams(self.feeds))

    def load_team_places(self) -> None:
        """Load each team's city and state into separate tables."""
        self._split(
            entities.teams(self.feeds), normalised.TEAM_CITY, normalised.TEAM_STATE
        )

    def load_players(self) -> None:
        players = entities.players(self.feeds, self.warehouse.read(normalised.TEAMS))
        self.warehouse.append_new(normalised.PLAYERS, players)

    def load_games(self) -> None:
        """Load every game with a row in the season, even if only one team's row was delivered."""
        first_date = F.min_by("game_date", "seq").alias("game_date")
        games = self._season_rows().groupBy("game_id").agg(first_date)
        self.warehouse.append_new(normalised.GAMES, games)

    def load_home_visiting(self) -> None:
        self.warehouse.append_new(
            normalised.HOME_VISITING, entities.games(self._season_rows())
        )

    def load_team_stats(self) -> None:
        self.warehouse.append_new(
            normalised.TEAM_STATS, entities.team_rows(self._season_rows())
        )

    def load_box_scores(self) -> None:
        lines = entities.read_box_score_lines(self.feeds, *normalised.RAW_STAT_COLUMNS)
        self.warehouse.append_new(
            normalised.BOX_SCORES, lines, within=_GAME_AND_PLAYER_TABLES
        )

    def load_injury_report(self) -> None:
        lines = entities.read_box_score_lines(self.feeds, *INJURY_COLUMNS)
        self.warehouse.append_new(
            normalised.INJURY_REPORT, lines, within=_GAME_AND_PLAYER_TABLES
        )

    def load_score_timeline(self) -> None:
        scores = entities.scores(self.feeds)
        self.warehouse.append_new(
            normalised.SCORE_TIMELINE, scores, within=[normalised.GAMES]
        )

    def load_shot_events(self) -> None:
        shots = entities.shots(self.feeds)
        self.warehouse.append_new(
            normalised.SHOT_EVENTS, shots, within=_GAME_AND_PLAYER_TABLES
        )

    def load_locations(self) -> None:
        """Load location descriptions from all shot rows of stored games, one attribute per table."""
        games = self.warehouse.read(normalised.GAMES)
        locations = entities.get_descriptions_for_games(
            entities.shot_rows(self.feeds), games
        )
        with staging(self.feeds.spark) as stage:
            self._split(stage(locations), *normalised.LOCATION_TABLES)

    def _season_rows(self) -> DataFrame:
        teams = self.warehouse.read(normalised.TEAMS)
        return entities.filter_valid_season_rows(
            entities.game_rows(self.feeds), teams, self.season
        )

    def _split(self, df: DataFrame, *tables: Table) -> None:
        append_tasks = (
            partial(self.warehouse.append_new, table, df) for table in tables
        )
        run_concurrently(self.feeds.spark, *append_tasks)


def create_backfill(
    spark: SparkSession, folder: str, root: str | None, season: Season = SEASON
) -> Backfill:
    """Create a backfill from the feeds in ``folder`` to the warehouse at ``root``, or a new one."""
    return Backfill(Feeds(spark, folder), Warehouse(spark, root), season)


def join_location_tables(warehouse: Warehouse) -> DataFrame:
    """Join the five stored location tables on the location key."""
    tables = map(warehouse.read, normalised.LOCATION_TABLES)
    return reduce(lambda joined, table: joined.join(table, list(LOCATION_KEY)), tables)


def backfill_teams(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load the team list into three tables and return the team table."""
    backfill = create_backfill(spark, folder, root)
    backfill.load_teams()
    backfill.load_team_places()
    return backfill.warehouse.read(normalised.TEAMS)


def backfill_games(
    spark: SparkSession, folder: str, root: str | None = None, season: Season = SEASON
) -> DataFrame:
    """Load the season's games and raw team stats, and return the stats with their game date."""
    backfill = create_backfill(spark, folder, root, season)
    backfill.load_teams()
    backfill.load_games()
    backfill.load_team_stats()
    stats, games = map(
        backfill.warehouse.read, (normalised.TEAM_STATS, normalised.GAMES)
    )
    game_id, team_id, *stat_columns = stats.columns
    return join_dimension(stats, games, [game_id]).select(
        game_id, team_id, "game_date", *stat_columns
    )


def backfill_box_scores(
    spark: SparkSession, folder: str, root: str | None = None, season: Season = SEASON
) -> DataFrame:
    """Load the season's raw box scores and injury report, and return them joined."""
    backfill = create_backfill(spark, folder, root, season)
    backfill.load_dimensions()
    run_concurrently(spark, backfill.load_box_scores, backfill.load_injury_report)
    read = backfill.warehouse.read
    return read(normalised.BOX_SCORES).join(
        read(normalised.INJURY_REPORT), list(LINE_KEY)
    )


def backfill_play_by_play(
    spark: SparkSession, folder: str, root: str | None = None, season: Season = SEASON
) -> DataFrame:
    """Load the season's score timeline and return it with each game's two teams, if known."""
    backfill = create_backfill(spark, folder, root, season)
    backfill.load_teams()
    backfill.load_games()
    run_concurrently(spark, backfill.load_score_timeline, backfill.load_home_visiting)
    scores = backfill.warehouse.read(normalised.SCORE_TIMELINE)
    matchups = backfill.warehouse.read(normalised.HOME_VISITING)
    return join_dimension(scores, matchups, ["game_id"], optional=True)


def backfill_shots(
    spark: SparkSession, folder: str, root: str | None = None, season: Season = SEASON
) -> DataFrame:
    """Load the season's shots and court locations, and return shots with location attributes."""
    backfill = create_backfill(spark, folder, root, season)
    backfill.load_dimensions()
    run_concurrently(spark, backfill.load_shot_events, backfill.load_locations)
    shots = backfill.warehouse.read(normalised.SHOT_EVENTS)
    enriched_shots = join_dimension(
        shots, join_location_tables(backfill.warehouse), LOCATION_KEY, optional=True
    )
    return enriched_shots.select(*shots.columns, *DESCRIPTION_COLUMNS)


def infer_teams_from_lineups(lines: DataFrame, players: DataFrame) -> DataFrame:
    """Infer each game's two teams from the listed team of the lowest player ID on each side."""

    def get_lowest_id_player(side: str) -> Column:
        return F.min(
            F.when(F.col("homeoraway") == side, F.struct("player_id", "team_id"))
        )

    return (
        join_dimension(lines, players.select("player_id", "team_id"), ["player_id"])
        .groupBy("game_id")
        .agg(
            get_lowest_id_player(HOME).alias("home"),
            get_lowest_id_player(AWAY).alias("away"),
        )
        .selectExpr(
            "game_id",
            "home.player_id AS home_player_id",
            "home.team_id AS home_team_id",
            "away.player_id AS visiting_player_id",
            "away.team_id AS visiting_team_id",
        )
    )


def backfill_home_visiting(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each game's teams from its box score, for games that the game feed does not cover.

    Player trades can make the result wrong, so the loads use the game feed's matchup text instead.
    """
    feeds = Feeds(spark, folder)
    return infer_teams_from_lineups(
        entities.read_box_score_lines(feeds), entities.players(feeds)
    )
