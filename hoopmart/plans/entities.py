"""Derive teams, players, games, box-score lines, scores and shots from the feeds.

Feeds contain duplicates and revisions. Deduplication always keeps the first record: the lowest
``seq``, then the lowest position in the document. Loads, streams and reports all source their rows
from this module, using the warehouse column names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.labels import (
    AWAY,
    HOME,
    full_name,
    build_logo_url,
    build_headshot_url,
)
from hoopmart.functions.parsing import is_home, is_visiting
from hoopmart.operators.deliveries import get_first_records_for_hot_keys
from hoopmart.operators.joins import (
    filter_by_parent_keys,
    join_dimension,
    measure_dimension,
    missing_from,
    sized,
)
from hoopmart.operators.ranking import first_per_key, drop_null_rows
from hoopmart.season import Season
from hoopmart.sources import records
from hoopmart.sources.feeds import Feeds
from hoopmart.sources.records import ARRIVAL_ORDER
from hoopmart.sources.schemas import DESCRIPTION_COLUMNS, box_score_schema

LINE_KEY = ("game_id", "player_id")
SCORE_KEY = ("game_id", "htm_pts", "vtm_pts")
SCORE_ORDER = ("event_num", "seq")
SHOT_KEY = ("game_id", "event_id", "player_id")
LOCATION_KEY = ("loc_x", "loc_y")


def teams(feeds: Feeds) -> DataFrame:
    """Return the teams with their logo URLs."""
    column_mapping = {"id": "team_id", "city": "team_city", "state": "team_state"}
    teams_df = feeds.read("teams").withColumnsRenamed(column_mapping)
    return teams_df.withColumn("team_url_logo", build_logo_url(F.col("team_id")))


def listings(feeds: Feeds, known_teams: DataFrame) -> DataFrame:
    """Return roster rows that have a player ID and reference a known team."""
    roster_rows = drop_null_rows(
        records.roster_rows(feeds.read("player_index")), "player_id"
    )
    return filter_by_parent_keys(roster_rows, known_teams, ["team_id"])


def players(feeds: Feeds, known_teams: DataFrame | None = None) -> DataFrame:
    """Return each active player's first listing for a known team (default: any in the feed)."""
    return get_first_listings(
        listings(feeds, teams(feeds) if known_teams is None else known_teams)
    )


def get_first_listings(roster_rows: DataFrame) -> DataFrame:
    return with_picture_url(first_per_key(roster_rows, ["player_id"], ARRIVAL_ORDER))


def with_picture_url(roster_rows: DataFrame) -> DataFrame:
    return roster_rows.withColumn(
        "player_picture_url", build_headshot_url(F.col("player_id"))
    )


def select_player_names(players_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``player_id``, ``full_name`` and any additional player columns."""
    name = full_name(F.col("player_first_name"), F.col("player_last_name"))
    return players_df.select("player_id", name.alias("full_name"), *columns)


def game_rows(feeds: Feeds) -> DataFrame:
    return records.game_rows(feeds.read("league_games"))


def filter_valid_season_rows(
    df: DataFrame, known_teams: DataFrame, season: Season
) -> DataFrame:
    """Keep game rows with non-null game and team IDs, a known abbreviation and an in-season date."""
    season_rows = drop_null_rows(df, "game_id", "team_id").filter(
        season.covers(F.col("game_date"))
    )
    return filter_by_parent_keys(
        season_rows, get_team_abbreviations(known_teams), ["team_abbreviation"]
    )


def get_team_abbreviations(known_teams: DataFrame) -> DataFrame:
    return known_teams.selectExpr("abbreviation AS team_abbreviation").distinct()


def team_rows(df: DataFrame) -> DataFrame:
    """Deduplicate game rows, keeping the first per game and team."""
    return first_per_key(df, ["game_id", "team_id"], ["seq"])


def aggregate_game_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Aggregate to one row per game, with the first row's date and ``home`` and ``away`` structs.

    Each struct holds ``team_id`` and the given columns from that side's first row, or is null.
    """

    def get_first_row(side_condition: Column) -> Column:
        return F.min_by(
            F.struct("team_id", *columns), F.when(side_condition, F.col("seq"))
        )

    matchup = F.col("matchup")
    return (
        drop_null_rows(df, "game_id", "team_id")
        .groupBy("game_id")
        .agg(
            F.min_by("game_date", "seq").alias("game_date"),
            get_first_row(is_home(matchup)).alias("home"),
            get_first_row(is_visiting(matchup)).alias("away"),
        )
    )


def games(df: DataFrame) -> DataFrame:
    """Return the games that have both a home and an away row."""
    return drop_null_rows(aggregate_game_rows(df), "home", "away").selectExpr(
        "game_id",
        "game_date",
        "home.team_id AS home_team_id",
        "away.team_id AS visiting_team_id",
    )


def game_sides(df: DataFrame, *columns: str) -> DataFrame:
    """Unpivot games with both sides to two rows each: ``homeoraway``, ``team_id``, ``columns``."""
    complete_games = drop_null_rows(aggregate_game_rows(df, *columns), "home", "away")
    unpivot_expr = f"stack(2, '{HOME}', home, '{AWAY}', away) AS (homeoraway, side)"
    return complete_games.selectExpr("game_id", unpivot_expr).select(
        "game_id", "homeoraway", "side.*"
    )


def game_dates(feeds: Feeds) -> DataFrame:
    """Return the earliest parseable date for each game that has one, regardless of season."""
    dated_rows = drop_null_rows(game_rows(feeds), "game_id", "game_date")
    return dated_rows.groupBy("game_id").agg(F.min("game_date").alias("game_date"))


def read_box_score_entries(feeds: Feeds, *columns: str) -> DataFrame:
    """Read all delivered player entries, pruning the file scan to the given columns."""
    return records.box_entries(
        feeds.read("box_scores", box_score_schema(columns)), columns
    )


def deduplicate_lines(entries: DataFrame) -> DataFrame:
    """Keep the first entry per game and player, whether or not they played."""
    return first_per_key(entries, LINE_KEY, ARRIVAL_ORDER)


def read_box_score_lines(feeds: Feeds, *columns: str) -> DataFrame:
    return deduplicate_lines(read_box_score_entries(feeds, *columns))


def with_game_date(df: DataFrame, feeds: Feeds) -> DataFrame:
    """Add ``game_date``, dropping rows whose game has no date."""
    return join_dimension(df, game_dates(feeds), ["game_id"])


def drop_excluded_games(df: DataFrame, feeds: Feeds) -> DataFrame:
    excluded_ids = feeds.read("excluded_games").select("game_id").distinct()
    return missing_from(df, excluded_ids, ["game_id"], hot=True)


def timed_scores(play_by_play: DataFrame) -> DataFrame:
    """Return events that have a parseable score, a period and a game clock."""
    return drop_null_rows(
        records.parse_score_events(play_by_play), "current_period", "time_left"
    )


def deduplicate_scores(events: DataFrame) -> DataFrame:
    """Keep the earliest timed event per game and score."""
    return first_per_key(events, SCORE_KEY, SCORE_ORDER)


def scores(feeds: Feeds) -> DataFrame:
    return deduplicate_scores(timed_scores(feeds.read("play_by_play")))


def shot_rows(feeds: Feeds) -> DataFrame:
    return records.shot_rows(feeds.read("shot_chart"))


def deduplicate_shots(df: DataFrame) -> DataFrame:
    """Keep the first row per shot, in arrival order."""
    return first_per_key(df, SHOT_KEY, ARRIVAL_ORDER)


def shots(feeds: Feeds) -> DataFrame:
    return deduplicate_shots(shot_rows(feeds))


def descriptions(
    df: DataFrame, attributes: Sequence[str] = DESCRIPTION_COLUMNS
) -> DataFrame:
    """Return one row per court location, with the attributes of its first shot row."""
    return get_first_records_for_hot_keys(df, LOCATION_KEY, attributes)


def get_descriptions_for_games(df: DataFrame, stored_games: DataFrame) -> DataFrame:
    """Return :func:`descriptions` computed only from rows that belong to ``stored_games``.

    If the game keys are too large to broadcast, deduplicate by game and location before the join.
    """
    game_keys, can_broadcast = measure_dimension(
        stored_games.select("game_id"), "games"
    )
    if not can_broadcast:
        df = first_per_key(df, ["game_id", *LOCATION_KEY], ARRIVAL_ORDER)
    return descriptions(filter_by_parent_keys(df, game_keys, ["game_id"]))


def join_location_attributes(
    shot_events: DataFrame, locations: DataFrame, *attributes: str
) -> DataFrame:
    """Inner-join shots to locations, replacing their description columns with ``attributes``."""
    location_dim = sized(locations.select(*LOCATION_KEY, *attributes), "locations")
    return join_dimension(
        shot_events.drop(*DESCRIPTION_COLUMNS), location_dim, LOCATION_KEY
    )


def described_shots(feeds: Feeds, *attributes: str) -> DataFrame:
    return join_location_attributes(
        shots(feeds), descriptions(shot_rows(feeds), attributes), *attributes
    )
