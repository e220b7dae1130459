"""List the data still to fetch: new games, games missing from a feed, and shot-chart requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.operators.joins import (
    filter_by_parent_keys,
    join_dimension,
    missing_from,
    union_by_name,
    left_join_children,
)
from hoopmart.operators.ranking import drop_null_rows
from hoopmart.plans import entities
from hoopmart.season import MID_SEASON, SEASON, Season
from hoopmart.sources import records
from hoopmart.sources.feeds import Feeds
from hoopmart.workspace import materialize


def find_missing_games(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming games not yet stored, classified by the stored ``game_date`` high-water mark.

    Fetching from the day after the high-water mark finds games with status "new" but skips those
    with status "missed", which is why the daily load compares keys instead. Returns no rows if
    there is no high-water mark.
    """
    high_water_mark = stored.agg(F.max("game_date")).scalar()
    games = incoming.groupBy("game_id").agg(F.min("game_date").alias("game_date"))
    missing_games = missing_from(
        games, stored.select("game_id").distinct(), ["game_id"]
    )
    return drop_null_rows(
        missing_games.withColumn("mark", high_water_mark), "mark"
    ).selectExpr(
        "*",
        "date_add(mark, 1) AS begin_date",
        "IF(game_date > mark, 'new', 'missed') AS status",
    )


def games_after_high_water_mark(
    spark: SparkSession, folder: str, cutoff: date = MID_SEASON, season: Season = SEASON
) -> DataFrame:
    """Return games that first landed since ``cutoff``, and whether a high-water mark finds them."""
    feeds = Feeds(spark, folder)
    stored = _season_rows(feeds.landed(before=cutoff), season)
    return find_missing_games(_season_rows(feeds, season), stored)


def missing_work_by_game(
    spark: SparkSession, folder: str, season: Season = SEASON
) -> DataFrame:
    """Return the season's games that are missing box scores, parseable scores or shots."""
    feeds = Feeds(spark, folder)
    fact_sources = {
        "box_scores": drop_null_rows(
            entities.read_box_score_entries(feeds), "player_id"
        ),
        "scores": records.parse_score_events(feeds.read("play_by_play")),
        "shots": entities.shot_rows(feeds),
    }
    sources = {"in_season": _season_rows(feeds, season), **fact_sources}
    return (
        union_by_name(
            df.selectExpr("game_id", f"'{name}' AS source")
            for name, df in sources.items()
        )
        .groupBy("game_id")
        .agg(*(F.bool_or(F.col("source") == name).alias(name) for name in sources))
        .filter("in_season AND NOT (box_scores AND scores AND shots)")
        .selectExpr(
            "game_id", *(f"NOT {name} AS lacks_{name}" for name in fact_sources)
        )
    )


def build_shot_requests(
    games: DataFrame, shots: DataFrame, box_scores: DataFrame, players: DataFrame
) -> DataFrame:
    """Build a request per active player in each game without shots, with nulls if none is known."""
    games_with_shots = shots.select("game_id").distinct()
    games_without_shots = missing_from(
        games.select("game_id").distinct(), games_with_shots, ["game_id"]
    )
    games_without_shots = materialize(games_without_shots, "uncharted-games")
    game_players = (
        filter_by_parent_keys(box_scores, games_without_shots, ["game_id"])
        .select("game_id", "player_id")
        .distinct()
    )
    requests = join_dimension(
        game_players, players.select("player_id", "team_id"), ["player_id"]
    )
    return left_join_children(games_without_shots, requests, ["game_id"])


def shot_request_list(
    spark: SparkSession, folder: str, season: Season = SEASON
) -> DataFrame:
    """Return all shot-chart requests for the season's games that have no shots yet."""
    feeds = Feeds(spark, folder)
    return build_shot_requests(
        _season_rows(feeds, season),
        entities.shot_rows(feeds),
        entities.read_box_score_entries(feeds),
        entities.players(feeds),
    )


def season_shot_requests(
    spark: SparkSession, folder: str, season: Season = SEASON
) -> DataFrame:
    """Return shot backfill requests for each active player's games in the season.

    A player with no games gets one row with a null ``game_id``.
    """
    feeds = Feeds(spark, folder)
    games = _season_rows(feeds, season).select("game_id").distinct()
    player_games = filter_by_parent_keys(
        entities.read_box_score_lines(feeds), games, ["game_id"]
    ).select("player_id", "game_id")
    players = entities.players(feeds).select("player_id", "team_id")
    return left_join_children(players, player_games, ["player_id"])


def _season_rows(feeds: Feeds, season: Season) -> DataFrame:
    return entities.filter_valid_season_rows(
        entities.game_rows(feeds), entities.teams(feeds), season
    )
