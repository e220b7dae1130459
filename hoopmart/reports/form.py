"""Player and team trends over the season, ordered by game date rather than arrival order."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from hoopmart.functions.parsing import is_home
from hoopmart.operators.joins import join_dimension
from hoopmart.operators.sequences import with_running_totals, with_lookback_columns
from hoopmart.plans import entities
from hoopmart.season import SEASON, Season
from hoopmart.sources.feeds import Feeds
from hoopmart.sources.schemas import INJURY_COLUMNS

GAME_ORDER = ("game_date", "game_id")
FORM_GAMES = 10

_HAS_RESULT_FILTER = "wl IN ('W', 'L')"


def compute_rolling_form(dated_lines: DataFrame) -> DataFrame:
    """Compute each player's cumulative points, rolling average and rest days per game played."""
    appearances = dated_lines.filter("played = 1 AND pts IS NOT NULL").selectExpr(
        "player_id", "game_id", "game_date", "int(pts) AS pts"
    )
    totals = {"game_number": F.lit(1), "total_pts": F.col("pts")}
    running_totals = with_running_totals(
        appearances, ["player_id"], GAME_ORDER, totals=totals
    ).selectExpr(
        "player_id",
        "game_id",
        "game_date",
        "int(game_number) AS game_number",
        "pts",
        "total_pts",
    )

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "avg_last_10": F.avg("pts").over(window.rowsBetween(1 - FORM_GAMES, 0)),
            "days_since_last": F.datediff("game_date", F.lag("game_date").over(window)),
        }

    return with_lookback_columns(
        running_totals,
        ["player_id"],
        "game_number",
        FORM_GAMES - 1,
        build_rolling_columns,
    )


def player_rolling_form(spark: SparkSession, folder: str) -> DataFrame:
    """Report each player's rolling form by game."""
    feeds = Feeds(spark, folder)
    return compute_rolling_form(
        entities.with_game_date(
            entities.read_box_score_lines(feeds, "played", "pts"), feeds
        )
    )


def find_absence_spells(dated_lines: DataFrame) -> DataFrame:
    """Group consecutive games a player missed for one reason into spells, with return dates."""
    availability = dated_lines.selectExpr(
        "player_id",
        *GAME_ORDER,
        "played <=> 1 AS on_court",
        "IF(played = 0, not_playing_reason, NULL) AS reason",
        "IF(played = 0, not_playing_description, NULL) AS description",
    )
    history = with_running_totals(
        availability,
        ["player_id"],
        GAME_ORDER,
        totals={"games_played": F.col("on_court")},
        runs={"spell": "reason"},
    )
    spells = (
        history.filter("reason IS NOT NULL")
        .groupBy("player_id", "spell", "reason", "games_played")
        .agg(
            F.min(F.struct(*GAME_ORDER, "description")).alias("opening"),
            F.max("game_date").alias("last_date"),
            F.count("*").alias("games_missed"),
        )
    )
    # For a spell that follows n games played, the return date is that of the player's game n + 1.
    return_dates = history.filter("on_court").selectExpr(
        "player_id", "games_played - 1 AS games_played", "game_date AS return_date"
    )
    return join_dimension(
        spells, return_dates, ["player_id", "games_played"], optional=True
    ).selectExpr(
        "player_id",
        "opening.game_id AS first_game_id",
        "reason",
        "opening.game_date AS first_date",
        "last_date",
        "games_missed",
        "opening.description AS description",
        "return_date",
    )


def injury_absence_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the per-game injury report into absence spells."""
    feeds = Feeds(spark, folder)
    lines = entities.read_box_score_lines(feeds, "played", *INJURY_COLUMNS)
    return find_absence_spells(entities.with_game_date(lines, feeds))


def compare_results_by_availability(lines: DataFrame, sides: DataFrame) -> DataFrame:
    """Compare a team's results when each player played and when they were listed but absent.

    The team is joined on game and side, so a traded player is counted separately for each team.
    """
    won, played = F.col("wl") == "W", F.col("played")
    return (
        join_dimension(
            lines, sides.filter(_HAS_RESULT_FILTER), ["game_id", "homeoraway"]
        )
        .groupBy("team_id", "player_id")
        .agg(
            F.count_if(played == 1).alias("games_with"),
            F.count_if((played == 1) & won).alias("wins_with"),
            F.count_if(played == 0).alias("games_without"),
            F.count_if((played == 0) & won).alias("wins_without"),
        )
        .filter("games_with > 0 AND games_without > 0")
        .selectExpr(
            "*", "wins_with / games_with - wins_without / games_without AS win_pct_gap"
        )
    )


def team_results_without_player(spark: SparkSession, folder: str) -> DataFrame:
    """Report the difference in each team's win rate with and without each player."""
    feeds = Feeds(spark, folder)
    sides = entities.game_sides(entities.game_rows(feeds), "wl")
    return compare_results_by_availability(
        entities.read_box_score_lines(feeds, "played"), sides
    )


def compute_standings(results: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute each team's record and streaks from dated ``wl``, ``plus_minus`` and ``at_home``."""
    completed_games = results.filter(_HAS_RESULT_FILTER).selectExpr(
        "team_id", *GAME_ORDER, "wl = 'W' AS won", "at_home", "plus_minus"
    )
    streaks = (
        with_running_totals(
            completed_games, ["team_id"], GAME_ORDER, runs={"streak": "won"}
        )
        .groupBy("team_id", "streak", "won")
        .agg(
            F.count("*").alias("games"),
            F.count_if("at_home").alias("home_games"),
            F.sum("plus_minus").alias("margin"),
            F.count("plus_minus").alias("margins"),
        )
    )
    standings = streaks.groupBy("team_id").agg(
        F.expr("sum(IF(won, games, 0)) AS wins"),
        F.expr("sum(IF(won, 0, games)) AS losses"),
        F.expr("sum(IF(won, home_games, 0)) AS home_wins"),
        F.expr("sum(IF(won, 0, home_games)) AS home_losses"),
        F.expr("sum(IF(won, games, 0)) / sum(games) AS win_pct"),
        F.expr("try_divide(sum(margin), sum(margins)) AS avg_margin"),
        F.expr("int(max(IF(won, games, 0))) AS longest_win_streak"),
        F.expr("int(max_by(IF(won, games, -games), streak)) AS current_streak"),
    )
    count_columns = [
        name for name, dtype in standings.dtypes if dtype in ("int", "bigint")
    ]
    return (
        teams.select("team_id")
        .join(standings, "team_id", "left")
        .fillna(0, count_columns)
    )


def team_standings(
    spark: SparkSession, folder: str, season: Season = SEASON
) -> DataFrame:
    """Report every listed team's season record, home record, point margin and streaks."""
    feeds = Feeds(spark, folder)
    results = entities.team_rows(entities.game_rows(feeds)).filter(
        season.covers(F.col("game_date"))
    )
    return compute_standings(
        results.withColumn("at_home", is_home(F.col("matchup"))), entities.teams(feeds)
    )
