"""Player leaderboards and season totals. Stat lines are aggregated before names are joined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.functions.parsing import read_seconds_played
from hoopmart.functions.stats import total
from hoopmart.operators.ranking import top_overall, top_per_key, drop_null_rows
from hoopmart.plans import entities
from hoopmart.reports.facts import get_fact_source

# A double-double is ten or more in at least two of these stats.
DOUBLE_FIGURE_STATS = ("pts", "reb", "assists", "stl", "blocks")

_SECONDS_IN_36_MINUTES = 36 * 60


def aggregate_points_by_player(stat_lines: DataFrame, players: DataFrame) -> DataFrame:
    """Return each player's name, team, games, total and average points, skipping null points."""
    totals = (
        drop_null_rows(stat_lines, "pts")
        .groupBy("player_id")
        .agg(
            F.count("*").alias("games"),
            F.sum("pts").alias("total_points"),
            F.avg("pts").alias("avg_points"),
        )
    )
    return totals.join(entities.select_player_names(players, "team_id"), "player_id")


def get_top_scorers(points: DataFrame, measure: str, count: int) -> DataFrame:
    """Return the top ``count`` players by ``measure``, breaking ties by name, then id."""
    return top_overall(points, [F.desc(measure), "full_name", "player_id"], count)


def top_scorers_total(
    spark: SparkSession, folder: str, count: int = 20, root: str | None = None
) -> DataFrame:
    """Return the players with the most total points."""
    facts = get_fact_source(spark, folder, root)
    points = aggregate_points_by_player(facts.lines("pts"), facts.players())
    return get_top_scorers(
        points.select("player_id", "full_name", "total_points"), "total_points", count
    )


def top_scorers_average(
    spark: SparkSession,
    folder: str,
    count: int = 20,
    played_only: bool = False,
    root: str | None = None,
) -> DataFrame:
    """Return the points-per-game leaders; games on the bench count unless ``played_only``."""
    facts = get_fact_source(spark, folder, root)
    stat_lines = facts.lines("played", "pts")
    filtered_lines = stat_lines.filter("played = 1") if played_only else stat_lines
    points = aggregate_points_by_player(filtered_lines, facts.players())
    averages = points.select("player_id", "full_name", "games", "avg_points")
    return get_top_scorers(averages, "avg_points", count)


def get_top_scorers_per_team(
    points: DataFrame, teams: DataFrame, count: int
) -> DataFrame:
    """Return each team's top ``count`` scorers with their share of the team's points.

    ``points`` is the output of :func:`aggregate_points_by_player`.
    """
    team_points = points.groupBy("team_id").agg(
        F.sum("total_points").alias("team_points")
    )
    return (
        top_per_key(points, ["team_id"], [F.desc("total_points"), "player_id"], count)
        .join(team_points, "team_id")
        .join(teams.selectExpr("team_id", "full_name AS team_name"), "team_id")
        .selectExpr(
            "team_id",
            "team_name",
            "rank",
            "player_id",
            "full_name",
            "total_points",
            "try_divide(total_points, team_points) AS share",
        )
    )


def top_five_scorers_per_team(
    spark: SparkSession, folder: str, count: int = 5, root: str | None = None
) -> DataFrame:
    """Return each team's top scorers. Only a revised star schema reassigns traded players."""
    facts = get_fact_source(spark, folder, root)
    points = aggregate_points_by_player(facts.lines("pts"), facts.players())
    return get_top_scorers_per_team(points, facts.teams(), count)


def compute_season_totals(stat_lines: DataFrame, players: DataFrame) -> DataFrame:
    """Compute every player's totals and rates over games played; totals default to zero."""
    double_figure_count = sum(
        F.expr(f"IF({stat} >= 10, 1, 0)") for stat in DOUBLE_FIGURE_STATS
    )
    totals = (
        stat_lines.filter("played = 1")
        .groupBy("player_id")
        .agg(
            F.count("*").alias("games"),
            F.count_if(F.col("starter") == 1).alias("starts"),
            total(read_seconds_played(F.col("minutes_played"))).alias("seconds"),
            *(
                total(name).alias(name)
                for name in ("pts", "reb", "assists", "fgm", "fg3m", "fga")
            ),
            F.count_if(double_figure_count >= 2).alias("double_doubles"),
        )
    )
    rates = {
        "pts_per_36": F.try_divide(F.col("pts") * _SECONDS_IN_36_MINUTES, "seconds"),
        "effective_fg_pct": F.try_divide(F.col("fgm") + F.col("fg3m") / 2, "fga"),
    }
    all_player_totals = (
        players.select("player_id").join(totals, "player_id", "left").fillna(0)
    )
    return all_player_totals.withColumns(rates).drop("fgm", "fg3m", "fga")


def player_season_summary(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Return the totals, scoring rate and shooting efficiency of every active player."""
    facts = get_fact_source(spark, folder, root)
    stat_columns = (
        "starter",
        "played",
        "minutes_played",
        "fgm",
        "fg3m",
        "fga",
        *DOUBLE_FIGURE_STATS,
    )
    return compute_season_totals(facts.lines(*stat_columns), facts.players())
