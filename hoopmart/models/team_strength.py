"""Opponent-adjusted team ratings and the connected groups within which they are comparable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.operators.components import connected_components
from hoopmart.operators.joins import (
    filter_by_parent_keys,
    join_dimension,
    union_by_name,
)
from hoopmart.operators.linear import solve
from hoopmart.operators.ranking import drop_null_rows
from hoopmart.plans import entities
from hoopmart.sources.feeds import Feeds
from hoopmart.workspace import materialize

AVERAGE_RATING = 100

# As a prior, each team is credited with this many tied games against an average team.
PRIOR_GAMES = 5

RELATIVE_ERROR = 9e-5


def meetings(team_rows: DataFrame, teams: DataFrame) -> DataFrame:
    """Aggregate ``games`` and total ``margin`` per ``team_id`` and ``opponent``, both in ``teams``.

    Includes only games with exactly two team rows, both with non-null points.
    """
    team_score = F.struct("team_id", "pts")
    pairs = (
        team_rows.groupBy("game_id")
        .agg(
            F.count("*").alias("rows"),
            F.min(team_score).alias("a"),
            F.max(team_score).alias("b"),
        )
        .filter("rows = 2 AND a.pts IS NOT NULL AND b.pts IS NOT NULL")
        .groupBy(F.expr("a.team_id AS one"), F.expr("b.team_id AS other"))
        .agg(F.count("*").alias("games"), F.expr("sum(int(a.pts) - b.pts) AS margin"))
    )
    for team_col in ("one", "other"):
        pairs = filter_by_parent_keys(
            pairs, teams.selectExpr(f"team_id AS {team_col}"), [team_col]
        )
    unpivot_expr = "stack(2, one, other, margin, other, one, -margin) AS (team_id, opponent, margin)"
    return pairs.selectExpr("games", unpivot_expr)


def compute_ratings(team_rows: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute each team's ``games`` and ``rating``: 100 plus its strength s, which solves

    (games + 5) * s = the sum over the team's games of (margin + the opponent's s).
    """
    matchups = materialize(meetings(team_rows, teams), "meetings")
    totals = (
        union_by_name(
            [teams.selectExpr("team_id", "0L AS games", "0L AS margin"), matchups]
        )
        .groupBy("team_id")
        .agg(F.sum("games").alias("games"), F.sum("margin").alias("margin"))
    )
    nodes = totals.selectExpr(
        "team_id AS node",
        f"games + {PRIOR_GAMES} AS diagonal",
        f"{PRIOR_GAMES} AS slack",
        f"{AVERAGE_RATING} AS value",
        "margin AS residual",
    )
    edges = matchups.selectExpr(
        "team_id AS node", "opponent AS neighbour", "games AS weight"
    )
    ratings = solve(nodes, edges, RELATIVE_ERROR).toDF("team_id", "rating")
    return totals.drop("margin").join(ratings, "team_id")


def team_strength_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rate every listed team by its point margins, adjusted for strength of schedule."""
    feeds = Feeds(spark, folder)
    return compute_ratings(
        entities.team_rows(feeds.read("league_games")), entities.teams(feeds)
    )


def team_groups(game_rows: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each team with the minimum team id and size of its connected component in the game graph."""
    participants = drop_null_rows(game_rows, "game_id").select("game_id", "team_id")
    participants = filter_by_parent_keys(participants, teams, ["team_id"])
    # Edges to each game's minimum team id give the same connectivity as all pairwise edges.
    min_team_ids = participants.groupBy("game_id").agg(
        F.min("team_id").alias("neighbour")
    )
    edges = join_dimension(participants, min_team_ids, ["game_id"]).selectExpr(
        "team_id AS node", "neighbour"
    )
    members = teams.join(
        connected_components(edges).toDF("team_id", "component"), "team_id", "left"
    ).selectExpr("team_id", "coalesce(component, team_id) AS component")
    members = materialize(members, "team-groups")
    groups = members.groupBy("component").agg(
        F.min("team_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_dimension(members, groups, ["component"]).drop("component")


def connected_team_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the groups of listed teams within which ratings and standings are comparable."""
    feeds = Feeds(spark, folder)
    return team_groups(feeds.read("league_games"), entities.teams(feeds))
