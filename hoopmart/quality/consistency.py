"""Consistency checks within a feed and reconciliation across feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.functions import stats
from hoopmart.functions.labels import AWAY, HOME
from hoopmart.operators.joins import join_dimension, union_by_name
from hoopmart.operators.ranking import first_per_key, drop_null_rows
from hoopmart.plans import entities
from hoopmart.plans.backfill import infer_teams_from_lineups
from hoopmart.plans.entities import LINE_KEY, SCORE_KEY, SCORE_ORDER
from hoopmart.reports.game_flow import compute_score_changes
from hoopmart.sources import records
from hoopmart.sources.feeds import Feeds

MAX_POINTS_PER_PLAY = 3

_SIDE_KEY = ["game_id", "homeoraway"]
_MADE_TO_ATTEMPTED_COLUMNS = {"fgm": "fga", "fg3m": "fg3a", "ftm": "fta"}


def find_invalid_score_changes(scores: DataFrame) -> DataFrame:
    """Return score changes that a single play cannot produce."""
    problem = F.expr(f"""CASE
        WHEN least(home_change, visitor_change) < 0 THEN 'decrease'
        WHEN least(home_change, visitor_change) > 0 THEN 'both_scored'
        WHEN greatest(home_change, visitor_change) > {MAX_POINTS_PER_PLAY} THEN 'jump'
        END AS problem""")
    output_columns = (
        *SCORE_KEY,
        "current_period",
        "time_left",
        "home_change",
        "visitor_change",
    )
    return drop_null_rows(
        compute_score_changes(scores).select(*output_columns, problem), "problem"
    )


def check_score_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Report invalid score changes in each game, which indicate missing or mistyped events."""
    return find_invalid_score_changes(entities.scores(Feeds(spark, folder)))


def find_inconsistent_totals(
    df: DataFrame, id_column: str, points: Column
) -> DataFrame:
    """Return totals that do not match their components and made counts that exceed attempts."""

    def build_violation(rule: str, expected: Column, is_violated: Column) -> Column:
        values = F.col(rule).cast("int").alias("delivered"), expected.cast("int").alias(
            "expected"
        )
        return F.when(is_violated, F.struct(F.lit(rule).alias("rule"), *values))

    totals = {"pts": points, "reb": stats.rebounds(F.col("oreb"), F.col("dreb"))}
    violations = [
        build_violation(name, expected, F.col(name) != expected)
        for name, expected in totals.items()
    ]
    for made, attempted in _MADE_TO_ATTEMPTED_COLUMNS.items():
        violations.append(
            build_violation(made, F.col(attempted), F.col(made) > F.col(attempted))
        )
    ids = "game_id", F.col(id_column).alias("subject_id")
    return drop_null_rows(df.select(*ids, F.inline(F.array(*violations))), "rule")


def check_derived_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Report stats that would differ between the daily load (using feed totals) and a rebuild."""
    feeds = Feeds(spark, folder)
    count_columns = (
        *_MADE_TO_ATTEMPTED_COLUMNS,
        *_MADE_TO_ATTEMPTED_COLUMNS.values(),
        "fg2m",
        "oreb",
        "dreb",
    )
    fgm, fg2m, fg3m, ftm = map(F.col, ("fgm", "fg2m", "fg3m", "ftm"))
    lines = entities.read_box_score_lines(feeds, "pts", "reb", *count_columns)
    team_rows = entities.team_rows(feeds.read("league_games"))
    violations_by_level = {
        "player": find_inconsistent_totals(
            lines, "player_id", stats.player_points(fg3m, fg2m, ftm)
        ),
        "team": find_inconsistent_totals(
            team_rows, "team_id", stats.team_points(fgm, fg3m, ftm)
        ),
    }
    return union_by_name(
        df.selectExpr(f"'{level}' AS level", "*")
        for level, df in violations_by_level.items()
    )


def find_unknown_team_codes(game_rows: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the (team ID, abbreviation) pairs in ``game_rows`` that are missing from ``teams``."""
    feed_codes = (
        drop_null_rows(game_rows, "team_id", "team_abbreviation")
        .groupBy("team_id", F.col("team_abbreviation").alias("feed_abbreviation"))
        .agg(
            F.count_distinct("seq").alias("feed_rows"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
        )
    )
    team_codes = teams.selectExpr("team_id", "abbreviation AS listed_abbreviation")
    known_codes = teams.selectExpr(
        "abbreviation AS feed_abbreviation", "true AS in_use"
    ).distinct()
    mismatches = join_dimension(
        feed_codes, team_codes, ["team_id"], optional=True
    ).filter("NOT feed_abbreviation <=> listed_abbreviation")
    return join_dimension(
        mismatches, known_codes, ["feed_abbreviation"], optional=True
    ).selectExpr(
        "team_id",
        "feed_abbreviation",
        "listed_abbreviation",
        "in_use IS NULL AS filtered_out",
        "feed_rows",
        "first_date",
        "last_date",
    )


def check_team_abbreviations(spark: SparkSession, folder: str) -> DataFrame:
    """Report game feed team codes that differ from the team list, and whether loads drop them."""
    feeds = Feeds(spark, folder)
    return find_unknown_team_codes(entities.game_rows(feeds), entities.teams(feeds))


def check_inferred_sides(spark: SparkSession, folder: str) -> DataFrame:
    """Report sides whose team in the game feed differs from their first player's roster team.

    In these games, a trade makes inferring the teams from the lineups give the wrong result.
    """
    feeds = Feeds(spark, folder)
    inferred = infer_teams_from_lineups(
        entities.read_box_score_lines(feeds), entities.players(feeds)
    ).selectExpr(
        "game_id",
        f"""stack(2, '{HOME}', home_player_id, home_team_id,
                     '{AWAY}', visiting_player_id, visiting_team_id)
            AS (homeoraway, player_id, inferred_team_id)""",
    )
    sides = entities.game_sides(feeds.read("league_games"))
    return sides.join(inferred, _SIDE_KEY).filter("team_id <> inferred_team_id")


def reconcile_final_points(
    sides: DataFrame, lines: DataFrame, score_events: DataFrame
) -> DataFrame:
    """Compare each side's team points with its summed player points and the last score event."""
    player_totals = lines.groupBy(*_SIDE_KEY).agg(F.sum("pts").alias("player_pts"))
    final_scores = first_per_key(
        score_events, ["game_id"], [F.desc(name) for name in SCORE_ORDER]
    )
    play_totals = final_scores.selectExpr(
        "game_id",
        f"stack(2, '{HOME}', htm_pts, '{AWAY}', vtm_pts) AS (homeoraway, play_pts)",
    )
    status = """CASE WHEN pts + player_pts + play_pts IS NULL THEN 'incomplete'
        WHEN pts = player_pts AND pts = play_pts THEN 'agree' ELSE 'differ' END AS status"""
    return (
        sides.join(player_totals, _SIDE_KEY, "left")
        .join(play_totals, _SIDE_KEY, "left")
        .selectExpr(
            "game_id",
            "homeoraway AS side",
            "team_id",
            "int(pts) AS team_pts",
            "player_pts",
            "play_pts",
            status,
        )
    )


def reconcile_game_points(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile final scores across the game, box score and play-by-play feeds."""
    feeds = Feeds(spark, folder)
    return reconcile_final_points(
        entities.game_sides(feeds.read("league_games"), "pts"),
        entities.read_box_score_lines(feeds, "pts"),
        records.parse_score_events(feeds.read("play_by_play")),
    )


def find_shot_mismatches(lines: DataFrame, shots: DataFrame) -> DataFrame:
    """Return players whose shot chart counts for a game do not match their box score line."""
    box_counts = lines.selectExpr(*LINE_KEY, "true AS has_line", "fga", "fgm")
    chart_counts = shots.groupBy(*LINE_KEY).agg(
        F.expr("count_if(shot_attempted = 1) AS attempted"),
        F.expr("count_if(shot_made = 1) AS made"),
    )
    comparison = box_counts.join(chart_counts, list(LINE_KEY), "full").selectExpr(
        *LINE_KEY,
        "int(fga) AS box_fga",
        "int(fgm) AS box_fgm",
        "coalesce(attempted, 0) AS chart_fga",
        "coalesce(made, 0) AS chart_fgm",
        """CASE WHEN has_line IS NULL THEN 'no_line'
                WHEN attempted IS NULL AND fga > 0 THEN 'no_shots'
                WHEN fga <> chart_fga OR fgm <> chart_fgm THEN 'differ' END AS problem""",
    )
    return drop_null_rows(comparison, "problem")


def reconcile_shots_with_box(spark: SparkSession, folder: str) -> DataFrame:
    """Report player field goal mismatches between the shot chart and the box scores."""
    feeds = Feeds(spark, folder)
    return find_shot_mismatches(
        entities.read_box_score_lines(feeds, "fga", "fgm"), entities.shots(feeds)
    )
