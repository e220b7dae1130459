"""The dashboard's game list and box-score reports, for all games or a single game."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopmart.functions.parsing import read_seconds_played
from hoopmart.functions.stats import total
from hoopmart.operators.joins import join_dimension
from hoopmart.operators.ranking import drop_null_rows
from hoopmart.operators.sequences import with_row_number
from hoopmart.plans import entities
from hoopmart.plans.entities import LINE_KEY
from hoopmart.reports.facts import get_fact_source
from hoopmart.reports.filters import filter_by_game_and_players
from hoopmart.warehouse import views

SHOOTING_COUNTS = ("fgm", "fga", "fg3m", "fg3a", "ftm", "fta")
SHEET_STATS = (
    "pts",
    "reb",
    "assists",
    "stl",
    "blocks",
    "turnovers",
    *SHOOTING_COUNTS,
    "plus_minus",
    "not_playing_reason",
)
SHEET_COLUMNS = ("starter", "played", "minutes_played", *SHEET_STATS)

# Maps each bar chart measure to its source column.
MEASURES = {
    "points": "pts",
    "assists": "assists",
    "rebounds": "reb",
    "blocks": "blocks",
}
MEASURE_COLUMNS = ("played", *MEASURES.values())


def build_game_list(results: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the games between known teams, labelled and numbered newest first.

    ``results`` has each game's date and both sides' ``_team_id`` and ``_pts`` columns.
    """
    for side in ("home", "visiting"):
        abbreviations = teams.selectExpr(
            f"team_id AS {side}_team_id", f"abbreviation AS {side}_team"
        )
        results = join_dimension(results, abbreviations, [f"{side}_team_id"])
    output_columns = (
        "game_date",
        "home_team",
        "visiting_team",
        "home_pts",
        "visiting_pts",
    )
    newest_first = [F.desc("game_date"), F.desc("game_id")]
    return with_row_number(
        results.select("game_id", *output_columns), [], newest_first, "list_position"
    ).select(
        "game_id",
        "list_position",
        *output_columns,
        F.expr("concat(game_date, ' ', home_team, ' VS ', visiting_team) AS label"),
    )


def game_picker(
    spark: SparkSession,
    folder: str,
    game_date: date | None = None,
    home_team: str | None = None,
    visiting_team: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Return the selectable games, numbered newest first before any filters are applied."""
    facts = get_fact_source(spark, folder, root)
    games = build_game_list(facts.results(), facts.teams())
    filters = {
        "game_date": game_date,
        "home_team": home_team,
        "visiting_team": visiting_team,
    }
    for column, value in filters.items():
        if value is not None:
            games = games.filter(F.col(column) == value)
    return games


def compute_side_percentages(stat_lines: DataFrame) -> DataFrame:
    """Compute shooting percentages per game and side as ratios of sums, not means of ratios."""
    sums = (total(name).alias(name) for name in SHOOTING_COUNTS)
    side_totals = stat_lines.groupBy("game_id", "homeoraway").agg(*sums)
    return side_totals.withColumns(views.percentages(views.TEAM_PERCENTAGES))


def game_shooting_percentages(
    spark: SparkSession,
    folder: str,
    game_id: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Return field-goal, three-point and free-throw percentages over all of a side's players."""
    stat_lines = get_fact_source(spark, folder, root).lines(*SHOOTING_COUNTS)
    return compute_side_percentages(filter_by_game_and_players(stat_lines, game_id))


def box_score_sheet(stat_lines: DataFrame, players: DataFrame) -> DataFrame:
    """Join player names and number the rows per game and side: starters first, then by points."""
    output_columns = (
        "full_name",
        "jersey_number",
        "starter",
        "played",
        "seconds_played",
        *SHEET_STATS,
    )
    lines_with_names = (
        join_dimension(
            stat_lines,
            entities.select_player_names(players, "jersey_number"),
            ["player_id"],
        )
        .withColumn("seconds_played", read_seconds_played(F.col("minutes_played")))
        .select(*LINE_KEY, "homeoraway", *output_columns)
    )
    order = [F.expr("starter <=> 1").desc(), F.desc_nulls_last("pts"), "player_id"]
    sheet_row = F.row_number().over(
        Window.partitionBy("game_id", "homeoraway").orderBy(*order)
    )
    return lines_with_names.select(
        *LINE_KEY, "homeoraway", sheet_row.alias("sheet_row"), *output_columns
    )


def game_box_score_sheet(
    spark: SparkSession,
    folder: str,
    game_id: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Return the box score of each side's active players, including those who did not play."""
    facts = get_fact_source(spark, folder, root)
    return box_score_sheet(
        filter_by_game_and_players(facts.lines(*SHEET_COLUMNS), game_id),
        facts.players(),
    )


def rank_players_by_measure(stat_lines: DataFrame, players: DataFrame) -> DataFrame:
    """Rank each game's participants, with one row per player and measure; ties share a rank."""
    measure_exprs = (
        f"int({column}) AS {measure}" for measure, column in MEASURES.items()
    )
    played_lines = stat_lines.filter("played = 1").selectExpr(*LINE_KEY, *measure_exprs)
    lines_with_names = join_dimension(
        played_lines, entities.select_player_names(players), ["player_id"]
    )
    unpivoted = lines_with_names.unpivot(
        [*LINE_KEY, "full_name"], list(MEASURES), "measure", "value"
    )
    rank = F.rank().over(
        Window.partitionBy("game_id", "measure").orderBy(F.desc("value"))
    )
    output_columns = (*LINE_KEY, "measure", "full_name", "value")
    return drop_null_rows(unpivoted, "value").select(
        *output_columns, rank.alias("game_rank")
    )


def game_player_measures(
    spark: SparkSession,
    folder: str,
    game_id: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Return each active player's points, assists, rebounds and blocks, ranked within the game."""
    facts = get_fact_source(spark, folder, root)
    return rank_players_by_measure(
        filter_by_game_and_players(facts.lines(*MEASURE_COLUMNS), game_id),
        facts.players(),
    )
