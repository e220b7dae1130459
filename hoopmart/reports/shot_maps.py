"""Datasets for the court visualizations: shot charts, per-player densities and a heat map."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopmart.functions import court
from hoopmart.operators.joins import join_dimension, union_by_name
from hoopmart.plans import entities
from hoopmart.plans.entities import LINE_KEY, LOCATION_KEY, SHOT_KEY
from hoopmart.reports.facts import get_fact_source
from hoopmart.reports.filters import filter_by_game_and_players
from hoopmart.sources.feeds import Feeds
from hoopmart.sources.schemas import DESCRIPTION_COLUMNS

DENSITY_CELL_WIDTH = 50
HEAT_CELL_WIDTH = 10

# Gaussian kernel parameters for the heat map, in grid cells.
KERNEL_SIGMA = 1.5
KERNEL_RADIUS = 3


def shot_chart(enriched_shots: DataFrame, players: DataFrame) -> DataFrame:
    """Return the given players' shots with shooter name, game clock, location and outcome."""
    clock_columns = ("current_period", "minutes_remaining", "seconds_remaining")
    return join_dimension(
        enriched_shots, entities.select_player_names(players), ["player_id"]
    ).select(
        *SHOT_KEY,
        "full_name",
        *clock_columns,
        *LOCATION_KEY,
        "shot_made",
        *DESCRIPTION_COLUMNS,
    )


def game_shot_chart(
    spark: SparkSession,
    folder: str,
    game_id: str | None = None,
    player_ids: Sequence[str] = (),
    root: str | None = None,
) -> DataFrame:
    """Return active players' shots that have a location, with its distance, type and zones."""
    facts = get_fact_source(spark, folder, root)
    shots = filter_by_game_and_players(facts.shots(), game_id, player_ids)
    locations = facts.locations(DESCRIPTION_COLUMNS)
    return shot_chart(
        entities.join_location_attributes(shots, locations, *DESCRIPTION_COLUMNS),
        facts.players(),
    )


def shot_density(shots: DataFrame, cell_width: int) -> DataFrame:
    """Count each player's shots in a game per half-court cell, with each cell's ``share``."""
    cell_counts = _count_shots_per_cell(shots, cell_width, *LINE_KEY)
    # Each window partition has at most one row per court cell.
    player_game_total = F.sum("shots").over(Window.partitionBy(*LINE_KEY))
    return cell_counts.withColumn("share", F.col("shots") / player_game_total)


def game_shot_density(
    spark: SparkSession,
    folder: str,
    cell_width: int = DENSITY_CELL_WIDTH,
    game_id: str | None = None,
    player_ids: Sequence[str] = (),
    root: str | None = None,
) -> DataFrame:
    """Return the half-court shot distribution for each player and game."""
    shots = get_fact_source(spark, folder, root).shots()
    return shot_density(
        filter_by_game_and_players(shots, game_id, player_ids), cell_width
    )


def build_heat_map(shots: DataFrame) -> DataFrame:
    """Return every half-court cell with its shot count and smoothed density and accuracy.

    The kernel is applied to per-cell counts, so its cost does not grow with the number of shots.
    """
    x_bounds = [bound // HEAT_CELL_WIDTH for bound in court.HALF_COURT_X]
    y_bounds = [bound // HEAT_CELL_WIDTH for bound in court.HALF_COURT_Y]
    zero_grid = shots.sparkSession.range(
        x_bounds[0], x_bounds[1] + 1, numPartitions=1
    ).selectExpr(
        "int(id) AS cell_x",
        f"explode(sequence({y_bounds[0]}, {y_bounds[1]})) AS cell_y",
        "0L AS shots",
        "0L AS made",
    )
    offsets = F.explode(F.sequence(F.lit(-KERNEL_RADIUS), F.lit(KERNEL_RADIUS)))
    weight = F.exp(F.expr("-(dx * dx + dy * dy)") / (2 * KERNEL_SIGMA**2))
    density = F.sum(weight * F.col("shots"))
    return (
        union_by_name(
            [
                _count_shots_per_cell(
                    shots.filter("shot_made IN (0, 1)"), HEAT_CELL_WIDTH
                ),
                zero_grid,
            ]
        )
        .withColumn("dx", offsets)
        .withColumn("dy", offsets)
        .groupBy(F.expr("cell_x + dx AS cell_x"), F.expr("cell_y + dy AS cell_y"))
        .agg(
            F.expr("sum(IF(dx = 0 AND dy = 0, shots, 0)) AS shots"),
            density.alias("density"),
            F.try_divide(F.sum(weight * F.col("made")), density).alias(
                "smoothed_fg_pct"
            ),
        )
        .filter(F.col("cell_x").between(*x_bounds) & F.col("cell_y").between(*y_bounds))
    )


def court_heat_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return the heat map of shot volume and accuracy across all games."""
    return build_heat_map(entities.shots(Feeds(spark, folder)))


def _count_shots_per_cell(
    shots: DataFrame, cell_width: int, *group_columns: str
) -> DataFrame:
    grouped = shots.filter(court.on_half_court()).groupBy(
        *group_columns, *court.grid_cell(cell_width)
    )
    return grouped.agg(
        F.count("*").alias("shots"), F.expr("count_if(shot_made = 1) AS made")
    )
