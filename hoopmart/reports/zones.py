"""Shooting stats by court zone. A shot's zones come from its location's attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.functions.labels import coalesce_unknown
from hoopmart.functions.stats import total
from hoopmart.operators.joins import join_dimension, sized
from hoopmart.plans import entities
from hoopmart.plans.entities import LOCATION_KEY
from hoopmart.reports.facts import get_fact_source
from hoopmart.sources.feeds import Feeds
from hoopmart.workspace import materialize

ZONE_COLUMNS = ("shot_zone_area", "shot_zone_range")

# The default player for the zone chart.
FEATURED_PLAYER = "Tovrel Maskeldo"


def aggregate_shooting(shots: DataFrame, *group_columns: str) -> DataFrame:
    """Compute ``attempts``, ``made`` and ``fg_pct`` per group; null keys form their own group."""
    sums = total("shot_attempted").alias("attempts"), total("shot_made").alias("made")
    return (
        shots.groupBy(*group_columns)
        .agg(*sums)
        .withColumn("fg_pct", F.try_divide("made", "attempts"))
    )


def player_zone_shooting(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Return every player's shooting stats by court area and range."""
    facts = get_fact_source(spark, folder, root)
    shots = entities.join_location_attributes(
        facts.shots(), facts.locations(ZONE_COLUMNS), *ZONE_COLUMNS
    )
    return aggregate_shooting(shots, "player_id", *ZONE_COLUMNS)


def compare_with_overall_shooting(
    shots: DataFrame, locations: DataFrame, players: DataFrame
) -> DataFrame:
    """Return the given players' stats per zone, with ``overall_fg_pct`` over all shots there.

    All other shooters are grouped under a null key, so both metrics come from a single pass over
    the shots, which are pre-aggregated to about one row per location before the location join.
    """
    selected_players = sized(
        players.selectExpr("player_id", "player_id AS picked"), "picked-players"
    )
    location_totals = (
        join_dimension(shots, selected_players, ["player_id"], optional=True)
        .groupBy("picked", *LOCATION_KEY)
        .agg(*(F.sum(flag).alias(flag) for flag in ("shot_attempted", "shot_made")))
    )
    with_zones = join_dimension(
        location_totals,
        locations.select(*LOCATION_KEY, F.struct(*ZONE_COLUMNS).alias("zone")),
        LOCATION_KEY,
    )
    zone_stats = materialize(
        aggregate_shooting(with_zones, "picked", "zone"), "zone-shooting"
    )
    overall_stats = zone_stats.groupBy("zone").agg(
        F.try_divide(F.sum("made"), F.sum("attempts")).alias("overall_fg_pct")
    )
    return join_dimension(
        zone_stats.filter("picked IS NOT NULL"), overall_stats, ["zone"]
    ).selectExpr(
        "picked AS player_id", "zone.*", "attempts", "made", "fg_pct", "overall_fg_pct"
    )


def named_player_zone_shooting(
    spark: SparkSession,
    folder: str,
    full_name: str = FEATURED_PLAYER,
    root: str | None = None,
) -> DataFrame:
    """Return zone shooting stats for the players whose name exactly matches ``full_name``."""
    facts = get_fact_source(spark, folder, root)
    name = F.expr("concat(player_first_name, ' ', player_last_name)")
    matching_players = facts.players().filter(name == full_name)
    return compare_with_overall_shooting(
        facts.shots(), facts.locations(ZONE_COLUMNS), matching_players
    )


def compute_zone_subtotals(shots: DataFrame) -> DataFrame:
    """Roll up shooting stats by basic zone and area (level 2), basic zone (1) and overall (0).

    Shots are pre-aggregated by zone and player, so the rollup expands totals, not raw shots.
    """
    basic_column = "shot_zone_basic"
    area_column = "shot_zone_area"
    by_player = (
        shots.filter("shot_made IN (0, 1)")
        .groupBy(
            coalesce_unknown(basic_column), coalesce_unknown(area_column), "player_id"
        )
        .agg(
            F.count("*").alias("attempts"),
            F.sum("shot_made").alias("made"),
            F.expr("sum(shot_made * IF(startswith(shot_type, '3'), 3, 2)) AS points"),
        )
    )
    return (
        by_player.rollup(basic_column, area_column)
        .agg(
            (2 - F.bit_count(F.grouping_id())).alias("level"),
            *(F.sum(name).alias(name) for name in ("attempts", "made", "points")),
            F.count_distinct("player_id").alias("shooters"),
        )
        .fillna("All", [basic_column, area_column])
        .selectExpr(
            "level",
            basic_column,
            area_column,
            "attempts",
            "made",
            "shooters",
            "made / attempts AS fg_pct",
            "points / attempts AS points_per_shot",
        )
    )


def zone_shooting_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Return shooting stats and points per shot by zone, with subtotals and a grand total."""
    attributes = ("shot_type", "shot_zone_basic", "shot_zone_area")
    return compute_zone_subtotals(
        entities.described_shots(Feeds(spark, folder), *attributes)
    )
