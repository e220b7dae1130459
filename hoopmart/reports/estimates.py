"""Fast profiling of the shot feed, using aggregates that are combined before the shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.functions.court import has_location
from hoopmart.functions.labels import coalesce_unknown
from hoopmart.functions.stats import total
from hoopmart.operators.joins import join_dimension
from hoopmart.operators.ranking import drop_null_rows
from hoopmart.plans import entities
from hoopmart.plans.entities import LOCATION_KEY
from hoopmart.sources.feeds import Feeds
from hoopmart.workspace import materialize_with_metrics

# HyperLogLog with 2**14 registers has a standard error of 0.8%.
SKETCH_BITS = 14

PERCENTILES = (25, 50, 75, 95)
# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Estimate distinct ``shooters``, ``games`` and ``locations`` per basic zone and overall.

    HyperLogLog sketches ignore duplicates, so the input needs no deduplication. The overall total
    is merged from the per-zone sketches without another pass.
    """
    sketch_inputs = {
        "shooters": F.when(F.col("player_id").isNotNull(), F.xxhash64("player_id")),
        "games": F.when(F.col("game_id").isNotNull(), F.xxhash64("game_id")),
        "locations": F.shiftleft(F.col("loc_x").cast("bigint"), 32).bitwiseXOR(
            F.col("loc_y").cast("bigint").bitwiseAND(2**32 - 1)
        ),
    }
    zone_column = "shot_zone_basic"
    sketches = df.groupBy(coalesce_unknown(zone_column)).agg(
        *(
            F.hll_sketch_agg(value, SKETCH_BITS).alias(name)
            for name, value in sketch_inputs.items()
        )
    )
    estimates = sketches.rollup(zone_column).agg(
        (F.grouping(zone_column) == 1).alias("is_total"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        ),
    )
    return estimates.fillna("All", [zone_column]).select(
        "is_total", zone_column, *sketch_inputs
    )


def approx_zone_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct shooters, games and court locations per shot zone."""
    return estimate_distinct_counts(entities.shot_rows(Feeds(spark, folder)))


def estimate_distance_quantiles(shots: DataFrame, players: DataFrame) -> DataFrame:
    """Compute the shot count and approximate distance percentiles per playing position."""
    positions = players.select("player_id", coalesce_unknown("position"))
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    return (
        join_dimension(drop_null_rows(shots, "shot_distance"), positions, ["player_id"])
        .groupBy("position")
        .agg(
            F.count("*").alias("shots"),
            F.percentile_approx("shot_distance", quantiles, RANK_ACCURACY).alias("at"),
        )
        .selectExpr(
            "position",
            "shots",
            *(f"at[{i}] AS p{p}" for i, p in enumerate(PERCENTILES)),
        )
    )


def approx_shot_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate shot distance percentiles by position for active players."""
    feeds = Feeds(spark, folder)
    return estimate_distance_quantiles(entities.shots(feeds), entities.players(feeds))


def find_frequent_locations(shots: DataFrame, min_share: float) -> DataFrame:
    """Return locations that account for at least ``min_share`` of all shots with coordinates.

    Court coordinates have low enough cardinality that exact counts cost no more than a sketch.
    """
    counts = (
        shots.filter(has_location())
        .groupBy(*LOCATION_KEY)
        .agg(F.count("*").alias("estimated_shots"))
    )
    counts, metrics = materialize_with_metrics(
        counts, "spots", shots=total("estimated_shots")
    )
    frequent_locations = counts.filter(
        F.col("estimated_shots") >= min_share * metrics["shots"]
    )
    return frequent_locations.withColumn(
        "total_shots", F.lit(metrics["shots"]).cast("bigint")
    )


def approx_busiest_shot_spots(
    spark: SparkSession, folder: str, min_share: float = 0.0005
) -> DataFrame:
    """Report exact coordinates with a disproportionate share of shots, such as default values."""
    return find_frequent_locations(entities.shots(Feeds(spark, folder)), min_share)
