"""Compare players by shot location: nearest-neighbour search and clustering into four styles."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.functions import court
from hoopmart.operators.neighbours import nearest_neighbours
from hoopmart.plans import entities
from hoopmart.sources.feeds import Feeds
from hoopmart.workspace import materialize, new_checkpoint_path, run_concurrently

SHARE_COLUMNS = tuple(f"{name}_share" for name in court.SHOT_CLASSES)

MIN_SHOTS = 50
NUM_STYLES = 4
MAX_ITERATIONS = 500

# K-means can converge to a poor local optimum, so try several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def build_shot_profiles(shots: DataFrame, min_shots: int = MIN_SHOTS) -> DataFrame:
    """Return the shot count and share per shot class for players with at least ``min_shots`` located shots."""
    classified = shots.filter(court.has_location()).select(
        "player_id", court.shot_class().alias("class")
    )
    shares = (
        F.expr(f"count_if(class = '{name}') / count(*) AS {share}")
        for name, share in zip(court.SHOT_CLASSES, SHARE_COLUMNS)
    )
    profiles = classified.groupBy("player_id").agg(F.count("*").alias("shots"), *shares)
    return profiles.filter(F.col("shots") >= min_shots)


def similar_shooters(
    spark: SparkSession, folder: str, count: int = 5, min_shots: int = MIN_SHOTS
) -> DataFrame:
    """Find each player's ``count`` nearest neighbours by Euclidean distance between shot profiles."""
    profiles = build_shot_profiles(entities.shots(Feeds(spark, folder)), min_shots)
    # The shares sum to 1, so the last one is redundant as a grid axis.
    neighbours = nearest_neighbours(
        profiles, "player_id", SHARE_COLUMNS, count, grid_axes=SHARE_COLUMNS[:-1]
    )
    return neighbours.withColumnRenamed("neighbour", "similar_player_id")


def with_style_clusters(
    profiles: DataFrame, num_clusters: int = NUM_STYLES
) -> DataFrame:
    """Add a k-means ``cluster`` column with values from 0 to ``num_clusters`` - 1."""
    profiles = materialize(profiles, "profiles")
    # MLlib fails if initialisation finds fewer than k distinct points. Cap k at the distinct
    # count and run k initialisation steps, each of which finds at least one new point.
    k = profiles.select(*SHARE_COLUMNS).distinct().limit(num_clusters).count()
    if k < 2:
        return profiles.withColumn("cluster", F.lit(0))
    points = profiles.withColumn("features", array_to_vector(F.array(*SHARE_COLUMNS)))
    estimators = (
        KMeans(k=k, initSteps=k, maxIter=MAX_ITERATIONS, seed=seed) for seed in _SEEDS
    )
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
    if best_model.summary.numIter >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"the styles have not settled after {MAX_ITERATIONS} iterations"
        )
    return best_model.setPredictionCol("cluster").transform(points).drop("features")


def shot_profile_clusters(
    spark: SparkSession,
    folder: str,
    centres_path: str | None = None,
    min_shots: int = MIN_SHOTS,
) -> DataFrame:
    """Cluster players by shooting style and write each cluster's centroid and size to Parquet."""
    clustered = with_style_clusters(
        build_shot_profiles(entities.shots(Feeds(spark, folder)), min_shots)
    )
    means = (F.avg(share).alias(share) for share in SHARE_COLUMNS)
    centres = clustered.groupBy("cluster").agg(F.count("*").alias("players"), *means)
    centres.write.parquet(centres_path or new_checkpoint_path(spark, "style-centres"))
    return clustered
