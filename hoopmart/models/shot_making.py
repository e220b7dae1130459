"""Shot make probability based on location alone, used as a baseline for evaluating shooters."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.functions import court
from hoopmart.models import logistic
from hoopmart.plans import entities
from hoopmart.plans.entities import SHOT_KEY
from hoopmart.season import FIRST_SCORED_DAY
from hoopmart.sources.feeds import Feeds
from hoopmart.workspace import materialize, new_checkpoint_path

# Cap the shot distance: anything longer is a desperation shot or has bad coordinates.
MAX_DISTANCE = 400

# Thresholds for the indicator features that allow step changes in probability with distance.
_DISTANCE_THRESHOLDS = sorted(
    {court.BASKET_RADIUS, court.SHORT_RADIUS, court.ARC_RADIUS, *range(50, 301, 50)}
)


def build_shot_examples(shots: DataFrame) -> DataFrame:
    """Select shots with a known location and outcome, and derive ``distance`` and ``corner``."""
    distance = F.least(F.floor(court.basket_distance()), F.lit(MAX_DISTANCE))
    valid_shots = shots.filter(court.has_location() & F.col("shot_made").isin(0, 1))
    return valid_shots.select(
        *SHOT_KEY,
        "shot_made",
        distance.alias("distance"),
        court.in_corner().alias("corner")
    )


def train(examples: DataFrame, path: str) -> None:
    """Train on the output of :func:`build_shot_examples` and save the model to a new ``path``."""
    logistic.train(
        examples.select("shot_made", "distance", "corner"),
        "shot_made",
        _build_features(),
        path,
    )


def score(examples: DataFrame, path: str) -> DataFrame:
    """Predict ``make_probability`` for :func:`build_shot_examples` rows using the saved model."""
    probability = logistic.predict_probability(path, _build_features())
    return examples.select(
        *SHOT_KEY, "shot_made", probability.alias("make_probability")
    )


def shot_make_model(
    spark: SparkSession,
    folder: str,
    model_path: str | None = None,
    split: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Train on games before ``split``, then score shots on or after it with the saved model."""
    feeds = Feeds(spark, folder)
    path = model_path or new_checkpoint_path(spark, "shot-make-model")
    examples = materialize(
        entities.with_game_date(build_shot_examples(entities.shots(feeds)), feeds),
        "shots",
    )
    train(examples.filter(F.col("game_date") < split), path)
    return score(examples.filter(F.col("game_date") >= split), path)


def _build_features() -> list[Column]:
    distance = F.col("distance")
    return [
        distance / 100,
        F.col("corner"),
        *(distance >= threshold for threshold in _DISTANCE_THRESHOLDS),
    ]
