"""Home team win probability based on the current lead and time remaining."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.functions.parsing import is_home
from hoopmart.functions.stats import PERIOD_SECONDS, REGULAR_PERIODS
from hoopmart.models import logistic
from hoopmart.operators.joins import join_dimension
from hoopmart.operators.ranking import first_per_key
from hoopmart.plans import entities
from hoopmart.plans.entities import SCORE_KEY
from hoopmart.reports.game_flow import build_timeline
from hoopmart.season import FIRST_SCORED_DAY
from hoopmart.sources.feeds import Feeds
from hoopmart.workspace import materialize, new_checkpoint_path

# Larger leads add no predictive value and are often data entry errors.
MAX_LEAD = 40

_REGULAR_SECONDS = REGULAR_PERIODS * PERIOD_SECONDS
_TIME_STEP_SECONDS = 15


def get_game_outcomes(game_rows: DataFrame) -> DataFrame:
    """Return ``home_won`` (1 or 0) from each game's first home team row that has a result."""
    home_results = game_rows.filter(
        is_home(F.col("matchup")) & F.col("wl").isin("W", "L")
    )
    deduplicated = first_per_key(home_results, ["game_id"], ["seq"])
    return deduplicated.selectExpr("game_id", "int(wl = 'W') AS home_won")


def build_game_states(scores: DataFrame) -> DataFrame:
    """Return each timeline row's ``lead`` and ``minutes_left`` in regulation or the current overtime."""
    periods_left = F.greatest(REGULAR_PERIODS - F.col("current_period"), F.lit(0))
    seconds_left = F.least(
        periods_left * PERIOD_SECONDS + F.col("clock"), F.lit(_REGULAR_SECONDS)
    )
    return build_timeline(scores).select(
        *SCORE_KEY,
        logistic.clamp(F.col("lead"), MAX_LEAD).alias("lead"),
        ((seconds_left - seconds_left % _TIME_STEP_SECONDS) / 60).alias("minutes_left"),
    )


def train(game_states: DataFrame, path: str) -> None:
    """Train on :func:`build_game_states` rows labelled with ``home_won`` and save to a new ``path``."""
    logistic.train(
        game_states.select("home_won", "lead", "minutes_left"),
        "home_won",
        _build_features(),
        path,
    )


def score(game_states: DataFrame, path: str) -> DataFrame:
    """Add the saved model's ``home_win_probability`` to the output of :func:`build_game_states`."""
    return game_states.withColumn(
        "home_win_probability", logistic.predict_probability(path, _build_features())
    )


def win_probability_model(
    spark: SparkSession,
    folder: str,
    model_path: str | None = None,
    split: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Train on games before ``split``, then score timelines on or after it with the saved model."""
    feeds = Feeds(spark, folder)
    path = model_path or new_checkpoint_path(spark, "win-probability-model")
    games = get_game_outcomes(feeds.read("league_games")).join(
        entities.game_dates(feeds), "game_id"
    )
    examples = materialize(
        join_dimension(build_game_states(entities.scores(feeds)), games, ["game_id"]),
        "timelines",
    )
    train(examples.filter(F.col("game_date") < split), path)
    predictions = score(examples.filter(F.col("game_date") >= split), path)
    return predictions.select(*SCORE_KEY, "home_won", "home_win_probability")


def _build_features() -> list[Column]:
    """Model the margin as a random walk whose standard deviation scales with sqrt(time remaining)."""
    volatility = F.sqrt(F.col("minutes_left") + 1)
    return [F.col("lead") / volatility, F.col("lead"), volatility]
