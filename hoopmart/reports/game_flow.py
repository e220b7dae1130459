"""Game flow reports: lead over time, scoring runs, points by period and clutch shooting.

Each window partition is one game's timeline of deduplicated scores. Its size is bounded by the
number of distinct scores, not the number of events delivered: a feed that is repeatedly replayed
is reduced to one game's worth of rows before the first shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from hoopmart.functions.labels import AWAY, HOME
from hoopmart.functions.parsing import read_clock
from hoopmart.functions.stats import REGULAR_PERIODS, period_end
from hoopmart.operators.joins import filter_by_parent_keys, union_by_name
from hoopmart.operators.ranking import drop_null_rows
from hoopmart.plans import entities
from hoopmart.plans.entities import SCORE_KEY
from hoopmart.reports.facts import get_fact_source
from hoopmart.reports.filters import filter_by_game_and_players
from hoopmart.sources.feeds import Feeds
from hoopmart.workspace import materialize

CLUTCH_SECONDS = 300
CLUTCH_MARGIN = 5


def build_timeline(scores: DataFrame) -> DataFrame:
    """Keep scores with a parseable clock and add ``clock``, ``elapsed_seconds`` and ``lead``."""
    clock = read_clock(F.col("time_left")).alias("clock")
    timed_scores = drop_null_rows(
        scores.select(*SCORE_KEY, "current_period", "time_left", clock), "clock"
    )
    return timed_scores.withColumns(
        {
            "elapsed_seconds": period_end(F.col("current_period")) - F.col("clock"),
            "lead": F.expr("htm_pts - vtm_pts"),
        }
    )


def compute_score_changes(scores: DataFrame) -> DataFrame:
    """Build the timeline with a ``step`` number and each side's score delta, starting from 0-0."""

    def compute_delta(points_column: str) -> Column:
        return F.col(points_column) - F.lag(points_column, 1, 0).over(
            _game_time_window()
        )

    return _with_sort_columns(build_timeline(scores)).withColumns(
        {
            "step": F.row_number().over(_game_time_window()),
            "home_change": compute_delta("htm_pts"),
            "visitor_change": compute_delta("vtm_pts"),
        }
    )


def lead_steps(scores: DataFrame) -> DataFrame:
    return compute_score_changes(scores).select(
        "game_id",
        "step",
        "current_period",
        "elapsed_seconds",
        "htm_pts",
        "vtm_pts",
        "lead",
    )


def lead_tracker(
    spark: SparkSession,
    folder: str,
    game_id: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Report the home side's lead and the elapsed game time at every score change."""
    return lead_steps(
        filter_by_game_and_players(
            get_fact_source(spark, folder, root).scores(), game_id
        )
    )


def summarise_leads(scores: DataFrame) -> DataFrame:
    """Compute each game's lead changes, ties, largest leads and seconds each side was ahead."""
    lead = F.col("lead")
    next_score_time = F.lead("elapsed_seconds").over(_game_time_window())
    end_time = F.coalesce(next_score_time, period_end(F.col("current_period")))
    preceding_window = _game_time_window().rowsBetween(Window.unboundedPreceding, -1)
    timeline = _with_sort_columns(build_timeline(scores)).withColumns(
        {
            "is_last": next_score_time.isNull(),
            "held": end_time - F.col("elapsed_seconds"),
            "last_lead": F.last(F.when(lead != 0, lead), ignorenulls=True).over(
                preceding_window
            ),
        }
    )
    return timeline.groupBy("game_id").agg(
        F.expr("int(count_if(lead * last_lead < 0)) AS lead_changes"),
        F.expr("int(count_if(lead = 0 AND htm_pts > 0)) AS ties"),
        F.expr("greatest(max(lead), 0) AS max_home_lead"),
        F.expr("greatest(max(-lead), 0) AS max_visitor_lead"),
        F.expr("max(IF(is_last, lead, NULL)) AS final_lead"),
        F.expr("sum(IF(lead > 0, held, 0)) AS home_seconds"),
        F.expr("sum(IF(lead < 0, held, 0)) AS visitor_seconds"),
    )


def game_lead_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report lead statistics in one row per game."""
    return summarise_leads(entities.scores(Feeds(spark, folder)))


def find_unanswered_runs(scores: DataFrame, min_points: int) -> DataFrame:
    """Return maximal runs of at least ``min_points`` in which only one side scores.

    Each run is derived from its last row, so a task sorts once and keeps no per-run state table.
    """
    side = F.expr(
        f"""CASE WHEN home_change > 0 AND visitor_change = 0 THEN '{HOME}'
                           WHEN visitor_change > 0 AND home_change = 0 THEN '{AWAY}' END"""
    )
    running_window = _game_time_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_start = F.expr("""IF(opens, struct(step, current_period,
        total_pts - home_change - visitor_change AS pts_before), NULL)""")

    def side_differs_from(adjacent_side: Column) -> Column:
        return ~F.col("side").eqNullSafe(adjacent_side.over(_game_time_window()))

    return (
        compute_score_changes(scores)
        .withColumn("side", side)
        .withColumns(
            {
                "opens": side_differs_from(F.lag("side")),
                "closes": side_differs_from(F.lead("side")),
            }
        )
        .filter("side IS NOT NULL AND (opens OR closes)")
        .withColumn("opening", F.last(run_start, ignorenulls=True).over(running_window))
        .filter("closes")
        .selectExpr(
            "game_id",
            "opening.step AS first_step",
            "step AS last_step",
            "side",
            "int(total_pts - opening.pts_before) AS points",
            "opening.current_period AS start_period",
        )
        .filter(F.col("points") >= min_points)
    )


def scoring_runs(spark: SparkSession, folder: str, min_points: int = 8) -> DataFrame:
    """Report unanswered scoring runs, including those that span periods."""
    return find_unanswered_runs(entities.scores(Feeds(spark, folder)), min_points)


def compute_line_score(scores: DataFrame) -> DataFrame:
    """Compute each side's points and end-of-period total for every period with a score."""
    return (
        compute_score_changes(scores)
        .groupBy("game_id", "current_period")
        .agg(
            F.sum("home_change").cast("int").alias("home_points"),
            F.sum("visitor_change").cast("int").alias("visitor_points"),
            F.max_by("htm_pts", "step").alias("home_total"),
            F.max_by("vtm_pts", "step").alias("visitor_total"),
        )
    )


def period_line_score(spark: SparkSession, folder: str) -> DataFrame:
    """Report points per quarter and overtime period for every game."""
    return compute_line_score(entities.scores(Feeds(spark, folder)))


def join_prior_lead(lookup_times: DataFrame, scores: DataFrame) -> DataFrame:
    """Add the ``lead`` strictly before each (``game_id``, ``current_period``, ``clock``).

    This as-of join uses a union and a window instead of a range join. Lookup rows have null
    points, so they sort before scores at the same clock. Games without a timeline are dropped.
    """
    running_window = _game_time_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = _game_time_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_lead = F.coalesce(
        F.last("lead", ignorenulls=True).over(running_window), F.lit(0)
    )
    return (
        _with_sort_columns(union_by_name([build_timeline(scores), lookup_times]))
        .withColumns({"scores": F.count("lead").over(full_window), "lead": latest_lead})
        .filter("htm_pts IS NULL AND scores > 0")
        .select(*lookup_times.columns, "lead")
    )


def summarise_clutch_shots(shots: DataFrame, scores: DataFrame) -> DataFrame:
    """Aggregate each player's close-game shots in the last five minutes of period 4 or overtime."""
    time_key = ["game_id", "current_period", "clock"]
    # Negative clocks are equivalent, so clamping them to -1 limits a period to about 300 distinct
    # clock values, regardless of the number of shots.
    clock = F.col("minutes_remaining").cast("bigint") * 60 + F.col("seconds_remaining")
    late_shots = (
        shots.filter(
            (F.col("current_period") >= REGULAR_PERIODS) & (clock <= CLUTCH_SECONDS)
        )
        .withColumn("clock", F.greatest(clock, F.lit(-1)).cast("int"))
        .select(*time_key, "player_id", "shot_made")
    )
    late_shots = materialize(late_shots, "late-shots")
    leads = join_prior_lead(late_shots.select(*time_key).distinct(), scores)
    return (
        filter_by_parent_keys(
            late_shots, leads.filter(F.abs("lead") <= CLUTCH_MARGIN), time_key
        )
        .groupBy("player_id")
        .agg(F.count("*").alias("attempts"), F.expr("count_if(shot_made = 1) AS made"))
        .withColumn("fg_pct", F.expr("made / attempts"))
    )


def clutch_shooting(spark: SparkSession, folder: str) -> DataFrame:
    """Report each player's shooting late in close games, using the score just before each shot."""
    feeds = Feeds(spark, folder)
    return summarise_clutch_shots(entities.shots(feeds), entities.scores(feeds))


def _with_sort_columns(df: DataFrame) -> DataFrame:
    """Add the sort columns used by :func:`_game_time_window`.

    Ordering by expressions instead would make Spark sort again for each window.
    """
    return df.selectExpr("*", "-clock AS clock_run", "htm_pts + vtm_pts AS total_pts")


def _game_time_window() -> WindowSpec:
    """Return a per-game window ordered by game time, using points to break free throw ties."""
    sort_columns = "current_period", "clock_run", "total_pts", "htm_pts"
    return Window.partitionBy("game_id").orderBy(*sort_columns)
