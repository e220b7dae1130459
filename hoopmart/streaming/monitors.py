"""Streaming monitors for live scores, feed throughput and game readiness."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.functions.parsing import is_score
from hoopmart.operators.deliveries import build_record_bitmaps
from hoopmart.operators.joins import union_by_name
from hoopmart.operators.ranking import first_per_key, drop_null_rows
from hoopmart.sources import live_polls
from hoopmart.sources.feeds import Feeds
from hoopmart.sources.schemas import GAME_ID_COLUMNS
from hoopmart.streaming.job import StreamJob
from hoopmart.warehouse.merging import field_by_field, keep_highest, keep_totals
from hoopmart.warehouse.store import Warehouse
from hoopmart.warehouse.table import Table

WINDOW_DURATION = "10 minutes"

SCOREBOARD = Table(
    "live",
    "scoreboard",
    "Each game's latest score and top scorer",
    """game_id string, period int, home_points bigint, away_points bigint, top_player_id string,
    top_points int, seq bigint""",
    key=("game_id",),
)

_WINDOW_COUNTS_SCHEMA = (
    "deliveries bigint, with_score bigint, unreadable_scores bigint, games bigint"
)

LANDING_WINDOWS = Table(
    "live",
    "landing_windows",
    "What the play-by-play feed delivered in each ten minutes",
    f"window_start timestamp_ntz, {_WINDOW_COUNTS_SCHEMA}",
    key=("window_start",),
)
LANDING_BITMAPS = Table(
    "live",
    "landing_bits",
    "One bit for everything that a landing window has counted: a delivery or a game",
    f"window_start timestamp_ntz, member string, {_WINDOW_COUNTS_SCHEMA}",
    key=("window_start", "member"),
)
READINESS = Table(
    "live",
    "game_readiness",
    "When each feed first had something usable for a game",
    """game_id string, listed_at timestamp_ntz, box_at timestamp_ntz, scores_at timestamp_ntz,
    shots_at timestamp_ntz""",
    key=("game_id",),
)


class LiveScoreboard(StreamJob):
    """Keeps each game's latest valid poll, ordered by period and then by sequence number."""

    name = "live_scoreboard"

    def source(self) -> DataFrame:
        polls_df = live_polls.parse_polls(self.arriving("live_box_polls"))
        # Bitwise NOT makes the highest score sort first and, unlike negation, cannot overflow.
        top_scorer = F.expr(
            """array_min(transform(
            filter(concat(home, away), entry -> entry.player_id IS NOT NULL),
            entry -> struct(~coalesce(entry.pts, 0) AS complement, entry.player_id AS id)))"""
        )
        team_points = {
            f"{side}_points": F.coalesce(live_polls.sum_points(side), F.lit(0))
            for side in live_polls.SIDES
        }
        return polls_df.withColumns({**team_points, "best": top_scorer}).selectExpr(
            *("game_id", "seq", "period", *team_points),
            "best.id AS top_player_id",
            "try_cast(~best.complement AS int) AS top_points",
            "period IS NOT NULL AND array_size(home) > 0 AND array_size(away) > 0 AS usable",
        )

    def store(self, batch_df: DataFrame) -> None:
        order_by = ("period", "seq")
        latest_df = first_per_key(
            batch_df.filter("usable"), ["game_id"], [F.desc(name) for name in order_by]
        )
        self.table(SCOREBOARD).merge(latest_df, keep_highest(*order_by))

    def result(self) -> DataFrame:
        return self.table(SCOREBOARD).read().drop("seq")


class LandingWindows(StreamJob):
    """Computes exact delivery and game counts per window, tracking 64 deliveries per bitmap row."""

    name = "landing_windows"

    def source(self) -> DataFrame:
        window_start = F.window("landed_at", WINDOW_DURATION).start.alias(
            "window_start"
        )
        is_valid_score = is_score(F.col("score")).alias("readable")
        return self.arriving("play_by_play").select(
            window_start, "seq", "game_id", is_valid_score
        )

    def store(self, batch_df: DataFrame) -> None:
        is_valid_score = F.col("readable")
        deliveries_df = build_record_bitmaps(
            batch_df,
            ["window_start"],
            deliveries=F.lit(True),
            with_score=is_valid_score.isNotNull(),
            unreadable_scores=~is_valid_score,
        )
        games_df = batch_df.select("window_start", "game_id").distinct()
        bitmaps_df = union_by_name(
            [
                deliveries_df.selectExpr("*", "'block ' || block AS member"),
                games_df.selectExpr(
                    "window_start", "'game ' || game_id AS member", "1L AS games"
                ),
            ]
        )
        bitmap_table = self.table(LANDING_BITMAPS)
        bitmap_table.merge(
            bitmaps_df.fillna(0), field_by_field(_merge_bitmaps, LANDING_BITMAPS)
        )
        measures = {name: f"bit_count({name})" for name in LANDING_WINDOWS.values}
        keep_totals(self.table(LANDING_WINDOWS), bitmap_table, measures)

    def result(self) -> DataFrame:
        return self.table(LANDING_WINDOWS).read()


class GameReadiness(StreamJob):
    """Monitors four feeds to determine when a game has all the data the dashboard requires."""

    name = "game_readiness"

    def source(self) -> DataFrame:
        has_both_rosters = (
            "array_size(home_team.players) > 0 AND array_size(away_team.players) > 0"
        )
        readiness_checks = {
            "league_games": ("listed_at", F.lit(True)),
            "box_scores": ("box_at", F.expr(has_both_rosters)),
            "play_by_play": ("scores_at", is_score(F.col("score"))),
            "shot_chart": (
                "shots_at",
                F.expr("headers IS NOT NULL AND array_size(data) > 0"),
            ),
        }
        return union_by_name(
            self.arriving(feed).select(
                F.col(GAME_ID_COLUMNS[feed]).alias("game_id"),
                F.when(condition, F.col("landed_at")).alias(timestamp_col),
            )
            for feed, (timestamp_col, condition) in readiness_checks.items()
        )

    def store(self, batch_df: DataFrame) -> None:
        min_timestamps = (F.min(name).alias(name) for name in READINESS.values)
        games_df = (
            drop_null_rows(batch_df, "game_id").groupBy("game_id").agg(*min_timestamps)
        )
        self.table(READINESS).merge(games_df, field_by_field(F.least, READINESS))

    def result(self) -> DataFrame:
        timestamp_cols = READINESS.values
        is_complete = F.expr(
            " AND ".join(f"{name} IS NOT NULL" for name in timestamp_cols)
        )
        readiness_df = self.table(READINESS).read()
        return readiness_df.withColumn(
            "ready_at", F.when(is_complete, F.greatest(*timestamp_cols))
        )


def stream_live_scoreboard(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Ingest the available polls and return each game's latest score and top scorer."""
    return LiveScoreboard(Feeds(spark, folder), Warehouse(spark, root)).catch_up()


def stream_landing_windows(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Ingest the available events and count deliveries, scores and games per ten-minute window."""
    return LandingWindows(Feeds(spark, folder), Warehouse(spark, root)).catch_up()


def stream_game_readiness(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Ingest all four game feeds and return each game's per-feed and overall readiness times."""
    return GameReadiness(Feeds(spark, folder), Warehouse(spark, root)).catch_up()


def _merge_bitmaps(stored: Column, offered: Column) -> Column:
    return stored.bitwiseOR(offered)
