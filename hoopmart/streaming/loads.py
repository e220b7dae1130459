"""Streaming versions of the daily load steps. The earliest delivery wins, even if it lands late."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.functions.parsing import is_home, is_visiting
from hoopmart.operators.joins import union_by_name, filter_by_batch_keys
from hoopmart.operators.ranking import first_per_key, drop_null_rows
from hoopmart.plans import entities
from hoopmart.plans.entities import LINE_KEY, LOCATION_KEY, SCORE_KEY, SCORE_ORDER
from hoopmart.season import SEASON, Season
from hoopmart.sources import records
from hoopmart.sources.feeds import Feeds
from hoopmart.sources.records import ARRIVAL_ORDER, ARRIVAL_SCHEMA
from hoopmart.sources.schemas import STAT_COLUMNS, INJURY_COLUMNS
from hoopmart.streaming.job import StreamJob
from hoopmart.warehouse import star
from hoopmart.warehouse.merging import field_by_field, keep_lowest, keep_totals
from hoopmart.warehouse.store import Warehouse
from hoopmart.warehouse.table import Table
from hoopmart.warehouse.waiting import admitted
from hoopmart.workspace import staging


def _live_table(table: Table, order_schema: str = ARRIVAL_SCHEMA) -> Table:
    """Derive a live table from a star table, adding ordering columns to resolve late arrivals."""
    return replace(
        table, layer="live", schema=f"{table.schema}, {order_schema}", references={}
    )


_SIDE_SCHEMA = "struct<seq:bigint,game_date:date,team_id:string,pts:smallint>"

GAME_SIDES = Table(
    "live",
    "game_sides",
    "The first home row and visiting row of each game, as far as they have arrived",
    f"game_id string, home {_SIDE_SCHEMA}, visiting {_SIDE_SCHEMA}",
    key=("game_id",),
)
GAMES = Table(
    "live",
    "games",
    "The games of which both sides have arrived",
    f"{star.GAMES.schema}, home_pts smallint, visiting_pts smallint",
    key=("game_id",),
)
BOX_SCORES = _live_table(star.BOX_SCORES)
INJURY_REPORT = _live_table(star.INJURY_REPORT)
UNLISTED_LINES = Table(
    "live",
    "unlisted_lines",
    "Box-score entries that wait for their player to be listed",
    f"{star.FULL_LINE_SCHEMA}, {ARRIVAL_SCHEMA}",
    key=LINE_KEY,
)
PLAYER_TOTALS = Table(
    "live",
    "player_totals",
    "Each active player's running totals",
    """player_id string, listed_games bigint, played_games bigint, pts bigint, reb bigint,
    assists bigint""",
    key=("player_id",),
)
SCORE_TIMELINE = _live_table(star.SCORE_TIMELINE, "event_num int, seq bigint")
SHOT_EVENTS = _live_table(star.SHOT_EVENTS)
SHOT_DESCRIPTIONS = _live_table(star.SHOT_DESCRIPTIONS)
LOCATION_TOTALS = Table(
    "live",
    "location_totals",
    "The running counts of each court location",
    "loc_x int, loc_y int, shots bigint, made bigint",
    key=LOCATION_KEY,
)


class NewGamesStream(StreamJob):
    """Upserts each game once both team rows have arrived, regardless of the delay between them."""

    name = "new_games"

    def source(self) -> DataFrame:
        games_df = records.game_rows(self.arriving("league_games"))
        return games_df.select(
            "seq",
            "game_id",
            "game_date",
            "team_id",
            "team_abbreviation",
            "matchup",
            "pts",
        )

    def store(self, batch_df: DataFrame) -> None:
        side = F.struct("seq", "game_date", "team_id", "pts")
        matchup = F.col("matchup")
        valid_df = entities.filter_valid_season_rows(
            batch_df, entities.teams(self.feeds), self.season
        )
        batch_sides_df = valid_df.groupBy("game_id").agg(
            F.min(F.when(is_home(matchup), side)).alias("home"),
            F.min(F.when(is_visiting(matchup), side)).alias("visiting"),
        )
        sides_table = self.table(GAME_SIDES)
        with staging(self.feeds.spark) as stage:
            batch_sides_df = stage(batch_sides_df)
            sides_table.merge(batch_sides_df, field_by_field(F.least, GAME_SIDES))
            affected_df = filter_by_batch_keys(
                sides_table.read(), batch_sides_df, GAME_SIDES.key
            )
            self.table(GAMES).merge(self._whole_games(affected_df))

    def result(self) -> DataFrame:
        return self.table(GAMES).read()

    @staticmethod
    def _whole_games(sides_df: DataFrame) -> DataFrame:
        return drop_null_rows(sides_df, "home", "visiting").selectExpr(
            "game_id",
            "least(home, visiting).game_date AS game_date",
            "home.team_id AS home_team_id",
            "visiting.team_id AS visiting_team_id",
            "home.pts AS home_pts",
            "visiting.pts AS visiting_pts",
        )


class BoxScoresStream(StreamJob):
    """Upserts active players' box scores, injury reports and totals, and buffers unmatched rows."""

    name = "box_scores"

    def source(self) -> DataFrame:
        entries_df = records.box_entries(
            self.arriving("box_scores"), STAT_COLUMNS + INJURY_COLUMNS
        )
        # Roster pages contain no box scores, but trigger a batch that may release pending rows.
        return union_by_name([entries_df, self.arriving("player_index").select("seq")])

    def store(self, batch_df: DataFrame) -> None:
        active_ids_df = entities.players(self.feeds).select("player_id")
        with (
            staging(self.feeds.spark) as stage,
            admitted(
                batch_df,
                self.table(UNLISTED_LINES),
                ARRIVAL_ORDER,
                [stage(active_ids_df)],
            ) as ready_df,
        ):
            self.merge_each(
                {BOX_SCORES: ready_df, INJURY_REPORT: ready_df},
                keep_lowest(*ARRIVAL_ORDER),
            )
        measures = {"listed_games": "1", "played_games": "int(played = 1)"}
        measures |= {stat: stat for stat in ("pts", "reb", "assists")}
        keep_totals(self.table(PLAYER_TOTALS), self.table(BOX_SCORES), measures)

    def result(self) -> DataFrame:
        return self.table(PLAYER_TOTALS).read()


class ScoreTimelineStream(StreamJob):
    """Keeps the earliest event received for each game and score."""

    name = "score_timeline"

    def source(self) -> DataFrame:
        return entities.timed_scores(self.arriving("play_by_play")).select(
            *SCORE_TIMELINE.columns
        )

    def store(self, batch_df: DataFrame) -> None:
        earliest_df = first_per_key(batch_df, SCORE_KEY, SCORE_ORDER)
        self.table(SCORE_TIMELINE).merge(earliest_df, keep_lowest(*SCORE_ORDER))

    def result(self) -> DataFrame:
        timeline_df = self.table(SCORE_TIMELINE).read()
        return timeline_df.select(
            *SCORE_KEY, "current_period", "time_left", "event_num"
        )


class Shots(StreamJob):
    """Upserts all shots and court locations, and maintains shot counts per location."""

    name = "shots"

    def source(self) -> DataFrame:
        return records.shot_rows(self.arriving("shot_chart")).drop("landed_at")

    def store(self, batch_df: DataFrame) -> None:
        shots_df = entities.deduplicate_shots(batch_df)
        locations_df = entities.descriptions(batch_df)
        self.merge_each(
            {SHOT_EVENTS: shots_df, SHOT_DESCRIPTIONS: locations_df},
            keep_lowest(*ARRIVAL_ORDER),
        )
        measures = {"shots": "1", "made": "int(shot_made = 1)"}
        keep_totals(self.table(LOCATION_TOTALS), self.table(SHOT_EVENTS), measures)

    def result(self) -> DataFrame:
        locations_df = self.table(SHOT_DESCRIPTIONS).read().drop(*ARRIVAL_ORDER)
        counts_df = locations_df.join(
            self.table(LOCATION_TOTALS).read(), list(LOCATION_KEY), "left"
        )
        return counts_df.fillna(0, LOCATION_TOTALS.values)


def stream_new_games(
    spark: SparkSession, folder: str, root: str | None = None, season: Season = SEASON
) -> DataFrame:
    """Ingest the available game rows and return the stored games."""
    return NewGamesStream(
        Feeds(spark, folder), Warehouse(spark, root), season
    ).catch_up()


def stream_box_scores(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Ingest the available box scores and return each active player's totals."""
    return BoxScoresStream(Feeds(spark, folder), Warehouse(spark, root)).catch_up()


def stream_score_timeline(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Ingest the available events and return each game's score timeline."""
    return ScoreTimelineStream(Feeds(spark, folder), Warehouse(spark, root)).catch_up()


def stream_shot_descriptions(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Ingest the available shot documents and return each court location with its shot counts."""
    return Shots(Feeds(spark, folder), Warehouse(spark, root)).catch_up()
