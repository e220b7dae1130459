"""Exports for non-Spark tools: a shot CSV for court plots and a denormalized dashboard extract."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.operators.joins import join_dimension
from hoopmart.plans import entities
from hoopmart.plans.entities import LINE_KEY
from hoopmart.sources.csv_files import read_csv, write_csv
from hoopmart.sources.feeds import Feeds
from hoopmart.sources.schemas import SHOT_FIELDS, fields_to_ddl
from hoopmart.warehouse.exports import Export
from hoopmart.warehouse.store import Warehouse
from hoopmart.warehouse.table import Table
from hoopmart.workspace import new_checkpoint_path

DASHBOARD_SHOTS = Table(
    "extracts",
    "dashboard_shots",
    "Each bridged shot with its shooter's box-score line",
    """game_id string, event_id string, player_id string, game_date date, homeoraway string,
    starter smallint, player_pts smallint, current_period smallint, loc_x int, loc_y int,
    shot_made smallint""",
    key=entities.SHOT_KEY,
)


def shot_csv_extract(
    spark: SparkSession, folder: str, path: str | None = None
) -> DataFrame:
    """Export all shots to a new CSV directory and read them back as a DataFrame."""
    path = path or new_checkpoint_path(spark, "shot-csv")
    shots = entities.shots(Feeds(spark, folder))
    write_csv(shots.select(*(field.name for field in SHOT_FIELDS)), path)
    return read_csv(spark, path, fields_to_ddl(SHOT_FIELDS))


def join_shots_to_lines(shots: DataFrame, bridge_lines: DataFrame) -> DataFrame:
    """Inner-join shots to the shooter's dated box-score line, for game-player pairs in the bridge."""
    columns = ("game_date", "homeoraway", "starter", "pts AS player_pts")
    return join_dimension(shots, bridge_lines.selectExpr(*LINE_KEY, *columns), LINE_KEY)


def dashboard_shot_extract(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    game_dates: Sequence[date] = (),
) -> DataFrame:
    """Publish dashboard shots partitioned by date, overwriting only ``game_dates`` if given."""
    feeds = Feeds(spark, folder)
    extract = Export(Warehouse(spark, root), DASHBOARD_SHOTS, folders_by=["game_date"])
    dates = entities.drop_excluded_games(entities.game_dates(feeds), feeds)
    partition_filter = F.col("game_date").isin(*game_dates) if game_dates else None
    if game_dates:
        dates = dates.filter(partition_filter)
    bridge_lines = join_dimension(
        entities.read_box_score_lines(feeds, "starter", "pts"), dates, ["game_id"]
    )
    extract.publish(
        join_shots_to_lines(entities.shots(feeds), bridge_lines),
        replacing=partition_filter,
    )
    return extract.read()
