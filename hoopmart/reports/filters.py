"""Dashboard filters. They use key columns, so Spark pushes them down ahead of any shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_by_game_and_players(
    df: DataFrame, game_id: str | None, player_ids: Sequence[str] = ()
) -> DataFrame:
    """Filter rows by ``game_id`` and ``player_ids``, skipping any filter that is not given."""
    if game_id is not None:
        df = df.filter(F.col("game_id") == game_id)
    return df.filter(F.col("player_id").isin(*player_ids)) if player_ids else df
