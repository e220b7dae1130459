"""Views that add derived columns to the normalised tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.functions import stats
from hoopmart.warehouse import normalised
from hoopmart.warehouse.store import Warehouse

PLAYER_PERCENTAGES = ("fg_pct", "fg2_pct", "fg3_pct", "ft_pct")
TEAM_PERCENTAGES = ("fg_pct", "fg3_pct", "ft_pct")


def derive_box_score_columns(box_scores_df: DataFrame) -> DataFrame:
    """Add shooting percentages, total rebounds and points to raw box scores."""
    points = stats.player_points(F.col("fg3m"), F.col("fg2m"), F.col("ftm"))
    return box_scores_df.withColumns(
        {**_shooting_and_rebound_columns(PLAYER_PERCENTAGES), "pts": points}
    )


def derive_team_stat_columns(team_stats_df: DataFrame) -> DataFrame:
    """Add shooting percentages, total rebounds and points to raw team stats.

    ``pts_as_written`` reproduces the incorrect value from legacy reports, for comparison.
    """
    shots_made = F.col("fgm"), F.col("fg3m"), F.col("ftm")
    points = {
        "pts": stats.team_points(*shots_made),
        "pts_as_written": stats.legacy_team_points(*shots_made),
    }
    return team_stats_df.withColumns(
        {**_shooting_and_rebound_columns(TEAM_PERCENTAGES), **points}
    )


def box_scores_view(warehouse: Warehouse) -> DataFrame:
    """Return box scores with derived columns and register the ``box_scores_derived`` temp view."""
    view_df = derive_box_score_columns(warehouse.read(normalised.BOX_SCORES))
    view_df.createOrReplaceTempView("box_scores_derived")
    return view_df


def team_stats_view(warehouse: Warehouse) -> DataFrame:
    """Return team stats with derived columns and register the ``team_stats_derived`` temp view."""
    view_df = derive_team_stat_columns(warehouse.read(normalised.TEAM_STATS))
    view_df.createOrReplaceTempView("team_stats_derived")
    return view_df


def percentages(pct_cols: tuple[str, ...]) -> dict[str, Column]:
    """Build shooting percentage expressions, e.g. ``fg3_pct`` from ``fg3m`` and ``fg3a``."""
    return {
        name: stats.shooting_pct(
            F.col(name.replace("_pct", "m")), F.col(name.replace("_pct", "a"))
        )
        for name in pct_cols
    }


def _shooting_and_rebound_columns(pct_cols: tuple[str, ...]) -> dict[str, Column]:
    return {
        **percentages(pct_cols),
        "reb": stats.rebounds(F.col("oreb"), F.col("dreb")),
    }
