"""Publish the dashboard datasets from the stored star schema."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.functions.labels import AWAY, HOME
from hoopmart.plans import entities
from hoopmart.plans.daily import load_star
from hoopmart.reports import game_flow, games, shot_maps
from hoopmart.reports.facts import StarFacts
from hoopmart.season import SEASON, Season
from hoopmart.sources.feeds import Feeds
from hoopmart.sources.schemas import DESCRIPTION_COLUMNS
from hoopmart.warehouse import star
from hoopmart.warehouse.exports import Export
from hoopmart.warehouse.store import Warehouse
from hoopmart.warehouse.table import Table
from hoopmart.workspace import run_concurrently

# Dataset -> {overview column: per-game aggregate expression}.
_OVERVIEW_AGGREGATES = {
    "lead_tracker": {"lead_steps": "count(*)", "final_lead": "max_by(lead, step)"},
    "shot_chart": {
        "charted_shots": "count(*)",
        "charted_threes": "count_if(shot_type = '3PT Shot')",
    },
    "shot_density": {"density_rows": "count(*)"},
    "box_score_sheet": {"sheet_rows": "count(*)"},
    "shooting_percentages": {
        "home_fg_pct": f"max(fg_pct) FILTER (WHERE homeoraway = '{HOME}')",
        "visiting_fg_pct": f"max(fg_pct) FILTER (WHERE homeoraway = '{AWAY}')",
    },
    "player_measures": {
        "top_scorer_id": "min(player_id) FILTER (WHERE measure = 'points' AND game_rank = 1)"
    },
}


def refresh(warehouse: Warehouse, game_ids: Sequence[str] = ()) -> dict[str, Export]:
    """Publish the seven datasets to the ``dashboard`` layer, reading only the star schema.

    If ``game_ids`` is given, only those games' chart data is overwritten. The game picker is
    always fully rebuilt, since a new game shifts the positions of the others.
    """
    facts = StarFacts(warehouse)
    scope = F.col("game_id").isin(*game_ids) if game_ids else None
    datasets = _build_chart_datasets(facts, F.lit(True) if scope is None else scope)
    datasets["game_picker"] = games.build_game_list(facts.results(), facts.teams())

    def publish(name: str, df: DataFrame) -> Export:
        schema = ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
        export = Export(
            warehouse, Table("dashboard", name, "Chart data", schema, ("game_id",))
        )
        export.publish(df, replacing=None if name == "game_picker" else scope)
        return export

    write_tasks = (partial(publish, name, df) for name, df in datasets.items())
    return dict(zip(datasets, run_concurrently(warehouse.spark, *write_tasks)))


def build_overview(warehouse: Warehouse, exports: dict[str, Export]) -> DataFrame:
    """Summarise the published datasets in one row per stored game."""
    labels = exports["game_picker"].read().select("game_id", "label")
    overview = (
        warehouse.read(star.GAMES).select("game_id").join(labels, "game_id", "left")
    )
    for name, aggregates in _OVERVIEW_AGGREGATES.items():
        agg_exprs = (F.expr(expr).alias(column) for column, expr in aggregates.items())
        count_columns = [
            column for column, expr in aggregates.items() if expr.startswith("count")
        ]
        game_metrics = exports[name].read().groupBy("game_id").agg(*agg_exprs)
        overview = overview.join(game_metrics, "game_id", "left").fillna(
            0, count_columns
        )
    return overview


def dashboard_refresh(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    game_ids: Sequence[str] = (),
    season: Season = SEASON,
) -> DataFrame:
    """Publish dashboard data from the star schema at ``root`` and return a per-game overview.

    If ``root`` is not given, a new star schema is first loaded from the feeds.
    """
    warehouse = Warehouse(spark, root)
    if not root:
        load_star(Feeds(spark, folder), warehouse, season)
    return build_overview(warehouse, refresh(warehouse, game_ids))


def _build_chart_datasets(facts: StarFacts, scope: Column) -> dict[str, DataFrame]:
    def read_lines(*columns: str) -> DataFrame:
        return facts.lines(*columns).filter(scope)

    shots = facts.shots().filter(scope)
    players = facts.players()
    locations = facts.locations(DESCRIPTION_COLUMNS)
    enriched_shots = entities.join_location_attributes(
        shots, locations, *DESCRIPTION_COLUMNS
    )
    return {
        "lead_tracker": game_flow.lead_steps(facts.scores().filter(scope)),
        "shot_chart": shot_maps.shot_chart(enriched_shots, players),
        "shot_density": shot_maps.shot_density(shots, shot_maps.DENSITY_CELL_WIDTH),
        "shooting_percentages": games.compute_side_percentages(
            read_lines(*games.SHOOTING_COUNTS)
        ),
        "box_score_sheet": games.box_score_sheet(
            read_lines(*games.SHEET_COLUMNS), players
        ),
        "player_measures": games.rank_players_by_measure(
            read_lines(*games.MEASURE_COLUMNS), players
        ),
    }
