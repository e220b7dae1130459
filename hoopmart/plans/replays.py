"""Replay an archived season through the daily load into a new warehouse.

A replay shows how the load handles a set of feeds before it runs against production tables:
which data arrives on time or late, that reruns are idempotent, that independently scheduled steps
catch up, and that an interrupted load can resume. When a replay has a ``cutoff``, run 1 reads the
data that landed before it and run 2 reads all data.
"""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hoopmart.operators.joins import (
    count_rows_per_key,
    filter_by_parent_keys,
    union_by_name,
)
from hoopmart.plans.daily import STEPS, DailyLoad, load_dimensions
from hoopmart.plans.entities import LOCATION_KEY
from hoopmart.plans.incremental import IncrementalLoad, flatten_feeds
from hoopmart.season import MID_SEASON, SEASON, Season
from hoopmart.sources.feeds import Feeds
from hoopmart.warehouse import star
from hoopmart.warehouse.store import Warehouse
from hoopmart.warehouse.table import Table


class _SimulatedCrash(Exception):
    """Raised between two writes to simulate a crash during a load."""


def daily_new_games(
    spark: SparkSession, folder: str, cutoff: date = MID_SEASON
) -> DataFrame:
    """Return the games after two runs; a game is deferred until both teams' rows have arrived."""
    return _read_after_two_runs(Feeds(spark, folder), cutoff, star.GAMES)


def daily_team_stats(
    spark: SparkSession, folder: str, cutoff: date = MID_SEASON
) -> DataFrame:
    """Return the team stats after two runs, with their originally delivered values."""
    return _read_after_two_runs(Feeds(spark, folder), cutoff, star.TEAM_STATS)


def daily_box_scores(
    spark: SparkSession, folder: str, cutoff: date = MID_SEASON
) -> DataFrame:
    """Return the box scores after two runs: one row per stored game and active player."""
    return _read_after_two_runs(Feeds(spark, folder), cutoff, star.BOX_SCORES)


def daily_injury_report(
    spark: SparkSession, folder: str, cutoff: date = MID_SEASON
) -> DataFrame:
    """Return the injury report after two runs, with the same keys as the box scores."""
    return _read_after_two_runs(Feeds(spark, folder), cutoff, star.INJURY_REPORT)


def daily_game_players(
    spark: SparkSession, folder: str, cutoff: date = MID_SEASON
) -> DataFrame:
    """Return the bridge table after two runs; run 2 can add players to a game from run 1."""
    return _read_after_two_runs(Feeds(spark, folder), cutoff, star.GAME_PLAYERS)


def daily_score_timeline(
    spark: SparkSession, folder: str, cutoff: date = MID_SEASON
) -> DataFrame:
    """Return the score timeline after two runs."""
    return _read_after_two_runs(Feeds(spark, folder), cutoff, star.SCORE_TIMELINE)


def daily_shot_events(
    spark: SparkSession, folder: str, cutoff: date = MID_SEASON
) -> DataFrame:
    """Return the shot events of active players after two runs."""
    return _read_after_two_runs(Feeds(spark, folder), cutoff, star.SHOT_EVENTS)


def daily_shot_descriptions(
    spark: SparkSession, folder: str, cutoff: date = MID_SEASON
) -> DataFrame:
    """Return the court locations after two runs, each with its first description."""
    return _read_after_two_runs(Feeds(spark, folder), cutoff, star.SHOT_DESCRIPTIONS)


def daily_run(
    spark: SparkSession, folder: str, cutoff: date = MID_SEASON, season: Season = SEASON
) -> DataFrame:
    """Run the full load three times and count the rows added per table. Run 3 repeats run 2."""
    feeds = Feeds(spark, folder)
    return count_rows_added_per_run(
        replay(feeds, [feeds.landed(before=cutoff), feeds, feeds], season), runs=3
    )


def daily_lookback_run(
    spark: SparkSession, folder: str, cutoff: date = MID_SEASON
) -> DataFrame:
    """Run an initial load, then an incremental load of newly landed data, and count the rows added.

    This is how a large warehouse is kept current. Run 2 looks back only as far as the rows that
    run 1 left pending, and adds the same keys as the full scan in run 2 of :func:`daily_run`.
    """
    feeds = Feeds(spark, folder)
    warehouse = Warehouse(spark)
    load_dimensions(feeds, warehouse)
    for run, run_feeds in enumerate(
        [feeds.landed(before=cutoff), feeds.landed(since=cutoff)], 1
    ):
        IncrementalLoad(feeds, warehouse, load_run=run).take(flatten_feeds(run_feeds))
    return count_rows_added_per_run(warehouse, runs=2)


def single_step_runs(spark: SparkSession, folder: str, ticks: int = 4) -> DataFrame:
    """Run each step as a separate job in reverse (worst-case) order; count rows added per tick."""
    feeds = Feeds(spark, folder)
    warehouse = Warehouse(spark)
    load_dimensions(feeds, warehouse)
    for tick in range(1, ticks + 1):
        for step in reversed(STEPS):
            DailyLoad(feeds, warehouse, load_run=tick).run([step])
    return count_rows_added_per_run(warehouse, ticks).selectExpr(
        "table_name", "load_run AS tick", "rows_added"
    )


def daily_run_restart(
    spark: SparkSession, folder: str, season: Season = SEASON
) -> DataFrame:
    """Simulate two mid-step crashes, complete the load, and count the stored rows per game."""
    feeds = Feeds(spark, folder)
    warehouse = Warehouse(spark)
    load_dimensions(feeds, warehouse)
    for last_table in (star.BOX_SCORES, star.SHOT_EVENTS):
        with suppress(_SimulatedCrash):
            DailyLoad(
                feeds,
                warehouse,
                season,
                after_write=partial(_simulate_crash_after, last_table),
            ).run()
    DailyLoad(feeds, warehouse, season).run()
    return count_rows_by_game(warehouse)


def replay(
    feeds: Feeds,
    feeds_per_run: Sequence[Feeds],
    season: Season = SEASON,
    tables: Sequence[Table] = star.TABLES,
) -> Warehouse:
    """Create a warehouse with all teams and players, then run one daily load per set of feeds."""
    warehouse = Warehouse(feeds.spark)
    load_dimensions(feeds, warehouse, tables)
    for run, run_feeds in enumerate(feeds_per_run, 1):
        DailyLoad(run_feeds, warehouse, season, tables=tables, load_run=run).run()
    return warehouse


def count_rows_added_per_run(warehouse: Warehouse, runs: int) -> DataFrame:
    """Count the added and cumulative rows stored in each daily table for runs 1 to ``runs``."""
    count_exprs = ", ".join(
        f"{run}, count_if(load_run = {run}), count_if(load_run <= {run})"
        for run in range(1, runs + 1)
    )
    unpivot_expr = f"stack({runs}, {count_exprs}) AS (load_run, rows_added, rows_total)"
    return union_by_name(
        warehouse.read(table, with_run=True).selectExpr(
            f"'{table.name}' AS table_name", unpivot_expr
        )
        for table in star.DAILY_TABLES
    )


def count_rows_by_game(warehouse: Warehouse) -> DataFrame:
    """Count each stored game's rows in every fact table, and its shots that have a description."""
    facts = {name: warehouse.read(table) for name, table in star.FACT_COUNTS.items()}
    locations = warehouse.read(star.SHOT_DESCRIPTIONS)
    facts["described_shots"] = filter_by_parent_keys(
        facts["shot_rows"], locations, LOCATION_KEY
    )
    counts = count_rows_per_key(
        {"game": warehouse.read(star.GAMES), **facts}, "game_id"
    )
    return counts.filter("game > 0").drop("game")


def _read_after_two_runs(feeds: Feeds, cutoff: date, table: Table) -> DataFrame:
    warehouse = replay(feeds, [feeds.landed(before=cutoff), feeds], tables=[table])
    return warehouse.read(table, with_run=True)


def _simulate_crash_after(last_table: Table, written: Table, rows_added: int) -> None:
    if written is last_table:
        raise _SimulatedCrash(f"stopped after adding {rows_added} rows to {written}")
