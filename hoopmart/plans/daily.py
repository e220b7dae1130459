"""Daily load: five steps that append missing rows to the star schema.

Steps exchange data only through the stored tables, and missing rows are detected by each table's
own key rather than by game or date. Steps are therefore idempotent and can run independently at
any time, late-arriving games are still loaded, and an interrupted load is resumed by rerunning it.

Each step first compares the keys in its entire feed, restricted to stored games, with the keys in
the target table. It then reads all fields and deduplicates to the first delivery per key only for
the games with missing rows.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hoopmart.operators.joins import (
    filter_by_parent_keys,
    join_dimension,
    measure_dimension,
    missing_from,
    get_keys_for_shuffle_join,
    sized,
)
from hoopmart.plans import entities
from hoopmart.season import SEASON, Season
from hoopmart.sources import records
from hoopmart.sources.feeds import Feeds
from hoopmart.sources.schemas import STAT_COLUMNS, INJURY_COLUMNS
from hoopmart.warehouse import star
from hoopmart.warehouse.store import Warehouse
from hoopmart.warehouse.table import Table
from hoopmart.workspace import run_concurrently

log = logging.getLogger(__name__)

# Steps in execution order, mapped to their target tables.
STEPS = {
    "games": (star.GAMES, star.TEAM_STATS),
    "box_scores": (star.BOX_SCORES, star.INJURY_REPORT),
    "bridge": (star.GAME_PLAYERS,),
    "score_timeline": (star.SCORE_TIMELINE,),
    "shots": (star.SHOT_EVENTS, star.SHOT_DESCRIPTIONS),
}

# A row is deferred to a later run until its parents exist in these tables. Teams are validated by
# abbreviation instead. Games are joined last so that a shuffle join leaves each game in one file.
_PARENT_TABLES = (star.PLAYERS, star.GAMES)


def resolve_table_dependencies(tables: Iterable[Table]) -> set[Table]:
    """Return the given tables together with the tables they depend on."""
    required = {star.GAMES, *tables}
    if star.GAME_PLAYERS in required:
        required.add(star.BOX_SCORES)
    return required.union(*(table.references.values() for table in required))


def load_dimensions(
    feeds: Feeds, warehouse: Warehouse, tables: Iterable[Table] = star.TABLES
) -> dict[str, int]:
    """Append new teams and, if ``tables`` depend on them, new players. Neither changes daily."""
    rows_added = {"teams": warehouse.append_new(star.TEAMS, entities.teams(feeds))}
    if star.PLAYERS in resolve_table_dependencies(tables):
        players = entities.players(feeds, warehouse.read(star.TEAMS))
        rows_added["players"] = warehouse.append_new(
            star.PLAYERS, players, known_unique=True
        )
    return rows_added


@dataclass(frozen=True)
class _GameIds:
    """A set of game IDs and whether it is small enough to broadcast."""

    ids: DataFrame
    few: bool

    @cached_property
    def empty(self) -> bool:
        return self.ids.isEmpty()

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to these games, unless that would require a shuffle."""
        if self.empty:
            return df.limit(0)
        return filter_by_parent_keys(df, self.ids, ["game_id"]) if self.few else df


class DailyLoad:
    """One run of the daily load. :meth:`run` runs all steps; each ``load_`` method runs one.

    A run must read the full feed history, because it does not persist rows whose game or player is
    missing. Use :mod:`hoopmart.plans.incremental` to read only new deliveries.

    Only ``tables`` and their dependencies are loaded. New rows are tagged with ``load_run``, which
    defaults to the highest stored value plus one. A step writes its two tables concurrently, unless
    an ``after_write`` callback has to run between them. Exceptions propagate and abort the run.
    """

    def __init__(
        self,
        feeds: Feeds,
        warehouse: Warehouse,
        season: Season = SEASON,
        *,
        tables: Iterable[Table] = star.DAILY_TABLES,
        load_run: int | None = None,
        after_write: Callable[[Table, int], None] | None = None,
    ) -> None:
        if feeds.since:
            raise ValueError(
                "a daily load of recent deliveries alone would lose earlier rows"
            )
        self.feeds = feeds
        self.warehouse = warehouse
        self.season = season
        self.tables = resolve_table_dependencies(tables)
        self.load_run = load_run or warehouse.last_run(*star.DAILY_TABLES) + 1
        self.after_write = after_write
        self.rows_added: dict[str, int] = {}
        self.skipped_documents = 0

    def run(self, steps: Sequence[str] = tuple(STEPS)) -> dict[str, int]:
        """Run the named steps in the given order and return the number of rows added per table."""
        if unknown := set(steps).difference(STEPS):
            raise ValueError(
                f"unknown steps {sorted(unknown)}; the steps are {list(STEPS)}"
            )
        targets = {step: self.tables.intersection(STEPS[step]) for step in steps}
        self.warehouse.create(*set().union(*targets.values()))
        for step, tables in targets.items():
            if tables:
                getattr(self, f"load_{step}")()
        return self.rows_added

    def load_games(self) -> None:
        """Load games that have both a home and an away row, then their team statistics."""
        teams = self.warehouse.read(star.TEAMS)
        valid_rows = entities.filter_valid_season_rows(
            entities.game_rows(self.feeds), teams, self.season
        )
        self._store({star.GAMES: entities.games(valid_rows)})
        self._store({star.TEAM_STATS: entities.team_rows(valid_rows)})

    def load_box_scores(self) -> None:
        """Load box-score lines and did-not-play reasons for active players in stored games.

        The two writes read different document fields, so little data is scanned twice.
        """
        games_by_table = self._unfinished_games(
            entities.read_box_score_entries(self.feeds), "box_scores"
        )
        fields = {star.BOX_SCORES: STAT_COLUMNS, star.INJURY_REPORT: INJURY_COLUMNS}
        entries = {
            t: games_by_table[t].narrow(
                entities.read_box_score_entries(self.feeds, *fields[t])
            )
            for t in fields
        }
        self._store(
            {table: entities.deduplicate_lines(df) for table, df in entries.items()},
            games_by_table,
        )

    def load_bridge(self) -> None:
        """Load the game-player bridge table from stored box scores, skipping excluded games."""
        lines = self.warehouse.read(star.BOX_SCORES)
        games = entities.drop_excluded_games(
            self.warehouse.read(star.GAMES), self.feeds
        )
        self._store(
            {star.GAME_PLAYERS: filter_by_parent_keys(lines, games, ["game_id"])},
            awaited=(),
        )

    def load_score_timeline(self) -> None:
        """Load the time at which each score in a stored game was first reached."""
        events = entities.timed_scores(self.feeds.read("play_by_play"))
        games_by_table = self._unfinished_games(events, "score_timeline")
        scores = entities.deduplicate_scores(
            games_by_table[star.SCORE_TIMELINE].narrow(events)
        )
        self._store({star.SCORE_TIMELINE: scores}, games_by_table)

    def load_shots(self) -> None:
        """Load shots by active players in stored games, and any new court locations."""
        documents = self.feeds.read("shot_chart")
        games_by_table = self._unfinished_games(records.shot_rows(documents), "shots")
        skipped_count = F.count_if(records.is_failed_shot_document()).alias("skipped")
        observation = Observation()
        shot_rows = records.shot_rows(documents.observe(observation, skipped_count))
        source_dfs = {
            star.SHOT_EVENTS: entities.deduplicate_shots(
                games_by_table[star.SHOT_EVENTS].narrow(shot_rows)
            )
        }
        if star.SHOT_DESCRIPTIONS in self.tables:
            location_games = games_by_table[star.SHOT_DESCRIPTIONS]
            location_rows = location_games.narrow(records.shot_rows(documents))
            location_rows = (
                location_rows
                if location_games.empty
                else self._at_new_locations(location_rows)
            )
            source_dfs[star.SHOT_DESCRIPTIONS] = entities.get_descriptions_for_games(
                location_rows, location_games.ids
            )
        self._store(source_dfs, games_by_table)
        if star.SHOT_EVENTS in self.tables:
            # Spark may optimize away the observed scan when the write is empty.
            metrics = (
                observation.get
                if self.rows_added["shot_events"]
                else documents.agg(skipped_count).first()
            )
            self.skipped_documents = metrics["skipped"]
            log.info(
                "%d shot documents without headers or data skipped",
                self.skipped_documents,
            )

    def _at_new_locations(self, df: DataFrame) -> DataFrame:
        """Drop shots whose location is already stored, unless that would require a shuffle."""
        table = star.SHOT_DESCRIPTIONS
        if not self.warehouse.last_run(table):
            return df
        stored_keys, can_broadcast = measure_dimension(
            self.warehouse.read(table).select(*table.key), "locations"
        )
        return missing_from(df, stored_keys, table.key) if can_broadcast else df

    def _unfinished_games(self, df: DataFrame, step: str) -> dict[Table, _GameIds]:
        """Map each of the step's tables to the stored games that may have new rows for it.

        An empty table gets all games. Non-empty tables share a single key comparison.
        """
        game_ids = self.warehouse.read(star.GAMES).select("game_id")
        stored_games = _GameIds(*measure_dimension(game_ids, "games"))
        games_by_table = dict.fromkeys(STEPS[step], stored_games)
        if non_empty_tables := [
            t for t in STEPS[step] if t in self.tables and self.warehouse.last_run(t)
        ]:
            ids_to_load = self._lacking(stored_games.narrow(df), non_empty_tables)
            ids_to_load = (
                ids_to_load
                if stored_games.few
                else filter_by_parent_keys(ids_to_load, stored_games.ids, ["game_id"])
            )
            games_by_table |= dict.fromkeys(
                non_empty_tables, _GameIds(*measure_dimension(ids_to_load, "games"))
            )
        return games_by_table

    def _lacking(self, df: DataFrame, tables: Sequence[Table]) -> DataFrame:
        """Return IDs of games with keys missing from any table, ignoring unknown players' keys."""
        for table in reversed(tables):
            stored_keys = self.warehouse.read(table).select(
                *table.key, F.lit(True).alias("stored")
            )
            stored_keys = (
                get_keys_for_shuffle_join(stored_keys)
                if "game_id" in table.key
                else sized(stored_keys, "locations")
            )
            df = df.withColumns({c: F.col(c).cast(table.types[c]) for c in table.key})
            is_missing = " AND ".join(
                ["stored IS NULL", *(f"{c} IS NOT NULL" for c in table.key)]
            )
            df = join_dimension(df, stored_keys, table.key, optional=True)
            df = df.withColumn(table.name, F.expr(is_missing)).drop("stored")
        df = df.filter(" OR ".join(table.name for table in tables))
        if "player_id" in df.columns:
            players = self.warehouse.read(star.PLAYERS).selectExpr(
                "player_id", "true AS active"
            )
            non_player_tables = (
                table.name for table in tables if "player_id" not in table.key
            )
            df = join_dimension(df, players, ["player_id"], optional=True)
            df = df.filter(" OR ".join(["active", *non_player_tables]))
        return df.select("game_id").distinct()

    def _store(
        self,
        source_dfs: Mapping[Table, DataFrame],
        games_by_table: Mapping[Table, _GameIds] | None = None,
        awaited: Sequence[Table] = _PARENT_TABLES,
    ) -> None:
        """Append new rows to each table, limiting the key lookup to ``games_by_table`` if given."""

        def append(table: Table) -> None:
            self.rows_added[table.name] = self.warehouse.append_new(
                table,
                source_dfs[table],
                within=[
                    parent for parent in awaited if parent in table.references.values()
                ],
                load_run=self.load_run,
                known_unique=True,
                narrow=(
                    games_by_table[table].narrow
                    if games_by_table and "game_id" in table.key
                    else None
                ),
            )

        targets = [table for table in source_dfs if table in self.tables]
        if not self.after_write:
            run_concurrently(
                self.feeds.spark, *(partial(append, table) for table in targets)
            )
            return
        for table in targets:
            append(table)
            self.after_write(table, self.rows_added[table.name])


def load_star(
    feeds: Feeds,
    warehouse: Warehouse,
    season: Season = SEASON,
    tables: Sequence[Table] = star.TABLES,
) -> dict[str, int]:
    """Update all or part of the star schema: load the dimensions, then run the daily load."""
    dimension_counts = load_dimensions(feeds, warehouse, tables)
    return dimension_counts | DailyLoad(feeds, warehouse, season, tables=tables).run()
