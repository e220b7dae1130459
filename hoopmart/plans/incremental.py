"""Load the star schema incrementally from new deliveries, yielding the same keys as a full load.

The daily load rereads the full feed history, so early-arriving rows are retried automatically.
Here each delivery is read only once. A row whose team, game or player is not stored yet is buffered
in a pending table in the ``waiting`` layer, with no expiry, until its parents are loaded.
"""

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.operators.deliveries import get_distinct_variants
from hoopmart.operators.joins import join_dimension, union_by_name
from hoopmart.operators.ranking import first_per_key, drop_null_rows
from hoopmart.plans import entities
from hoopmart.plans.entities import (
    LINE_KEY,
    LOCATION_KEY,
    SCORE_KEY,
    SCORE_ORDER,
    SHOT_KEY,
)
from hoopmart.season import SEASON, Season
from hoopmart.sources import records
from hoopmart.sources.feeds import Feeds
from hoopmart.sources.records import ARRIVAL_ORDER, ARRIVAL_SCHEMA
from hoopmart.sources.schemas import (
    STAT_COLUMNS,
    INJURY_COLUMNS,
    ROSTER_FIELDS,
    fields_to_ddl,
)
from hoopmart.warehouse import star
from hoopmart.warehouse.merging import MergedTable
from hoopmart.warehouse.store import Warehouse
from hoopmart.warehouse.table import Table
from hoopmart.warehouse.waiting import admitted
from hoopmart.workspace import run_concurrently, staging

_table = partial(Table, "waiting")

PENDING_LISTINGS = _table(
    "listings",
    "Roster rows for a team that is not listed",
    f"{fields_to_ddl(ROSTER_FIELDS)}, {ARRIVAL_SCHEMA}",
    key=("player_id", "team_id"),
)
PENDING_GAME_ROWS = _table(
    "game_rows",
    "Game rows that lack the other side, a known abbreviation or a date in the season",
    f"{star.TEAM_STATS.schema}, game_date date, team_abbreviation string, matchup string, seq long",
    key=("game_id", "seq"),
)
PENDING_LINES = _table(
    "lines",
    "Box-score entries of a game or a player that is not stored",
    f"{star.FULL_LINE_SCHEMA}, {ARRIVAL_SCHEMA}",
    key=LINE_KEY,
)
PENDING_SCORES = _table(
    "scores",
    "Scores of a game that is not stored",
    f"{star.SCORE_TIMELINE.schema}, event_num int, seq long",
    key=SCORE_KEY,
)
PENDING_SHOTS = _table(
    "shots",
    "Shots of a game or a player that is not stored",
    f"{star.SHOT_EVENTS.schema}, {ARRIVAL_SCHEMA}",
    key=SHOT_KEY,
)
PENDING_LOCATIONS = _table(
    "locations",
    "How a game that is not stored describes its court locations",
    f"game_id string, {star.SHOT_DESCRIPTIONS.schema}, {ARRIVAL_SCHEMA}",
    key=("game_id", *LOCATION_KEY),
)

# Feeds that receive ongoing deliveries, mapped to the function that flattens them into records.
FEED_FLATTENERS: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "player_index": records.roster_rows,
    "league_games": records.game_rows,
    "box_scores": partial(records.box_entries, columns=STAT_COLUMNS + INJURY_COLUMNS),
    "play_by_play": entities.timed_scores,
    "shot_chart": records.shot_rows,
}


def flatten_feeds(feeds: Feeds) -> dict[str, DataFrame]:
    """Flatten all deliveries visible to ``feeds`` into one batch, keyed by feed name."""
    return {
        feed: flatten(feeds.read(feed)) for feed, flatten in FEED_FLATTENERS.items()
    }


class IncrementalLoad:
    """Load a single batch. Only teams and excluded games are read from ``feeds``.

    Cost scales with the batch size and the number of pending rows. Loading a batch is idempotent.
    """

    def __init__(
        self,
        feeds: Feeds,
        warehouse: Warehouse,
        season: Season = SEASON,
        load_run: int | None = None,
    ) -> None:
        self.feeds = feeds
        self.warehouse = warehouse
        self.season = season
        self.load_run = load_run or warehouse.last_run(*star.TABLES) + 1

    def take(self, batch: Mapping[str, DataFrame]) -> None:
        """Load the records of each feed in ``FEED_FLATTENERS``, parent tables first."""
        self.warehouse.create(*star.TABLES)
        self.warehouse.append_new(
            star.TEAMS, entities.teams(self.feeds), load_run=self.load_run
        )
        run_concurrently(
            self.feeds.spark,
            partial(self._take_players, batch["player_index"]),
            partial(self._take_games, batch["league_games"]),
        )
        run_concurrently(
            self.feeds.spark,
            partial(self._take_lines, batch["box_scores"]),
            partial(self._take_scores, batch["play_by_play"]),
            partial(self._take_shots, batch["shot_chart"]),
        )

    def _take_players(self, df: DataFrame) -> None:
        with self._admitted(
            df, PENDING_LISTINGS, ARRIVAL_ORDER, star.TEAMS
        ) as listings:
            self._append(star.PLAYERS, entities.get_first_listings(listings))

    def _take_games(self, df: DataFrame) -> None:
        pending_table = MergedTable(self.warehouse, PENDING_GAME_ROWS)
        teams = self.warehouse.read(star.TEAMS)
        df = drop_null_rows(df, "team_id", "game_date")
        season_rows = entities.filter_valid_season_rows(
            union_by_name([df, pending_table.read()]), teams, self.season
        )
        self._append(star.GAMES, entities.games(season_rows))

        parent_keys = [entities.get_team_abbreviations(teams), self._keys(star.GAMES)]
        in_season = self.season.covers(F.col("game_date"))
        with admitted(df, pending_table, ["seq"], parent_keys, in_season) as valid_rows:
            self._append(star.TEAM_STATS, entities.team_rows(valid_rows))

    def _take_lines(self, df: DataFrame) -> None:
        with self._admitted(
            df, PENDING_LINES, ARRIVAL_ORDER, star.GAMES, star.PLAYERS
        ) as lines:
            self._append(star.BOX_SCORES, lines, staged=True)
            self._append(star.INJURY_REPORT, lines, staged=True)
            bridge_lines = entities.drop_excluded_games(lines, self.feeds)
            self._append(star.GAME_PLAYERS, bridge_lines, staged=True)

    def _take_scores(self, df: DataFrame) -> None:
        with self._admitted(df, PENDING_SCORES, SCORE_ORDER, star.GAMES) as scores:
            self._append(star.SCORE_TIMELINE, scores, staged=True)

    def _take_shots(self, df: DataFrame) -> None:
        self._take_locations(df)
        with self._admitted(
            df, PENDING_SHOTS, ARRIVAL_ORDER, star.GAMES, star.PLAYERS
        ) as shots:
            self._append(star.SHOT_EVENTS, shots, staged=True)

    def _take_locations(self, df: DataFrame) -> None:
        """Load locations, keeping pending rows per game and deduplicating the rest in the scan."""
        games = self._keys(star.GAMES).withColumn("stored", F.lit(True))
        df = join_dimension(
            drop_null_rows(df, *PENDING_LOCATIONS.key),
            games,
            ["game_id"],
            optional=True,
        )
        df = df.withColumn("game_id", F.expr("IF(stored, NULL, game_id)"))
        with staging(self.feeds.spark) as stage:
            candidates = stage(
                get_distinct_variants(df, ["game_id", *star.SHOT_DESCRIPTIONS.columns])
            )
            with self._admitted(
                candidates, PENDING_LOCATIONS, ARRIVAL_ORDER, star.GAMES
            ) as resolved_rows:
                location_rows = union_by_name(
                    [candidates.filter("game_id IS NULL"), resolved_rows]
                )
                self._append(
                    star.SHOT_DESCRIPTIONS,
                    first_per_key(location_rows, LOCATION_KEY, ARRIVAL_ORDER),
                )

    def _admitted(
        self,
        df: DataFrame,
        pending_table: Table,
        order_by: tuple[str, ...],
        *parents: Table,
    ) -> AbstractContextManager[DataFrame]:
        parent_keys = [self._keys(parent) for parent in parents]
        return admitted(
            df, MergedTable(self.warehouse, pending_table), order_by, parent_keys
        )

    def _keys(self, table: Table) -> DataFrame:
        return self.warehouse.read(table).select(*table.key)

    def _append(self, table: Table, df: DataFrame, staged: bool = False) -> None:
        self.warehouse.append_new(
            table,
            df,
            load_run=self.load_run,
            known_unique=True,
            small_batch=True,
            staged=staged,
        )
