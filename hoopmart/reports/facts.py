"""Data sources for reports: the raw feeds or a stored star schema.

The feeds contain every game and player, and must be parsed in full. The star schema contains the
season's games and active players with revisions applied, and a filter on one game skips nearly
all of its data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hoopmart.plans import entities
from hoopmart.plans.entities import LINE_KEY, LOCATION_KEY
from hoopmart.sources.feeds import Feeds
from hoopmart.warehouse import star
from hoopmart.warehouse.store import Warehouse


@dataclass(frozen=True)
class FeedFacts:
    feeds: Feeds

    def teams(self) -> DataFrame:
        return entities.teams(self.feeds)

    def players(self) -> DataFrame:
        return entities.players(self.feeds)

    def results(self) -> DataFrame:
        """Return each game's date with the home and visiting team IDs and points."""
        sides = entities.aggregate_game_rows(
            entities.game_rows(self.feeds), "pts"
        ).selectExpr(
            "game_id",
            "home.team_id AS home_team_id",
            "home.pts AS home_pts",
            "away.team_id AS visiting_team_id",
            "away.pts AS visiting_pts",
        )
        return sides.join(entities.game_dates(self.feeds), "game_id")

    def lines(self, *columns: str) -> DataFrame:
        return entities.read_box_score_lines(self.feeds, *columns)

    def scores(self) -> DataFrame:
        return entities.scores(self.feeds)

    def shots(self) -> DataFrame:
        return entities.shots(self.feeds)

    def locations(self, attributes: Sequence[str]) -> DataFrame:
        return entities.descriptions(entities.shot_rows(self.feeds), attributes)


@dataclass(frozen=True)
class StarFacts:
    warehouse: Warehouse

    def teams(self) -> DataFrame:
        return self.warehouse.read(star.TEAMS)

    def players(self) -> DataFrame:
        return self.warehouse.read(star.PLAYERS)

    def results(self) -> DataFrame:
        games, stats = map(self.warehouse.read, (star.GAMES, star.TEAM_STATS))
        for side in ("home", "visiting"):
            points = stats.selectExpr(
                "game_id", f"team_id AS {side}_team_id", f"pts AS {side}_pts"
            )
            games = games.join(points, ["game_id", f"{side}_team_id"], "left")
        return games

    def lines(self, *columns: str) -> DataFrame:
        lines = self.warehouse.read(star.BOX_SCORES)
        if set(columns).intersection(star.INJURY_REPORT.values):
            lines = lines.join(
                self.warehouse.read(star.INJURY_REPORT), list(LINE_KEY), "left"
            )
        return lines.select(*LINE_KEY, "homeoraway", *columns)

    def scores(self) -> DataFrame:
        return self.warehouse.read(star.SCORE_TIMELINE)

    def shots(self) -> DataFrame:
        return self.warehouse.read(star.SHOT_EVENTS)

    def locations(self, attributes: Sequence[str]) -> DataFrame:
        return self.warehouse.read(star.SHOT_DESCRIPTIONS).select(
            *LOCATION_KEY, *attributes
        )


def get_fact_source(
    spark: SparkSession, folder: str | None, root: str | None
) -> FeedFacts | StarFacts:
    """Return a source for the star schema at ``root`` if given, else the feeds in ``folder``."""
    return (
        StarFacts(Warehouse(spark, root)) if root else FeedFacts(Feeds(spark, folder))
    )
