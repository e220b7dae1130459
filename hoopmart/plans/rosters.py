"""Track the player index over a season: current teams, team history and validated appends."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.operators.joins import join_dimension, missing_from, union_by_name
from hoopmart.operators.ranking import first_per_key
from hoopmart.operators.sequences import with_running_totals
from hoopmart.plans import entities
from hoopmart.season import MID_SEASON
from hoopmart.sources import records
from hoopmart.sources.feeds import Feeds
from hoopmart.sources.records import ARRIVAL_ORDER
from hoopmart.sources.schemas import ROSTER_FIELDS, fields_to_ddl
from hoopmart.warehouse.merging import MergedTable, action
from hoopmart.warehouse.store import Warehouse
from hoopmart.warehouse.table import Table
from hoopmart.workspace import materialize

CURRENT_PLAYERS = Table(
    "rosters",
    "current_players",
    "Each player as last listed for a known team",
    """player_id string, team_id string, player_first_name string, player_last_name string,
    jersey_number string, position string""",
    key=("player_id",),
)
HISTORY = Table(
    "rosters",
    "history",
    "Each player's stints with a team, or with none",
    """player_id string, stint int, team_id string, valid_from timestamp_ntz,
    valid_to timestamp_ntz, listings bigint""",
    key=("player_id", "stint"),
)
VALIDATED_PLAYERS = Table(
    "rosters",
    "checked_players",
    "Each player's first roster row that passed all rules",
    f"seq bigint, row_position int, {fields_to_ddl(ROSTER_FIELDS)}",
    key=("player_id",),
    required=("team_id",),
)
REJECTED_ROWS = Table(
    "quarantine",
    "roster_rows",
    "Roster rows that broke a rule, as delivered",
    "seq bigint, row_position int, verdict string, "
    + fields_to_ddl(field._replace(type="string") for field in ROSTER_FIELDS),
    key=ARRIVAL_ORDER,
)


def get_latest_listings(feeds: Feeds) -> DataFrame:
    """Return each player's latest roster row for a known team."""
    listings = entities.listings(feeds, entities.teams(feeds))
    return first_per_key(
        listings, ["player_id"], [F.desc(name) for name in ARRIVAL_ORDER]
    )


def merge_players(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Upsert the latest listings into the current players table to apply trades and signings.

    Returns the merged table, with each player's merge action and previous team.
    """
    target = MergedTable(warehouse, CURRENT_PLAYERS)
    attributes = F.struct(*CURRENT_PLAYERS.values)
    before = target.read().select("player_id", attributes.alias("old"))
    target.merge(get_latest_listings(feeds))
    after = target.read().select("player_id", attributes.alias("new"))
    return after.join(before, "player_id", "left").select(
        "player_id", "new.*", action(), F.col("old.team_id").alias("previous_team_id")
    )


def roster_upsert(
    spark: SparkSession, folder: str, root: str | None = None, cutoff: date = MID_SEASON
) -> DataFrame:
    """Seed missing players from listings landed before ``cutoff``, then upsert the later ones."""
    feeds = Feeds(spark, folder)
    warehouse = Warehouse(spark, root)
    warehouse.append_new(
        CURRENT_PLAYERS,
        get_latest_listings(feeds.landed(before=cutoff)),
        known_unique=True,
    )
    return merge_players(feeds.landed(since=cutoff), warehouse)


def compute_stints(roster_rows: DataFrame, teams: DataFrame) -> DataFrame:
    """Group each player's consecutive same-team listings into stints; unknown teams become null."""
    deduplicated = first_per_key(roster_rows, ["player_id", "seq"], ["row_position"])
    known_teams = teams.selectExpr("team_id", "team_id AS known_team")
    listings = join_dimension(
        deduplicated, known_teams, ["team_id"], optional=True
    ).selectExpr("player_id", "seq", "landed_at", "known_team AS team_id")
    stint_starts = (
        with_running_totals(listings, ["player_id"], ["seq"], runs={"stint": "team_id"})
        .groupBy("player_id", "stint", "team_id")
        .agg(
            F.min_by("landed_at", "seq").alias("valid_from"),
            F.count("*").alias("listings"),
        )
    )
    stint_ends = stint_starts.selectExpr(
        "player_id", "stint - 1 AS stint", "valid_from AS valid_to"
    )
    return stint_starts.join(stint_ends, ["player_id", "stint"], "left")


def roster_history(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Store each player's team history (SCD Type 2) to attribute past games to the right team."""
    feeds = Feeds(spark, folder)
    history = MergedTable(Warehouse(spark, root), HISTORY)
    roster_rows = records.roster_rows(feeds.read("player_index"))
    history.merge(
        compute_stints(roster_rows, entities.teams(feeds)), replacing="player_id"
    )
    return history.read()


def validate_and_append(
    raw_rows: DataFrame, teams: DataFrame, warehouse: Warehouse
) -> None:
    """Append the roster rows that satisfy the warehouse's constraints and quarantine the rest.

    A database would reject the whole batch because of one invalid row. Here a rejected row does
    not block any other, including later rows for the same player.
    """
    warehouse.create(VALIDATED_PLAYERS)
    deduplicated = first_per_key(raw_rows, ARRIVAL_ORDER, ["landed_at"])
    known_teams = teams.selectExpr("team_id", "true AS known_team")
    checked_rows = join_dimension(
        deduplicated, known_teams, ["team_id"], optional=True
    ).withColumn("verdict", _first_violated_rule())
    checked_rows = materialize(checked_rows, "judged-roster-rows")

    valid_rows = first_per_key(
        checked_rows.filter("verdict IS NULL"), ["player_id"], ARRIVAL_ORDER
    )
    warehouse.append_new(
        VALIDATED_PLAYERS, records.cast_numeric_fields(valid_rows, ROSTER_FIELDS)
    )
    rejected_rows = missing_from(
        checked_rows, warehouse.read(VALIDATED_PLAYERS), ARRIVAL_ORDER
    )
    warehouse.append_new(
        REJECTED_ROWS, rejected_rows.fillna({"verdict": "duplicate_key"})
    )


def constraint_checked_append(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Validate all roster rows, append the valid ones, and return the outcome for each row."""
    feeds = Feeds(spark, folder)
    warehouse = Warehouse(spark, root)
    raw_rows = records.extract_roster_cells(feeds.read("player_index"))
    validate_and_append(raw_rows, entities.teams(feeds), warehouse)
    appended = warehouse.read(VALIDATED_PLAYERS).withColumn(
        "verdict", F.lit("appended")
    )
    outcomes = (appended, warehouse.read(REJECTED_ROWS))
    return union_by_name(
        df.select(*ARRIVAL_ORDER, "player_id", "verdict") for df in outcomes
    )


def _first_violated_rule() -> Column:
    """Return the first row-level rule that a roster row violates, or null if it passes them all."""
    field_errors = F.array(*(records.cell_problem(field) for field in ROSTER_FIELDS))
    return (
        F.when(F.col("player_id").isNull(), "null_key")
        .when(F.col("team_id").isNull(), "null_team")
        .when(F.col("known_team").isNull(), "unknown_team")
        .when(F.array_contains(field_errors, "too_long"), "too_long")
        .when(F.array_contains(field_errors, "unreadable"), "bad_number")
    )
