"""Ingest raw JSON: landed feed files and unparsed responses from the live box-score service."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.operators.deliveries import deduplicate_records
from hoopmart.operators.joins import union_by_name
from hoopmart.operators.ranking import first_per_key
from hoopmart.sources import live_polls, records
from hoopmart.sources.feeds import Feeds
from hoopmart.sources.records import ARRIVAL_ORDER
from hoopmart.sources.schemas import (
    ENTRY_FIELDS,
    FEED_SCHEMAS,
    STAT_COLUMNS,
    INJURY_COLUMNS,
    ROSTER_FIELDS,
    SHOT_FIELDS,
    STATISTICS_FIELDS,
    fields_to_ddl,
)
from hoopmart.warehouse.store import Warehouse
from hoopmart.warehouse.table import Table
from hoopmart.workspace import materialize, run_concurrently, staging

# The six feeds, mapped to the entity ID column of their records.
RECORD_ID_COLUMNS = {
    "teams": "id",
    "player_index": "player_id",
    "league_games": "game_id",
    "box_scores": "player_id",
    "play_by_play": "game_id",
    "shot_chart": "game_id",
}

# Nested-document feeds, mapped to their record schema and flattening function.
_DOCUMENT_FEEDS = {
    "player_index": (fields_to_ddl(ROSTER_FIELDS), records.roster_rows),
    "box_scores": (
        f"""game_id string, player_id string, homeoraway string,
        {fields_to_ddl(ENTRY_FIELDS + STATISTICS_FIELDS)}""",
        partial(records.box_entries, columns=STAT_COLUMNS + INJURY_COLUMNS),
    ),
    "shot_chart": (fields_to_ddl(SHOT_FIELDS), records.shot_rows),
}

LIVE_PLAYERS = Table(
    "flat",
    "live_box_polls",
    "Each player entry of each live poll",
    """seq bigint, row_position int, game_id string, period int, homeoraway string,
    player_id string, played int, pts bigint, fgm int, fga int""",
    key=ARRIVAL_ORDER,
)
QUARANTINED_POLLS = Table(
    "quarantine",
    "live_box_polls",
    "Live polls whose answer could not be read",
    "seq bigint, game_id string, reason string",
    key=("seq",),
)


def get_flat_table(feed: str) -> Table:
    """Return a feed's flat table definition. An empty delivery is one row at position 0."""
    schema = FEED_SCHEMAS[feed]
    if feed in _DOCUMENT_FEEDS:
        record_schema, _ = _DOCUMENT_FEEDS[feed]
        schema = f"seq bigint, landed_at timestamp_ntz, {record_schema}"
    key = ("id",) if feed == "teams" else ARRIVAL_ORDER
    return Table(
        "flat", feed, f"The records of {feed}", f"row_position int, {schema}", key
    )


def ingest_feed(feeds: Feeds, warehouse: Warehouse, feed: str) -> int:
    """Append deduplicated records from the feed's new deliveries to its flat table."""
    deliveries = feeds.read(feed)
    table = get_flat_table(feed)
    if feed in _DOCUMENT_FEEDS:
        _, flatten = _DOCUMENT_FEEDS[feed]
        df = flatten(deliveries, keep_empty=True)
    else:
        df = deliveries.withColumn("row_position", F.lit(1))
    if "seq" not in deliveries.columns:
        return warehouse.append_new(table, df)
    with staging(feeds.spark) as stage:
        return warehouse.append_new(
            table, deduplicate_records(stage(df)), known_unique=True
        )


def ingest(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Ingest all six feeds and return summary counts for each resulting flat table."""
    tasks = (partial(ingest_feed, feeds, warehouse, feed) for feed in RECORD_ID_COLUMNS)
    run_concurrently(feeds.spark, *tasks)
    return union_by_name(
        warehouse.read(get_flat_table(feed)).selectExpr(
            f"'{feed}' AS feed",
            "count_if(row_position <= 1) AS deliveries",
            "count_if(row_position = 0) AS empty_deliveries",
            "count_if(row_position > 0) AS records",
            f"count_if(row_position > 0 AND {id_column} IS NULL) AS records_without_id",
            f"count(DISTINCT {id_column}) AS distinct_ids",
        )
        for feed, id_column in RECORD_ID_COLUMNS.items()
    )


def ingest_live_box_json(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load live-poll player entries, quarantine invalid responses and summarize each poll."""
    warehouse = Warehouse(spark, root)
    parsed_polls = live_polls.parse_polls(Feeds(spark, folder).read("live_box_polls"))
    polls = materialize(first_per_key(parsed_polls, ["seq"], ["seq"]), "polls")
    status = F.col("status")
    invalid_polls = polls.filter(status.isin(*live_polls.ERROR_STATUSES)).withColumn(
        "reason", status
    )
    append = partial(warehouse.append_new, known_unique=True)
    run_concurrently(
        spark,
        partial(append, LIVE_PLAYERS, live_polls.explode_player_entries(polls)),
        partial(append, QUARANTINED_POLLS, invalid_polls),
    )
    return polls.select(
        "seq",
        "game_id",
        "status",
        "period",
        *(F.array_size(side).alias(f"{side}_players") for side in live_polls.SIDES),
        *(
            live_polls.sum_points(side).alias(f"{side}_points")
            for side in live_polls.SIDES
        ),
    )
