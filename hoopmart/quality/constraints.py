"""Validate raw feeds against warehouse primary key, foreign key, not-null and type constraints.

In all checks, duplicate copies of a delivery count once; a refetch counts as a new delivery.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.functions.court import has_location
from hoopmart.operators.deliveries import (
    count_distinct_records,
    find_candidate_duplicate_keys,
)
from hoopmart.operators.joins import (
    filter_by_parent_keys,
    missing_from,
    sized,
    union_by_name,
)
from hoopmart.operators.ranking import drop_null_rows
from hoopmart.plans import entities
from hoopmart.plans.entities import LOCATION_KEY
from hoopmart.sources import records
from hoopmart.sources.feeds import Feeds
from hoopmart.sources.schemas import (
    DESCRIPTION_COLUMNS,
    ROSTER_FIELDS,
    SHOT_FIELDS,
    TEAM_TEXT_FIELDS,
    Field,
)

PRIMARY_KEYS = {
    "player_index": ("player_id",),
    "league_games": ("game_id", "team_id"),
    "box_scores": entities.LINE_KEY,
    "play_by_play": ("game_id", "event_num"),
    "shot_chart": entities.SHOT_KEY,
}

# Feed -> {rule name: foreign key column}. PARENT_FEEDS maps each column to the feed it references.
FOREIGN_KEYS = {
    "league_games": {"stats_team": "team_id"},
    "player_index": {"player_team": "team_id"},
    "box_scores": {"box_game": "game_id", "box_player": "player_id"},
    "play_by_play": {"score_game": "game_id"},
    "shot_chart": {"shot_game": "game_id", "shot_player": "player_id"},
}
PARENT_FEEDS = {
    "team_id": "teams",
    "game_id": "league_games",
    "player_id": "player_index",
}

# Feed -> {source field name: column name}.
REQUIRED_FIELDS = {
    "player_index": {"PERSON_ID": "player_id", "TEAM_ID": "team_id"},
    "league_games": {
        name: name for name in ("game_id", "game_date", "team_id", "matchup")
    },
    "box_scores": {"personId": "player_id"},
    "play_by_play": {name: name for name in ("period", "pctimestring")},
    "shot_chart": {
        f.source: f.name
        for f in SHOT_FIELDS
        if f.name in entities.SHOT_KEY + LOCATION_KEY
    },
}

_CONSTRAINED_SHOT_COLUMNS = (
    "current_period",
    "shot_made",
    *LOCATION_KEY,
    *DESCRIPTION_COLUMNS,
)
CONSTRAINED_FIELDS = {
    "teams": TEAM_TEXT_FIELDS,
    "player_index": [f for f in ROSTER_FIELDS if f.max_length or f.type != "string"],
    "shot_chart": [f for f in SHOT_FIELDS if f.name in _CONSTRAINED_SHOT_COLUMNS],
}


def read_raw_records(feeds: Feeds, feed: str) -> DataFrame:
    """Read a feed as one row per record, leaving string values unparsed."""
    match feed:
        case "teams":
            return entities.teams(feeds)
        case "player_index":
            return records.extract_roster_cells(feeds.read(feed))
        case "box_scores":
            return entities.read_box_score_entries(feeds)
        case "shot_chart":
            return records.extract_shot_cells(feeds.read(feed))
        case _:
            return feeds.read(feed)


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their counts of ``records`` and ``deliveries``."""
    keyed_rows = drop_null_rows(df, *key)
    if "row_position" in df.columns:
        # Each collected set is limited to one key's row positions within a single document.
        record_count = F.size(F.collect_set("row_position"))
        deliveries = keyed_rows.groupBy(*key, "seq").agg(record_count.alias("held"))
    else:
        # Few keys occur more than once, so only those need to be deduplicated by delivery.
        candidate_keys = sized(
            find_candidate_duplicate_keys(keyed_rows, key), "repeated-keys"
        )
        deliveries = filter_by_parent_keys(
            keyed_rows.select(*key, "seq"), candidate_keys, key
        ).distinct()
        deliveries = deliveries.withColumn("held", F.lit(1))
    counts = F.sum("held").alias("records"), F.count("*").alias("deliveries")
    return deliveries.groupBy(*key).agg(*counts).filter("records > 1")


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate keys in each feed that would violate a primary key constraint."""
    feeds = Feeds(spark, folder)

    def build_key_exprs(key: Sequence[str]) -> list[str]:
        padded_key = [*key, "''", "''"][:3]
        return [
            f"string({part}) AS key_{index}" for index, part in enumerate(padded_key, 1)
        ]

    return union_by_name(
        repeated_keys(read_raw_records(feeds, feed), key).selectExpr(
            f"'{feed}' AS feed", *build_key_exprs(key), "records", "deliveries"
        )
        for feed, key in PRIMARY_KEYS.items()
    )


def count_references(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Count ``records`` per ``rule``, foreign key column (``kind``) and referenced ``id``."""
    stack_args = ", ".join(
        f"'{rule}', '{column}', {column}" for rule, column in rules.items()
    )
    references = df.selectExpr(
        "*", f"stack({len(rules)}, {stack_args}) AS (rule, kind, id)"
    )
    return count_distinct_records(
        drop_null_rows(references, "id"), ["rule", "kind", "id"]
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report referenced team, game and player IDs that are missing from their parent feed.

    References are aggregated before the join, so it processes each value once per rule.
    """
    feeds = Feeds(spark, folder)
    references = union_by_name(
        count_references(read_raw_records(feeds, feed), rules)
        for feed, rules in FOREIGN_KEYS.items()
    )
    parent_keys = union_by_name(
        read_raw_records(feeds, feed).selectExpr(
            f"'{column}' AS kind", f"{column} AS id"
        )
        for column, feed in PARENT_FEEDS.items()
    )
    orphans = missing_from(references, parent_keys.distinct(), ["kind", "id"])
    return orphans.selectExpr("rule", "id AS missing_id", "records")


def count_missing_values(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Count ``records``, ``nulls`` and ``blanks`` for each ``field`` in a single pass."""
    conditions = {
        f"null_{column}": F.col(column).isNull() for column in fields.values()
    }
    conditions |= {
        f"blank_{column}": F.trim(column) == "" for column in fields.values()
    }
    stack_args = ", ".join(
        f"'{name}', records, null_{c}, blank_{c}" for name, c in fields.items()
    )
    counts = count_distinct_records(df, [], **conditions)
    return counts.selectExpr(
        f"stack({len(fields)}, {stack_args}) AS (field, records, nulls, blanks)"
    )


def check_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Report null and blank counts for each field that the warehouse requires."""
    feeds = Feeds(spark, folder)
    return union_by_name(
        count_missing_values(read_raw_records(feeds, feed), fields).selectExpr(
            f"'{feed}' AS feed", "*"
        )
        for feed, fields in REQUIRED_FIELDS.items()
    )


def misfits(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Count ``records`` with type or length violations by ``field``, ``value`` and ``problem``."""
    field_checks = (
        F.struct(
            F.lit(field.source).alias("field"),
            F.col(field.name).alias("value"),
            records.cell_problem(field).alias("problem"),
        )
        for field in fields
    )
    group_columns = ["field", "value", "problem"]
    # Invalid rows are rare, so explode only those into one row per field.
    has_violation = F.coalesce(*map(records.cell_problem, fields)).isNotNull()
    cells = df.select("*", F.inline(F.when(has_violation, F.array(*field_checks))))
    invalid_cells = drop_null_rows(cells, "problem")
    if "seq" in df.columns:
        return count_distinct_records(invalid_cells, group_columns)
    return invalid_cells.groupBy(*group_columns).agg(F.count("*").alias("records"))


def check_type_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Report feed values that are too long for their warehouse type or cannot be cast to it."""
    feeds = Feeds(spark, folder)
    return union_by_name(
        misfits(read_raw_records(feeds, feed), fields).selectExpr(
            f"'{feed}' AS feed", "*"
        )
        for feed, fields in CONSTRAINED_FIELDS.items()
    )


def find_attribute_conflicts(
    df: DataFrame, key: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return keys with conflicting values of a string ``attribute``, and the most frequent one."""
    variants = count_distinct_records(df, [*key, *attributes])
    unpivoted = variants.unpivot(
        [*key, "records"], list(attributes), "attribute", "value"
    )
    return (
        drop_null_rows(unpivoted, "value")
        .groupBy(*key, "attribute", "value")
        .agg(F.sum("records").alias("records"))
        .groupBy(*key, "attribute")
        .agg(
            F.count("*").alias("value_count"),
            F.sum("records").alias("row_count"),
            F.expr("min_by(value, struct(-records, value)) AS top_value"),
            F.max("records").alias("top_rows"),
        )
        .filter("value_count > 1")
    )


def check_location_dependency(spark: SparkSession, folder: str) -> DataFrame:
    """Report court locations with conflicting distance, shot type or zone values."""
    coordinate_fields = tuple(
        field for field in SHOT_FIELDS if field.name in LOCATION_KEY
    )
    shots = records.cast_numeric_fields(
        read_raw_records(Feeds(spark, folder), "shot_chart"), coordinate_fields
    )
    return find_attribute_conflicts(
        shots.filter(has_location()), LOCATION_KEY, DESCRIPTION_COLUMNS
    )
