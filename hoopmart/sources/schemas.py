"""Feed schemas and mappings from source fields to warehouse column names and types."""

from collections.abc import Iterable
from typing import NamedTuple


class Field(NamedTuple):
    """A mapping from a source field to its warehouse column name and type."""

    source: str
    name: str
    type: str = "string"
    max_length: int | None = None


# Team fields that have a maximum length in the warehouse.
TEAM_TEXT_FIELDS = (
    Field("full_name", "full_name", max_length=50),
    Field("abbreviation", "abbreviation", max_length=10),
    Field("nickname", "nickname", max_length=20),
    Field("city", "team_city", max_length=20),
    Field("state", "team_state", max_length=20),
)

# Player index headers.
ROSTER_FIELDS = (
    Field("PERSON_ID", "player_id"),
    Field("TEAM_ID", "team_id"),
    Field("PLAYER_LAST_NAME", "player_last_name", max_length=20),
    Field("PLAYER_FIRST_NAME", "player_first_name", max_length=20),
    Field("JERSEY_NUMBER", "jersey_number", max_length=5),
    Field("POSITION", "position"),
    Field("HEIGHT", "player_height"),
    Field("WEIGHT", "player_weight"),
    Field("COLLEGE", "college", max_length=40),
    Field("COUNTRY", "country", max_length=50),
    Field("DRAFT_YEAR", "draft_year", "smallint"),
    Field("DRAFT_ROUND", "draft_round", "smallint"),
    Field("DRAFT_NUMBER", "draft_number", "smallint"),
    Field("PTS", "pts", "decimal(5,3)"),
    Field("REB", "reb", "decimal(5,3)"),
    Field("AST", "ast", "decimal(5,3)"),
)

# Shot chart headers: shot event fields, followed by location attributes.
SHOT_EVENT_FIELDS = (
    Field("GAME_ID", "game_id"),
    Field("GAME_EVENT_ID", "event_id"),
    Field("PLAYER_ID", "player_id"),
    Field("PERIOD", "current_period", "smallint"),
    Field("MINUTES_REMAINING", "minutes_remaining", "int"),
    Field("SECONDS_REMAINING", "seconds_remaining", "int"),
    Field("LOC_X", "loc_x", "int"),
    Field("LOC_Y", "loc_y", "int"),
    Field("SHOT_ATTEMPTED_FLAG", "shot_attempted", "smallint"),
    Field("SHOT_MADE_FLAG", "shot_made", "smallint"),
)
DESCRIPTION_FIELDS = (
    Field("SHOT_DISTANCE", "shot_distance", "int"),
    Field("SHOT_TYPE", "shot_type", max_length=30),
    Field("SHOT_ZONE_RANGE", "shot_zone_range", max_length=30),
    Field("SHOT_ZONE_AREA", "shot_zone_area", max_length=30),
    Field("SHOT_ZONE_BASIC", "shot_zone_basic", max_length=30),
)
SHOT_FIELDS = SHOT_EVENT_FIELDS + DESCRIPTION_FIELDS

# Fields of a box-score player entry (except ``personId``) and its nested ``statistics`` struct.
ENTRY_FIELDS = (
    Field("starter", "starter", "smallint"),
    Field("played", "played", "smallint"),
    Field("notPlayingReason", "not_playing_reason"),
    Field("notPlayingDescription", "not_playing_description"),
)
STATISTICS_FIELDS = (
    Field("assists", "assists", "smallint"),
    Field("blocks", "blocks", "smallint"),
    Field("blocksReceived", "blocks_received", "smallint"),
    Field("fieldGoalsMade", "fgm", "smallint"),
    Field("fieldGoalsAttempted", "fga", "smallint"),
    Field("fieldGoalsPercentage", "fg_pct", "float"),
    Field("foulsOffensive", "fouls_offensive", "smallint"),
    Field("foulsDrawn", "fouls_drawn", "smallint"),
    Field("foulsPersonal", "fouls_personal", "smallint"),
    Field("foulsTechnical", "fouls_technical", "smallint"),
    Field("freeThrowsMade", "ftm", "smallint"),
    Field("freeThrowsAttempted", "fta", "smallint"),
    Field("freeThrowsPercentage", "ft_pct", "float"),
    Field("minutes", "minutes_played"),
    Field("plusMinusPoints", "plus_minus", "smallint"),
    Field("pointsFastBreak", "points_fast_break", "smallint"),
    Field("pointsInThePaint", "points_in_paint", "smallint"),
    Field("pointsSecondChance", "points_second_chance", "smallint"),
    Field("points", "pts", "smallint"),
    Field("reboundsOffensive", "oreb", "smallint"),
    Field("reboundsDefensive", "dreb", "smallint"),
    Field("reboundsTotal", "reb", "smallint"),
    Field("steals", "stl", "smallint"),
    Field("threePointersMade", "fg3m", "smallint"),
    Field("threePointersAttempted", "fg3a", "smallint"),
    Field("threePointersPercentage", "fg3_pct", "float"),
    Field("turnovers", "turnovers", "smallint"),
    Field("twoPointersMade", "fg2m", "smallint"),
    Field("twoPointersAttempted", "fg2a", "smallint"),
    Field("twoPointersPercentage", "fg2_pct", "float"),
)

DESCRIPTION_COLUMNS = tuple(field.name for field in DESCRIPTION_FIELDS)
INJURY_COLUMNS = ("not_playing_reason", "not_playing_description")
STAT_COLUMNS = ("starter", "played", *(field.name for field in STATISTICS_FIELDS))

_DELIVERY_SCHEMA = "seq bigint, landed_at timestamp_ntz"


def fields_to_ddl(fields: Iterable[Field]) -> str:
    """Return a DDL schema string for the fields, using their warehouse names."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)


def box_score_schema(columns: Iterable[str]) -> str:
    """Return the box-score schema, pruned to the source fields of the given warehouse columns.

    Spark does not prune nested fields when several are selected from an exploded array. Declaring
    only the required fields avoids reading the rest, including long injury descriptions.
    """
    requested_columns = set(columns)
    if unknown_columns := requested_columns.difference(STAT_COLUMNS, INJURY_COLUMNS):
        raise ValueError(f"box scores have no columns {sorted(unknown_columns)}")

    def format_struct_fields(fields: Iterable[Field]) -> list[str]:
        return [
            f"{field.source}: {field.type}"
            for field in fields
            if field.name in requested_columns
        ]

    entry_fields = ["personId: string", *format_struct_fields(ENTRY_FIELDS)]
    if stat_fields := format_struct_fields(STATISTICS_FIELDS):
        entry_fields.append(f"statistics: struct<{', '.join(stat_fields)}>")
    team_schema = f"struct<players: array<struct<{', '.join(entry_fields)}>>>"
    return f"{_DELIVERY_SCHEMA}, game_id string, home_team {team_schema}, away_team {team_schema}"


FEED_SCHEMAS = {
    "teams": """id string, full_name string, abbreviation string, nickname string,
        year_founded int, city string, state string""",
    "excluded_games": "game_id string, reason string",
    "player_index": f"""{_DELIVERY_SCHEMA},
        result_sets array<struct<headers: array<string>, rowSet: array<array<string>>>>""",
    "league_games": f"""{_DELIVERY_SCHEMA}, game_id string, game_date string, team_id string,
        team_abbreviation string, matchup string, wl string, min int,
        fgm smallint, fga smallint, fg_pct float, fg3m smallint, fg3a smallint, fg3_pct float,
        ftm smallint, fta smallint, ft_pct float, oreb smallint, dreb smallint, reb smallint,
        ast smallint, stl smallint, blk smallint, pf smallint, pts smallint, plus_minus smallint""",
    "box_scores": box_score_schema(STAT_COLUMNS + INJURY_COLUMNS),
    "live_box_polls": f"{_DELIVERY_SCHEMA}, game_id string, body string",
    "play_by_play": f"""{_DELIVERY_SCHEMA}, game_id string, event_num int, period smallint,
        pctimestring string, score string""",
    "shot_chart": f"""{_DELIVERY_SCHEMA}, request_game_id string, request_player_id string,
        request_team_id string, headers array<string>, data array<array<string>>""",
}

# Maps each feed that is fetched per game to its game ID column.
GAME_ID_COLUMNS = {
    "league_games": "game_id",
    "box_scores": "game_id",
    "play_by_play": "game_id",
    "shot_chart": "request_game_id",
}
