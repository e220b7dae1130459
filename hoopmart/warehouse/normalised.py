"""Table definitions for the normalised layer, which has no redundant data or derived columns."""

from functools import partial

from hoopmart.sources.schemas import (
    DESCRIPTION_FIELDS,
    ROSTER_FIELDS,
    SHOT_EVENT_FIELDS,
    STATISTICS_FIELDS,
    fields_to_ddl,
)
from hoopmart.warehouse.table import Table

_table = partial(Table, "normalised")

DERIVED_STAT_COLUMNS = ("fg_pct", "fg2_pct", "fg3_pct", "ft_pct", "reb", "pts")
_RAW_STATISTICS_FIELDS = tuple(
    field for field in STATISTICS_FIELDS if field.name not in DERIVED_STAT_COLUMNS
)
RAW_STAT_COLUMNS = (
    "starter",
    "played",
    *(field.name for field in _RAW_STATISTICS_FIELDS),
)

TEAMS = _table(
    "teams",
    "The listed teams",
    """team_id string, full_name string, abbreviation string, nickname string, year_founded int,
    team_url_logo string""",
    key=("team_id",),
    required=("full_name", "abbreviation", "nickname", "team_url_logo"),
)
TEAM_CITY = _table(
    "team_city",
    "Each team's city",
    "team_id string, team_city string",
    key=("team_id",),
    required=("team_city",),
    references={"team_id": TEAMS},
)
TEAM_STATE = _table(
    "team_state",
    "Each team's state",
    "team_id string, team_state string",
    key=("team_id",),
    required=("team_state",),
    references={"team_id": TEAMS},
)
PLAYERS = _table(
    "players",
    "The active players, as first listed for a known team",
    f"{fields_to_ddl(ROSTER_FIELDS)}, player_picture_url string",
    key=("player_id",),
    required=("team_id", "player_picture_url"),
    references={"team_id": TEAMS},
)
GAMES = _table(
    "games",
    "The season's games",
    "game_id string, game_date date",
    key=("game_id",),
    required=("game_date",),
)
HOME_VISITING = _table(
    "home_visiting",
    "The two sides of each game",
    "game_id string, home_team_id string, visiting_team_id string",
    key=("game_id",),
    required=("home_team_id", "visiting_team_id"),
    references={"game_id": GAMES, "home_team_id": TEAMS, "visiting_team_id": TEAMS},
)
TEAM_STATS = _table(
    "team_stats",
    "A team's raw counts in a game",
    """game_id string, team_id string, wl string, min int, fgm smallint, fga smallint,
    fg3m smallint, fg3a smallint, ftm smallint, fta smallint, oreb smallint, dreb smallint,
    ast smallint, stl smallint, blk smallint, pf smallint, plus_minus smallint""",
    key=("game_id", "team_id"),
    references={"game_id": GAMES, "team_id": TEAMS},
)
BOX_SCORES = _table(
    "box_scores",
    "A player's raw counts in a game",
    f"""game_id string, player_id string, starter smallint, played smallint,
    {fields_to_ddl(_RAW_STATISTICS_FIELDS)}, homeoraway string""",
    key=("game_id", "player_id"),
    references={"game_id": GAMES, "player_id": PLAYERS},
)
INJURY_REPORT = _table(
    "injury_report",
    "Why a listed player did not play; null for those who did",
    "game_id string, player_id string, not_playing_reason string, not_playing_description string",
    key=("game_id", "player_id"),
    references={"game_id": GAMES, "player_id": PLAYERS},
)
SCORE_TIMELINE = _table(
    "score_timeline",
    "When each score of a game (htm_pts home, vtm_pts visitors) was first reached",
    "game_id string, current_period smallint, time_left string, htm_pts int, vtm_pts int",
    key=("game_id", "htm_pts", "vtm_pts"),
    required=("current_period", "time_left"),
    references={"game_id": GAMES},
)
SHOT_EVENTS = _table(
    "shot_events",
    "Each field-goal attempt, located in tenths of a foot from the basket",
    fields_to_ddl(SHOT_EVENT_FIELDS),
    key=("game_id", "event_id", "player_id"),
    references={"game_id": GAMES, "player_id": PLAYERS},
)
LOCATION_TABLES = tuple(
    _table(
        field.name,
        f"The {field.name.replace('_', ' ')} of each court location",
        f"loc_x int, loc_y int, {fields_to_ddl([field])}",
        key=("loc_x", "loc_y"),
    )
    for field in DESCRIPTION_FIELDS
)

# Dependency order: parent tables precede the tables that reference them.
TABLES = (
    TEAMS,
    TEAM_CITY,
    TEAM_STATE,
    PLAYERS,
    GAMES,
    HOME_VISITING,
    TEAM_STATS,
    BOX_SCORES,
    INJURY_REPORT,
    SCORE_TIMELINE,
    SHOT_EVENTS,
    *LOCATION_TABLES,
)
