"""Star schema definitions for dashboards and analysts. All loads write to the same tables."""

from dataclasses import replace
from functools import partial

from hoopmart.sources.schemas import (
    DESCRIPTION_FIELDS,
    STATISTICS_FIELDS,
    fields_to_ddl,
)
from hoopmart.warehouse import normalised
from hoopmart.warehouse.table import Table

_table = partial(Table, "star")
_as_star_table = partial(replace, layer="star")

TEAMS = _table(
    "teams",
    "The listed teams",
    """team_id string, full_name string, abbreviation string, nickname string, year_founded int,
    team_city string, team_state string, team_url_logo string""",
    key=("team_id",),
    required=(
        "full_name",
        "abbreviation",
        "nickname",
        "team_city",
        "team_state",
        "team_url_logo",
    ),
)
PLAYERS = _as_star_table(normalised.PLAYERS, references={"team_id": TEAMS})
GAMES = _table(
    "games",
    "The season's games with their two sides",
    "game_id string, game_date date, home_team_id string, visiting_team_id string",
    key=("game_id",),
    required=("game_date", "home_team_id", "visiting_team_id"),
    references={"home_team_id": TEAMS, "visiting_team_id": TEAMS},
)
TEAM_STATS = _table(
    "team_stats",
    "A team's result and figures in a game",
    """game_id string, team_id string, wl string, min int, fgm smallint, fga smallint, fg_pct float,
    fg3m smallint, fg3a smallint, fg3_pct float, ftm smallint, fta smallint, ft_pct float,
    oreb smallint, dreb smallint, reb smallint, ast smallint, stl smallint, blk smallint,
    pf smallint, pts smallint, plus_minus smallint""",
    key=("game_id", "team_id"),
    references={"game_id": GAMES, "team_id": TEAMS},
)

_GAME_AND_PLAYER_REFERENCES = {"game_id": GAMES, "player_id": PLAYERS}

BOX_SCORES = _table(
    "box_scores",
    "A player's figures in a game",
    f"""game_id string, player_id string, starter smallint, played smallint,
    {fields_to_ddl(STATISTICS_FIELDS)}, homeoraway string""",
    key=("game_id", "player_id"),
    references=_GAME_AND_PLAYER_REFERENCES,
)
INJURY_REPORT = _as_star_table(
    normalised.INJURY_REPORT, references=_GAME_AND_PLAYER_REFERENCES
)
GAME_PLAYERS = _table(
    "game_players",
    "The bridge from a player's box score in a game to their shots",
    "game_id string, player_id string",
    key=("game_id", "player_id"),
    references=_GAME_AND_PLAYER_REFERENCES,
)
SCORE_TIMELINE = _as_star_table(
    normalised.SCORE_TIMELINE, references={"game_id": GAMES}
)
SHOT_EVENTS = _as_star_table(
    normalised.SHOT_EVENTS, references=_GAME_AND_PLAYER_REFERENCES
)
SHOT_DESCRIPTIONS = _table(
    "shot_descriptions",
    "Distance, shot type and zones of each court location",
    f"loc_x int, loc_y int, {fields_to_ddl(DESCRIPTION_FIELDS)}",
    key=("loc_x", "loc_y"),
)

# Dependency order: parent tables precede the tables that reference them.
DAILY_TABLES = (
    GAMES,
    TEAM_STATS,
    BOX_SCORES,
    INJURY_REPORT,
    GAME_PLAYERS,
    SCORE_TIMELINE,
    SHOT_EVENTS,
    SHOT_DESCRIPTIONS,
)
TABLES = (TEAMS, PLAYERS, *DAILY_TABLES)

# Combined schema of a box-score row and its injury report columns.
FULL_LINE_SCHEMA = (
    f"{BOX_SCORES.schema}, not_playing_reason string, not_playing_description string"
)

# Per-game fact tables, keyed by the name of their row-count column in summaries.
FACT_COUNTS = {
    "team_stat_rows": TEAM_STATS,
    "box_score_rows": BOX_SCORES,
    "injury_rows": INJURY_REPORT,
    "bridge_rows": GAME_PLAYERS,
    "timeline_rows": SCORE_TIMELINE,
    "shot_rows": SHOT_EVENTS,
}
