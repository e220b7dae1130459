"""Builders for small test feeds. All teams, players and statistics are fictional."""

import uuid
from datetime import datetime
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoopmart.sources.schemas import FEED_SCHEMAS

EARLY_LANDED_AT = datetime(2024, 12, 1, 20, 0)
LATE_LANDED_AT = datetime(2025, 3, 1, 20, 0)


def land(folder: Path | str, **feeds: list[dict]) -> str:
    """Append a Parquet file to each given feed; initialize other missing feeds with an empty file."""
    for feed in FEED_SCHEMAS:
        path = Path(folder, f"{feed}.parquet")
        if feed in feeds or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            table = pa.Table.from_pylist(feeds.get(feed, []), _arrow_schema(feed))
            # Write, then rename atomically, so a running stream never reads a partial file.
            pq.write_table(table, path / "_upload")
            (path / "_upload").rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def make_team(
    team_id: str, abbreviation: str | None = None, **overrides: object
) -> dict:
    defaults = {
        "full_name": f"Team {team_id}",
        "nickname": "Owls",
        "city": "Ulm",
        "state": "North",
    }
    return {
        "id": team_id,
        "abbreviation": abbreviation or team_id,
        **defaults,
        **overrides,
    }


def to_headers_and_rows(*rows: dict) -> tuple[list[str], list[list]]:
    headers = list(dict.fromkeys(name for row in rows for name in row))
    return headers, [[row.get(name) for name in headers] for row in rows]


def make_roster(
    seq: int, *players: dict, landed_at: datetime = EARLY_LANDED_AT
) -> dict:
    headers, rows = to_headers_and_rows(*players)
    result_set = {"headers": headers, "rowSet": rows}
    return {"seq": seq, "landed_at": landed_at, "result_sets": [result_set]}


def make_roster_entry(
    player_id: str | None, team_id: str | None, **overrides: str | None
) -> dict:
    return {"PERSON_ID": player_id, "TEAM_ID": team_id, **overrides}


def make_game_row(
    seq: int, game_id: str, team_id: str, matchup: str, **overrides: object
) -> dict:
    ids = {"game_id": game_id, "team_id": team_id, "team_abbreviation": team_id}
    defaults = {
        "landed_at": EARLY_LANDED_AT,
        "game_date": "2024-11-30",
        "matchup": matchup,
    }
    return {"seq": seq, **ids, **defaults, **overrides}


def make_box_score_entry(
    player_id: str | None, played: int = 1, reason: str | None = None, **stats
) -> dict:
    status = {"played": played, "notPlayingReason": reason}
    return {"personId": player_id, **status, "statistics": stats}


def make_box_score(
    seq: int,
    game_id: str,
    home: list,
    away: list | None = None,
    landed_at: datetime = EARLY_LANDED_AT,
) -> dict:
    teams = {"home_team": {"players": home}, "away_team": {"players": away}}
    return {"seq": seq, "landed_at": landed_at, "game_id": game_id, **teams}


def make_play(
    seq: int, game_id: str, score: str | None, clock: str = "10:00", **overrides: object
) -> dict:
    defaults = {
        "landed_at": EARLY_LANDED_AT,
        "event_num": seq,
        "period": 1,
        "pctimestring": clock,
    }
    return {"seq": seq, "game_id": game_id, "score": score, **defaults, **overrides}


def make_shot(
    game_id: str,
    event_id: int,
    player_id: str,
    x: int,
    y: int,
    made: int = 1,
    **overrides,
) -> dict:
    ids = {"GAME_ID": game_id, "GAME_EVENT_ID": event_id, "PLAYER_ID": player_id}
    outcome = {"LOC_X": x, "LOC_Y": y, "SHOT_ATTEMPTED_FLAG": 1, "SHOT_MADE_FLAG": made}
    return {name: str(value) for name, value in (ids | outcome | overrides).items()}


def make_shot_document(seq: int, *shots: dict, **overrides: object) -> dict:
    headers, rows = to_headers_and_rows(*shots)
    defaults = {
        "request_game_id": shots[0]["GAME_ID"] if shots else "g1",
        "landed_at": EARLY_LANDED_AT,
    }
    return {"seq": seq, "headers": headers, "data": rows, **defaults, **overrides}


@cache
def _arrow_schema(feed: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(FEED_SCHEMAS[feed]))
