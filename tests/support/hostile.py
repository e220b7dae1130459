"""Generate a small adversarial season with frequent nulls, duplicates and malformed values.

All data is synthetic, and the malformed text is intentional. The ID pools are tiny, so that
keys collide and every deduplication and precedence rule is exercised.
"""

import json
import random
from datetime import datetime, timedelta

from hoopmart.sources.schemas import STATISTICS_FIELDS
from tests.support.deliveries import make_team

TEAMS = ["01", "1", "10", "9", "É", "idle"]
GAMES = [f"00{number}" for number in range(1, 23)] + ["", "7 ", "\U0001f3c0", "Ａ"]
PLAYERS = ["900", "30001", "007", "7", "", "ß", "12", "13", "14", "15", "16", "17"]

BAD_NUMBERS = [
    "",
    " ",
    "n/a",
    "1e1",
    "1.0",
    "4 0",
    "\x015",
    "٣",
    "40000",
    "99999999999",
    "-",
]
BAD_DATES = ["2025-02-30", "2025-1-5", "30.11.2024", "", " 2024-11-30", "20241130"]
DATES = ["2024-10-21", "2024-10-22", "2024-11-30T00:00:00", "2024-11-30", "2025-01-15x"]
DATES += ["2025-01-31", "2025-02-01", "2025-03-01", "2025-05-31", "2025-06-01"]
LABELS = [
    "Left",
    "left",
    "Left ",
    "",
    "Unknown",
    "All",
    'a,"b"\\',
    "two\r\nlines\n",
    "Ö" * 31,
]
NAMES = ["Tovrel", "Maskeldo", "Ann ", "", "\U0001f3c0" * 20, "x" * 21]


class AdversarialSeasonGenerator:
    """Generate records for all feeds from a single random seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def feeds(self) -> dict[str, list[dict]]:
        abbreviations = ["AAA", "AAA", "BBB", "CCC", "DDD", "much too long"]
        return {
            "teams": [
                make_team(*ids, city=self.random.choice(NAMES))
                for ids in zip(TEAMS, abbreviations)
            ],
            "excluded_games": [
                {"game_id": game_id} for game_id in ("001", "001", "002", "no game")
            ],
            "player_index": self._deliveries(25, self._roster_page),
            "league_games": self._deliveries(150, self._game_row),
            "box_scores": self._deliveries(80, self._box_score),
            "live_box_polls": self._deliveries(120, self._poll),
            "play_by_play": self._deliveries(1200, self._play),
            "shot_chart": self._deliveries(200, self._shot_document),
        }

    def _deliveries(self, count: int, make_payload) -> list[dict]:
        seq_numbers = [
            -(2**63),
            2**63 - 1,
            *self.random.sample(range(-count, 3 * count), count),
        ]
        rows = [
            {"seq": seq, "landed_at": self._moment(), **make_payload()}
            for seq in seq_numbers
        ]
        rows += self.random.choices(rows, k=count // 4)
        self.random.shuffle(rows)
        return rows

    def _moment(self) -> datetime:
        days = self.random.choice([-90, -20, -1, 0, 0, 3, 130])
        minutes = self.random.choice([0, 5, 10])
        microseconds = self.random.choice([0, -1])
        return datetime(2025, 2, 1) + timedelta(
            days, minutes=minutes, microseconds=microseconds
        )

    def _maybe(self, value, null_rate: float = 0.08):
        return None if self.random.random() < null_rate else value

    def _pick(self, typical_values, edge_cases=(None,), odd_share: float = 0.1):
        return self.random.choice(
            [*edge_cases, None] if self.random.random() < odd_share else typical_values
        )

    def _some(self, max_size: int, make_element) -> list | None:
        return self._maybe(
            [
                self._maybe(make_element())
                for _ in range(self.random.randint(0, max_size))
            ]
        )

    def _number(self, *values: object) -> str | None:
        formatted = [
            fmt.format(v) for v in values for fmt in ("{}", "{}", "{}", " {}\t", "+0{}")
        ]
        return self._pick(formatted, BAD_NUMBERS, 0.06)

    def _table(self, max_rows: int, make_row) -> tuple[list | None, list | None]:
        columns = [name for name in make_row() if self.random.random() > 0.02]
        headers = [*columns, *self.random.sample([*columns, None, "game_id"], 2)]
        self.random.shuffle(headers)

        def make_values() -> list:
            values = [make_row().get(name) for name in headers]
            return self.random.choice([values] * 8 + [values[:9], [*values, "extra"]])

        return self._maybe(headers), self._some(max_rows, make_values)

    def _roster_page(self) -> dict:
        def make_row() -> dict:
            return {
                "PERSON_ID": self._pick([*PLAYERS[:-2], "benched"]),
                "TEAM_ID": self._pick(TEAMS[:3], ["0", "guest"], 0.3),
                "PLAYER_FIRST_NAME": self._pick(["Tovrel"], NAMES, 0.4),
                "PLAYER_LAST_NAME": self._pick(["Maskeldo"], NAMES, 0.4),
                "JERSEY_NUMBER": self._pick(["0", "00"], ["123456"]),
                "POSITION": self._pick(["G", "g", "Unknown"], odd_share=0.3),
                "DRAFT_YEAR": self._number(2016, -32768),
                "PTS": self._number("1.0005", "99.9994", "99.9995", "7", "-0.0005"),
            }

        def make_result_set() -> dict:
            return dict(zip(("headers", "rowSet"), self._table(9, make_row)))

        return {"result_sets": self._some(3, make_result_set)}

    def _game_row(self) -> dict:
        stat_columns = "fgm fga fg3m fg3a ftm fta oreb dreb reb ast stl blk pf pts plus_minus min".split()
        game_index = self.random.randrange(1, len(GAMES))
        return {
            "game_id": self._maybe(GAMES[game_index]),
            "game_date": self._pick(
                [DATES[game_index % len(DATES)]], DATES + BAD_DATES, 0.2
            ),
            "team_id": self._pick(TEAMS[:-1], ["guest"]),
            "team_abbreviation": self._pick(["AAA", "BBB", "CCC"], ["aaa", "AAA "]),
            "matchup": self._pick(
                ["A vs. B", "B @ A"], ["A VS. B", "A vs. B @ C", "A vs B", " "]
            ),
            "wl": self._pick(["W", "L"], ["w"]),
            "fg_pct": self._pick([0.25, 0.333]),
            **{name: self._count() for name in stat_columns},
        }

    def _count(self) -> int | None:
        return self._pick([0, 1, 2, 8, 10, 23, 29, 40, 200], [32767])

    def _box_score(self) -> dict:
        def make_player() -> dict:
            stats = {
                f.source: self._count() for f in STATISTICS_FIELDS if f.type != "string"
            }
            malformed_durations = ["PT5M07.00S", "25:07", "PT25M07.00S\n"]
            stats["minutes"] = self._pick(
                ["PT25M07.99S", "PT00M00.00S"], malformed_durations
            )
            return {
                "personId": self._pick(PLAYERS),
                "starter": self._pick([0, 1], [2]),
                "played": self._pick([0, 1], [2]),
                "notPlayingReason": self._pick(["KNEE", "KNEE", "knee", None], [""]),
                "notPlayingDescription": self._pick(LABELS),
                "statistics": self._maybe(stats),
            }

        sides = ("home_team", "away_team")
        teams = {
            side: self._maybe({"players": self._some(6, make_player)}) for side in sides
        }
        return {"game_id": self.random.choice(GAMES), **teams}

    def _poll(self) -> dict:
        def make_player() -> dict:
            points = self._pick(
                [0, 7, 7, -2], ["n/a", "7", 7.0, 7.5, True, [7], 2**40], 0.3
            )
            return {
                "personId": self._pick(PLAYERS),
                "statistics": self._maybe({"points": points}),
            }

        response = {
            "period": self._pick([1, 2, 3], ["4", 4.0]),
            "Period": 9,
            "extra": {"a": "}"},
        }
        for side in ("homeTeam", "awayTeam"):
            response[side] = self._pick(
                [{"players": self._some(4, make_player)}], ["none", {}]
            )
        body = json.dumps(response, indent=self.random.choice([None, 1]))
        edge_cases = [
            body[:-1],
            body + "}",
            body + body,
            f"[{body}]",
            f"{body}],[",
            "<html>",
            "",
            "{}",
        ]
        edge_cases += ["null", "7", body.replace('"', "'"), f" {body}\n"]
        return {
            "game_id": self.random.choice(GAMES),
            "body": self._pick([body], edge_cases, 0.3),
        }

    def _play(self) -> dict:
        period = self.random.choice([1, 2, 4, 4, 5])
        away = self.random.choice([0, 0, 0, period])
        home = self.random.randint(0, 4) * period
        valid_scores = [f"{away} - {home}", f"{away}-{home}", f"  0{away} -{home} "]
        bad_scores = [
            "",
            "1 – 2",
            "1 - - 2",
            "12345 - 1",
            "1 - 2\n",
            "\t1 - 2",
            "9999 - 9999",
            "+1 - 2",
        ]
        clocks = ["12:00", "9:59", "10:00", "5:00", "05:00", "4:59", "0:00"]
        return {
            "game_id": self._pick(GAMES[:-2], ["003"], 0.3) or "003",
            "event_num": self.random.randint(-3, 30),
            "period": self._pick([period], [0, 32767]),
            "pctimestring": self._pick(
                clocks, ["1:60", "1:5", " 1:00", "100:00", "  ", "99:59"]
            ),
            "score": self._pick(valid_scores, bad_scores, 0.2),
        }

    def _shot_document(self) -> dict:
        def make_row() -> dict:
            zone_columns = ("SHOT_ZONE_BASIC", "SHOT_ZONE_AREA", "SHOT_ZONE_RANGE")
            return {
                "GAME_ID": self._pick(GAMES[:14] + GAMES[-4:]),
                "GAME_EVENT_ID": self._pick(["1", "01", "2"]),
                "PLAYER_ID": self._pick(PLAYERS),
                "PERIOD": self._number(1, 4, 4, 5, 6),
                "MINUTES_REMAINING": self._number(0, 4, 5, -1, 2**31 - 1),
                "SECONDS_REMAINING": self._number(0, 1, 59),
                "LOC_X": self._number(0, 0, -1, -250, 250, 251, 220, -(2**31)),
                "LOC_Y": self._number(0, 0, -47, -48, 92, 422, 423),
                "SHOT_ATTEMPTED_FLAG": self._number(1, 1, 0),
                "SHOT_MADE_FLAG": self._number(0, 1, 0, 1, 2),
                "SHOT_DISTANCE": self._number(0, 3, 24),
                "SHOT_TYPE": self._pick(["2PT Shot", "3PT Shot", " 3PT"]),
                **{name: self._pick(LABELS) for name in zone_columns},
            }

        headers, data = self._table(9, make_row)
        request = {
            "game_id": self.random.choice(GAMES),
            "player_id": self._pick(PLAYERS),
        }
        return {"headers": headers, "data": data} | {
            f"request_{k}": v for k, v in request.items()
        }
