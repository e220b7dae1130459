"""Test checks, work lists and reports against hand-calculated results for a synthetic season."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from hoopmart.catalog import JOBS
from tests.support import deliveries
from tests.support.compare import to_sorted_rows
from tests.support.deliveries import (
    LATE_LANDED_AT,
    make_box_score,
    make_box_score_entry,
    make_game_row,
    make_roster_entry,
    make_play,
    make_roster,
    make_shot,
    make_shot_document,
    make_team,
)

OPENING = date(2024, 10, 22)
LAST_OF_JANUARY = date(2025, 1, 31)
FIRST_OF_FEBRUARY = date(2025, 2, 1)
AFTER_THE_END = date(2025, 6, 1)

FIRST_ROSTER = make_roster(
    1,
    make_roster_entry("p", "H", PLAYER_FIRST_NAME="Pat", DRAFT_YEAR="Undrafted"),
    make_roster_entry("q", "V", JERSEY_NUMBER="12345", PTS="99.999"),
    make_roster_entry("r", "H", PTS="100.0"),
    make_roster_entry("guest", "0"),
    make_roster_entry(None, " "),
)
FIRST_RESULT = make_game_row(
    1, "g1", "H", "vs.", game_date="2024-10-22", wl="W", pts=8, fgm=3, fga=3
)
BEST_LINE = make_box_score_entry(
    "p",
    minutes="PT18M00.90S",
    points=8,
    threePointersMade=1,
    twoPointersMade=2,
    freeThrowsMade=1,
    fieldGoalsMade=3,
    fieldGoalsAttempted=3,
    reboundsTotal=10,
    assists=10,
)
RIM_SHOT_ZONE = {
    "SHOT_ZONE_BASIC": "Rim",
    "SHOT_ZONE_AREA": "C",
    "SHOT_ZONE_RANGE": "near",
}

# Player p is traded from H to V between the two complete games, g1 and g2.
FEEDS = {
    "teams": [make_team("H", nickname="x" * 20), make_team("V", city="x" * 21)],
    "player_index": [FIRST_ROSTER] * 2
    + [make_roster(2, make_roster_entry("p", "V"), make_roster_entry("idle", "V"))],
    "league_games": [
        FIRST_RESULT,
        FIRST_RESULT,
        make_game_row(
            2,
            "g1",
            "V",
            "@",
            game_date="2024-10-22",
            wl="L",
            pts=3,
            oreb=1,
            dreb=1,
            reb=3,
        ),
        make_game_row(3, "g2", "V", "vs.", game_date="2025-01-31", wl="W", pts=2),
        make_game_row(4, "g2", "H", "@", game_date="2025-01-31", wl="L"),
        make_game_row(
            5, "g3", "H", "vs.", game_date="2025-01-31", landed_at=LATE_LANDED_AT
        ),
        make_game_row(
            6, "g4", "H", "vs.", game_date="2025-02-01", landed_at=LATE_LANDED_AT
        ),
        make_game_row(
            7, "g5", "H", "vs.", game_date="2025-06-01", team_abbreviation="h"
        ),
        make_game_row(8, "g1", "H", "vs.", game_date="", pts=99),
        make_game_row(9, None, "X", None, game_date=None, team_abbreviation="V"),
    ],
    "box_scores": [
        make_box_score(
            1,
            "g1",
            [BEST_LINE, make_box_score_entry("r", played=0, points=0)],
            [
                make_box_score_entry(
                    "q", points=2, fieldGoalsMade=2, fieldGoalsAttempted=1
                ),
                make_box_score_entry(None),
            ],
        ),
        make_box_score(
            2,
            "g2",
            [
                make_box_score_entry("q", played=0),
                make_box_score_entry(
                    "p", points=2, fieldGoalsMade=1, fieldGoalsAttempted=1
                ),
            ],
            [make_box_score_entry("r"), make_box_score_entry("stranger")],
        ),
        make_box_score(3, "g3", [make_box_score_entry(None)]),
        make_box_score(4, "lost", [make_box_score_entry("p", points=5)]),
    ],
    "play_by_play": [
        make_play(1, "g1", "0 - 3"),
        make_play(2, "g1", "3 - 4", "9:00"),
        make_play(3, "g1", "3 - 8", "5:00", period=3),
        make_play(4, "g2", "0 - 2"),
        make_play(5, "g2", "0 - 1", period=2),
        make_play(6, "g2", None, event_num=4, period=None),
        make_play(7, "g3", "n/a", " "),
    ],
    "shot_chart": [
        make_shot_document(
            1,
            make_shot("g1", 1, "p", 0, 0, **RIM_SHOT_ZONE),
            make_shot("g1", 2, "p", 0, 0, SHOT_ZONE_AREA="c"),
            make_shot("g1", 3, "p", 250, 422, SHOT_TYPE="3PT Shot"),
            make_shot("g1", 4, "q", 0, 0, made=0, SHOT_ZONE_AREA="C"),
        ),
        make_shot_document(
            2,
            make_shot("g1", 4, "q", 0, 0),
            make_shot("g1", 5, "nobody", "n/a", 0, made=0),
        ),
        make_shot_document(
            3, headers=None, request_game_id="g2", landed_at=LATE_LANDED_AT
        ),
    ],
}

EXPECTED = {
    "check_primary_keys": [
        ("league_games", "g1", "H", "", 2, 2),
        ("play_by_play", "g2", "4", "", 2, 2),
        ("player_index", "p", "", "", 2, 2),
        ("shot_chart", "g1", "4", "q", 2, 2),
    ],
    "check_foreign_keys": [
        ("box_game", "lost", 1),
        ("box_player", "stranger", 1),
        ("player_team", " ", 1),
        ("player_team", "0", 1),
        ("shot_player", "nobody", 1),
        ("stats_team", "X", 1),
    ],
    "check_required_fields": [
        ("box_scores", "personId", 10, 2, 0),
        ("league_games", "game_date", 9, 1, 1),
        ("league_games", "game_id", 9, 1, 0),
        ("league_games", "matchup", 9, 1, 0),
        ("league_games", "team_id", 9, 0, 0),
        ("play_by_play", "pctimestring", 7, 0, 1),
        ("play_by_play", "period", 7, 1, 0),
        ("player_index", "PERSON_ID", 7, 1, 0),
        ("player_index", "TEAM_ID", 7, 0, 1),
        ("shot_chart", "GAME_EVENT_ID", 6, 0, 0),
        ("shot_chart", "GAME_ID", 6, 0, 0),
        ("shot_chart", "LOC_X", 6, 0, 0),
        ("shot_chart", "LOC_Y", 6, 0, 0),
        ("shot_chart", "PLAYER_ID", 6, 0, 0),
    ],
    "check_type_limits": [
        ("player_index", "DRAFT_YEAR", "Undrafted", "unreadable", 1),
        ("player_index", "PTS", "100.0", "unreadable", 1),
        ("shot_chart", "LOC_X", "n/a", "unreadable", 1),
        ("teams", "city", "x" * 21, "too_long", 1),
    ],
    "check_location_dependency": [(0, 0, "shot_zone_area", 2, 3, "C", 2)],
    "check_score_sequence": [
        ("g1", 4, 3, 1, "9:00", 1, 3, "both_scored"),
        ("g1", 8, 3, 3, "5:00", 4, 0, "jump"),
        ("g2", 1, 0, 2, "10:00", -1, 0, "decrease"),
    ],
    "check_derived_stats": [
        ("player", "g1", "q", "fgm", 2, 1),
        ("team", "g1", "V", "reb", 3, 2),
    ],
    "check_team_abbreviations": [
        ("H", "h", "H", True, 1, AFTER_THE_END, AFTER_THE_END),
        ("X", "V", None, False, 1, None, None),
    ],
    "check_inferred_sides": [("g2", "Home", "V", "p", "H")],
    "reconcile_game_points": [
        ("g1", "Away", "V", 3, 2, 3, "differ"),
        ("g1", "Home", "H", 8, 8, 8, "agree"),
        ("g2", "Away", "H", None, None, 0, "incomplete"),
        ("g2", "Home", "V", 2, 2, 1, "differ"),
    ],
    "reconcile_shots_with_box": [
        ("g1", "nobody", None, None, 1, 0, "no_line"),
        ("g1", "q", 1, 2, 1, 0, "differ"),
        ("g2", "p", 1, 1, 0, 0, "no_shots"),
    ],
    "feed_lateness": [
        ("box_scores", -61, 2, 2 / 3),
        ("box_scores", 40, 1, 1.0),
        ("league_games", -182, 1, 0.2),
        ("league_games", -61, 1, 0.4),
        ("league_games", 28, 1, 0.6),
        ("league_games", 29, 1, 0.8),
        ("league_games", 40, 1, 1.0),
        ("play_by_play", -61, 2, 2 / 3),
        ("play_by_play", 40, 1, 1.0),
        ("shot_chart", 29, 1, 0.5),
        ("shot_chart", 40, 1, 1.0),
    ],
    "games_after_high_water_mark": [
        ("g3", LAST_OF_JANUARY, LAST_OF_JANUARY, FIRST_OF_FEBRUARY, "missed"),
        ("g4", FIRST_OF_FEBRUARY, LAST_OF_JANUARY, FIRST_OF_FEBRUARY, "new"),
    ],
    "missing_work_by_game": [
        ("g2", False, False, True),
        ("g3", True, True, True),
        ("g4", True, True, True),
    ],
    "shot_request_list": [
        ("g2", "p", "H"),
        ("g2", "q", "V"),
        ("g2", "r", "H"),
        ("g3", None, None),
        ("g4", None, None),
    ],
    "season_shot_requests": [
        ("idle", "V", None),
        ("p", "H", "g1"),
        ("p", "H", "g2"),
        ("q", "V", "g1"),
        ("q", "V", "g2"),
        ("r", "H", "g1"),
        ("r", "H", "g2"),
    ],
    "backfill_home_visiting": [
        ("g1", "p", "H", "q", "V"),
        ("g2", "p", "H", "r", "H"),
        ("lost", "p", "H", None, None),
    ],
    "top_five_scorers_per_team": [
        ("H", "Team H", 1, "p", "Pat", 15, 1.0),
        ("H", "Team H", 2, "r", "", 0, 0.0),
        ("V", "Team V", 1, "q", "", 2, 1.0),
    ],
    "player_zone_shooting": [
        ("p", None, None, 1, 1, 1.0),
        ("p", "C", "near", 2, 2, 1.0),
        ("q", "C", "near", 1, 0, 0.0),
    ],
    "zone_shooting_subtotals": [
        (0, "All", "All", 4, 3, 2, 3 / 4, 7 / 4),
        (1, "Rim", "All", 3, 2, 2, 2 / 3, 4 / 3),
        (1, "Unknown", "All", 1, 1, 1, 1.0, 3.0),
        (2, "Rim", "C", 3, 2, 2, 2 / 3, 4 / 3),
        (2, "Unknown", "Unknown", 1, 1, 1, 1.0, 3.0),
    ],
    "period_line_score": [
        ("g1", 1, 4, 3, 4, 3),
        ("g1", 3, 4, 0, 8, 3),
        ("g2", 1, 2, 0, 2, 0),
        ("g2", 2, -1, 0, 1, 0),
    ],
    "player_season_summary": [
        ("idle", 0, 0, 0, 0, 0, 0, 0, None, None),
        ("p", 3, 0, 1080, 15, 10, 10, 1, 30.0, 4.5 / 4),
        ("q", 1, 0, 0, 2, 0, 0, 0, None, 2.0),
        ("r", 1, 0, 0, 0, 0, 0, 0, None, None),
    ],
    "player_rolling_form": [
        ("p", "g1", OPENING, 1, 8, 8, 8.0, None),
        ("p", "g2", LAST_OF_JANUARY, 2, 2, 10, 5.0, 101),
        ("q", "g1", OPENING, 1, 2, 2, 2.0, None),
    ],
    "team_results_without_player": [
        ("H", "r", 1, 0, 1, 1, -1.0),
        ("V", "q", 1, 0, 1, 1, -1.0),
    ],
    "approx_busiest_shot_spots": [(0, 0, 3, 4), (250, 422, 1, 4)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return deliveries.land(tmp_path_factory.mktemp("worked"), **FEEDS)


@pytest.fixture(scope="module")
def results(spark, folder):
    def run_job(job: str) -> list[tuple]:
        return to_sorted_rows(JOBS[job](spark, folder))

    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(run_job, job) for job in EXPECTED}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(results, job):
    assert results[job].result() == EXPECTED[job]


def test_heat_map_smoothing_radius_is_three_cells(spark, folder):
    cells = {
        row[:2]: row[2:]
        for row in to_sorted_rows(JOBS["court_heat_map"](spark, folder))
    }
    assert len(cells) == 51 * 48
    assert cells[0, 0] == pytest.approx((3, 3.0, 2 / 3))
    assert cells[3, -3] == pytest.approx((0, 3 * math.exp(-4), 2 / 3))
    assert (cells[4, 0], cells[25, 42]) == ((0, 0.0, None), (1, 1.0, 1.0))
