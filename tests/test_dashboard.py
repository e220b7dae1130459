"""Test that dashboard datasets are built from the persisted star schema only."""

from decimal import Decimal

from hoopmart.catalog import JOBS
from hoopmart.plans.daily import load_star
from hoopmart.reports import dashboard
from hoopmart.warehouse import star
from tests.support.compare import assert_results_equal, to_sorted_rows
from tests.support.deliveries import (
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

MATCHUPS = {"H": "H vs. V", "V": "V @ H"}


def test_each_dataset_matches_its_star_schema_report(
    spark, hostile_folder, hostile_star
):
    for name, export in dashboard.refresh(hostile_star).items():
        report = JOBS.get(name) or JOBS[f"game_{name}"]
        assert_results_equal(
            export.read(), report(spark, "no feeds", root=hostile_star.root)
        )
        assert export.read().dtypes == report(spark, hostile_folder).dtypes


def test_refreshing_one_game_leaves_other_games_unchanged(spark, land, warehouse):
    team_games = [
        (game_id, *matchup) for game_id in ("g1", "g2") for matchup in MATCHUPS.items()
    ]
    shooting_stats = {"points": 9, "fieldGoalsMade": 23, "fieldGoalsAttempted": 40}
    players = [
        make_box_score_entry("q", **shooting_stats),
        make_box_score_entry("p", points=9),
        make_box_score_entry("unlisted", points=50),
    ]
    shots = make_shot("g1", 1, "p", 0, 250, SHOT_TYPE="3PT Shot"), make_shot(
        "g1", 2, "p", 300, 0
    )
    feeds = land(
        teams=[make_team("H"), make_team("V")],
        player_index=[
            make_roster(1, make_roster_entry("p", "H"), make_roster_entry("q", "H"))
        ],
        league_games=[
            make_game_row(seq, *team_game) for seq, team_game in enumerate(team_games)
        ],
        box_scores=[make_box_score(1, "g1", players)],
        play_by_play=[
            make_play(1, "g1", "0 - 2"),
            make_play(2, "g1", "3 - 2", clock="late"),
        ],
        shot_chart=[make_shot_document(1, *shots)],
    )
    load_star(feeds, warehouse)
    assert to_sorted_rows(
        dashboard.dashboard_refresh(spark, "no feeds", warehouse.root)
    ) == [
        ("g1", "2024-11-30 H VS V", 1, 2, 2, 1, 1, 2, Decimal("0.58"), None, "p"),
        ("g2", "2024-11-30 H VS V", 0, None, 0, 0, 0, 0, None, None, None),
    ]

    land(
        play_by_play=[make_play(3, "g1", "5 - 2", "9:00"), make_play(4, "g2", "1 - 0")]
    )
    load_star(feeds, warehouse, tables=[star.SCORE_TIMELINE])
    refreshed_df = dashboard.dashboard_refresh(
        spark, "no feeds", warehouse.root, game_ids=["g2"]
    )
    assert to_sorted_rows(refreshed_df, "game_id", "final_lead") == [
        ("g1", 2),
        ("g2", -1),
    ]
