"""Tests for the tables written by jobs that update or quarantine rows."""

from datetime import date

from pyspark.sql import functions as F

from hoopmart.plans import corrections, extracts, ingest, revisions, rosters
from hoopmart.plans.daily import load_star
from hoopmart.plans.questions import QuestionDesk
from hoopmart.quality import arrivals
from hoopmart.streaming.monitors import stream_live_scoreboard
from hoopmart.warehouse import star
from tests.support.compare import to_sorted_rows
from tests.support.deliveries import (
    EARLY_LANDED_AT,
    LATE_LANDED_AT,
    make_box_score,
    make_box_score_entry,
    make_game_row,
    make_roster_entry,
    make_roster,
    make_shot,
    make_shot_document,
    make_team,
)
from tests.support.inspection import get_file_mtimes


def test_merge_players_upserts_idempotently(land, warehouse):
    teams = [make_team("H"), make_team("V")]
    rosters.merge_players(
        land(teams=teams, player_index=[make_roster(1, make_roster_entry("p", "H"))]),
        warehouse,
    )
    feeds = land(
        player_index=[
            make_roster(2, make_roster_entry("p", "V"), make_roster_entry("q", "V"))
        ]
    )
    result_columns = ("player_id", "team_id", "action", "previous_team_id")
    assert to_sorted_rows(rosters.merge_players(feeds, warehouse), *result_columns) == [
        ("p", "V", "updated", "H"),
        ("q", "V", "inserted", None),
    ]
    assert (
        to_sorted_rows(rosters.merge_players(feeds, warehouse), "action")
        == [("unchanged",)] * 2
    )


def test_late_arriving_roster_splits_existing_stint(spark, land, warehouse):
    pages = [
        make_roster(1, make_roster_entry("p", "H")),
        make_roster(3, make_roster_entry("p", "H")),
    ]
    feeds = land(teams=[make_team("H")], player_index=pages)
    assert rosters.roster_history(spark, feeds.folder, warehouse.root).count() == 1
    land(
        player_index=[
            make_roster(2, make_roster_entry("p", "0"), landed_at=LATE_LANDED_AT)
        ]
    )
    assert to_sorted_rows(
        rosters.roster_history(spark, feeds.folder, warehouse.root)
    ) == [
        ("p", 1, "H", EARLY_LANDED_AT, LATE_LANDED_AT, 1),
        ("p", 2, None, LATE_LANDED_AT, EARLY_LANDED_AT, 1),
        ("p", 3, "H", EARLY_LANDED_AT, None, 1),
    ]


def test_rejected_roster_row_does_not_block_later_valid_row(spark, land, warehouse):
    draft_years = ["Undrafted", "2019", "2020"]
    page = make_roster(
        1, *(make_roster_entry("p", "H", DRAFT_YEAR=year) for year in draft_years)
    )
    feeds = land(teams=[make_team("H")], player_index=[page, page])
    for _ in range(2):
        rosters.constraint_checked_append(spark, feeds.folder, warehouse.root)
        assert to_sorted_rows(
            warehouse.read(rosters.VALIDATED_PLAYERS), "draft_year"
        ) == [(2019,)]
        rejected_rows = to_sorted_rows(
            warehouse.read(rosters.REJECTED_ROWS), "verdict", "draft_year"
        )
        assert rejected_rows == [("bad_number", "Undrafted"), ("duplicate_key", "2020")]


def test_corrections_ignore_late_arriving_stale_box_score(spark, land, warehouse):
    feeds = land(
        box_scores=[
            make_box_score(
                5,
                "g",
                [
                    make_box_score_entry("p", points=20),
                    make_box_score_entry("q", points=3),
                ],
            )
        ]
    )
    corrections.box_score_corrections_merge(spark, feeds.folder, warehouse.root)
    land(
        box_scores=[
            make_box_score(
                2, "g", [make_box_score_entry("p", points=10)], landed_at=LATE_LANDED_AT
            )
        ]
    )
    late_df = corrections.select_document_lines(
        feeds.landed(since=LATE_LANDED_AT), F.max("seq")
    )
    assert corrections.apply_corrections(late_df, warehouse).isEmpty()
    stored_df = warehouse.read(corrections.CORRECTED_LINES)
    assert to_sorted_rows(stored_df, "player_id", "pts", "seq") == [
        ("p", 20, 5),
        ("q", 3, 5),
    ]


def test_trades_and_revisions_are_queryable_and_not_overwritten_by_stale_data(
    land, warehouse
):
    tables = [star.INJURY_REPORT, star.GAME_PLAYERS]
    feeds = land(
        teams=[make_team("H"), make_team("V")],
        player_index=[
            make_roster(
                1,
                *(
                    make_roster_entry(player, "H")
                    for player in ("p", "struck", "added")
                ),
            )
        ],
        league_games=[
            make_game_row(1, "g", "H", "H vs. V"),
            make_game_row(2, "g", "V", "V @ H"),
        ],
        box_scores=[
            make_box_score(
                1,
                "g",
                [
                    make_box_score_entry("p", points=1),
                    make_box_score_entry("struck", points=2),
                ],
            )
        ],
    )
    load_star(feeds, warehouse, tables=tables)
    revised_entries = [
        make_box_score_entry("p", points=20),
        make_box_score_entry("added", played=0, reason="ILL"),
        make_box_score_entry("unlisted"),
    ]
    land(
        player_index=[make_roster(5, make_roster_entry("p", "V"))],
        box_scores=[make_box_score(5, "g", revised_entries)],
    )
    revisions.revise_star(feeds, warehouse)

    query = """SELECT player_id, team_id, b.pts, not_playing_reason FROM star_box_scores b
        FULL JOIN star_injury_report USING (game_id, player_id)
        JOIN star_players USING (player_id)"""
    result_rows = to_sorted_rows(QuestionDesk(warehouse).run(query))
    assert result_rows == [("added", "H", None, "ILL"), ("p", "V", 20, None)]
    assert to_sorted_rows(warehouse.read(star.GAME_PLAYERS)) == [
        ("g", "added"),
        ("g", "p"),
    ]

    mtimes_before = get_file_mtimes(warehouse.root)
    land(
        player_index=[
            make_roster(2, make_roster_entry("p", "H"), landed_at=LATE_LANDED_AT)
        ],
        box_scores=[
            make_box_score(
                2,
                "g",
                [make_box_score_entry("struck", points=9)],
                landed_at=LATE_LANDED_AT,
            )
        ],
    )
    revisions.revise_star(feeds.landed(since=LATE_LANDED_AT), warehouse)
    load_star(feeds, warehouse, tables=tables)
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_parses_poll_with_duplicate_json_keys(spark, land):
    # The responses are synthetic.
    home_json = '{"personId": "a", "x": 1, "x": 2, "statistics": {"points": 7}}, 5'
    away_json = '{"personId": "b", "statistics": {"points": "7"}}'
    teams_json = f'"homeTeam": {{"players": [{home_json}]}}, "awayTeam": {{"players": [{away_json}]}}'
    bodies = [
        f'{{"period": 2, "note": 1, "note": 2, {teams_json}}}',
        f'{{"period": 1, {teams_json}}}'.replace('"x": 1,', ""),
        '{"note": 1, "note": 2, "homeTeam": 5}',
        "{'note': 1}",
        '{"note": 1, "note": NaN}',
    ]
    base_poll = {"landed_at": EARLY_LANDED_AT, "game_id": "g"}
    polls = [{**base_poll, "seq": seq, "body": body} for seq, body in enumerate(bodies)]
    landing_dir = land(live_box_polls=polls).folder
    assert to_sorted_rows(
        ingest.ingest_live_box_json(spark, landing_dir).drop("game_id")
    ) == [
        (0, "ok", 2, 2, 1, 7, None),
        (1, "ok", 1, 2, 1, 7, None),
        (2, "no_players", None, 0, 0, None, None),
        (3, "malformed", None, None, None, None, None),
        (4, "malformed", None, None, None, None, None),
    ]
    assert to_sorted_rows(stream_live_scoreboard(spark, landing_dir)) == [
        ("g", 2, 7, 0, "a", 7)
    ]


def test_ingest_quarantines_invalid_polls_and_stores_valid_entries(
    spark, land, warehouse
):
    # The HTML error page is synthetic.
    valid_body = (
        '{"awayTeam": {"players": [{"personId": "07", "statistics": {"points": 3}}]}}'
    )
    bodies = enumerate([valid_body, None, "<html>busy</html>"])
    polls = [
        {"seq": seq, "landed_at": EARLY_LANDED_AT, "game_id": "g", "body": body}
        for seq, body in bodies
    ]
    ingest.ingest_live_box_json(
        spark, land(live_box_polls=polls * 2).folder, warehouse.root
    )
    entries_df = warehouse.read(ingest.LIVE_PLAYERS)
    assert to_sorted_rows(entries_df, "player_id", "homeoraway", "pts") == [
        ("07", "Away", 3)
    ]
    quarantined_df = warehouse.read(ingest.QUARANTINED_POLLS)
    assert to_sorted_rows(quarantined_df, "seq", "reason") == [
        (1, "no_body"),
        (2, "malformed"),
    ]


def test_failed_shot_requests_are_quarantined_once(spark, land, warehouse):
    failed_document = make_shot_document(1, data=None, request_player_id="p")
    feeds = land(shot_chart=[failed_document, failed_document, make_shot_document(2)])
    arrivals.shot_document_audit(spark, feeds.folder, warehouse.root)
    quarantined_df = warehouse.read(arrivals.FAILED_SHOT_REQUESTS)
    assert to_sorted_rows(
        quarantined_df, "seq", "request_game_id", "request_player_id"
    ) == [(1, "g1", "p")]


def test_dashboard_extract_refreshes_only_requested_dates(spark, land, warehouse):
    game_ids = {1: "g1", 2: "g2"}
    feeds = land(
        league_games=[
            make_game_row(n, game_id, "H", "", game_date=f"2025-01-0{n}")
            for n, game_id in game_ids.items()
        ],
        box_scores=[
            make_box_score(n, game_id, [make_box_score_entry("p")])
            for n, game_id in game_ids.items()
        ],
        shot_chart=[
            make_shot_document(n, make_shot(game_id, 1, "p", 0, 0))
            for n, game_id in game_ids.items()
        ],
    )
    extracts.dashboard_shot_extract(spark, feeds.folder, warehouse.root)
    land(
        shot_chart=[
            make_shot_document(
                3, *(make_shot(game_id, 2, "p", 0, 0) for game_id in game_ids.values())
            )
        ]
    )
    refresh_dates = [date(2025, 1, 2)]
    refreshed_df = extracts.dashboard_shot_extract(
        spark, feeds.folder, warehouse.root, refresh_dates
    )
    assert to_sorted_rows(refreshed_df, "game_id", "event_id") == [
        ("g1", "1"),
        ("g2", "1"),
        ("g2", "2"),
    ]
