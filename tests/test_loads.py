"""Tests for idempotency, failure recovery and consistency of the daily load and season rebuild."""

from datetime import date

import pytest

from hoopmart import Feeds, Season
from hoopmart.plans import star_load
from hoopmart.plans.backfill import Backfill
from hoopmart.plans.daily import DailyLoad, load_dimensions, load_star
from hoopmart.plans.incremental import PENDING_LINES, IncrementalLoad, flatten_feeds
from hoopmart.quality.stored import check_stored_star, count_violations
from hoopmart.warehouse import normalised, star
from tests.support.compare import assert_results_equal, to_sorted_rows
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
from tests.support.inspection import get_file_mtimes


@pytest.fixture
def one_game(land) -> Feeds:
    home_stats = {
        "fgm": 23,
        "fga": 40,
        "fg3m": 5,
        "ftm": 9,
        "oreb": 10,
        "dreb": 30,
        "pts": 61,
    }
    return land(
        teams=[make_team("H"), make_team("V")],
        player_index=[
            make_roster(1, make_roster_entry("p", "H"), make_roster_entry("q", "V"))
        ],
        league_games=[
            make_game_row(1, "g1", "H", "H vs. V", **home_stats),
            make_game_row(2, "g1", "V", "V @ H"),
        ],
        box_scores=[
            make_box_score(
                1,
                "g1",
                [
                    make_box_score_entry("p", points=10),
                    make_box_score_entry("unlisted"),
                ],
            )
        ],
        play_by_play=[make_play(1, "g1", "0 - 2")],
        shot_chart=[
            make_shot_document(1, make_shot("g1", 1, "p", 0, 0)),
            make_shot_document(2, headers=None),
        ],
    )


def test_daily_load_is_idempotent(one_game, warehouse):
    rows_added = load_star(one_game, warehouse)
    assert rows_added == dict.fromkeys(rows_added, 1) | {
        "teams": 2,
        "players": 2,
        "team_stats": 2,
    }
    mtimes_before = get_file_mtimes(warehouse.root)
    assert set(load_star(one_game, warehouse).values()) == {0}
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_skipped_shot_documents_are_counted_in_every_run(one_game, warehouse):
    load_star(one_game, warehouse, tables=[star.GAMES, star.PLAYERS])
    for _ in range(2):
        load = DailyLoad(one_game, warehouse)
        load.load_shots()
        assert load.skipped_documents == 1


def test_revision_inserts_new_players_without_updating_existing_rows(
    one_game, land, warehouse
):
    bridge_tables = [star.GAME_PLAYERS]
    load_star(one_game, warehouse, tables=bridge_tables)
    revised_feeds = land(
        box_scores=[
            make_box_score(
                0,
                "g1",
                [make_box_score_entry("p", points=99)],
                [make_box_score_entry("q", points=4)],
            )
        ]
    )
    DailyLoad(revised_feeds, warehouse, tables=bridge_tables).run()
    box_scores_df = warehouse.read(star.BOX_SCORES, with_run=True)
    assert to_sorted_rows(box_scores_df, "player_id", "pts", "load_run") == [
        ("p", 10, 1),
        ("q", 4, 2),
    ]
    assert to_sorted_rows(warehouse.read(star.GAME_PLAYERS)) == [
        ("g1", "p"),
        ("g1", "q"),
    ]


def test_facts_are_deferred_for_late_arriving_game_row_and_player(land, warehouse):
    feeds = land(
        teams=[make_team("H"), make_team("V")],
        player_index=[
            make_roster(1, make_roster_entry("p", "H")),
            make_roster(2, make_roster_entry("q", "V"), landed_at=LATE_LANDED_AT),
        ],
        league_games=[
            make_game_row(1, "g1", "H", "H vs. V"),
            make_game_row(2, "g1", "V", "V @ H", landed_at=LATE_LANDED_AT),
        ],
        box_scores=[
            make_box_score(
                1,
                "g1",
                [make_box_score_entry("p"), make_box_score_entry("unlisted")],
                [make_box_score_entry("q")],
            )
        ],
        play_by_play=[make_play(1, "g1", "0 - 2")],
        shot_chart=[
            make_shot_document(
                1, make_shot("g1", 1, "p", 0, 0), make_shot("g1", 2, "q", 5, 5)
            )
        ],
    )

    def load_and_count_rows(batch: Feeds) -> list[int]:
        IncrementalLoad(feeds, warehouse).take(flatten_feeds(batch))
        counts = dict(
            to_sorted_rows(warehouse.row_counts(star.TABLES), "table_name", "row_count")
        )
        return [counts[table.name] for table in star.TABLES]

    assert load_and_count_rows(feeds.landed(before=LATE_LANDED_AT)) == [
        2,
        1,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
    ]
    assert load_and_count_rows(feeds.landed(since=LATE_LANDED_AT)) == [
        2,
        2,
        1,
        2,
        2,
        2,
        2,
        1,
        2,
        2,
    ]
    assert to_sorted_rows(warehouse.read(PENDING_LINES), "player_id") == [("unlisted",)]
    mtimes_before = get_file_mtimes(warehouse.root)
    load_and_count_rows(feeds)
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_daily_load_rejects_feeds_that_exclude_earlier_deliveries(one_game, warehouse):
    with pytest.raises(ValueError, match="would lose"):
        DailyLoad(one_game.landed(since=LATE_LANDED_AT), warehouse)


def test_games_after_as_of_date_are_deferred(one_game, warehouse):
    for as_of, expected_count in ((date(2024, 11, 29), 0), (date(2024, 11, 30), 1)):
        season = Season(date(2024, 10, 22), as_of)
        assert (
            load_star(one_game, warehouse, season, [star.GAMES])["games"]
            == expected_count
        )


def test_single_table_load_includes_only_its_dependencies(one_game, warehouse):
    rows_added = load_star(one_game, warehouse, tables=[star.GAME_PLAYERS])
    assert list(rows_added) == [
        "teams",
        "players",
        "games",
        "box_scores",
        "game_players",
    ]
    assert rows_added["game_players"] == 1


def test_unknown_step_is_rejected_before_any_step_runs(one_game, warehouse):
    with pytest.raises(ValueError, match="rebounds"):
        DailyLoad(one_game, warehouse).run(["games", "rebounds"])
    assert get_file_mtimes(warehouse.root) == {}


def test_failed_step_aborts_run(one_game, warehouse):
    # Write a corrupt file to force the step to fail.
    with open(f"{one_game.path('play_by_play')}/damaged.parquet", "w") as file:
        file.write("not a Parquet file")
    with pytest.raises(Exception, match="damaged.parquet"):
        load_star(one_game, warehouse)
    assert warehouse.last_run(star.GAME_PLAYERS) == 1
    assert warehouse.last_run(star.SCORE_TIMELINE, star.SHOT_EVENTS) == 0


def test_load_resumed_mid_step_matches_uninterrupted_load(
    spark, hostile_folder, hostile_star, warehouse
):
    feeds = Feeds(spark, hostile_folder)
    load_dimensions(feeds, warehouse)
    interrupt_after = [star.GAMES, star.BOX_SCORES, star.SHOT_EVENTS]

    def interrupt_once(table, rows_added):
        if table in interrupt_after:
            interrupt_after.remove(table)
            raise InterruptedError

    for unwritten_table in (
        star.TEAM_STATS,
        star.INJURY_REPORT,
        star.SHOT_DESCRIPTIONS,
    ):
        with pytest.raises(InterruptedError):
            DailyLoad(feeds, warehouse, after_write=interrupt_once).run()
        assert warehouse.last_run(unwritten_table) == 0
    DailyLoad(feeds, warehouse).run()
    for table in star.TABLES:
        assert_results_equal(warehouse.read(table), hostile_star.read(table))


def test_rebuild_derives_columns_omitted_from_normalised_tables(
    spark, one_game, warehouse
):
    star_load.rebuild(one_game, warehouse)
    view_df = spark.sql("SELECT * FROM team_stats_derived WHERE team_id = 'H'")
    stat_exprs = ("float(fg_pct)", "reb", "pts")
    assert view_df.selectExpr(*stat_exprs, "pts_as_written").first() == pytest.approx(
        (0.58, 40, 60, 37)
    )
    stored_df = warehouse.read(star.TEAM_STATS).filter("team_id = 'H'")
    assert stored_df.selectExpr(*stat_exprs).first() == pytest.approx((0.58, 40, 60))
    assert "pts" not in warehouse.read(normalised.TEAM_STATS).columns


def test_interrupted_rebuild_resumes_and_matches_daily_load_keys(
    spark, hostile_folder, hostile_star, warehouse
):
    feeds = Feeds(spark, hostile_folder)
    partial_backfill = Backfill(feeds, warehouse)
    partial_backfill.load_dimensions()
    partial_backfill.load_box_scores()
    star_load.rebuild(feeds, warehouse)
    for table in star.TABLES:
        if table is not star.SHOT_DESCRIPTIONS:
            key_dfs = (
                source.read(table).select(*table.key)
                for source in (warehouse, hostile_star)
            )
            assert_results_equal(*key_dfs)

    mtimes_before = get_file_mtimes(warehouse.root)
    star_load.rebuild(feeds, warehouse)
    load_star(feeds, warehouse)
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_unknown_team_with_known_abbreviation_violates_foreign_keys(
    spark, one_game, land
):
    guest_row = make_game_row(4, "g2", "guest", "V @ H", team_abbreviation="V")
    feeds = land(league_games=[make_game_row(3, "g2", "H", "H vs. V"), guest_row])
    assert to_sorted_rows(
        check_stored_star(spark, feeds.folder).filter("bad_rows > 0")
    ) == [
        ("games", "references", "visiting_team_id", 1),
        ("team_stats", "references", "team_id", 1),
    ]


def test_detects_violations_in_rows_written_directly_to_storage(spark, warehouse):
    rows = [("g", date(2025, 1, 1)), ("g", date(2025, 1, 1)), ("h", None)]
    partition_path = f"{warehouse.path(normalised.GAMES)}/load_run=1"
    spark.createDataFrame(rows, normalised.GAMES.schema).write.parquet(partition_path)
    violations_df = count_violations(warehouse, [normalised.GAMES])
    assert to_sorted_rows(violations_df, "rule", "bad_rows") == [
        ("not_null", 1),
        ("unique", 2),
    ]
