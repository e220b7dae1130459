"""Tests for reports: hand-calculated results, report parameters and star schema inputs."""

from datetime import date

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from hoopmart.definitions import with_shared_ctes
from hoopmart.plans import entities
from hoopmart.reports import form, game_flow, games, scorers, shot_maps, zones
from hoopmart.warehouse import star
from tests.support.compare import assert_results_equal, to_sorted_rows, run_sql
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


@pytest.fixture
def comeback(land) -> str:
    """Land a game where the home team erases a deficit with a 9-0 run ending in overtime."""
    events = [
        make_play(1, "g", "3 - 0", "10:00"),
        make_play(2, "g", "3 - 3", "9:00"),
        make_play(3, "g", "3 - 6", "2:00", period=4),
        make_play(4, "g", "3 - 9", "1:00", period=5),
        make_play(5, "g", "3-0", "0:30", period=5),
    ]
    return land(play_by_play=events[::-1]).folder


def test_game_flow_reports_leads_and_scoring_runs(spark, comeback):
    leads_df = game_flow.lead_tracker(spark, comeback)
    expected = [(1, 120, -3), (2, 180, 0), (3, 2760, 3), (4, 3120, 6)]
    assert to_sorted_rows(leads_df, "step", "elapsed_seconds", "lead") == expected
    assert to_sorted_rows(game_flow.game_lead_summary(spark, comeback)) == [
        ("g", 1, 1, 6, 3, 6, 420, 60)
    ]
    assert to_sorted_rows(game_flow.scoring_runs(spark, comeback)) == [
        ("g", 2, 4, "Home", 9, 1)
    ]
    assert game_flow.scoring_runs(spark, comeback, min_points=10).isEmpty()


def test_clutch_shooting_uses_score_before_shot(spark, comeback, land):
    def make_timed_shot(
        player_id: str, period: int, seconds: int, game_id: str = "g"
    ) -> dict:
        clock = {"PERIOD": period, "MINUTES_REMAINING": 0, "SECONDS_REMAINING": seconds}
        return make_shot(game_id, 1, player_id, 0, 0, **clock)

    clutch_shots = [
        make_timed_shot("on time", 4, 300),
        make_timed_shot("made it six", 5, 60),
    ]
    other_shots = [
        make_timed_shot("early", 4, 301),
        make_timed_shot("six ahead", 5, 59),
        make_timed_shot("no timeline", 4, 10, "other"),
    ]
    land(shot_chart=[make_shot_document(1, *clutch_shots, *other_shots)])
    clutch_df = game_flow.clutch_shooting(spark, comeback)
    assert to_sorted_rows(clutch_df, "player_id") == [("made it six",), ("on time",)]


def test_bench_game_ends_injury_spell_without_counting_as_return(spark, land):
    statuses = [(0, "KNEE"), (0, "KNEE"), (0, None), (0, "KNEE"), (1, None), (0, "FLU")]
    days = range(1, len(statuses) + 1)
    feeds = land(
        league_games=[
            make_game_row(n, f"g{n}", "H", "", game_date=f"2025-01-0{n}") for n in days
        ],
        box_scores=[
            make_box_score(-n, f"g{n}", [make_box_score_entry("p", *status)])
            for n, status in zip(days, statuses)
        ],
    )
    spells_df = form.injury_absence_spells(spark, feeds.folder)
    assert to_sorted_rows(
        spells_df, "first_game_id", "reason", "games_missed", "return_date"
    ) == [
        ("g1", "KNEE", 2, date(2025, 1, 5)),
        ("g4", "KNEE", 1, date(2025, 1, 5)),
        ("g6", "FLU", 1, None),
    ]


def test_played_only_excludes_bench_games_from_average(spark, land):
    feeds = land(
        teams=[make_team("H")],
        player_index=[
            make_roster(
                1, make_roster_entry("star", "H"), make_roster_entry("steady", "H")
            )
        ],
        box_scores=[
            make_box_score(
                1,
                "g1",
                [
                    make_box_score_entry("star", points=30),
                    make_box_score_entry("steady", points=20),
                ],
            ),
            make_box_score(
                2,
                "g2",
                [
                    make_box_score_entry("star", played=0, points=0),
                    make_box_score_entry("steady", points=20),
                ],
            ),
        ],
    )
    for played_only, expected_leader in (
        (False, ("steady", 20.0)),
        (True, ("star", 30.0)),
    ):
        top_scorer_df = scorers.top_scorers_average(
            spark, feeds.folder, count=1, played_only=played_only
        )
        assert to_sorted_rows(top_scorer_df, "player_id", "avg_points") == [
            expected_leader
        ]


def test_top_five_scorers_are_prefix_of_top_twenty(spark, sample_folder):
    top_twenty_df = scorers.top_scorers_total(spark, sample_folder)
    assert_results_equal(
        scorers.top_scorers_total(spark, sample_folder, count=5),
        top_twenty_df.filter("rank <= 5"),
    )


@pytest.mark.parametrize(
    "report",
    [
        game_flow.lead_tracker,
        games.game_shooting_percentages,
        games.game_box_score_sheet,
        games.game_player_measures,
    ],
)
def test_report_filters_by_game_id(spark, hostile_folder, report):
    expected = (
        report(spark, hostile_folder).toArrow().filter(_is_in("game_id", ["003"]))
    )
    assert expected.num_rows > 0
    assert_results_equal(report(spark, hostile_folder, game_id="003"), expected)


@pytest.mark.parametrize(
    "report", [shot_maps.game_shot_chart, shot_maps.game_shot_density]
)
def test_shot_report_filters_by_game_and_player_ids(spark, hostile_folder, report):
    player_ids = ["900", "007", "7", "12"]
    predicate = _is_in("game_id", ["003"]) & _is_in("player_id", player_ids)
    expected = report(spark, hostile_folder).toArrow().filter(predicate)
    assert expected.num_rows > 0
    assert_results_equal(
        report(spark, hostile_folder, game_id="003", player_ids=player_ids), expected
    )


def test_shot_density_bins_by_cell_width(spark, land):
    document = make_shot_document(
        1, make_shot("g", 1, "p", -1, 0), make_shot("g", 2, "p", -99, 0, made=0)
    )
    density_df = shot_maps.game_shot_density(
        spark, land(shot_chart=[document]).folder, cell_width=100
    )
    assert to_sorted_rows(density_df) == [("g", "p", -1, 0, 2, 1, 1.0)]


def test_game_picker_filters_preserve_list_position(spark, sample_folder):
    game = games.game_picker(spark, sample_folder).filter("list_position = 9").first()
    filters = game.game_date, game.home_team, game.visiting_team
    assert games.game_picker(spark, sample_folder, *filters).collect() == [game]


def test_zone_shooting_is_empty_for_unknown_player_name(spark, hostile_folder):
    assert zones.named_player_zone_shooting(spark, hostile_folder, "No' Body").isEmpty()


def test_reports_run_on_star_schema_tables(hostile_star, hostile_folder):
    read = hostile_star.read
    points_df = scorers.aggregate_points_by_player(
        read(star.BOX_SCORES), read(star.PLAYERS)
    )
    season_points_sql = """SELECT player_id, sum(pts)::BIGINT AS total_points FROM lines
        SEMI JOIN whole_games USING (game_id) SEMI JOIN players USING (player_id) GROUP BY ALL"""
    expected = run_sql(hostile_folder, with_shared_ctes(season_points_sql))
    assert_results_equal(points_df.select("player_id", "total_points"), expected)

    located_shots_df = read(star.SHOT_EVENTS).dropna(subset=entities.LOCATION_KEY)
    shots_df = entities.join_location_attributes(
        read(star.SHOT_EVENTS), read(star.SHOT_DESCRIPTIONS), *zones.ZONE_COLUMNS
    )
    total_made = (
        zones.aggregate_shooting(shots_df, *zones.ZONE_COLUMNS)
        .agg(F.sum("made"))
        .first()
    )
    assert total_made == located_shots_df.agg(F.sum("shot_made")).first()

    sheet_df = games.box_score_sheet(
        read(star.BOX_SCORES).join(read(star.INJURY_REPORT), list(entities.LINE_KEY)),
        read(star.PLAYERS),
    )
    assert sheet_df.count() == read(star.BOX_SCORES).count()
    assert not game_flow.summarise_leads(read(star.SCORE_TIMELINE)).isEmpty()


def _is_in(column: str, values: list[str]) -> pc.Expression:
    return pc.field(column).isin(values)
