"""Tests for how many full rows the loads process beyond those they insert."""

from collections import Counter

import pytest

from hoopmart import Feeds, Warehouse, workspace
from hoopmart.operators import joins
from hoopmart.plans import entities
from hoopmart.plans.daily import DailyLoad, load_star
from hoopmart.plans.incremental import IncrementalLoad, flatten_feeds
from hoopmart.warehouse import star, store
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
from tests.support.inspection import get_executed_plan

GAMES = list(enumerate(["g1", "g2", "g3"]))


@pytest.fixture
def feeds(land) -> Feeds:
    sides = [(0, "H", "H vs. V"), (10, "V", "V @ H")]
    return land(
        teams=[make_team("H"), make_team("V")],
        player_index=[make_roster(1, make_roster_entry("p", "H"))],
        league_games=[
            make_game_row(seq + offset, game_id, *side)
            for seq, game_id in GAMES
            for offset, *side in sides
        ],
        box_scores=[
            make_box_score(
                seq,
                game_id,
                [make_box_score_entry("p"), make_box_score_entry("unlisted")],
            )
            for seq, game_id in GAMES
        ],
        play_by_play=[
            make_play(seq, game_id, "0 - 2")
            for seq, game_id in [*GAMES, (9, "unknown")]
        ],
        shot_chart=[
            make_shot_document(seq, make_shot(game_id, 1, "p", 0, 0))
            for seq, game_id in GAMES
        ],
    )


@pytest.fixture
def offered(monkeypatch) -> dict[str, int]:
    """Track the input row count of the latest `append_new` call for each table."""
    counts = {}
    original_append_new = Warehouse.append_new

    def append_new_spy(self, table, df, **options) -> int:
        counts[table.name] = df.count()
        return original_append_new(self, table, df, **options)

    monkeypatch.setattr(Warehouse, "append_new", append_new_spy)
    return counts


def test_noop_step_passes_no_rows_to_append(feeds, warehouse, offered):
    steps = ["shots", "score_timeline", "box_scores"]
    DailyLoad(feeds, warehouse).run(steps)
    assert len(offered) == 5 and not any(offered.values())
    load_star(feeds, warehouse)
    offered.clear()
    DailyLoad(feeds, warehouse).run(steps)
    assert len(offered) == 5 and not any(offered.values())


@pytest.fixture
def staged(monkeypatch) -> Counter:
    """Track the number of values written to staging storage for each column."""
    counts = Counter()
    original_write = workspace._written

    def write_spy(df, path):
        staged_df = original_write(df, path)
        counts.update(dict.fromkeys(df.columns, staged_df.count()))
        return staged_df

    monkeypatch.setattr(workspace, "_written", write_spy)
    return counts


def test_incremental_load_stages_each_score_once(feeds, land, warehouse, staged):
    load_star(feeds, warehouse, tables=[star.SCORE_TIMELINE])
    land(play_by_play=[make_play(20, "g1", "0 - 4", landed_at=LATE_LANDED_AT)])
    IncrementalLoad(feeds, warehouse).take(
        flatten_feeds(feeds.landed(since=LATE_LANDED_AT))
    )
    assert staged["time_left"] == 1
    assert warehouse.read(star.SCORE_TIMELINE).count() == 4


def test_incremental_load_aggregates_shot_locations_across_stored_games(
    feeds, warehouse, staged
):
    IncrementalLoad(feeds, warehouse).take(flatten_feeds(feeds))
    assert staged["shot_distance"] == 1
    assert warehouse.read(star.SHOT_DESCRIPTIONS).count() == 1


def test_partially_completed_step_passes_rows_only_to_unwritten_table(
    feeds, warehouse, offered
):
    load_star(feeds, warehouse, tables=[star.BOX_SCORES, star.SHOT_EVENTS])
    offered.clear()
    rows_added = DailyLoad(feeds, warehouse).run(["box_scores", "shots"])
    assert rows_added == {
        "box_scores": 0,
        "injury_report": 3,
        "shot_events": 0,
        "shot_descriptions": 1,
    }
    assert offered["box_scores"] == offered["shot_events"] == 0


def test_rerun_processes_only_games_with_missing_rows(feeds, land, warehouse, offered):
    tables = [star.SCORE_TIMELINE, star.SHOT_EVENTS, star.SHOT_DESCRIPTIONS]
    load_star(feeds, warehouse, tables=tables)
    land(
        play_by_play=[make_play(20, "g1", "0 - 4")],
        shot_chart=[make_shot_document(20, make_shot("g2", 2, "unlisted", 7, 7))],
    )
    rows_added = DailyLoad(feeds, warehouse).run(["score_timeline", "shots"])
    assert rows_added == {"score_timeline": 1, "shot_events": 0, "shot_descriptions": 1}
    assert (offered["score_timeline"], offered["shot_events"]) == (2, 2)
    assert to_sorted_rows(warehouse.read(star.SHOT_DESCRIPTIONS), "loc_x") == [
        (0,),
        (7,),
    ]


@pytest.fixture
def calls_of(monkeypatch):
    """Return a helper that spies on a function, recording each call as `(*args, result)`."""

    def spy_on(target, name: str) -> list[tuple]:
        calls, original = [], getattr(target, name)

        def record_call(*args):
            calls.append((*args, result := original(*args)))
            return result

        monkeypatch.setattr(target, name, record_call)
        return calls

    return spy_on


def test_key_comparison_covers_only_stored_games_and_avoids_sort(
    feeds, land, warehouse, calls_of
):
    load_star(feeds, warehouse, tables=[star.SCORE_TIMELINE])
    land(play_by_play=[make_play(20, "g1", "0 - 4")])
    comparison_calls = calls_of(DailyLoad, "_lacking")
    append_calls = calls_of(store, "missing_from")
    assert DailyLoad(feeds, warehouse).run(["score_timeline"]) == {"score_timeline": 1}
    ((_, incoming_df, _, missing_df),), ((_, stored_df, _, _),) = (
        comparison_calls,
        append_calls,
    )
    assert to_sorted_rows(incoming_df, "game_id") == [
        ("g1",),
        ("g1",),
        ("g2",),
        ("g3",),
    ]
    assert "Sort" not in get_executed_plan(missing_df)
    assert to_sorted_rows(stored_df, "game_id") == [("g1",)]


def test_falls_back_to_sort_merge_join_when_keys_exceed_hash_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HASHED_KEYS", 10)
    joined_df = joins.join_dimension(
        spark.range(10), joins.get_keys_for_shuffle_join(spark.range(10_000)), ["id"]
    )
    assert "SortMergeJoin" in get_executed_plan(joined_df)


def test_shots_at_known_locations_are_not_reaggregated(
    feeds, land, warehouse, calls_of
):
    tables = [star.SHOT_DESCRIPTIONS]
    load_star(feeds, warehouse, tables=tables)
    land(shot_chart=[make_shot_document(20, make_shot("g2", 2, "p", 7, 7))])
    description_calls = calls_of(entities, "descriptions")
    assert DailyLoad(feeds, warehouse, tables=tables).run(["shots"]) == {
        "shot_descriptions": 1
    }
    ((input_df, _),) = description_calls
    assert to_sorted_rows(input_df, "loc_x") == [(7,)]
