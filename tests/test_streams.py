"""Tests that stream output is unaffected by batching, arrival order, replays or restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from hoopmart import Feeds
from hoopmart.definitions import get_sql_definition
from hoopmart.streaming import loads, monitors, star_stream
from hoopmart.warehouse import star
from hoopmart.warehouse.versions import VersionStore
from tests.support import deliveries
from tests.support.compare import assert_results_equal, to_sorted_rows, run_sql
from tests.support.deliveries import (
    make_box_score,
    make_box_score_entry,
    make_roster_entry,
    make_play,
    make_roster,
    make_shot,
    make_shot_document,
)
from tests.support.inspection import get_executed_plan, get_file_mtimes

STREAM_JOBS = [
    loads.stream_new_games,
    loads.stream_box_scores,
    loads.stream_score_timeline,
    loads.stream_shot_descriptions,
    monitors.stream_live_scoreboard,
    monitors.stream_landing_windows,
    monitors.stream_game_readiness,
]
STATIC_FEEDS = ("teams", "excluded_games", "player_index")


def commit_then_crash(versions, *arguments, commit=VersionStore.add):
    commit(versions, *arguments)
    raise InterruptedError


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_incremental_runs_with_crash_match_batch_result(
    spark, land, warehouse, hostile_deliveries, monkeypatch, job
):
    def land_and_run(batch_index: int):
        streaming_feeds = (
            feed for feed in hostile_deliveries if feed not in STATIC_FEEDS
        )
        land(
            **{
                feed: hostile_deliveries[feed][batch_index::3]
                for feed in streaming_feeds
            }
        )
        return job(spark, landing_dir, warehouse.root)

    landing_dir = land(
        **{feed: hostile_deliveries[feed] for feed in STATIC_FEEDS}
    ).folder
    land_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionStore, "add", commit_then_crash)
        land_and_run(1)
    assert_results_equal(land_and_run(2), run_sql(landing_dir, get_sql_definition(job)))


def test_star_stream_matches_daily_load_keys_with_late_arriving_dimensions(
    spark, land, warehouse, hostile_deliveries, hostile_star, monkeypatch
):
    reference_data = {
        feed: hostile_deliveries[feed] for feed in ("teams", "excluded_games")
    }
    initial_counts = {"player_index": 3, "league_games": 60}
    initial_counts |= {"box_scores": 70, "play_by_play": 1000, "shot_chart": 170}
    landing_dir = land(
        **reference_data,
        **{feed: hostile_deliveries[feed][:n] for feed, n in initial_counts.items()},
    ).folder
    star_stream.stream_star_load(spark, landing_dir, warehouse.root)
    land(**{feed: hostile_deliveries[feed][n:] for feed, n in initial_counts.items()})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionStore, "add", commit_then_crash)
        star_stream.stream_star_load(spark, landing_dir, warehouse.root)

    result_df = star_stream.stream_star_load(spark, landing_dir, warehouse.root)
    assert_results_equal(
        result_df,
        run_sql(landing_dir, get_sql_definition(star_stream.stream_star_load)),
    )
    for table in star.TABLES:
        assert_results_equal(
            *(
                source.read(table).select(*table.key)
                for source in (warehouse, hostile_star)
            )
        )


def test_pending_box_scores_load_when_player_arrives_mid_stream(land, warehouse):
    box_score = make_box_score(
        1,
        "g",
        [make_box_score_entry("p", points=1), make_box_score_entry("signed", points=2)],
    )
    reference_data = {
        "teams": [deliveries.make_team("H")],
        "player_index": [make_roster(1, make_roster_entry("p", "H"))],
    }
    stream = loads.BoxScoresStream(
        land(**reference_data, box_scores=[box_score]), warehouse
    )
    query = stream.start(every="200 milliseconds")
    try:
        query.processAllAvailable()
        assert to_sorted_rows(stream.result(), "player_id", "pts") == [("p", 1)]
        land(player_index=[make_roster(2, make_roster_entry("signed", "H"))])
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_rows(stream.result(), "player_id", "pts") == [
        ("p", 1),
        ("signed", 2),
    ]
    assert warehouse.read(loads.UNLISTED_LINES).isEmpty()


def test_late_document_with_lower_seq_updates_shot_location(spark, land, warehouse):
    for seq, loc_x in ((2, 10), (1, 20)):
        feeds = land(
            shot_chart=[make_shot_document(seq, make_shot("g", 1, "p", loc_x, 0))]
        )
        locations_df = loads.stream_shot_descriptions(
            spark, feeds.folder, warehouse.root
        )
    assert to_sorted_rows(locations_df, "loc_x", "shots", "made") == [
        (10, 0, 0),
        (20, 1, 1),
    ]


def test_replayed_events_do_not_modify_table_files(land, warehouse):
    events = [make_play(1, "g", "0 - 2"), make_play(2, "g", "0-2")]
    loads.ScoreTimelineStream(land(play_by_play=events), warehouse).catch_up()
    mtimes_before = get_file_mtimes(warehouse.versions(loads.SCORE_TIMELINE).path)
    loads.ScoreTimelineStream(land(play_by_play=events), warehouse).catch_up()
    assert (
        mtimes_before
        and get_file_mtimes(warehouse.versions(loads.SCORE_TIMELINE).path)
        == mtimes_before
    )


def test_max_bytes_per_batch_splits_backlog_into_micro_batches(land, warehouse):
    for seq in range(3):
        feeds = land(play_by_play=[make_play(seq, "g", f"0 - {seq}")])
    stream = loads.ScoreTimelineStream(feeds, warehouse, max_bytes_per_batch=1)
    assert stream.catch_up().count() == 3
    assert stream.table(loads.SCORE_TIMELINE).version() == 3


def test_stream_discovers_feed_created_after_start(spark, warehouse, tmp_path):
    feeds = Feeds(spark, str(tmp_path))
    stream = loads.ScoreTimelineStream(feeds, warehouse)
    query = stream.start(every="200 milliseconds")
    try:
        deliveries.land(tmp_path / "upload", play_by_play=[make_play(1, "g", "0 - 2")])
        (tmp_path / "upload/play_by_play.parquet").rename(feeds.path("play_by_play"))
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_rows(stream.result(), "htm_pts") == [(2,)]


def test_micro_batch_merges_use_adaptive_query_execution(land, warehouse):
    plans = []

    class PlanCapturingStream(loads.ScoreTimelineStream):
        def store(self, batch_df):
            plans.append(get_executed_plan(batch_df.groupBy("game_id").count()))

    PlanCapturingStream(
        land(play_by_play=[make_play(1, "g", "0 - 2")]), warehouse
    ).catch_up()
    assert "AQEShuffleRead" in plans[0]
