"""Tests for reading feeds and flattening their nested documents."""

from datetime import date, datetime
from pathlib import Path

import pytest

from hoopmart import Feeds
from hoopmart.plans import ingest
from hoopmart.sources import live_polls, records
from hoopmart.sources.csv_files import read_csv, write_csv
from hoopmart.sources.schemas import box_score_schema
from tests.support.compare import assert_results_equal, to_sorted_rows
from tests.support.deliveries import (
    EARLY_LANDED_AT,
    make_box_score,
    make_box_score_entry,
    make_play,
    make_shot_document,
)


def test_shot_rows_resolve_columns_by_first_matching_header(land):
    feeds = land(
        shot_chart=[
            make_shot_document(
                1, headers=["LOC_X", "GAME_ID", "LOC_X"], data=[["5", "007", "6"]]
            ),
            make_shot_document(
                2, headers=["GAME_ID", "loc_x"], data=[["a", "5"], [], None]
            ),
            make_shot_document(3, headers=None, data=[["lost"]]),
            make_shot_document(4, headers=["GAME_ID"], data=None),
        ]
    )
    shots_df = records.shot_rows(feeds.read("shot_chart"))
    assert to_sorted_rows(shots_df, "seq", "row_position", "game_id", "loc_x") == [
        (1, 1, "007", 5),
        (2, 1, "a", None),
        (2, 2, None, None),
        (2, 3, None, None),
    ]


def test_roster_rows_use_only_first_result_set(land):
    players, staff = (
        {"headers": ["PERSON_ID"], "rowSet": [[person_id]]}
        for person_id in ("guard", "coach")
    )
    pages = [[players, staff], [None, staff], [], None]
    documents = [
        {"seq": seq, "landed_at": EARLY_LANDED_AT, "result_sets": page}
        for seq, page in enumerate(pages)
    ]
    roster_df = records.roster_rows(land(player_index=documents).read("player_index"))
    assert to_sorted_rows(roster_df, "player_id") == [("guard",)]


def test_box_entries_order_home_before_away(land):
    feeds = land(
        box_scores=[
            make_box_score(
                1,
                "g",
                [make_box_score_entry("a", points=3), None],
                [make_box_score_entry("b")],
            ),
            make_box_score(2, "g", None, [make_box_score_entry("c")]),
            make_box_score(3, "g", []),
        ]
    )
    entries_df = records.box_entries(feeds.read("box_scores"), ["pts"])
    assert to_sorted_rows(
        entries_df, "seq", "row_position", "player_id", "homeoraway", "pts"
    ) == [
        (1, 1, "a", "Home", 3),
        (1, 2, None, "Home", None),
        (1, 3, "b", "Away", None),
        (2, 1, "c", "Away", None),
    ]


def test_box_score_schema_rejects_unknown_stat():
    with pytest.raises(ValueError, match="dunks"):
        box_score_schema(["pts", "dunks"])


def test_poll_is_malformed_unless_body_is_single_json_object(spark):
    # The malformed responses are synthetic.
    valid_body = (
        '{"period": 2, "homeTeam": {"players": [{"statistics": {"points": "n/a"}}]}}'
    )
    expected = {
        None: "no_body",
        valid_body: "ok",
        "{}": "no_players",
        '{"homeTeam": 5}': "no_players",
    }
    malformed_bodies = [
        "",
        "<html>",
        "[]",
        "null",
        valid_body[:-1],
        valid_body + "x",
        valid_body * 2,
        valid_body + "],[",
    ]
    expected |= dict.fromkeys(malformed_bodies, "malformed")
    polls = [(seq, "g", body) for seq, body in enumerate(expected)]
    polls_df = spark.createDataFrame(polls, "seq bigint, game_id string, body string")
    parsed_df = live_polls.parse_polls(polls_df)
    assert to_sorted_rows(parsed_df, "seq", "status") == list(
        enumerate(expected.values())
    )
    assert to_sorted_rows(
        live_polls.explode_player_entries(parsed_df), "period", "pts"
    ) == [(2, None)]


def test_landed_range_includes_start_and_excludes_end(land):
    timestamps = [
        datetime(2025, 1, 31, 23, 59, 59),
        datetime(2025, 2, 1),
        datetime(2025, 2, 2),
    ]
    feeds = land(
        play_by_play=[
            make_play(seq, "g", None, landed_at=ts) for seq, ts in enumerate(timestamps)
        ]
    )
    filtered_feeds = feeds.landed(since=date(2025, 2, 1), before=date(2025, 2, 2))
    assert to_sorted_rows(filtered_feeds.read("play_by_play"), "seq") == [(1,)]


def test_json_and_parquet_feeds_ingest_identically(
    spark, hostile_folder, warehouse, tmp_path
):
    parquet_feeds = Feeds(spark, hostile_folder)
    json_feeds = Feeds(spark, str(tmp_path / "json"), "json")
    for feed in ingest.RECORD_ID_COLUMNS:
        json_feeds.land(feed, parquet_feeds.read(feed))
        assert json_feeds.read(feed).exceptAll(parquet_feeds.read(feed)).isEmpty()
    json_summary = ingest.ingest(json_feeds, warehouse).toArrow()
    assert_results_equal(ingest.ingest(parquet_feeds, warehouse), json_summary)


def test_empty_landing_directory_ingests_zero_rows(spark, warehouse, tmp_path):
    feeds = Feeds(spark, str(tmp_path), "json")
    for feed in ingest.RECORD_ID_COLUMNS:
        Path(feeds.path(feed)).mkdir()
    expected = sorted((feed, 0, 0, 0, 0, 0) for feed in ingest.RECORD_ID_COLUMNS)
    assert to_sorted_rows(ingest.ingest(feeds, warehouse)) == expected


def test_read_fails_on_corrupt_json_file(spark, tmp_path):
    # The record is intentionally truncated.
    (tmp_path / "teams.json").write_text('{"id": "1", "full_na')
    with pytest.raises(Exception, match="teams.json"):
        Feeds(spark, str(tmp_path), "json").read("teams").collect()


def test_csv_round_trip_preserves_non_empty_strings(spark, tmp_path):
    texts = [
        "007",
        " a ",
        "a,b",
        '"',
        '""',
        'a"b',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
    ]
    texts += ["#x", "null", "\ufeffé\U0001f3c0", "a\x00b", "\t", "long " * 5000]
    source_df = spark.createDataFrame(
        [(t, t) for t in [*texts, "", None]], "first string, last string"
    )
    write_csv(source_df, str(tmp_path / "extract"))
    round_trip_df = read_csv(spark, str(tmp_path / "extract"), source_df.schema)
    assert to_sorted_rows(round_trip_df) == [(None, None)] * 2 + sorted(
        (text, text) for text in texts
    )
