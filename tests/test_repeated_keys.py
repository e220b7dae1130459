"""Tests for detecting duplicate keys across deliveries."""

from hoopmart.quality import constraints
from tests.support.compare import to_sorted_rows
from tests.support.deliveries import make_play
from tests.support.inspection import count_shuffled_rows


def test_buckets_adjacent_events_and_finds_all_duplicate_keys(
    land, configure, monkeypatch
):
    configure({"spark.sql.adaptive.enabled": False})
    events = [make_play(seq, "g", None) for seq in range(-64, 3_136)]
    duplicate_event_nums = [-1, 70, 70, 200, 200, 200, 201]
    duplicates = [
        make_play(9_000 + i, "g", None, event_num=event_num)
        for i, event_num in enumerate(duplicate_event_nums)
    ]
    plays_df = land(play_by_play=[*events, *duplicates, events[500]]).read(
        "play_by_play"
    )
    captured_dfs = []
    monkeypatch.setattr(
        constraints, "sized", lambda keys_df, _: captured_dfs.append(keys_df) or keys_df
    )
    actual = to_sorted_rows(
        constraints.repeated_keys(plays_df, ["game_id", "event_num"])
    )
    assert sorted(actual) == [
        ("g", -1, 2, 2),
        ("g", 70, 3, 3),
        ("g", 200, 4, 4),
        ("g", 201, 2, 2),
    ]
    assert count_shuffled_rows(*captured_dfs) == len(events) / 64
