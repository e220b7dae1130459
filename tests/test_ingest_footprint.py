"""Tests for the storage and shuffle footprint of landing and ingesting JSON feeds."""

from dataclasses import replace

import pytest

from hoopmart import Warehouse
from hoopmart.operators.joins import BROADCAST_SETTING
from hoopmart.plans.ingest import get_flat_table, ingest_feed
from tests.support.compare import to_sorted_rows
from tests.support.deliveries import make_play, make_shot, make_shot_document
from tests.support.inspection import get_file_mtimes, count_shuffled_rows


def test_landed_json_is_compact_and_round_trips(land):
    feeds = land(play_by_play=[make_play(seq, "007", "0 - 2") for seq in range(2_000)])
    json_feeds = replace(feeds, format="json")
    json_feeds.land("play_by_play", feeds.read("play_by_play"))
    assert to_sorted_rows(json_feeds.read("play_by_play")) == to_sorted_rows(
        feeds.read("play_by_play")
    )
    assert (
        sum(
            path.stat().st_size
            for path in get_file_mtimes(json_feeds.path("play_by_play"))
        )
        < 50_000
    )


def test_only_duplicate_deliveries_are_shuffled(
    land, warehouse, configure, monkeypatch
):
    configure({"spark.sql.adaptive.enabled": False})
    feeds = land(
        play_by_play=[make_play(seq, "g", None) for seq in [*range(2_000), 5, 700]]
    )
    monkeypatch.setattr(
        Warehouse, "append_new", lambda _, table, df, **__: count_shuffled_rows(df)
    )
    assert ingest_feed(feeds, warehouse, "play_by_play") == 2


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_ingest_deduplicates_deliveries(land, warehouse, configure, broadcast_bytes):
    configure({BROADCAST_SETTING: broadcast_bytes})
    copies_by_seq = {-1: 2, 0: 1, 63: 3, 64: 4, 65: 1, 2**62: 2}
    shots = [make_shot("g", 1, "p", 0, 0)] * 2
    documents = [
        make_shot_document(seq, *shots)
        for seq, count in copies_by_seq.items()
        for _ in range(count)
    ]
    ingest_feed(
        land(shot_chart=documents + [make_shot_document(200)] * 2),
        warehouse,
        "shot_chart",
    )
    stored_rows = to_sorted_rows(
        warehouse.read(get_flat_table("shot_chart")), "seq", "row_position"
    )
    assert sorted(stored_rows) == sorted(
        [(200, 0), *((seq, n) for seq in copies_by_seq for n in (1, 2))]
    )
