"""Tests for the physical plan properties that jobs rely on at scale."""

import pytest

from hoopmart import Feeds
from hoopmart.operators import joins
from hoopmart.plans import entities
from hoopmart.plans.daily import load_star
from hoopmart.reports import game_flow, scorers, shot_maps
from hoopmart.warehouse import star
from hoopmart.workspace import materialize
from tests.support.deliveries import EARLY_LANDED_AT, make_play
from tests.support.inspection import get_executed_plan, count_scanned_rows


@pytest.fixture(autouse=True)
def whole_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})


def test_duplicates_are_dropped_before_shuffle(spark, sample_folder):
    plan = get_executed_plan(
        entities.shots(Feeds(spark, sample_folder)).select("shot_made")
    )
    _, pre_shuffle_plan = plan.split("Exchange hashpartitioning")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_box_score_scan_prunes_unused_nested_columns(spark, sample_folder):
    plan = get_executed_plan(scorers.top_scorers_total(spark, sample_folder))
    assert (
        "statistics:struct<points:smallint>" in plan
        and "notPlayingDescription" not in plan
    )
    assert "TakeOrderedAndProject" in plan


def test_game_id_and_landed_at_filters_are_pushed_down(spark, land):
    feeds = land(play_by_play=[make_play(1, "g", "0 - 2")])
    assert "EqualTo(game_id,g)" in get_executed_plan(
        game_flow.lead_tracker(spark, feeds.folder, "g")
    )
    recent_feeds = feeds.landed(since=EARLY_LANDED_AT)
    assert "GreaterThanOrEqual(landed_at" in get_executed_plan(
        entities.scores(recent_feeds)
    )


def test_one_old_game_in_batch_does_not_trigger_full_scan(spark, configure):
    configure({"spark.sql.adaptive.enabled": False})
    game_id_expr = "lpad(id, 8, '0') AS game_id"
    table_df = materialize(
        spark.range(0, 400_000, 1, 1).selectExpr(game_id_expr), "games"
    )
    batch_df = (
        spark.range(1).union(spark.range(500_000, 505_000)).selectExpr(game_id_expr)
    )
    assert (
        0
        < count_scanned_rows(
            joins.filter_by_batch_keys(table_df, batch_df, ["game_id"])
        )
        <= 40_000
    )


def test_single_game_report_avoids_full_scan_of_star_tables(
    spark, configure, sample_folder, warehouse
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, joins.BROADCAST_SETTING: 0})
    tables = [star.SHOT_EVENTS, star.SHOT_DESCRIPTIONS]
    shot_count = load_star(Feeds(spark, sample_folder), warehouse, tables=tables)[
        "shot_events"
    ]
    shots_df = warehouse.read(star.SHOT_EVENTS)
    game_id = shots_df.groupBy("game_id").count().orderBy("count").first().game_id

    configure({"spark.sql.adaptive.enabled": False})
    for report in (shot_maps.game_shot_chart, shot_maps.game_shot_density):
        report_df = report(spark, "no feeds", game_id=game_id, root=warehouse.root)
        assert 0 < count_scanned_rows(report_df) <= shot_count / 5
        assert f"EqualTo(game_id,{game_id})" in get_executed_plan(report_df)


def test_skew_join_applies_between_two_aggregations(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 20,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    fact_df = spark.range(0, 90_000, 1, 6).selectExpr(
        "IF(id % 2 = 0, 0, id % 999) AS key", "id"
    )
    dim_df = spark.range(5000).selectExpr("id % 999 AS key").groupBy("key").count()

    def get_aggregation_plan(joined_df) -> str:
        return get_executed_plan(joined_df.groupBy("key").sum("id", "count"))

    assert "skew=true" in get_aggregation_plan(
        joins.join_dimension(fact_df, dim_df, ["key"])
    )
    assert "skew=true" not in get_aggregation_plan(fact_df.join(dim_df, "key"))


def test_join_dimension_does_not_broadcast_small_fact_side(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    plan = get_executed_plan(
        joins.join_dimension(spark.range(10), spark.range(100_000), ["id"])
    )
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    ("text_length", "join"), [(1, "BroadcastHash"), (10_000, "SortMerge")]
)
def test_dimension_broadcast_depends_on_uncompressed_size(
    spark, configure, text_length, join
):
    configure({joins.BROADCAST_SETTING: 100_000})
    dim_df = spark.range(100).selectExpr("id", f"repeat('x', {text_length}) AS label")
    joined_df = joins.join_dimension(
        spark.range(1000), joins.sized(dim_df, "labels"), ["id"]
    )
    assert f"{join}Join" in get_executed_plan(joined_df)


def test_scoring_runs_sort_each_game_once_without_aggregation(spark, land):
    scores = ["0 - 3", "0 - 6", "0 - 9", "8 - 9", "9 - 10"]
    feeds = land(
        play_by_play=[make_play(seq, "g", score) for seq, score in enumerate(scores)]
    )
    runs_df = game_flow.scoring_runs(spark, feeds.folder)
    post_shuffle_plan, *_ = get_executed_plan(runs_df).split(
        "Exchange hashpartitioning"
    )
    assert (
        post_shuffle_plan.count("Sort [") == 1 and "Aggregate" not in post_shuffle_plan
    )
    assert sorted(runs_df.collect()) == [
        ("g", 1, 3, "Home", 9, 1),
        ("g", 4, 4, "Away", 8, 1),
    ]
