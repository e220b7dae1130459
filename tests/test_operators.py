"""Tests comparing the generic operators with naive reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hoopmart.operators import joins
from hoopmart.operators.components import connected_components
from hoopmart.operators.deliveries import (
    count_distinct_records,
    get_first_records_for_hot_keys,
)
from hoopmart.operators.linear import solve
from hoopmart.operators.neighbours import nearest_neighbours
from hoopmart.operators.ranking import first_per_key, top_overall
from hoopmart.operators.sequences import (
    with_running_totals,
    with_lookback_columns,
    with_row_number,
)
from tests.support.compare import assert_results_equal, to_sorted_rows


@pytest.fixture
def many_chunks(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 23,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture(scope="module")
def histories(spark):
    """Return a skewed DataFrame with one hot key and long runs of equal labels, including null."""
    rng, label, rows = random.Random(5), None, []
    for time in range(400):
        label = rng.choice(["a", "b", None]) if rng.random() < 0.06 else label
        key = rng.choice(["hot"] * 8 + ["k1", "k2", "k3"])
        rows.append((key, time, rng.randint(-3, 9), label))
    return spark.createDataFrame(rows, "key string, time int, amount int, label string")


def test_join_helpers_match_native_joins(spark):
    fact_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, n int"
    )
    dim_df = spark.createDataFrame(
        [("a", None), ("c", "C"), (None, "?")], "key string, name string"
    )
    for optional, how in ((False, "inner"), (True, "left")):
        assert_results_equal(
            joins.join_dimension(fact_df, dim_df, ["key"], optional),
            fact_df.join(dim_df, "key", how),
        )
    assert_results_equal(
        joins.filter_by_parent_keys(fact_df, dim_df, ["key"]),
        fact_df.join(dim_df, "key", "semi"),
    )
    assert_results_equal(
        joins.filter_by_batch_keys(fact_df, dim_df, ["key"]),
        fact_df.join(dim_df, "key", "semi"),
    )
    assert_results_equal(
        joins.left_join_children(dim_df, fact_df, ["key"]),
        dim_df.join(fact_df, "key", "left"),
    )
    for has_hot_keys in (False, True):
        unmatched_df = joins.missing_from(fact_df, dim_df, ["key"], has_hot_keys)
        assert_results_equal(unmatched_df, fact_df.join(dim_df, "key", "anti"))


@pytest.mark.parametrize(
    "key", ["string(id)", "id", "make_timestamp_ntz(2025, 3, 30, 2, id, 0)"]
)
def test_batch_with_many_keys_filters_by_key_range(spark, monkeypatch, key):
    monkeypatch.setattr(joins, "MAX_SPANS", 2)
    table_df, batch_df = (
        spark.range(*range_args).selectExpr(f"{key} AS key")
        for range_args in ([30], [5, 25, 4])
    )
    assert_results_equal(
        joins.filter_by_batch_keys(table_df, batch_df, ["key"]), batch_df
    )


def test_join_dimension_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        joins.join_dimension(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


def test_first_per_key_preserves_entire_row(spark):
    rows = [("a", 2, "later"), ("a", 1, None), (None, 0, "no key")]
    df = spark.createDataFrame(rows, "key string, seq int, note string")
    assert first_per_key(df, ["key"], ["seq"]).collect() == [("a", 1, None)]


def test_top_overall_returns_ranked_rows(spark):
    assert to_sorted_rows(top_overall(spark.range(9), [F.desc("id")], 2)) == [
        (1, 8),
        (2, 7),
    ]


def test_duplicate_deliveries_are_counted_once(spark):
    seqs = [-(2**63), -65, -64, -1, 0, 63, 64, 127, 2**63 - 1]
    flat_df = spark.createDataFrame([(seq,) for seq in seqs * 3], "seq bigint")
    assert count_distinct_records(flat_df, [], negative=F.col("seq") < 0).first() == (
        9,
        4,
    )
    documents_df = flat_df.selectExpr(
        "seq", "explode(sequence(1, 130)) AS row_position"
    )
    assert count_distinct_records(documents_df, []).first() == (9 * 130,)


def test_first_records_for_hot_keys_at_integer_limits(spark):
    seqs = [-(2**63), -1, 0, 2**63 - 2, 2**63 - 1]
    positions = [1, 2**31 - 1]
    sort_keys = [(seq, position) for seq in seqs for position in positions]
    rows = [
        (key, [None, "a", "b"][i % 3], *sort_keys[i])
        for key in range(len(sort_keys))
        for i in range(key, len(sort_keys))
    ]
    df = spark.createDataFrame(
        rows, "key int, label string, seq bigint, row_position int"
    )
    expected_df = first_per_key(df, ["key"], ["seq", "row_position"])
    assert_results_equal(
        get_first_records_for_hot_keys(df, ["key"], ["label"]), expected_df
    )


def test_running_totals_cross_partition_boundaries(histories, many_chunks):
    key_window = Window.partitionBy("key").orderBy("time")
    is_same_label = F.lag("label").over(key_window).eqNullSafe(F.col("label"))
    is_run_start = F.lag("time").over(key_window).isNull() | ~is_same_label
    expected_df = histories.withColumn("opens", is_run_start).select(
        *histories.columns,
        F.sum("amount").over(key_window).alias("total"),
        F.count_if("opens").over(key_window).alias("run"),
    )
    actual_df = with_running_totals(
        histories, ["key"], ["time"], {"total": F.col("amount")}, {"run": "label"}
    )
    assert_results_equal(actual_df, expected_df)


def test_global_row_numbers_are_consecutive(histories, many_chunks):
    actual_df = with_row_number(histories, [], [F.desc("time")], "place")
    assert to_sorted_rows(actual_df, "place", "time") == [
        (n + 1, 399 - n) for n in range(400)
    ]


@pytest.mark.parametrize("block_rows", [3, 7, 1000])
def test_lookback_crosses_block_boundaries(histories, block_rows):
    key_window = Window.partitionBy("key").orderBy("time")
    numbered_df = histories.withColumn("number", F.row_number().over(key_window))

    def build_rolling_sum(window):
        return {"recent": F.sum("amount").over(window.rowsBetween(-3, 0))}

    actual_df = with_lookback_columns(
        numbered_df, ["key"], "number", 3, build_rolling_sum, block_rows
    )
    assert_results_equal(
        actual_df, numbered_df.withColumns(build_rolling_sum(key_window))
    )


def test_connected_components_on_long_chain_star_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(n, 1000) for n in range(1001, 1100)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *star, (5000, 5000)], "node int, neighbour int"
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
    )
    assert to_sorted_rows(components_df.drop("component")) == [(0, 301), (1000, 100)]


@pytest.mark.parametrize("size", [0, 1, 3, 400])
def test_nearest_neighbours_are_exact(spark, size):
    rng = np.random.default_rng(size)
    dense_cluster = np.clip(rng.normal(0.5, 0.002, (size, 3)), 0, 1)
    points = np.where(rng.random((size, 1)) < 0.5, dense_cluster, rng.random((size, 3)))
    points[size // 3 : size // 2] = 1.0
    rows = [(i, *map(float, point)) for i, point in enumerate(points)]
    df = spark.createDataFrame(rows, "id int, x double, y double, z double")
    actual = to_sorted_rows(
        nearest_neighbours(df, "id", ["x", "y", "z"], 5, grid_axes=["x", "y"])
    )

    distances = np.linalg.norm(points[:, None] - points[None], axis=2)
    np.fill_diagonal(distances, np.inf)
    assert len({(point, neighbour) for point, _, neighbour, _ in actual}) == size * min(
        5, max(size - 1, 0)
    )
    for point, rank, neighbour, distance in actual:
        assert distance == pytest.approx(distances[point, neighbour])
        assert distance == pytest.approx(np.sort(distances[point])[rank - 1])


@pytest.fixture
def path_system(spark):
    """Return a linear system on a three-node path graph with solution (1, 2, 3)."""
    schema = "node int, diagonal int, slack int, value int, residual int"
    nodes_df = spark.createDataFrame(
        [(1, 2, 1, 0, 0), (2, 3, 1, 0, 2), (3, 2, 1, 0, 4)], schema
    )
    edges = [(1, 2, 1), (2, 1, 1), (2, 3, 1), (3, 2, 1)]
    return nodes_df, spark.createDataFrame(edges, "node int, neighbour int, weight int")


def test_solver_converges_within_tolerance(path_system):
    solution = dict(solve(*path_system, tolerance=1e-9).collect())
    assert solution == pytest.approx({1: 1, 2: 2, 3: 3}, rel=1e-9)


def test_solver_raises_when_not_converged(path_system):
    with pytest.raises(ArithmeticError):
        solve(*path_system, tolerance=1e-9, max_iterations=2)
