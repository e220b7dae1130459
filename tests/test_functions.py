"""Tests for column expressions on boundary and malformed values."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from hoopmart import Season
from hoopmart.functions import court, labels, parsing, stats

# The malformed inputs are synthetic.
PARSING_CASES = {
    "smallint": (
        partial(parsing.read_number, sql_type="smallint"),
        {"7": 7, " +07\t": 7, "-32768": -32768},
        ["32768", "7.0", "1e1", "", "Undrafted", "\x017", "٣", "7 7", None],
    ),
    "average": (
        partial(parsing.read_number, sql_type="decimal(5,3)"),
        {
            "25.4": Decimal("25.4"),
            "1.0005": Decimal("1.001"),
            "99.9994": Decimal("99.999"),
        },
        ["100.0", "99.9995", ".5", "5.", "NaN", "n/a"],
    ),
    "date": (
        parsing.read_date,
        {"2024-11-30": date(2024, 11, 30), "2024-02-29T23:00:00": date(2024, 2, 29)},
        ["2025-02-29", "2025-1-5", "2025", " 2024-11-30", "30/11/2024"],
    ),
    "clock": (
        parsing.read_clock,
        {"12:00": 720, "0:07": 7, "09:59": 599},
        ["1:60", "1:5", "100:00", "1:00\n", " 1:00"],
    ),
    "playing time": (
        parsing.read_seconds_played,
        {"PT25M07.99S": 1507, "PT00M00.00S": 0},
        ["PT5M07.00S", "25:07", "PT25M07S"],
    ),
}


@pytest.mark.parametrize("kind", PARSING_CASES)
def test_parses_valid_input_and_returns_null_otherwise(spark, kind):
    parse, valid_cases, invalid_inputs = PARSING_CASES[kind]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(input_df.select("text", parse(F.col("text"))).collect()) == expected


def test_split_score_returns_visitor_points_first(spark):
    raw_scores = ["3 - 10", " 03-10  ", "3 – 10", "3 - - 10", "12345 - 1", "3"]
    df = spark.createDataFrame([(text,) for text in raw_scores], "score string")
    scores_df = df.filter(parsing.is_score(df.score)).select(
        *parsing.split_score(df.score)
    )
    assert scores_df.collect() == [(3, 10), (3, 10)]


def test_percentages_round_half_up_exactly(spark):
    df = spark.range(201).selectExpr(
        "smallint(id) tried", "explode(sequence(-5S, 205S)) made"
    )
    rows = df.select("made", "tried", stats.shooting_pct(df.made, df.tried)).collect()
    for made, attempts, actual in rows:
        expected = (
            (Decimal(made) / attempts).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if attempts
            else None
        )
        assert actual == expected, (made, attempts)


def test_derived_totals_do_not_overflow_smallint(spark):
    max_value = F.lit(32767).cast("smallint")
    totals = (
        stats.rebounds(max_value, max_value),
        stats.player_points(max_value, max_value, max_value),
        stats.team_points(max_value, max_value, max_value),
        stats.legacy_team_points(max_value, max_value, max_value),
    )
    assert spark.range(1).select(*totals).first() == tuple(
        32767 * n for n in (2, 6, 4, 3)
    )


def test_team_points_match_player_points_for_same_shots(spark):
    twos = F.lit(30)
    threes = F.lit(12)
    free_throws = F.lit(17)
    team_points = stats.team_points(twos + threes, threes, free_throws)
    player_points = stats.player_points(threes, twos, free_throws)
    assert spark.range(1).select(team_points, player_points).first() == (113, 113)


def test_overtime_periods_are_shorter(spark):
    period_ends = spark.range(1, 7).select(stats.period_end(F.col("id"))).collect()
    assert [end for (end,) in period_ends] == [720, 1440, 2160, 2880, 3180, 3480]


def test_shot_class_boundaries(spark):
    expected = {
        (0, 39): "basket",
        (24, 32): "short",
        (84, 112): "mid",
        (-220, 92): "corner",
        (219, 91): "mid",
        (220, 93): "long",
        (-(2**31), 0): "corner",
    }
    locations_df = spark.createDataFrame(list(expected), "loc_x int, loc_y int")
    assert {
        (x, y): name
        for x, y, name in locations_df.select("*", court.shot_class()).collect()
    } == (expected)


def test_grid_cells_round_down(spark):
    locations_df = spark.createDataFrame(
        [(-1, 0), (250, 49), (-250, -47)], "loc_x int, loc_y int"
    )
    assert locations_df.select(*court.grid_cell(50)).collect() == [
        (-1, 0),
        (5, 0),
        (-5, -1),
    ]
    with pytest.raises(ValueError, match="positive"):
        court.grid_cell(0)


def test_full_name_skips_null_parts(spark):
    df = spark.createDataFrame(
        [("A ", "B"), (None, "B"), (None, None)], "a string, b string"
    )
    assert df.select(labels.full_name(df.a, df.b)).collect() == [
        ("A  B",),
        ("B",),
        ("",),
    ]


def test_season_rejects_end_before_start():
    with pytest.raises(ValueError, match="before the start"):
        Season(date(2025, 1, 2), date(2025, 1, 1))
