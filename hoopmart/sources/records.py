"""Flatten feed documents into records with warehouse column names.

Nothing here shuffles or deduplicates, so everything works on both streaming and batch DataFrames.
Each record has ``seq`` and a 1-based ``row_position``, which together define arrival order.
With ``keep_empty``, a document without records produces one row of nulls at position 0.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.labels import AWAY, HOME
from hoopmart.functions.parsing import is_score, read_date, read_number, split_score
from hoopmart.sources.schemas import (
    ENTRY_FIELDS,
    ROSTER_FIELDS,
    SHOT_FIELDS,
    STATISTICS_FIELDS,
    Field,
)

ARRIVAL_ORDER = ("seq", "row_position")
ARRIVAL_SCHEMA = "seq bigint, row_position int"

_ROW_POSITION_EXPR = "coalesce(row_index + 1, 0) AS row_position"


def extract_cells_by_header(
    documents: DataFrame,
    headers_expr: str,
    rows_expr: str,
    fields: Sequence[Field],
    keep_empty: bool = False,
) -> DataFrame:
    """Explode "headers + rows" documents into one record of string columns per row.

    ``headers_expr`` and ``rows_expr`` are SQL expressions. Header positions are resolved once per
    document, so column order may vary; a missing header or a short row yields null.
    """
    with_header_positions = documents.selectExpr(
        "seq",
        "landed_at",
        f"IF({headers_expr} IS NULL, NULL, {rows_expr}) AS document_rows",
        *(
            f"int(array_position({headers_expr}, '{f.source}')) - 1 AS at_{f.name}"
            for f in fields
        ),
    )
    exploded = with_header_positions.selectExpr(
        "*", _explode_expr("document_rows", "cells", keep_empty)
    )
    cell_exprs = (f"get(cells, at_{field.name}) AS {field.name}" for field in fields)
    return exploded.selectExpr("seq", "landed_at", _ROW_POSITION_EXPR, *cell_exprs)


def cast_numeric_fields(df: DataFrame, fields: tuple[Field, ...]) -> DataFrame:
    """Cast the numeric fields from strings to their warehouse types."""
    return df.withColumns(_build_numeric_parsers(fields))


@cache
def cell_problem(field: Field) -> Column:
    """Return a raw value's validation error, "too_long" or "unreadable", or null if valid."""
    cell = F.col(field.name)
    if field.type != "string":
        return F.when(
            cell.isNotNull() & read_number(cell, field.type).isNull(), "unreadable"
        )
    return F.when(F.length(cell) > field.max_length, "too_long")


def extract_roster_cells(
    player_index: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Extract the roster rows as strings. Only a document's first result set lists players."""
    result_set = "get(result_sets, 0)"
    return extract_cells_by_header(
        player_index,
        f"{result_set}.headers",
        f"{result_set}.rowSet",
        ROSTER_FIELDS,
        keep_empty,
    )


def roster_rows(player_index: DataFrame, keep_empty: bool = False) -> DataFrame:
    return cast_numeric_fields(
        extract_roster_cells(player_index, keep_empty), ROSTER_FIELDS
    )


def extract_shot_cells(shot_chart: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Extract the shot chart's data rows as strings."""
    return extract_cells_by_header(
        shot_chart, "headers", "data", SHOT_FIELDS, keep_empty
    )


def shot_rows(shot_chart: DataFrame, keep_empty: bool = False) -> DataFrame:
    return cast_numeric_fields(extract_shot_cells(shot_chart, keep_empty), SHOT_FIELDS)


def is_failed_shot_document() -> Column:
    """Check whether a shot-chart response is missing its headers or data."""
    return F.col("headers").isNull() | F.col("data").isNull()


def box_entries(
    box_scores: DataFrame, columns: Sequence[str] = (), keep_empty: bool = False
) -> DataFrame:
    """Explode box scores into one row per player entry with the given columns, home then away."""
    home, away = (
        f"coalesce({team}.players, array())" for team in ("home_team", "away_team")
    )
    field_paths = {field.name: f"entry.{field.source}" for field in ENTRY_FIELDS}
    field_paths |= {
        field.name: f"entry.statistics.{field.source}" for field in STATISTICS_FIELDS
    }
    exploded = box_scores.selectExpr(
        "seq",
        "landed_at",
        "game_id",
        f"size({home}) AS home_entries",
        _explode_expr(f"concat({home}, {away})", "entry", keep_empty),
    )
    return exploded.selectExpr(
        "seq",
        "landed_at",
        _ROW_POSITION_EXPR,
        "game_id",
        "entry.personId AS player_id",
        *(f"{field_paths[name]} AS {name}" for name in columns),
        f"""CASE WHEN row_index < home_entries THEN '{HOME}'
                 WHEN row_index >= home_entries THEN '{AWAY}' END AS homeoraway""",
    )


def game_rows(league_games: DataFrame) -> DataFrame:
    """Return the game feed's rows, one per team and game, with ``game_date`` parsed as a date."""
    return league_games.withColumn("game_date", read_date(F.col("game_date")))


def parse_score_events(play_by_play: DataFrame) -> DataFrame:
    """Return the events with a parseable score, split into ``htm_pts`` (home) and ``vtm_pts``."""
    score = F.col("score")
    visiting_points, home_points = split_score(score)
    return play_by_play.filter(is_score(score)).select(
        "seq",
        "landed_at",
        "game_id",
        "event_num",
        F.col("period").alias("current_period"),
        F.col("pctimestring").alias("time_left"),
        home_points.alias("htm_pts"),
        visiting_points.alias("vtm_pts"),
    )


def _explode_expr(array_expr: str, element_alias: str, keep_empty: bool) -> str:
    function = "posexplode_outer" if keep_empty else "posexplode"
    return f"{function}({array_expr}) AS (row_index, {element_alias})"


@cache
def _build_numeric_parsers(fields: tuple[Field, ...]) -> dict[str, Column]:
    """Build the numeric casts. Cached because every job uses them and each needs many JVM calls."""
    numeric_fields = (field for field in fields if field.type != "string")
    return {
        field.name: read_number(F.col(field.name), field.type)
        for field in numeric_fields
    }
