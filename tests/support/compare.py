"""Compare a job's output with the result of a DuckDB query on the same feeds."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from hoopmart.sources.schemas import FEED_SCHEMAS


def run_sql(folder: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for feed in FEED_SCHEMAS:
            path = Path(folder, f"{feed}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(feed)
        return connection.sql(query).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples (nulls first), optionally selecting only ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    selected = table.select(columns) if columns else table
    return sorted(
        zip(*(column.to_pylist() for column in selected.columns)), key=_sort_key
    )


def assert_results_equal(actual_df: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = actual_df.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _describe_schema(actual) == _describe_schema(expected), (
        _describe_schema(actual),
        _describe_schema(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def _describe_schema(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _sort_key(row: tuple) -> list[tuple]:
    return [
        () if v is None else (round(v, 6) if isinstance(v, float) else v,) for v in row
    ]


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
