"""Tests for warehouse appends, version commits and exports, including partial job failures."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from hoopmart.warehouse.exports import Export
from hoopmart.warehouse.table import Table
from hoopmart.warehouse.versions import VersionStore
from tests.support.compare import to_sorted_rows
from tests.support.inspection import get_file_mtimes

GAMES = Table("test", "games", "Games", "game string", key=("game",))
LINES = Table(
    "test",
    "lines",
    "Lines",
    "game string, player string, pts int",
    ("game", "player"),
    ("pts",),
)
TOTALS = Table("test", "totals", "Totals", "player string, pts bigint", key=("player",))
DAYS = Table("test", "days", "Days", "game_date date, note string", key=("game_date",))


@pytest.fixture
def lines(spark):
    return lambda *rows: spark.createDataFrame(list(rows), LINES.schema).coalesce(1)


@pytest.mark.parametrize("small_batch", [False, True])
def test_append_inserts_only_new_keys(warehouse, lines, small_batch):
    assert warehouse.append_new(LINES, lines(("g", "a", 1), ("z", "a", 5))) == 2
    second_batch_df = lines(("g", "a", 9), ("g", "b", 2)).select(
        "pts", "player", "game"
    )
    assert warehouse.append_new(LINES, second_batch_df, small_batch=small_batch) == 1
    stored_rows = to_sorted_rows(warehouse.read(LINES, with_run=True))
    assert stored_rows == [("g", "a", 1, 1), ("g", "b", 2, 2), ("z", "a", 5, 1)]


def test_append_without_new_keys_writes_no_files(warehouse, lines):
    warehouse.append_new(LINES, lines(("g", "a", 1)))
    mtimes_before = get_file_mtimes(warehouse.root)
    assert warehouse.append_new(LINES, lines(("g", "a", 1))) == 0
    assert warehouse.append_new(LINES, lines()) == 0
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_create_writes_empty_parquet_table_with_schema(spark, warehouse):
    warehouse.create(LINES)
    table_df = spark.read.parquet(warehouse.path(LINES)).drop("load_run")
    assert dict(table_df.dtypes) == LINES.types and table_df.isEmpty()


@pytest.mark.parametrize(
    ("bad_row", "message"),
    [
        (("g", "a", 2), "is repeated"),
        (("g", None, 2), "no player"),
        (("g", "b", None), "no pts"),
    ],
)
def test_constraint_violation_fails_entire_batch(warehouse, lines, bad_row, message):
    with pytest.raises(SparkRuntimeException, match=message):
        warehouse.append_new(LINES, lines(("g", "a", 1), ("h", "a", 1), bad_row))
    assert warehouse.read(LINES).isEmpty()


def test_append_skips_rows_until_parent_key_exists(warehouse, lines):
    lines_df = lines(("g", "a", 1))
    assert warehouse.append_new(LINES, lines_df, within=[GAMES]) == 0
    warehouse.append_new(GAMES, lines_df)
    assert warehouse.append_new(LINES, lines_df, within=[GAMES]) == 1


def test_task_output_from_failed_job_is_not_published(warehouse, lines):
    # Simulate output left by a job that failed after its last task but before the job commit.
    task_dir = Path(
        warehouse.path(LINES), "_temporary/0/task_2025_0001_m_000000/load_run=1"
    )
    task_dir.mkdir(parents=True)
    orphaned_output = pa.table(
        {"game": ["g"], "player": ["a"], "pts": pa.array([1], pa.int32())}
    )
    pq.write_table(orphaned_output, task_dir / "part-00000-dead.parquet")
    warehouse.append_new(LINES, lines(("g", "a", 1)))
    assert to_sorted_rows(warehouse.read(LINES)) == [("g", "a", 1)]


def test_two_writers_cannot_commit_the_same_version(spark, tmp_path):
    versions = VersionStore(spark, str(tmp_path))
    versions.add(1, "ours")
    with pytest.raises(FileExistsError):
        versions.add(1, "theirs")
    assert versions.committed() == {1: versions.folder(1, "ours")}


def test_partition_overwrite_exposes_no_duplicate_keys_to_readers(spark, warehouse):
    unchanged_date, updated_date, deleted_date = (
        date(2025, 1, day) for day in (1, 2, 3)
    )
    export = Export(warehouse, DAYS, folders_by=["game_date"])
    initial_rows = [
        (day, "old") for day in (unchanged_date, updated_date, deleted_date)
    ]
    export.publish(spark.createDataFrame(initial_rows, DAYS.schema))
    mtimes_before = get_file_mtimes(warehouse.root)
    updates_df = spark.createDataFrame([(updated_date, "new")], DAYS.schema)
    export.publish(
        updates_df, replacing=F.col("game_date").isin(updated_date, deleted_date)
    )
    assert to_sorted_rows(export.read()) == [
        (unchanged_date, "old"),
        (updated_date, "new"),
    ]
    arrow_table = pq.read_table(export.folder())
    assert to_sorted_rows(arrow_table, "game_date", "note") == [
        ("2025-01-01", "old"),
        ("2025-01-02", "new"),
    ]
    assert mtimes_before.items() < get_file_mtimes(warehouse.root).items()
