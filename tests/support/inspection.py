"""Inspect a job's output files, physical plan and execution metrics."""

import io
from contextlib import redirect_stdout
from pathlib import Path

from pyspark.sql import DataFrame


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time of every file under the folder, in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and count the rows read by its first scan. AQE must be disabled."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and count the rows written by all its shuffles. AQE must be disabled."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
