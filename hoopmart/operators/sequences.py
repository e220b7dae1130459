"""Window calculations over groups that may be too large for one task.

A window sends all rows of a key to one task. These operators split a large group into chunks,
process each chunk independently, and carry over only the state that the next chunk needs.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hoopmart.operators.ranking import SortOrder
from hoopmart.workspace import materialize


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    totals: Mapping[str, Column] | None = None,
    runs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add cumulative columns ordered by ``order_by``, which must have no ties within a key.

    ``totals`` maps new columns to non-null amounts that are summed up to and including each
    row. ``runs`` maps new columns to label columns: consecutive rows with the same label (compared
    null-safely) form a run, and the runs of a key are numbered from 1.

    Range partitioning splits the rows into evenly sized chunks, regardless of key boundaries.
    """
    totals, runs = totals or {}, runs or {}
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order_by)
    cumulative_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    row_number = F.row_number().over(chunk_window)
    increments = dict(totals)
    for name, label in runs.items():
        increments[name] = (row_number == 1) | ~F.lag(label).over(
            chunk_window
        ).eqNullSafe(F.col(label))

    # Each action resamples the range bounds, so materialize to give both readers the same chunks.
    chunked = materialize(
        df.repartitionByRange(*keys, *order_by)
        .withColumn("_chunk", F.spark_partition_id())
        .withColumn("_row", row_number)
        .withColumns(
            {
                f"_step_{name}": increment.cast("bigint")
                for name, increment in increments.items()
            }
        )
        .withColumns(
            {
                name: F.sum(f"_step_{name}").over(cumulative_window)
                for name in increments
            }
        ),
        "chunks",
    )
    # Each chunk boundary splits at most one key, so there are fewer offset rows than partitions.
    offsets = F.broadcast(_compute_chunk_offsets(chunked, keys, list(increments), runs))
    return (
        chunked.join(offsets, ["_chunk", *keys], "left")
        .withColumns(
            {
                name: F.expr(f"{name} + coalesce(_carry_{name}, 0)")
                for name in increments
            }
        )
        .select(*df.columns, *increments)
    )


def _compute_chunk_offsets(
    chunked: DataFrame,
    keys: Sequence[str],
    names: Sequence[str],
    runs: Mapping[str, str],
) -> DataFrame:
    """Compute the offsets to add to a key's cumulative columns in each chunk after its first."""
    chunk_totals = chunked.groupBy("_chunk", *keys).agg(
        *(F.sum(f"_step_{name}").alias(name) for name in names),
        *(
            F.min_by(label, "_row").alias(f"_first_{name}")
            for name, label in runs.items()
        ),
        *(
            F.max_by(label, "_row").alias(f"_last_{name}")
            for name, label in runs.items()
        ),
    )
    key_window = Window.partitionBy(*keys).orderBy("_chunk")

    def compute_offset(name: str) -> Column:
        preceding_total = F.sum(name).over(key_window) - F.col(name)
        if name not in runs:
            return preceding_total
        # A run that crosses a chunk boundary was counted in both chunks.
        same_label = (
            F.lag(f"_last_{name}").over(key_window).eqNullSafe(F.col(f"_first_{name}"))
        )
        return preceding_total - F.count_if(F.col("_continued") & same_label).over(
            key_window
        )

    return (
        chunk_totals.withColumn("_continued", F.row_number().over(key_window) > 1)
        .withColumns({f"_carry_{name}": compute_offset(name) for name in names})
        .filter("_continued")
        .select("_chunk", *keys, *(f"_carry_{name}" for name in names))
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, name: str
) -> DataFrame:
    """Add a 1-based row number per key, or across the whole table if ``keys`` is empty."""
    return with_running_totals(df, keys, order_by, totals={name: F.lit(1)})


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    row_number_col: str,
    lookback_rows: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
    block_rows: int = 100_000,
) -> DataFrame:
    """Add window columns that depend on at most ``lookback_rows`` preceding rows.

    ``row_number_col`` must hold 1-based row numbers. Rows are processed in overlapping blocks,
    each of which includes a copy of the previous block's trailing rows.
    """
    if lookback_rows > block_rows:
        raise ValueError("a block must be at least as long as the reach")
    primary_block = F.expr(f"({row_number_col} - 1) DIV {block_rows}")
    last_block = F.expr(f"({row_number_col} - 1 + {lookback_rows}) DIV {block_rows}")
    blocks = df.withColumn("_block", F.explode(F.sequence(primary_block, last_block)))
    window = Window.partitionBy(*keys, "_block").orderBy(row_number_col)
    return (
        blocks.withColumns(columns(window))
        .filter(F.col("_block") == primary_block)
        .drop("_block")
    )
