"""Add group aggregates to each row in one shuffle, even when keys are heavily skewed.

A Misra-Gries sketch, which is what Spark's ``approx_top_k`` uses, identifies the hot keys. Their
aggregates are computed exactly and broadcast, so their rows are not shuffled. No other key accounts
for more than about 3 / ``DEFAULT_NUM_COUNTERS`` of the rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopmart.workspace import Materializer

DEFAULT_NUM_COUNTERS = 10_000

# Merge sketches in two stages so that no task receives one from every input partition.
_SUMMARIES_PER_TASK = 1024


def frequent_keys(
    rows: DataFrame, key: str, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return up to ``counters`` values of a string or numeric column, including all hot keys."""
    summaries = rows.groupBy(
        F.expr(f"spark_partition_id() DIV {_SUMMARIES_PER_TASK}")
    ).agg(F.expr(f"approx_top_k({key}, {counters}, {counters}) AS summary"))
    merged = (
        summaries.select(F.inline("summary"))
        .groupBy("item")
        .agg(F.sum("count").alias("n"))
    )
    return merged.orderBy(F.desc("n")).limit(counters).select(F.col("item").alias(key))


def aggregate_hot_keys(
    store: Materializer,
    rows: DataFrame,
    key: str,
    order_col: str,
    counters: int = DEFAULT_NUM_COUNTERS,
) -> DataFrame:
    """Return a broadcast table of ``winner`` (minimum ``order_col``) and ``group_size`` by hot key.

    The sketch only selects candidate keys; both aggregates are exact. The result is materialized
    because recomputing the sketch may select different keys.
    """
    candidates = rows.join(
        F.broadcast(frequent_keys(rows, key, counters)), key, "left_semi"
    )
    group_stats = candidates.groupBy(key).agg(
        F.min(order_col).alias("winner"), F.count("*").alias("group_size")
    )
    return F.broadcast(store(group_stats.filter("group_size > 1")))


def with_group_representatives(
    store: Materializer,
    rows: DataFrame,
    key: str,
    order_col: str,
    counters: int = DEFAULT_NUM_COUNTERS,
) -> DataFrame:
    """Add the group's ``winner`` and ``group_size`` to each row. The input is read four times."""
    hot_keys = aggregate_hot_keys(store, rows, key, order_col, counters)
    key_window = Window.partitionBy(key)
    non_hot_rows = rows.join(hot_keys, key, "left_anti").withColumns(
        {
            "winner": F.min(order_col).over(key_window),
            "group_size": F.count("*").over(key_window),
        }
    )
    return rows.join(hot_keys, key).unionByName(non_hot_rows)
