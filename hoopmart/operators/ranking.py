"""Top-N selection per group or across a whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, count: int
) -> DataFrame:
    """Return the top ``count`` rows per key with a 1-based ``rank`` column.

    Spark applies the limit in every input partition before the shuffle (a partial
    WindowGroupLimit), so a hot key shuffles only ``count`` rows per partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {count:d}")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row per key with all its columns. Drop rows with a null in the key."""
    return top_per_key(drop_null_rows(df, *keys), keys, order_by, 1).drop("rank")


def top_overall(df: DataFrame, order_by: SortOrder, count: int) -> DataFrame:
    """Return the top ``count`` rows with a 1-based ``rank``, applying the limit before the window."""
    top_rows = df.orderBy(*order_by).limit(count)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this pushes down to the scan."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
