"""Join and union helpers.

Teams, players, games and locations all grow with the data, so none is assumed to be small. A side
is broadcast only after its size has been checked, by Spark or by :func:`sized`.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hoopmart.operators.ranking import drop_null_rows
from hoopmart.workspace import materialize_with_metrics

BROADCAST_SETTING = "spark.hoopmart.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Maximum number of batch key ranges in the predicate pushed down to a table scan.
MAX_SPANS = 128

# A join's hash table cannot spill. Above this many keys per partition, use a sort-merge join.
MAX_HASHED_KEYS = 2**20

# Fixed size of each value in a broadcast row, excluding string contents.
_BYTES_PER_VALUE = 16


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], optional: bool = False
) -> DataFrame:
    """Join facts to a dimension with few rows per key. Drop unmatched facts unless ``optional``.

    This differs from a plain join in two ways.

    Adaptive query execution (AQE) can split a hot key. It does so only if both sides come straight
    from a shuffle and no later step relies on the join's partitioning; a dimension that was just
    grouped by the join key would silently send the whole key to one task. Also joining on a hash
    of the key gives the join a partitioning that no other operator shares.

    The fact side is never broadcast. Spark estimates exploded documents from their file size,
    which is far too low, so the join stays a left join even when a match is required.
    """
    fact_types = dict(facts.dtypes)
    dimension_types = dict(dimension.dtypes)
    if mismatched_keys := [
        key for key in keys if fact_types[key] != dimension_types[key]
    ]:
        raise TypeError(
            f"the two sides of a lookup differ in the type of {mismatched_keys}"
        )
    key_hash = f"hash({', '.join(f'`{key}`' for key in keys)})"
    left = (facts if optional else drop_null_rows(facts, *keys)).selectExpr(
        "*", f"{key_hash} AS _digest"
    )
    right = dimension.selectExpr("*", f"{key_hash} AS _digest", f"{key_hash} AS _found")
    joined = left.join(right, ["_digest", *keys], "left")
    return (joined if optional else joined.filter("_found <=> _digest")).drop(
        "_digest", "_found"
    )


def filter_by_parent_keys(
    df: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in ``parent``, which must have unique keys.

    Spark would push a semi join below the deduplication of ``df``, where it would shuffle every
    duplicate. A dimension join is not pushed down.
    """
    return join_dimension(df, parent.select(*keys), keys)


def missing_from(
    df: DataFrame, other: DataFrame, keys: Sequence[str], hot: bool = False
) -> DataFrame:
    """Return the rows whose key is not in ``other`` (an anti join). Its keys must be unique.

    Rows that were just deduplicated by key reuse their partitioning, avoiding another shuffle.
    Set ``hot`` if the keys of ``df`` may be skewed.
    """
    existing_keys = other.select(*keys, F.lit(True).alias("_present"))
    if hot:
        joined = join_dimension(df, existing_keys, keys, optional=True)
    else:
        joined = df.join(existing_keys, list(keys), "left")
    return joined.filter("_present IS NULL").drop("_present")


def left_join_children(
    parents: DataFrame, children: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a skew-safe one-to-many left join; Spark cannot split hot keys in a plain one."""
    unmatched_parents = missing_from(parents, children.select(*keys).distinct(), keys)
    return union_by_name([unmatched_parents, join_dimension(children, parents, keys)])


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large stored table to the keys of a materialized batch, which must be unique.

    A range predicate on the first key column lets the scan skip most pages. The batch's size is
    known, so if it is small its keys are broadcast and the table is not shuffled.
    """
    range_filter = _build_range_filter(
        F.col(keys[0]),
        dict(batch.dtypes)[keys[0]],
        _get_covering_ranges(batch, keys[0]),
    )
    return filter_by_parent_keys(table.filter(range_filter), batch, keys)


def sized(dimension: DataFrame, label: str) -> DataFrame:
    """Materialize a dimension and hint a broadcast join if it is small, else a sort-merge join.

    AQE learns a computed dimension's size only after the facts have been shuffled too. Measuring
    it first avoids that shuffle. Nested columns must contain only numeric values.
    """
    return measure_dimension(dimension, label)[0]


def measure_dimension(dimension: DataFrame, label: str) -> tuple[DataFrame, bool]:
    """Return the hinted dimension described in :func:`sized` and whether it will be broadcast."""
    column_sizes = (_column_size_expr(name, kind) for name, kind in dimension.dtypes)
    total_size = F.expr(f"coalesce(sum({' + '.join(column_sizes)}), 0)")
    materialized, metrics = materialize_with_metrics(dimension, label, bytes=total_size)
    threshold = int(
        dimension.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    can_broadcast = metrics["bytes"] <= threshold
    return materialized.hint("broadcast" if can_broadcast else "merge"), can_broadcast


def get_keys_for_shuffle_join(distinct_keys: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for the distinct keys of stored facts, or sort-merge if too many.

    Sorted keys compress so well on disk that Spark would otherwise broadcast them. Distinct keys
    are evenly distributed, so their count shows whether each partition fits in a hash table.
    """
    num_partitions = int(
        distinct_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return distinct_keys.hint(
        "shuffle_hash"
        if distinct_keys.count() <= num_partitions * MAX_HASHED_KEYS
        else "merge"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def count_rows_per_key(dfs: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count rows for every key in any input, with one count column per named DataFrame."""
    tagged = union_by_name(
        df.select(key, F.lit(name).alias("part")) for name, df in dfs.items()
    )
    return tagged.groupBy(key).agg(
        *(F.count_if(F.col("part") == n).alias(n) for n in dfs)
    )


def _column_size_expr(column: str, kind: str) -> str:
    fixed_size = f"{_BYTES_PER_VALUE * (1 + kind.count(':'))}L"
    if kind == "string":
        return f"{fixed_size} + coalesce(octet_length(`{column}`), 0)"
    return (
        f"{fixed_size} * coalesce(array_size(`{column}`), 1)"
        if kind.startswith("array")
        else fixed_size
    )


def _get_covering_ranges(batch: DataFrame, column: str) -> list[Row]:
    """Return at most ``MAX_SPANS`` ranges covering the batch's values, one per common prefix.

    The prefix is shortened until the ranges fit the limit. An outlier, such as a single old game,
    keeps its own range.
    """
    # String min/max uses sort-based aggregation, so deduplicate the values first.
    values = batch.select(column).distinct()
    string_expr = f"string(`{column}`)"
    suffix_length = 0
    # Collect the bounds as strings to avoid time zone conversion.
    bounds = F.expr(f"string(min(`{column}`)) AS low"), F.expr(
        f"string(max(`{column}`)) AS high"
    )
    while True:
        prefix_groups = values.groupBy(
            F.expr(f"left({string_expr}, length({string_expr}) - {suffix_length})")
        )
        ranges = prefix_groups.agg(*bounds).take(MAX_SPANS + 1)
        if len(ranges) <= MAX_SPANS:
            return ranges
        suffix_length += suffix_length // 2 + 1


def _build_range_filter(column: Column, kind: str, ranges: list[Row]) -> Column:
    """Build a balanced OR tree of range predicates that Parquet can test against its statistics."""
    if len(ranges) > 1:
        mid = len(ranges) // 2
        return _build_range_filter(column, kind, ranges[:mid]) | _build_range_filter(
            column, kind, ranges[mid:]
        )
    for bounds in ranges:
        return column.between(
            F.lit(bounds.low).cast(kind), F.lit(bounds.high).cast(kind)
        )
    return F.lit(False)
