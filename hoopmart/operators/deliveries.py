"""Summaries of delivered records that shrink them before the shuffle, in spite of all repeats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.operators.joins import (
    filter_by_parent_keys,
    measure_dimension,
    missing_from,
    union_by_name,
)
from hoopmart.operators.ranking import first_per_key, drop_null_rows

# More than any document can have rows.
_POSITIONS_PER_SEQ = 2**32


def build_record_bitmaps(
    rows: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Per key and ``block`` of records, a word for each condition with the records that meet it.

    A block is 64 neighbouring records, each with its own bit: neighbours within their document if
    they have a ``row_position``, otherwise by ``seq``. The copy of a delivery sets the same bits
    again, so it counts once without every record being shuffled to find it.
    """
    number, within = (
        ("row_position", ["seq"]) if "row_position" in rows.columns else ("seq", [])
    )
    bit = F.expr(f"shiftleft(1L, int({number} & 63))")
    return rows.groupBy(*keys, *within, F.shiftright(number, 6).alias("block")).agg(
        *(
            F.bit_or(F.when(met, bit).otherwise(0)).alias(name)
            for name, met in conditions.items()
        )
    )


def count_distinct_records(
    rows: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Per key, the ``records`` and how many of them meet each condition, without their copies."""
    conditions = {"records": F.lit(True), **conditions}
    counts = (
        F.expr(f"coalesce(sum(bit_count(`{name}`)), 0) AS `{name}`")
        for name in conditions
    )
    return build_record_bitmaps(rows, keys, **conditions).groupBy(*keys).agg(*counts)


def find_candidate_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every key that several rows hold, once, and a few of their neighbours. No key may be null.

    If the key ends in a whole number, 64 neighbours share one group, with a bit each. The bits that
    were set an even number of times are the repeats, unless the group has more rows than they
    explain. Then all its keys are returned.
    """
    *leading, last = key
    kind = dict(rows.dtypes)[last]
    if kind not in ("int", "bigint"):
        return rows.groupBy(*key).count().filter("count > 1").select(*key)
    bit = F.expr(f"shiftleft(1L, int({last} & 63))")
    blocks = rows.groupBy(*leading, F.shiftright(last, 6).alias("block")).agg(
        F.count("*").alias("records"),
        F.bit_or(bit).alias("held"),
        F.bit_or(bit).bitwiseXOR(F.bit_xor(bit)).alias("even"),
    )
    suspects = "IF(records = bit_count(held) + bit_count(even), even, held)"
    return (
        blocks.filter("records > bit_count(held)")
        .selectExpr(
            *leading,
            "block",
            f"{suspects} AS bits",
            "explode(sequence(0, 63)) AS place",
        )
        .filter("getbit(bits, place) = 1")
        .selectExpr(*leading, f"shiftleft(block, 6) + place AS {last}")
    )


def deduplicate_records(rows: DataFrame) -> DataFrame:
    """Stored records, once for each ``seq`` and ``row_position``.

    As long as few deliveries came more than once, only their records are shuffled.
    """
    rows = drop_null_rows(rows, "seq")
    record = ["seq", "row_position"]
    deliveries = rows.filter("row_position <= 1")
    copied, few = measure_dimension(
        find_candidate_duplicate_keys(deliveries, ["seq"]), "copied"
    )
    if not few:
        return first_per_key(rows, record, record)
    firsts = first_per_key(filter_by_parent_keys(rows, copied, ["seq"]), record, record)
    return union_by_name([missing_from(rows, copied, ["seq"]), firsts])


def get_distinct_variants(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct values of the columns, each with its first ``seq`` and ``row_position``.

    They are gathered in a hash table, which needs the arrival as one number.
    """
    arrival = F.expr(
        f"CAST(seq AS decimal(19,0)) * {_POSITIONS_PER_SEQ} + row_position"
    )
    position = f"pmod(arrival, {_POSITIONS_PER_SEQ})"
    firsts = rows.groupBy(*columns).agg(F.min(arrival).alias("arrival"))
    return firsts.selectExpr(
        *columns,
        f"(arrival - {position}) DIV {_POSITIONS_PER_SEQ} AS seq",
        f"int({position}) AS row_position",
    )


def get_first_records_for_hot_keys(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """The columns, ``seq`` and ``row_position`` of the first record of each key.

    This is for keys with very many records that mostly agree. Only their few variants are sorted.
    """
    return first_per_key(
        get_distinct_variants(rows, [*keys, *columns]), keys, ["seq", "row_position"]
    )
