"""Exact deduplication that resolves large duplicate groups before the shuffle.

Texts are compared after collapsing each run of ASCII whitespace to one space; a null text is
treated as empty. Each group keeps the row with the smallest ``doc_id`` (nulls last), and only one
copy if that row is repeated. Other columns do not affect the result, whatever their names, and
empty input returns an empty result. Everything runs in the JVM.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopmart.llm.corpus import text_or_empty
from hoopmart.llm.heavy_hitters import (
    DEFAULT_NUM_COUNTERS,
    aggregate_hot_keys,
    with_group_representatives,
)
from hoopmart.workspace import materialize, staging

# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

_store = partial(materialize, label="copies")


def text_digest() -> Column:
    """Return the SHA-256 hex digest of the normalised text."""
    return F.sha2(
        F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " "), 256
    )


def find_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are read once and never shuffled. ``counters`` limits the number of group representatives
    that are broadcast.
    """
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
    )
    digests = _store(
        docs.select(sort_key.alias("rank"), text_digest().alias("text_sha256"))
    )
    return with_group_representatives(
        _store, digests, "text_sha256", "rank", counters
    ).selectExpr(
        "rank.doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "rank = winner AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Deduplicate by text, keeping all columns. Hot-key duplicates are dropped during the scan."""
    rows = docs.select(
        F.struct("*").alias("row"), "doc_id", text_digest().alias("digest")
    )
    with staging(docs.sparkSession) as stage:
        hot_keys = aggregate_hot_keys(
            _store, stage(rows.drop("row")), "digest", "doc_id", counters
        )
    candidates = rows.join(hot_keys, "digest", "left").filter(
        "group_size IS NULL OR doc_id <=> winner"
    )
    digest_window = Window.partitionBy("digest").orderBy(F.asc_nulls_last("doc_id"))
    ranked = candidates.withColumn("place", F.row_number().over(digest_window))
    return ranked.filter("place = 1").select("row.*")
