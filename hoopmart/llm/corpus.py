"""Helpers for reading documents, building document keys and applying kernels to their text.

A corpus has the columns ``doc_id`` and ``text``. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- a null ``doc_id`` is a valid ID that ranks last when breaking ties;
- each input row produces one output row, so duplicates are preserved;
- other columns are ignored or passed through unchanged, regardless of their names;
- an empty corpus produces an empty result with the usual schema.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoopmart.llm.arrays import SLICE_BYTES, Batches, slice_batches

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# Each Arrow batch is held twice off-heap in the JVM and once more in Python, while a kernel
# processes only one slice at a time. Spark's default limit is 64 MiB.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_BYTES


def read_table(spark: SparkSession, base_path: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path}/{table_name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a null-safe struct key for joins and sorting, shared only by duplicate documents."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(document_key().alias("key"), text_or_empty().alias("text"))


def map_batches(
    df: DataFrame,
    kernel: Callable[[Batches], Iterator[Sequence]],
    columns: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a kernel that yields its columns as lists or arrays of any type.

    Sets the session's Arrow batch size limit to ``BATCH_BYTES`` unless it is already configured.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches: Batches) -> Iterator[pa.RecordBatch]:
        for values in kernel(batches):
            yield pa.record_batch(list(values), schema=arrow_schema)
            # Otherwise Arrow's allocator retains the peak memory of every kernel the worker runs.
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_kernel, schema)


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.Array], Sequence],
    columns: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``text``, which must not contain nulls, with the kernel's output ``columns``."""

    def apply_kernel(batches: Batches) -> Iterator[Sequence]:
        for batch in slice_batches(batches, slice_bytes):
            yield [*batch.drop_columns("text").columns, *kernel(batch["text"])]

    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(columns)])
    return map_batches(df, apply_kernel, schema)
