"""Buffers early-arriving facts in a pending table until their parent game or player is stored."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.operators.joins import join_dimension, union_by_name
from hoopmart.operators.ranking import first_per_key
from hoopmart.warehouse.merging import MergedTable, keep_lowest
from hoopmart.workspace import staging


@contextmanager
def admitted(
    batch: DataFrame,
    waiting: MergedTable,
    order: Sequence[str],
    parents: Sequence[DataFrame],
    condition: Column | None = None,
) -> Iterator[DataFrame]:
    """Yield new and pending rows that satisfy ``condition`` and match a key in every parent.

    Rows are deduplicated on the ``waiting`` table's key, keeping the first by ``order``. Released
    rows are deleted from that table, and the rest of the batch is upserted into it, only after the
    ``with`` block has stored the yielded rows. A batch that fails at any point is safe to retry.
    """

    def flag_ready_rows(df: DataFrame) -> DataFrame:
        df = df.withColumn("ready", F.lit(True) if condition is None else condition)
        for keys_df in parents:
            df = join_dimension(
                df,
                keys_df.withColumn("known", F.lit(True)),
                keys_df.columns,
                optional=True,
            )
            df = df.withColumn("ready", F.expr("(ready AND known) IS TRUE")).drop(
                "known"
            )
        return df

    table = waiting.table
    released_df = flag_ready_rows(waiting.read()).filter("ready")
    with staging(waiting.spark) as stage:
        candidates_df = union_by_name(map(table.conform, (batch, released_df)))
        flagged_df = stage(
            flag_ready_rows(first_per_key(candidates_df, table.key, order))
        )
        yield flagged_df.filter("ready")
        pending_df = flagged_df.filter("NOT ready")
        waiting.merge(
            pending_df,
            keep_lowest(*order),
            union_by_name([pending_df, released_df]).select(*table.key),
        )
