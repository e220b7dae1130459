"""Mix sources to target weights by Pfair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

Each source is shuffled and split into equal-sized blocks. Block j (zero-based) of a source with
weight w is released at slot floor(j / w) and has deadline ceil((j + 1) / w). Each slot is assigned
to the released block with the earliest deadline. In every prefix of the mix, each source deviates
from its target share by less than one block.

Slots are partitioned into cycles that tasks schedule in parallel. The backlog at the start of a
cycle can be derived from the weights, so the result matches a sequential pass over all slots.
"""

import heapq
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.llm.arrays import Batches
from hoopmart.llm.corpus import document_key, map_batches, text_or_empty
from hoopmart.operators.sequences import with_running_totals
from hoopmart.workspace import staging

BLOCK_CHARS = 8192

# Number of slots a task schedules at a time. Also the maximum number of sources allowed.
CYCLE_SLOTS = 2**14

Weights = Mapping[str | None, float]

# (release, deadline, stream, turn), where turn is the block's index within its stream.
Block = tuple[int, int, int, int]

_SLOT_SCHEMA = "stream int, turn long, release long, deadline long, slot long"


def tempered_weights(sizes: Weights, exponent: float = 0.5) -> Weights:
    """Downweight sources above the mean size. The rest are weighted by size and used in full."""
    mean_size = sum(sizes.values()) / max(len(sizes), 1)
    return {
        source: min(size, mean_size * (size / mean_size) ** exponent)
        for source, size in sizes.items()
    }


def schedule_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Weights], Weights] = tempered_weights,
    epochs: int = 1,
    block_chars: int = BLOCK_CHARS,
    seed: int = 0,
) -> DataFrame:
    """Schedule the longest mix that meets the weights within ``epochs`` passes over each source.

    ``weights`` maps each ``source`` to its share of characters, or is a function that computes
    those shares from the source sizes. Null is a valid source. Sources without a weight are not
    used, and weights without documents are ignored. A document's size is its text length plus one,
    so empty documents still count.

    Each input row appears once per use, or once with ``selected`` false if unused. The output has
    ``doc_id``, ``source``, ``size``, the rounded ``weight``, ``epoch``, ``position`` (character
    offset within the source), the ``block`` the document starts in, and that block's ``release``,
    ``deadline`` and ``slot``. Slot and position define the mix order. Null ids and duplicate rows
    are scheduled like any other row, other columns are ignored, and empty input gives empty output.
    """
    return _build_schedule(docs, weights, epochs, block_chars, seed).drop("key")


def mix_documents(
    docs: DataFrame,
    weights: Weights | Callable[[Weights], Weights] = tempered_weights,
    epochs: int = 1,
    block_chars: int = BLOCK_CHARS,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by :func:`schedule_mix`, in mix order and with all their columns.

    Rows with the same id, text and source are duplicates; an arbitrary one represents them all.
    """
    schedule = _build_schedule(docs, weights, epochs, block_chars, seed).filter(
        "selected"
    )
    unique_docs = docs.select(
        F.struct("*").alias("row"), _document_source_key().alias("key")
    ).dropDuplicates(["key"])
    mixed = unique_docs.join(
        schedule.select("key", "slot", "position").hint("merge"), "key"
    )
    return mixed.orderBy("slot", "position").select("row.*")


def pfair_cycle(
    shares: Sequence[int], slots: range | None = None, backlog: Sequence[Block] = ()
) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(stream, turn, release, deadline)`` for the block assigned to each slot.

    To schedule a subrange of ``slots``, pass the blocks pending at its start as ``backlog``.
    """
    slots = range(sum(shares)) if slots is None else slots
    pending = sorted([*backlog, *_iter_released_blocks(shares, slots)], reverse=True)
    ready_heap: list[tuple[int, int, int, int]] = []
    for slot in slots:
        while pending and pending[-1][0] <= slot:
            release, deadline, stream, turn = pending.pop()
            heapq.heappush(ready_heap, (deadline, stream, turn, release))
        deadline, stream, turn, release = heapq.heappop(ready_heap)
        yield stream, turn, release, deadline


def _block(stream: int, turn: int, share: int, total_slots: int) -> Block:
    return (
        turn * total_slots // share,
        -(-(turn + 1) * total_slots // share),
        stream,
        turn,
    )


def _count_released_before(shares: Sequence[int], slot: int) -> list[int]:
    """Count the blocks each stream releases before the given slot."""
    total_slots = max(sum(shares), 1)
    return [-(-slot * share // total_slots) for share in shares]


def _iter_released_blocks(shares: Sequence[int], slots: range) -> Iterator[Block]:
    total_slots = sum(shares)
    turn_ranges = map(
        range,
        _count_released_before(shares, slots.start),
        _count_released_before(shares, slots.stop),
    )
    for stream, turns in enumerate(turn_ranges):
        yield from (_block(stream, turn, shares[stream], total_slots) for turn in turns)


def _compute_backlogs(shares: Sequence[int], slots: range) -> np.ndarray:
    """Count pending blocks after each slot. No slot is idle, so block order does not matter."""
    release_offsets = np.int64(
        [block[0] - slots.start for block in _iter_released_blocks(shares, slots)]
    )
    initial_backlog = sum(_count_released_before(shares, slots.start)) - slots.start
    return initial_backlog + np.cumsum(
        np.bincount(release_offsets, minlength=len(slots)) - 1
    )


def _get_pending_blocks(
    shares: Sequence[int], size: int, min_backlogs: np.ndarray
) -> list[Block]:
    """Return the blocks pending after cycles of ``size`` slots, given each one's minimum backlog.

    Only a stream's latest block can be pending. Of the blocks released up to any slot, the number
    still pending is at most the minimum backlog since then, and they have the latest deadlines.
    """

    @lru_cache(1)
    def get_slot_suffix_mins(cycle: int) -> np.ndarray:
        backlogs = _compute_backlogs(shares, range(cycle * size, (cycle + 1) * size))
        return np.minimum.accumulate(backlogs[::-1])[::-1]

    total_slots = sum(shares)
    released_counts = _count_released_before(shares, len(min_backlogs) * size)
    latest_blocks = (
        _block(stream, n - 1, shares[stream], total_slots)
        for stream, n in enumerate(released_counts)
        if n
    )
    cycle_suffix_mins = np.minimum.accumulate(
        np.append(min_backlogs, len(shares))[::-1]
    )[::-1]
    pending_heap: list[tuple[int, int, int, int]] = []
    for release, deadline, stream, turn in sorted(latest_blocks):
        cycle, slot = divmod(release, size)
        max_pending = cycle_suffix_mins[cycle + 1]
        if min_backlogs[cycle] < max_pending:
            max_pending = min(max_pending, get_slot_suffix_mins(cycle)[slot])
        heapq.heappush(pending_heap, (deadline, stream, turn, release))
        while len(pending_heap) > max_pending:
            heapq.heappop(pending_heap)
    return [
        (release, deadline, stream, turn)
        for deadline, stream, turn, release in pending_heap
    ]


def _assign_slots(spark: SparkSession, shares: Sequence[int], size: int) -> DataFrame:
    """Assign a slot to each block. The driver collects one value per cycle of ``size`` slots."""
    total_slots = sum(shares)
    cycles = spark.range(0, total_slots, size)

    def iter_slot_ranges(batches: Batches) -> Iterator[range]:
        for batch in batches:
            yield from (
                range(start, min(start + size, total_slots))
                for start in batch["id"].to_pylist()
            )

    def compute_min_backlogs(batches: Batches) -> Iterator[Sequence]:
        for slots in iter_slot_ranges(batches):
            yield [slots.start], [_compute_backlogs(shares, slots).min()]

    def schedule_cycles(batches: Batches) -> Iterator[Sequence]:
        for slots in iter_slot_ranges(batches):
            backlog = _get_pending_blocks(
                shares, size, min_backlogs[: slots.start // size]
            )
            yield *map(list, zip(*pfair_cycle(shares, slots, backlog))), list(slots)

    min_backlogs = map_batches(
        cycles, compute_min_backlogs, "slot long, low long"
    ).toArrow()
    min_backlogs = min_backlogs.sort_by("slot")["low"].to_numpy()
    return map_batches(cycles, schedule_cycles, _SLOT_SCHEMA)


def _document_source_key() -> Column:
    return F.struct(
        document_key().alias("doc"), F.col("source").cast("string").alias("source")
    )


def _build_schedule(
    docs: DataFrame,
    weights: Weights | Callable[[Weights], Weights],
    epochs: int,
    block_chars: int,
    seed: int,
) -> DataFrame:
    spark = docs.sparkSession
    size = (F.length(text_or_empty()) + F.lit(1).cast("long")).alias("size")
    with staging(spark) as stage:
        doc_sizes = stage(docs.select(_document_source_key().alias("key"), size))
        source_sizes = _collect_source_sizes(doc_sizes)
        target_weights = weights(source_sizes) if callable(weights) else weights
        shares = _allocate_blocks(source_sizes, target_weights, epochs, block_chars)
        streams = list(zip(source_sizes, range(len(source_sizes)), shares))
        streams = _create_broadcast_df(
            spark, streams, "source string, stream int, share long"
        )
        doc_sizes = doc_sizes.join(
            streams, F.col("key.source").eqNullSafe(F.col("source"))
        )
        with_sort_key = doc_sizes.withColumn("lot", F.xxhash64(F.lit(seed), "key"))
        with_offsets = with_running_totals(
            with_sort_key, ["stream"], ["lot", "key"], totals={"end": F.col("size")}
        )

    total_slots = max(sum(shares), 1)
    stream_totals = _create_broadcast_df(
        spark, list(enumerate(source_sizes.values())), "stream int, total long"
    )
    # Force a sort-merge join: Spark estimates this table's size from the number of cycles and
    # would broadcast it however large it really is.
    slots = _assign_slots(spark, shares, CYCLE_SLOTS).hint("merge")
    last_epoch_sql = (
        f"greatest((share * {block_chars}L - (`end` - size) - 1) DIV total, 0)"
    )
    schedule = (
        with_offsets.join(stream_totals, "stream")
        .selectExpr(
            "*", f"explode(sequence(0, least({last_epoch_sql}, {epochs - 1}))) AS epoch"
        )
        .withColumn("position", F.expr("epoch * total + `end` - size"))
        .withColumn("block", F.expr(f"position DIV {block_chars}"))
        .withColumn("selected", F.expr("block < share"))
        .withColumn("turn", F.col("block"))
        .join(slots, ["stream", "turn"], "left")
    )
    return schedule.selectExpr(
        "key",
        "key.doc.doc_id",
        "source",
        "size",
        f"share / {total_slots} AS weight",
        "selected",
        "epoch",
        "position",
        "block",
        "release",
        "deadline",
        "slot",
    )


def _collect_source_sizes(rows: DataFrame) -> dict[str | None, int]:
    sizes = (
        rows.groupBy("key.source").sum("size").orderBy("source").take(CYCLE_SLOTS + 1)
    )
    if len(sizes) > CYCLE_SLOTS:
        raise ValueError(f"a mix takes {CYCLE_SLOTS} sources at most; group them first")
    return dict(sizes)


def _allocate_blocks(
    sizes: Weights, weights: Weights, epochs: int, block_chars: int
) -> list[int]:
    """Return each source's block count for the whole mix. Its last block may be partial."""
    if epochs < 1 or not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "a mix needs an epoch at least, and finite weights that are not negative"
        )
    active_weights = {
        source: weights[source] for source in sizes if weights.get(source)
    }
    scale = min(
        (epochs * sizes[source] / weight for source, weight in active_weights.items()),
        default=0,
    )
    return [
        -(-round(scale * active_weights.get(source, 0)) // block_chars)
        for source in sizes
    ]


def _create_broadcast_df(
    spark: SparkSession, rows: Sequence[tuple], columns: str
) -> DataFrame:
    column_names = [column.split()[0] for column in columns.split(",")]
    table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
    )
    return F.broadcast(spark.createDataFrame(table, columns))
