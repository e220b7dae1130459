"""Pack documents into training sequences by best-two-fit (Friesen and Langston, 1991).

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then
replaced with two unpacked pieces if that leaves less unused capacity.

Pieces are hash-partitioned into shards of bounded size, which have the same length distribution and
are packed independently. That step shuffles only the lengths, not the token ids.
"""

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopmart.llm import arrays
from hoopmart.llm.corpus import map_batches, text_or_empty
from hoopmart.llm.tokenizing import ChunkEncoder, read_tokenizer
from hoopmart.workspace import materialize_with_metrics

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0
PIECES_PER_SHARD = 50_000


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded as its token ids followed by ``eos_id``; null or empty text gives only
    ``eos_id``. Only documents longer than ``capacity`` are split, and every piece after the first
    is full. ``ids`` stores each token id as four little-endian bytes. ``tokenizer_path`` is read on
    the driver and broadcast, so executors do not need the file.

    Null ids and duplicate rows are processed like any other row, other columns are ignored, and
    empty input gives empty output.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def tokenize_batches(batches: arrays.Batches) -> Iterator[Sequence]:
        encoder = None
        for batch in arrays.slice_batches(batches):
            encoder = encoder or ChunkEncoder(tokenizer_broadcast.value)
            ids, doc_offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, doc_offsets[1:], eos_id)
            doc_lengths = np.diff(doc_offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.arange(len(batch)).repeat(piece_counts)
            piece_idx = arrays.concat_ranges(0, piece_counts)
            ends = doc_lengths[doc_idx] - capacity * (
                piece_counts[doc_idx] - 1 - piece_idx
            )
            lengths = np.minimum(ends, capacity)
            token_bytes = arrays.to_binary_array(
                ids.view(np.uint8), ids.itemsize * arrays.lengths_to_offsets(lengths)
            )
            yield batch["doc_id"].take(
                doc_idx
            ), piece_idx, ends - lengths, lengths, token_bytes

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    piece_schema = StructType.fromDDL("piece int, start long, length long, ids binary")
    return map_batches(
        texts, tokenize_batches, StructType([texts.schema[0], *piece_schema])
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, preserving other columns.

    Pieces need ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Ties in length
    are broken by id, and pieces from duplicate rows are packed once per occurrence.
    """
    with_row_ids = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("own"), F.monotonically_increasing_id().alias("row")
    )
    invalid_count = F.expr(
        f"count_if((own.length BETWEEN 1 AND {capacity}) IS NOT TRUE)"
    )
    materialized, metrics = materialize_with_metrics(
        with_row_ids, "pieces", pieces=F.count("*"), misfits=invalid_count
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces are not 1 to {capacity} tokens long"
        )
    n_shards = max(-(-metrics["pieces"] // shard_pieces), 1)

    def pack_shards(batches: arrays.Batches) -> Iterator[Sequence]:
        for batch, shard_offsets in arrays.iter_group_batches(batches, ["shard"]):
            for shard in (
                batch.slice(start, end - start)
                for start, end in pairwise(shard_offsets)
            ):
                bins, offsets = best_two_fit(shard["length"].to_pylist(), capacity)
                yield shard["row"], bins * n_shards + shard["shard"].to_numpy(), offsets

    sharded = (
        materialized.select("row", "own.doc_id", "own.piece", "own.length")
        .withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(n_shards)))
        .repartition(n_shards, "shard")
        .sortWithinPartitions("shard", "doc_id", "piece", "length", "row")
    )
    assignments = map_batches(
        sharded, pack_shards, "row long, sequence_id long, offset long"
    )
    return materialized.join(assignments.hint("merge"), "row").select(
        "own.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build training rows: ``sequence_id``, ``ids``, and per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, binary(''), (before, ids) -> concat(before, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def best_two_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack the items and return each one's zero-based bin index and offset within that bin."""
    histogram = _LengthHistogram(lengths, capacity)
    items_by_length = defaultdict(list)
    for item_idx in reversed(range(len(lengths))):
        items_by_length[lengths[item_idx]].append(item_idx)
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    bin_idx = 0
    while histogram.lengths:
        packed_lengths, free_space = [], capacity
        while length := histogram.longest_within(free_space):
            packed_lengths.append(histogram.take(length))
            free_space -= length
        if free_space and (
            pair := histogram.tightest_pair(
                packed_lengths[-1], packed_lengths[-1] + free_space
            )
        ):
            histogram.put_back(packed_lengths.pop())
            packed_lengths += map(histogram.take, pair)
        offset = 0
        for length in packed_lengths:
            item_idx = items_by_length[length].pop()
            bins[item_idx], offsets[item_idx] = bin_idx, offset
            offset += length
        bin_idx += 1
    return bins, offsets


class _LengthHistogram:
    """Counts of unpacked items by length."""

    def __init__(self, lengths: Sequence[int], capacity: int) -> None:
        self._counts = np.bincount(np.array(lengths, np.intp), minlength=capacity + 1)
        self.lengths = np.flatnonzero(self._counts).tolist()

    def longest_within(self, max_length: int) -> int:
        """Return the largest available length up to ``max_length``, or 0 if there is none."""
        idx = bisect_right(self.lengths, max_length)
        return self.lengths[idx - 1] if idx else 0

    def tightest_pair(self, lower_bound: int, upper_bound: int) -> tuple[int, ...]:
        """Return the two available lengths with the largest sum in ``(lower_bound, upper_bound]``.

        Ties go to the most balanced pair. Return an empty tuple if no pair qualifies.
        """
        lengths = np.flatnonzero(self._counts[:upper_bound])
        shorter = lengths[: np.searchsorted(lengths, upper_bound // 2, side="right")][
            ::-1
        ]
        longer = lengths[
            np.searchsorted(lengths, upper_bound - shorter, side="right") - 1
        ]
        sums = (shorter + longer) * ((longer > shorter) | (self._counts[shorter] > 1))
        if not len(sums) or sums[best_idx := sums.argmax()] <= lower_bound:
            return ()
        return int(longer[best_idx]), int(shorter[best_idx])

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return length

    def put_back(self, length: int) -> None:
        if not self._counts[length]:
            insort(self.lengths, length)
        self._counts[length] += 1
