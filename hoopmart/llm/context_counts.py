"""Byte frequency counts per context, stored in a table that grows with the corpus.

Each key is a 56-bit context hash followed by the byte. The table is range-partitioned by key into
shards. Only the log odds of a bounded number of the most frequent entries are broadcast. A text
chunk looks up all its other keys in the shards, so the bound does not affect results. Responses
include their keys, so the task that scores a chunk need not collect and sort its keys again.

Keys, counts and log odds are shuffled as compressed arrays, one row per shard and chunk.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from dataclasses import dataclass
from functools import cache, partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hoopmart.llm import arrays
from hoopmart.llm.corpus import map_batches

# Log odds are quantized to one byte, in steps of 1 / SCALE.
SCALE = 12

# Pseudocount added to each bit value in a context (additive smoothing).
_PRIOR = 0.08

# A task merges its partial counts once this many entries are buffered.
_MAX_BUFFERED_ENTRIES = 2**22

# Number of keys per sort batch.
_SORTED_KEYS = 2**23

# Approximate batch sizes for merging, sweeping and searching, which need many temporary arrays.
_MERGED_KEYS = 2**17
_SWEPT_KEYS = 2**15
_SEARCHED_KEYS = 2**13

# Number of keys cached to detect repeats, small enough to fit in the CPU cache.
_REMEMBERED_KEYS = 2**17

_SHARD_SCHEMA = "shard long, chunk long, data binary"

# Record layout of a hash table slot.
_SLOT_DTYPE = np.dtype([("key", np.uint64), ("odds", np.uint64)])

# Minimum hash index size, so that the last few keys fit without collisions.
_MIN_SLOTS = 2**17

# Number of leading zero bits for each byte value.
_LEADING_ZEROS = np.uint64([8 - byte.bit_length() for byte in range(256)])

_BYTE_BROADCAST_MULTIPLIER = np.uint64(0x0101010101010101)

# Sorted distinct keys and one value per key.
Entries = tuple[np.ndarray, np.ndarray]

# Maps each key to eight bytes: the log odds of each bit of its byte, given the preceding bits.
LogOdds = Callable[[np.ndarray], np.ndarray]

_EMPTY_ARRAY = np.zeros(0, np.uint64)


@dataclass(frozen=True)
class ContextCounts:
    """The materialized count table, its shard count, and the broadcast hash tables probed first."""

    table: DataFrame
    shards: int
    common: Broadcast


@dataclass(frozen=True)
class _HashIndex:
    """A hash table whose slots store only entry indices. Empty slots point to the first entry."""

    numbers: np.ndarray
    entries: np.ndarray

    def __len__(self) -> int:
        return len(self.numbers)

    def take(self, slots: np.ndarray, mode: str) -> np.ndarray:
        return self.entries.take(self.numbers.take(slots, mode=mode), mode=mode)


# Hash tables in probe order.
_HashTables = Sequence[np.ndarray | _HashIndex]


class HotKeyCounter:
    """Pre-aggregates most repeats of hot keys so that they skip downstream processing."""

    def __init__(self) -> None:
        self._keys = np.zeros(_REMEMBERED_KEYS, np.uint64)
        self._counts = np.zeros(_REMEMBERED_KEYS, np.int64)
        # Key 0 hashes to slot 0, so a sentinel prevents a false hit before it is inserted.
        self._keys[0] = 1

    def rest(self, keys: np.ndarray) -> np.ndarray:
        """Count cache hits and return the uncounted keys, including every first occurrence."""
        slots = _hash_to_slots(keys, self._keys, 0)
        misses = np.flatnonzero(self._keys.take(slots, mode="clip") != keys)
        self._counts += np.bincount(slots, minlength=len(self._counts))
        keys, slots = keys[misses], slots[misses]
        np.subtract.at(self._counts, slots, 1)
        free = np.flatnonzero(self._counts[slots] == 0)
        self._keys[slots[free]] = keys[free]
        return keys

    def counted(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the pre-aggregated keys and their counts, unsorted."""
        occupied = np.flatnonzero(self._counts)
        return self._keys[occupied], self._counts[occupied]


def count_keys(
    rows: DataFrame,
    keys_of: Callable[[arrays.Batches], Iterator[np.ndarray | Entries]],
    shards: int,
) -> DataFrame:
    """Compute partial counts of raw or pre-aggregated keys for :func:`aggregate_shard_counts`."""

    def count_partition(batches: arrays.Batches) -> Iterator[Sequence]:
        for keys in keys_of(batches):
            if isinstance(keys, np.ndarray):
                keys.sort()
                yield _partition_by_shard(
                    shards, -1, keys, pack=lambda part: _pack_entries(*_runs(part))
                )
            else:
                yield _partition_by_shard(shards, -1, *keys)

    return map_batches(rows, count_partition, _SHARD_SCHEMA)


def aggregate_shard_counts(counts_df: DataFrame) -> DataFrame:
    """Sum partial counts into one row per non-empty shard."""

    def merge_shards(batches: arrays.Batches) -> Iterator[Sequence]:
        for shard, rows in groupby(_iter_shard_rows(batches), itemgetter(0)):
            yield [shard], [-1], [
                _pack_entries(*merge_packed_entries(data for *_, data in rows))
            ]

    return map_batches(
        counts_df.repartition("shard").sortWithinPartitions("shard"),
        merge_shards,
        _SHARD_SCHEMA,
    )


def merge_packed_entries(payloads: Iterable[bytes | pa.Buffer]) -> Entries:
    """Unpack ``data`` payloads and sum their counts by key."""
    merged = _EMPTY_ARRAY, _EMPTY_ARRAY
    for parts in _buffer_entries(_unpack_entries(data, 2) for data in payloads):
        merged = _sum_counts([merged, *parts])
    return merged


def broadcast_frequent_entries(
    counts_df: DataFrame, shards: int, max_entries: int
) -> ContextCounts:
    """Broadcast up to ``max_entries`` frequent entries of a materialized count table."""

    def build_count_histogram(batches: arrays.Batches) -> Iterator[Sequence]:
        for *_, data in _iter_shard_rows(batches):
            yield tally(_unpack_entries(data, 2)[1])

    def select_frequent(batches: arrays.Batches) -> Iterator[Sequence]:
        for *_, data in _iter_shard_rows(batches):
            keys, counts = _unpack_entries(data, 2)
            is_frequent = counts >= min_count
            odds = log_odds((keys, counts), keys[is_frequent])
            yield [[_pack_entries(keys[is_frequent], odds, counts[is_frequent])]]

    histogram_df = (
        map_batches(counts_df, build_count_histogram, "n long, entries long")
        .groupBy("n")
        .sum("entries")
    )
    min_count, total_entries = 0, 0
    for count, num_entries in sorted(
        histogram_df.collect() if max_entries else [], reverse=True
    ):
        if (total_entries := total_entries + num_entries) <= max_entries:
            min_count = count
    parts = (
        map_batches(counts_df, select_frequent, "data binary").collect()
        if min_count
        else []
    )
    frequent_table = _build_frequent_table(
        (data for (data,) in parts), max(min(4 * total_entries, max_entries), 2)
    )
    return ContextCounts(
        counts_df,
        shards,
        counts_df.sparkSession.sparkContext.broadcast([frequent_table]),
    )


def gathered(blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Rebatch keys for sorting. Batches share a buffer, so each overwrites the previous one."""
    buffer = np.empty(_SORTED_KEYS, np.uint64)
    filled = 0
    for keys in blocks:
        while len(keys) > (available := len(buffer) - filled):
            buffer[filled:] = keys[:available]
            yield buffer
            keys, filled = keys[available:], 0
        buffer[filled : filled + len(keys)] = keys
        filled += len(keys)
    yield buffer[:filled]


def tally(keys: np.ndarray) -> Entries:
    """Count the occurrences of each key. Sorts ``keys`` in place."""
    keys.sort()
    return _runs(keys)


def memoize_by_key(
    compute_values: Callable[[np.ndarray], np.ndarray], width: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Wrap ``compute_values``, which returns ``width`` rows, with a cache of recent keys."""
    record_dtype = np.dtype((np.void, 8 * (1 + width)))
    cache_table = np.zeros(_REMEMBERED_KEYS, record_dtype)
    # Key 0 hashes to slot 0, so a sentinel prevents a false hit before it is inserted.
    cache_table.view(np.uint64)[0] = 1

    def get_or_compute(keys: np.ndarray) -> np.ndarray:
        slots = _hash_to_slots(keys, cache_table, 0)
        records = cache_table.take(slots, mode="clip")
        columns = records.view(np.uint64).reshape(-1, 1 + width).T
        misses = np.flatnonzero(columns[0] != keys)
        computed = (
            np.stack([keys[misses], *compute_values(keys[misses])], axis=1)
            .ravel()
            .view(record_dtype)
        )
        records[misses] = cache_table[slots[misses]] = computed
        return columns[1:]

    return get_or_compute


def log_odds(entries: Entries, wanted: np.ndarray) -> np.ndarray:
    """Compute the :data:`LogOdds` of arbitrary keys. Unseen contexts get even odds."""
    flat_keys = wanted.ravel()
    odds = np.empty(wanted.size, np.uint64)
    for span in _iter_search_slices(len(flat_keys)):
        odds[span] = _search_log_odds(
            _slice_context_range(entries, flat_keys[span]), flat_keys[span]
        )
    return odds.reshape(wanted.shape)


def with_shard_responses(
    chunks_df: DataFrame,
    keys_of: Callable[[pa.Buffer], Iterator[np.ndarray]],
    counts: ContextCounts,
) -> DataFrame:
    """Union chunks with their shard lookup responses, for :func:`map_with_log_odds`.

    ``chunks_df`` must be materialized and have ``chunk`` and ``data`` columns. ``keys_of`` yields
    the keys of a chunk's data in small batches, in any order.
    """
    shards = counts.shards
    broadcast_tables = counts.common

    def drop_broadcast_keys(keys: np.ndarray) -> np.ndarray:
        for depth, table in enumerate(broadcast_tables.value):
            candidates = table.take(_hash_to_slots(keys, table, depth), mode="clip")
            keys = keys.compress(candidates["key"] != keys)
        return keys

    def build_requests(batches: arrays.Batches) -> Iterator[Sequence]:
        for _, chunk_id, data in _iter_shard_rows(batches):
            yield _partition_by_shard(
                shards,
                chunk_id,
                _distinct_keys(gathered(map(drop_broadcast_keys, keys_of(data)))),
            )

    def serve_requests(batches: arrays.Batches) -> Iterator[Sequence]:
        for shard, rows in groupby(_iter_shard_rows(batches), itemgetter(0)):
            entries = _EMPTY_ARRAY, _EMPTY_ARRAY
            # A batch of `shards` requests holds roughly as many keys as one chunk.
            for batch in batched(rows, shards):
                if batch[0][1] < 0:
                    entries, batch = _unpack_entries(batch[0][2], 2), batch[1:]
                responses = _build_lookup_responses(
                    entries, [data for *_, data in batch]
                )
                yield [shard] * len(batch), [
                    chunk_id for _, chunk_id, _ in batch
                ], responses

    chunks_df = chunks_df.selectExpr("-1L AS shard", "chunk", "data")
    colocated_df = counts.table.unionByName(
        map_batches(chunks_df, build_requests, _SHARD_SCHEMA)
    ).repartition("shard")
    responses_df = map_batches(
        colocated_df.sortWithinPartitions("shard", "chunk"),
        serve_requests,
        _SHARD_SCHEMA,
    )
    return chunks_df.unionByName(responses_df)


def map_with_log_odds(
    enriched_df: DataFrame,
    counts: ContextCounts,
    kernel: Callable[[pa.Buffer, LogOdds], Sequence],
    columns: StructType | str,
) -> DataFrame:
    """Apply ``kernel`` to each chunk's data and log odds lookup, producing ``columns``."""
    broadcast_tables = counts.common

    def build_lookup(responses: Iterable[tuple]) -> LogOdds:
        return partial(
            _lookup_log_odds,
            _index_responses(broadcast_tables.value, [data for *_, data in responses]),
        )

    def apply_kernel(batches: arrays.Batches) -> Iterator[Sequence]:
        for _, rows in groupby(_iter_shard_rows(batches), itemgetter(1)):
            *_, data = next(rows)
            yield kernel(data, build_lookup(rows))

    colocated_df = enriched_df.repartition("chunk").sortWithinPartitions(
        "chunk", "shard"
    )
    return map_batches(colocated_df, apply_kernel, columns)


def _distinct_keys(key_batches: Iterable[np.ndarray]) -> np.ndarray:
    """Return the sorted distinct keys across all batches. Sorts each batch in place."""

    def deduplicate(keys: np.ndarray) -> np.ndarray:
        keys.sort()
        return keys.compress(_is_run_start(keys))

    parts = list(map(deduplicate, key_batches))
    return (
        parts[0]
        if len(parts) == 1
        else deduplicate(np.concatenate([_EMPTY_ARRAY, *parts]))
    )


def _build_lookup_responses(
    entries: Entries, requests: Sequence[pa.Buffer]
) -> list[bytes]:
    """Build one response per request, containing its packed keys and their log odds.

    Log odds of existing entries are computed in a single sweep. Only keys without an entry need
    a separate search of their context.
    """
    requested_keys = [_unpack_entries(request, 1)[0] for request in requests]
    spans = pairwise(arrays.lengths_to_offsets(list(map(len, requested_keys))))
    requested_keys = np.concatenate([_EMPTY_ARRAY, *requested_keys])
    tables = (
        _index_entries(
            [], _to_slot_records(entries[0], _compute_entry_log_odds(entries))
        )
        if len(requested_keys)
        else []
    )
    odds = _lookup_log_odds(tables, requested_keys)
    misses = np.flatnonzero(odds == 0)
    misses = misses[requested_keys[misses].argsort()]
    odds[misses] = log_odds(entries, requested_keys[misses])
    payloads = (_compress(odds[start:end]) for start, end in spans)
    return [
        b"".join([len(keys).to_bytes(8), keys, payload])
        for keys, payload in zip(requests, payloads)
    ]


def _compute_entry_log_odds(entries: Entries) -> np.ndarray:
    """Compute the :data:`LogOdds` of every entry, in batches aligned to context boundaries."""
    keys, counts = entries
    odds = np.empty_like(keys)
    for start, end in pairwise(
        [*keys.searchsorted(keys[::_SWEPT_KEYS] >> 8 << 8), len(keys)]
    ):
        _log_odds_deltas(keys[start:end], counts[start:end]).cumsum(out=odds[start:end])
    return odds


def _log_odds_deltas(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the deltas between consecutive entries' log odds, each packed into one integer.

    A context's entries form a binary trie, and its total count applies to every bit up to a branch.
    There a run of entries splits into a 0 side and a 1 side, and each side's odds replace the
    run's. Runs are merged from the last bit to the first, so each branch is computed once.
    """
    prefix_sums = arrays.lengths_to_offsets(counts)
    deltas = np.zeros(len(keys) + 1, np.uint64)
    # The bits that differ between adjacent entries; zero at context boundaries.
    diff_bits = np.pad(np.minimum(keys[1:] ^ keys[:-1], 256).astype(np.uint8), 1)
    context_offsets = np.flatnonzero(diff_bits == 0)
    deltas[context_offsets[:-1]] = np.diff(
        _deterministic_log_odds(np.diff(prefix_sums[context_offsets])),
        prepend=np.uint64(0),
    )
    prev_boundary = np.arange(-1, len(keys))
    next_boundary = np.arange(1, len(keys) + 2)
    for branch_bit in reversed(range(8)):
        split = np.flatnonzero(diff_bits >> 7 - branch_bit == 1)
        low = prev_boundary[split]
        high = next_boundary[split]
        next_boundary[low], prev_boundary[high] = high, low
        zeros, ones = (split_sum := prefix_sums[split]) - prefix_sums[low], prefix_sums[
            high
        ] - split_sum
        level = _quantize_log_odds(zeros, ones)
        parent = _deterministic_log_odds(zeros + ones) << 8 * branch_bit
        left = (_deterministic_log_odds(zeros) << 8 | level) << 8 * branch_bit
        right = (_deterministic_log_odds(ones) << 8 | -level & 255) << 8 * branch_bit
        np.add.at(deltas, low, left - parent)
        np.add.at(deltas, split, right - left)
        np.add.at(deltas, high, parent - right)
    return deltas[:-1]


def _split_response(answer: pa.Buffer) -> tuple[pa.Buffer, pa.Buffer]:
    keys_end = 8 + _read_size_header(answer)
    return answer[8:keys_end], answer[keys_end:]


def _search_log_odds(entries: Entries, wanted: np.ndarray) -> np.ndarray:
    """Compute log odds by narrowing each key's context to matching entries, branch by branch.

    A branch is a bit at which an entry in the current range differs from the key. All entries in
    the range match the key up to that bit, and the first and last are enough to locate it.
    """
    keys, counts = entries
    prefix_sums = arrays.lengths_to_offsets(counts)
    odds = np.zeros(len(wanted), np.uint64)
    low, high = keys.searchsorted(wanted >> 8 << 8), keys.searchsorted(
        wanted | 255, "right"
    )
    indices, pending_mask = np.arange(len(wanted)), np.full(len(wanted), ~np.uint64(0))
    while len(active := np.flatnonzero((low < high) & (pending_mask != 0))):
        indices, low, high, pending_mask = (
            array[active] for array in (indices, low, high, pending_mask)
        )
        key = wanted[indices]
        total = prefix_sums[high] - prefix_sums[low]
        branch_bit = _LEADING_ZEROS[
            ((keys[low] ^ key) | (keys[high - 1] ^ key)).view(np.int64)
        ]
        bit_mask = np.uint64(128) >> branch_bit
        place_value = np.uint64(1) << 8 * branch_bit
        split = keys.searchsorted((key | bit_mask) & ~(bit_mask - 1))
        is_one = key & bit_mask != 0
        split = split.clip(low, high)
        low, high = np.where(is_one, split, low), np.where(is_one, high, split)
        matches = prefix_sums[high] - prefix_sums[low]
        prefix_odds = _deterministic_log_odds(total) & pending_mask & place_value - 1
        odds[indices] |= (
            prefix_odds | _quantize_log_odds(matches, total - matches) * place_value
        )
        pending_mask = ~((place_value << 8) - 1)
    return odds


def _quantize_log_odds(matches: np.ndarray, mismatches: np.ndarray | int) -> np.ndarray:
    """Convert a bit's match and mismatch counts to quantized log odds in the lowest byte."""
    level = np.rint(SCALE * np.log((matches + _PRIOR) / (mismatches + _PRIOR)))
    return level.clip(-127, 127).astype(np.int8).view(np.uint8).astype(np.uint64)


def _deterministic_log_odds(counts: np.ndarray) -> np.ndarray:
    """Return the log odds for ``counts`` matches and no mismatches, repeated in every byte."""
    return _deterministic_log_odds_table().take(counts, mode="clip")


@cache
def _deterministic_log_odds_table() -> np.ndarray:
    """Build a lookup table indexed by count, up to a count at which the log odds saturate."""
    return (
        _quantize_log_odds(np.arange(_PRIOR * np.exp(128 / SCALE)), 0)
        * _BYTE_BROADCAST_MULTIPLIER
    )


def _iter_search_slices(length: int) -> Iterator[slice]:
    return (
        slice(start, start + _SEARCHED_KEYS)
        for start in range(0, length, _SEARCHED_KEYS)
    )


def _slice_context_range(entries: Entries, wanted: np.ndarray) -> Entries:
    """Return the entries from the smallest requested key's context through the largest key's."""
    keys, values = entries
    start = keys.searchsorted(wanted.min() >> 8 << 8)
    end = keys.searchsorted(wanted.max() | 255, "right")
    return keys[start:end], values[start:end]


def _hash_to_slots(keys: np.ndarray, table: Sized, depth: int) -> np.ndarray:
    """Hash each key to its only candidate slot in the table probed at ``depth``."""
    slots = keys * _hash_multiplier(depth)
    size = len(table)
    if size.bit_count() == 1:
        slots >>= 65 - size.bit_length()
    else:
        slots >>= 32
        slots *= size
        slots >>= 32
    return slots.view(np.int64)


@cache
def _hash_multiplier(depth: int) -> np.uint64:
    return np.uint64(pow(int(arrays.GOLDEN_GAMMA), depth + 1, 2**64))


def _to_slot_records(keys: np.ndarray, odds: np.ndarray) -> np.ndarray:
    return np.stack([keys, odds.view(np.uint64)], axis=1).view(_SLOT_DTYPE).ravel()


def _build_frequent_table(payloads: Iterable[bytes], size: int) -> np.ndarray:
    """Build a hash table that resolves collisions by keeping the most frequent entry."""
    table = np.zeros(size, _SLOT_DTYPE)
    max_counts = np.zeros(size, np.uint64)
    # Key 0 hashes to slot 0, so a sentinel prevents a false hit while that slot is empty.
    table["key"][0] = 1
    for data in payloads:
        keys, odds, counts = _unpack_entries(data, 3)
        slots = _hash_to_slots(keys, table, 0)
        np.maximum.at(max_counts, slots, counts)
        is_max = counts == max_counts[slots]
        table.put(slots[is_max], _to_slot_records(keys[is_max], odds[is_max]))
    return table


def _index_responses(
    tables: _HashTables, responses: Sequence[pa.Buffer]
) -> _HashTables:
    """Return ``tables`` extended with hash indexes over the shard responses."""
    parts = list(map(_split_response, responses))
    offsets = arrays.lengths_to_offsets(
        [_read_size_header(keys) // 8 for keys, _ in parts]
    )
    entries = np.empty(offsets[-1], _SLOT_DTYPE)
    for (keys, odds), (start, end) in zip(parts, pairwise(offsets)):
        (entries["key"][start:end],) = _unpack_entries(keys, 1)
        entries["odds"][start:end] = _decompress(odds).view(np.uint64)
    return _index_entries(tables, entries)


def _index_entries(tables: _HashTables, entries: np.ndarray) -> _HashTables:
    """Return ``tables`` plus indexes over ``entries``. Collisions overflow to the next index."""
    while len(entries):
        entry_ids = np.arange(len(entries), dtype=np.min_scalar_type(len(entries)))
        index = np.zeros(
            max(2 << len(entries).bit_length(), _MIN_SLOTS), entry_ids.dtype
        )
        spans = list(_iter_search_slices(len(entries)))
        is_evicted = np.empty(len(entries), bool)
        for span in spans:
            index[_hash_to_slots(entries["key"][span], index, len(tables))] = entry_ids[
                span
            ]
        for span in spans:
            slots = _hash_to_slots(entries["key"][span], index, len(tables))
            np.not_equal(
                index.take(slots, mode="clip"), entry_ids[span], out=is_evicted[span]
            )
        tables = [*tables, _HashIndex(index, entries)]
        entries = entries.compress(is_evicted)
    return tables


def _lookup_log_odds(
    tables: _HashTables, wanted: np.ndarray, depth: int = 0
) -> np.ndarray:
    """Look up each key's :data:`LogOdds` in the first table containing it; default to even odds."""
    if depth == len(tables) or not wanted.size:
        return np.zeros_like(wanted)
    table, flat_keys = tables[depth], wanted.ravel()
    odds = np.empty_like(flat_keys)
    is_miss = np.empty(len(flat_keys), bool)
    for span in _iter_search_slices(len(flat_keys)):
        candidates = table.take(
            _hash_to_slots(flat_keys[span], table, depth), mode="clip"
        )
        odds[span] = candidates["odds"]
        np.not_equal(candidates["key"], flat_keys[span], out=is_miss[span])
    misses = np.flatnonzero(is_miss)
    odds[misses] = _lookup_log_odds(tables, flat_keys[misses], depth + 1)
    return odds.reshape(wanted.shape)


def _iter_shard_rows(batches: arrays.Batches) -> Iterator[tuple[int, int, pa.Buffer]]:
    for batch in batches:
        data = (value.as_buffer() for value in batch["data"])
        yield from zip(batch["shard"].to_pylist(), batch["chunk"].to_pylist(), data)


def _buffer_entries(parts: Iterable[Entries]) -> Iterator[list[Entries]]:
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        if (size := size + len(part[0])) >= _MAX_BUFFERED_ENTRIES:
            yield buffer
            buffer.clear()
            size = 0
    if buffer:
        yield buffer


def _is_run_start(keys: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_start[1:])
    return is_start


def _runs(keys: np.ndarray) -> Entries:
    """Run-length encode sorted keys into distinct keys and their counts."""
    starts = np.flatnonzero(_is_run_start(keys))
    return keys.take(starts), np.diff(starts, append=len(keys)).view(np.uint64)


def _iter_merged_counts(parts: Sequence[Entries]) -> Iterator[Entries]:
    """Yield the counts summed across ``parts``, one small key range at a time."""
    stride = max(_MERGED_KEYS // len(parts), 1)
    split_keys = np.sort(np.concatenate([keys[::stride] for keys, _ in parts]))[
        len(parts) :: len(parts)
    ]
    spans_by_part = [
        pairwise([0, *keys.searchsorted(split_keys).tolist(), len(keys)])
        for keys, _ in parts
    ]
    for spans in zip(*spans_by_part):
        keys, counts = (
            np.concatenate(
                [values[start:end] for values, (start, end) in zip(column, spans)]
            )
            for column in zip(*parts)
        )
        # Most partial counts are 1, and keys sort much faster without their counts.
        repeated_indices = np.flatnonzero(counts != 1)
        repeated_keys = keys.take(repeated_indices)
        extra_counts = counts.take(repeated_indices) - 1
        keys, counts = tally(keys)
        np.add.at(counts, keys.searchsorted(repeated_keys), extra_counts)
        yield keys, counts


def _sum_counts(parts: Sequence[Entries]) -> Entries:
    merged = np.empty((2, sum(len(keys) for keys, _ in parts)), np.uint64)
    filled = 0
    for keys, counts in _iter_merged_counts(parts):
        merged[:, filled : filled + len(keys)] = keys, counts
        filled += len(keys)
    return merged[0, :filled], merged[1, :filled]


def _pack_entries(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Delta-encode sorted keys and compress all columns as byte planes, as the deltas are small."""
    deltas = keys.copy()
    deltas[1:] -= keys[:-1]
    planes = np.zeros((1 + len(values), 8, len(keys)), np.uint8)
    for column_planes, column in zip(planes, (deltas, *values)):
        byte_width = -(-int(column.max(initial=0)).bit_length() // 8)
        column_planes[:byte_width] = column.view(np.uint8).reshape(-1, 8).T[:byte_width]
    return _compress(planes)


def _unpack_entries(data: bytes | pa.Buffer, columns: int) -> tuple[np.ndarray, ...]:
    planes = _decompress(data)
    planes = planes.reshape(columns, 8, len(planes) // (8 * columns))
    interleaved = np.zeros((columns, planes.shape[2], 8), np.uint8)
    for column, byte in np.argwhere(planes.max(axis=2, initial=0)).tolist():
        interleaved[column, :, byte] = planes[column, byte]
    deltas, *values = interleaved.view(np.uint64)[:, :, 0]
    return deltas.cumsum(out=deltas), *values


def _partition_by_shard(
    shards: int,
    chunk_id: int,
    keys: np.ndarray,
    *values: np.ndarray,
    pack: Callable[..., bytes] = _pack_entries,
) -> Sequence:
    """Range-partition sorted keys and their values into one row per non-empty shard."""
    lower_bounds = (
        (np.arange(shards, dtype=np.uint64) << 32) + (shards - 1)
    ) // shards << 32
    offsets = np.append(keys.searchsorted(lower_bounds), len(keys))
    shard_ids = np.flatnonzero(np.diff(offsets))
    data = [
        pack(*(column[start:end] for column in (keys, *values)))
        for start, end in zip(offsets[shard_ids], offsets[shard_ids + 1])
    ]
    return shard_ids, [chunk_id] * len(shard_ids), data


def _compress(values: np.ndarray) -> bytes:
    return values.nbytes.to_bytes(8) + pa.compress(values.ravel(), "zstd", asbytes=True)


def _read_size_header(data: bytes | pa.Buffer) -> int:
    return int.from_bytes(bytes(data[:8]))


def _decompress(data: bytes | pa.Buffer) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(data[8:], _read_size_header(data), "zstd"), np.uint8
    )
