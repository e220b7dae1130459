"""Executor-side kernel helpers for processing Arrow batches as NumPy arrays of bytes and words."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Kernels allocate several 8-byte values per byte of text, so slice the input to limit memory use.
SLICE_BYTES = 2**21

_NOT_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 mixing function."""
    values = values + GOLDEN_GAMMA
    values ^= values >> 30
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def find_indices(keys: pa.Array, values: pa.Array) -> np.ndarray:
    """Return the index of each key in ``values``, or -1 if it is missing.

    ``keys`` must be distinct. The hash table is built only on ``keys``, the smaller side.
    """
    key_indices = pc.index_in(values, keys)
    positions = np.full(len(keys), -1)
    positions[key_indices.drop_null().to_numpy()] = np.flatnonzero(
        key_indices.is_valid()
    )
    return positions


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of ``texts`` and their offsets. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    return to_binary_array(data, offsets).view(pa.large_string())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_batches(
    batches: Batches, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``target_bytes`` of ``text``."""
    for batch in batches:
        _, offsets = to_byte_buffer(batch["text"])
        slice_starts = np.flatnonzero(np.diff(offsets[:-1] // target_bytes, prepend=-1))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def iter_group_batches(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups with group offsets. Input must be sorted by ``keys``."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        codes = [
            pc.dictionary_encode(batch[key], "encode").indices.to_numpy()
            for key in keys
        ]
        group_starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
        if len(group_starts) > 1:
            yield batch.slice(0, group_starts[-1]), group_starts
        pending = [batch.slice(group_starts[-1])]
    for last_group in pending:
        yield last_group, np.array([0, len(last_group)])


class TokenizedTexts:
    """Texts split into words: maximal runs of word bytes, by default all but ASCII whitespace.

    ``starts`` and ``ends`` are byte offsets into ``data``. The words of text ``i`` have indices
    from ``borders[i]`` (inclusive) to ``borders[i + 1]`` (exclusive).
    """

    def __init__(
        self, texts: pa.Array, word_byte_mask: np.ndarray = _NOT_SPACE
    ) -> None:
        self.data, self.text_borders = to_byte_buffer(texts)
        self._inside = in_word = word_byte_mask.take(self.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.text_borders] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.borders = np.searchsorted(self.starts, self.text_borders)
        self.counts = np.diff(self.borders)

    def dictionary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        words = to_string_array(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary, word_indices = self.dictionary()
        data, offsets = to_byte_buffer(vocabulary)
        byte_hashes = mix64(
            (concat_ranges(0, np.diff(offsets)) << 8 | data).view(np.uint64)
        )
        return np.add.reduceat(byte_hashes, offsets[:-1])[word_indices]


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size``-word shingle starting at each word, zero-padding past the last word."""
    padded = np.concatenate([word_hashes, np.zeros(size, np.uint64)])
    combined = word_hashes
    for shift in range(1, size):
        combined = combined * GOLDEN_GAMMA + padded[shift : shift + len(word_hashes)]
    return mix64(combined)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct ``size``-word shingle ids, after ASCII lowercasing.

    A text with fewer words yields one shingle; a text with no words yields none. Longer shingles
    get lower ids: they consist of rarer words, so the least likely to be shared sort first.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    pad_indices = np.repeat(words.borders[1:], size)
    hashes = shingle_hashes(np.insert(words.hashes(), pad_indices, 0), size)[:-size]
    byte_offsets = lengths_to_offsets(
        np.insert(words.ends - words.starts, pad_indices, 0)
    )[:-1]
    length_rank = np.maximum(63 - (byte_offsets[size:] - byte_offsets[:-size]), 0)
    shingle_ids = length_rank << 57 | (hashes >> 7).view(np.int64)
    starts = words.borders[:-1] + size * np.arange(len(texts))
    counts = np.maximum(words.counts - size + 1, np.minimum(words.counts, 1))
    return [
        sorted_unique(shingle_ids[start : start + count])
        for start, count in zip(starts, counts)
    ]
