"""A byte-level language model using online logistic context mixing (Mahoney, 2005).

Text is predicted bit by bit. Each predictor looks up its own context, either the last few bytes or
the current word prefix, in counts aggregated over the training corpus. Their log odds are mixed
with a weight set that a gate selects by position in the word, and an adaptive probability map (APM)
refines the result. The weights and APM are updated online within each text, after every block.

Every text starts from the same state, so its score is independent of other texts. Texts are
normalized by lowercasing A-Z, joining words with single spaces and appending a line feed.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopmart.llm import arrays
from hoopmart.llm.context_counts import (
    SCALE,
    ContextCounts,
    Entries,
    LogOdds,
    HotKeyCounter,
    aggregate_shard_counts,
    count_keys,
    gathered,
    map_with_log_odds,
    memoize_by_key,
    with_shard_responses,
    broadcast_frequent_entries,
)
from hoopmart.llm.corpus import map_batches, text_or_empty
from hoopmart.operators.joins import union_by_name
from hoopmart.workspace import materialize, short_lived_shuffles, staging

# At most 2 ** SLOT_BITS entries of 16 bytes are broadcast. All others are joined.
SLOT_BITS = 22

# Context length in bytes of each fixed-order predictor. One more predictor uses the word prefix.
_ORDERS = (3, 4, 8)
_NUM_PREDICTORS = len(_ORDERS) + 1
*_NEAR, _HISTORY = _ORDERS

# A tail is a byte plus this many preceding bytes. It determines the keys of the low-order
# predictors, and texts have few distinct tails, so those keys are not recomputed for every byte.
_TAIL_BYTES = max(_NEAR)

# Number of texts processed in lockstep, and block size in bytes.
_LANES, _BLOCK = 32, 256

# Keys do not depend on the state, so they are computed and looked up this many blocks ahead.
_STRETCH = 16

_GATES, _MAP_STEPS = _HISTORY, 16
_MIXER_RATE = 0.005
_MAP_RATE = 0.01
_MAX_STEP = 0.1
_MAX_LOG_ODDS = 10.0

# Quantization levels of the mixed log odds, with each level's APM bin and correction sign.
_LEVELS = np.arange(-_MAX_LOG_ODDS * SCALE, _MAX_LOG_ODDS * SCALE + 1, dtype=np.float32)
_LEVEL_BINS = np.intp(np.abs(_LEVELS) * (_MAP_STEPS - 1) // _LEVELS[-1])
_SIGNS = np.sign(_LEVELS)
_BIN_SIGNS = np.equal.outer(np.arange(_MAP_STEPS), _LEVEL_BINS) * _SIGNS

# One in _TUNING_SHARE texts is held out to tune the initial state over _TUNING_PASSES passes.
_TUNING_SHARE, _TUNING_PASSES = 32, 3

# Bytes of training text per count shard, and bytes of text per scoring chunk.
_SHARD_BYTES = _CHUNK_BYTES = 2 * arrays.SLICE_BYTES

# Shard responses are several times larger than the texts, so scoring runs in up to this many
# rounds, with only one round's responses on disk at a time.
_TURNS = 4

# A chunk ID stores its index within the partition in this many low bits, below the partition ID.
_TASK_SHIFT = 33

_END_BYTE = ord("\n")


@dataclass(frozen=True)
class MixingModel:
    """The predictors' context counts and the initial state (mixer weights and APM)."""

    counts: ContextCounts
    state: np.ndarray


def fit_context_mixing(training: DataFrame, slot_bits: int = SLOT_BITS) -> MixingModel:
    """Count the contexts of all training texts and tune the initial state.

    The state is tuned on held-out texts whose counts are added afterwards; tuning on texts already
    counted would overfit to the longest context. With no texts, every bit gets even odds.
    ``slot_bits`` limits the broadcast size and does not affect scores.
    """
    spark = training.sparkSession
    texts_df = training.select(text_or_empty().alias("text"))
    (total_bytes,) = texts_df.selectExpr(
        "coalesce(sum(octet_length(text) + 1L), 0)"
    ).first()
    shards = max(-(-total_bytes // _SHARD_BYTES), spark.sparkContext.defaultParallelism)
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_TUNING_SHARE)) == 0
    state = np.repeat(
        np.float32([1 / _NUM_PREDICTORS, 0]), [_NUM_PREDICTORS * _GATES, _MAP_STEPS]
    )
    with staging(spark) as stage:
        counts_df = stage(
            aggregate_shard_counts(
                count_keys(texts_df.filter(~is_holdout), _iter_training_keys, shards)
            )
        )
        train_counts = broadcast_frequent_entries(counts_df, shards, 0)
        holdout_df = stage(texts_df.filter(is_holdout))
        enriched_df = stage(
            with_shard_responses(
                stage(_chunks(holdout_df)), _iter_chunk_keys, train_counts
            )
        )
        for _ in range(_TUNING_PASSES):
            state = _tune_initial_state(train_counts, state, enriched_df)
        train_counts.common.destroy()
        counts_df = aggregate_shard_counts(
            counts_df.unionByName(count_keys(holdout_df, _iter_training_keys, shards))
        )
        materialized_df = materialize(counts_df, "context-counts")
    return MixingModel(
        broadcast_frequent_entries(materialized_df, shards, 1 << slot_bits), state
    )


def code_lengths(texts_df: DataFrame, model: MixingModel) -> DataFrame:
    """Replace ``text`` with its normalized length, ``n_bytes``, and its code length, ``bits``."""
    state = model.state

    def compute_code_lengths(chunk: pa.Buffer, log_odds: LogOdds) -> Sequence:
        batch = _deserialize_chunk(chunk)
        bits, _ = encode(batch["text"], log_odds, state)
        return (
            *batch.drop_columns("text").columns,
            pc.binary_length(batch["text"]),
            bits,
        )

    score_fields = StructType.fromDDL("n_bytes long, bits double")
    schema = StructType([*texts_df.drop("text").schema, *score_fields])

    def score_chunks(chunks_df: DataFrame) -> DataFrame:
        enriched_df = with_shard_responses(chunks_df, _iter_chunk_keys, model.counts)
        return map_with_log_odds(
            enriched_df, model.counts, compute_code_lengths, schema
        )

    spark = texts_df.sparkSession
    with short_lived_shuffles(spark), staging(spark) as stage:
        chunks_df = stage(_chunks(texts_df))
        num_rounds = (
            min(chunks_df.count() // spark.sparkContext.defaultParallelism, _TURNS) or 1
        )
        # Assign chunks round-robin, offset by partition ID to keep the rounds balanced.
        round_id = (
            F.shiftright("chunk", _TASK_SHIFT) + F.col("chunk") % 2**_TASK_SHIFT
        ) % num_rounds
        scored_dfs = [
            stage(score_chunks(chunks_df.filter(round_id == i)))
            for i in range(num_rounds)
        ]
        return materialize(union_by_name(scored_dfs), "code-lengths")


def encode(
    streams: pa.Array, log_odds: LogOdds, state: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code length in bits and the final model state for each byte string."""
    bits = np.zeros(len(streams))
    states = np.tile(state, (len(streams), 1))
    # Reuse one buffer: reallocating the largest arrays per block would fault on every page.
    scratch = np.empty((3 * _NUM_PREDICTORS + 2) * _LANES * _BLOCK * 4, np.float32)
    low_order_lookup = memoize_by_key(
        lambda tails: log_odds(_low_order_keys(tails)), len(_NEAR) + 1
    )
    for steps, windows, is_valid in _iter_block_batches(streams):
        history, byte, gates = _extract_contexts(windows)
        nibble_odds = np.empty((_NUM_PREDICTORS, 2, is_valid.size), "<i4")
        for out, odds in zip(
            nibble_odds,
            _predict_log_odds(history, byte, gates, low_order_lookup, log_odds),
        ):
            out[:] = odds[:, None].view("<i4").T
        # Padding past the end of a text gets even odds, so each padding byte costs exactly 8 bits.
        nibble_odds = nibble_odds.reshape(_NUM_PREDICTORS, 2, *is_valid.shape)
        gates = gates.reshape(is_valid.shape)
        padding_bits = np.zeros(len(is_valid), int)
        for block in np.flatnonzero(~is_valid[:, -1]):
            length = np.count_nonzero(is_valid[block])
            nibble_odds[:, :, block, length:], padding_bits[block] = 0, 8 * (
                _BLOCK - length
            )
        for text_indices, (start, end) in zip(
            steps, pairwise(arrays.lengths_to_offsets(list(map(len, steps))))
        ):
            cost, updates = _mix(
                nibble_odds[:, :, start:end],
                gates[start:end],
                states[text_indices],
                scratch,
            )
            bits[text_indices] += cost - padding_bits[start:end]
            states[text_indices] += updates.clip(-_MAX_STEP, _MAX_STEP)
    return bits, states


def _predict_log_odds(
    history: np.ndarray,
    byte: np.ndarray,
    gates: np.ndarray,
    low_order_lookup: Callable[[np.ndarray], np.ndarray],
    log_odds: LogOdds,
) -> Sequence[np.ndarray]:
    """Return each predictor's log odds for each byte."""
    *low_order_odds, word_odds = low_order_lookup(_extract_tails(history, byte))
    keys, word_indices = _high_order_keys(history, byte, gates)
    high_order_odds = log_odds(keys)
    word_odds = np.where(gates < _TAIL_BYTES, word_odds, high_order_odds[: len(byte)])
    word_odds[word_indices] = high_order_odds[len(byte) :]
    return *low_order_odds, high_order_odds[: len(byte)], word_odds


def _mix(
    packed_odds: np.ndarray, gates: np.ndarray, states: np.ndarray, scratch: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Mix the predictions for one block per lane; return each lane's bit cost and state update.

    All log odds refer to the observed bit. The mixer and APM are odd functions, so this is
    equivalent to predicting a 1 and comparing with the observed bit. Bits stay in their packed
    order: by predictor, nibble, lane, byte and bit.
    """
    num_lanes = len(states)
    buffers = scratch[: len(scratch) // _LANES * num_lanes].reshape(-1, 4 * gates.size)
    mixed = buffers[:2]
    gated_weights = buffers[2 : 2 + _NUM_PREDICTORS]
    inputs = buffers[2 + _NUM_PREDICTORS :].reshape(_NUM_PREDICTORS, 2, -1)
    inputs[:] = packed_odds.view(np.int8).reshape(inputs.shape)

    weights = states[:, :-_MAP_STEPS]
    corrections = states[:, -_MAP_STEPS:]
    weights = (
        weights.reshape(num_lanes, _NUM_PREDICTORS, _GATES, 1)
        .swapaxes(0, 1)
        .repeat(4, axis=3)
    )
    weight_indices = (gates + _GATES * np.arange(num_lanes)[:, None]).ravel()
    per_byte_shape = _NUM_PREDICTORS, -1, 4
    weights.reshape(per_byte_shape).take(
        weight_indices, axis=1, mode="clip", out=gated_weights.reshape(per_byte_shape)
    )
    np.einsum("phn,pn->hn", inputs, gated_weights, out=mixed)

    cost, error, bin_errors = _apply_probability_map(
        mixed.reshape(2, num_lanes, -1), corrections
    )
    grads = np.einsum("phn,hn->pn", inputs, error.reshape(2, -1), out=gated_weights)
    pair_sums = np.add(grads[:, :-1], grads[:, 1:], out=inputs[:, 0, :-1])
    grads = pair_sums[:, 0::4] + pair_sums[:, 2::4]
    gate_grads = [
        np.bincount(weight_indices, grad, num_lanes * _GATES).reshape(num_lanes, -1)
        for grad in grads
    ]
    return cost, np.hstack(
        [_MIXER_RATE / SCALE * np.hstack(gate_grads), _MAP_RATE * bin_errors]
    )


def _apply_probability_map(
    mixed: np.ndarray, corrections: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Apply the APM; return the bit cost per lane, the error per bit and the total error per bin.

    Mixed log odds are quantized to the same levels as the predictors' log odds, so the APM and the
    logistic function are evaluated once per level rather than once per bit.
    """
    num_lanes = len(corrections)
    np.rint(mixed, out=mixed).clip(_LEVELS[0], _LEVELS[-1], out=mixed)
    mixed += len(_LEVELS) * np.arange(num_lanes, dtype=np.float32)[:, None] - _LEVELS[0]
    levels = mixed.astype(np.intp)
    level_counts = np.bincount(levels.ravel(), minlength=num_lanes * len(_LEVELS))
    level_counts = level_counts.astype(np.float32).reshape(num_lanes, -1)

    refined = _LEVELS / SCALE + corrections.take(_LEVEL_BINS, axis=1) * _SIGNS
    inverse_prob = 1 + np.exp(-refined.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    error = 1 - 1 / inverse_prob
    cost = np.sum(level_counts * np.log2(inverse_prob), axis=1, dtype=np.float64)
    return (
        cost,
        error.take(levels, mode="clip", out=mixed),
        (level_counts * error) @ _BIN_SIGNS.T,
    )


def _to_byte_streams(texts: pa.Array) -> pa.Array:
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    space, terminator, empty = (
        pa.scalar(value, texts.type) for value in (" ", chr(_END_BYTE), "")
    )
    return pc.binary_join_element_wise(pc.binary_join(words, space), terminator, empty)


def _iter_steps(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Batch texts by similar length and yield each step's active text indices and byte offset."""
    longest_first = np.argsort(-lengths)
    for start in range(0, len(lengths), _LANES):
        text_indices = longest_first[start : start + _LANES]
        for offset in range(0, lengths[text_indices[0]], _BLOCK):
            text_indices = text_indices[lengths[text_indices] > offset]
            yield text_indices, offset


def _iter_block_batches(
    streams: pa.Array,
) -> Iterator[tuple[Sequence[np.ndarray], np.ndarray, np.ndarray]]:
    """Stack the blocks of consecutive steps into batches.

    Yields the text indices for each step, each block prefixed with its history, and a mask of the
    bytes that are not padding.
    """
    data, text_offsets = arrays.to_byte_buffer(streams)
    all_windows = sliding_window_view(
        np.pad(data, (_HISTORY, _BLOCK)), _HISTORY + _BLOCK
    )
    lengths = np.diff(text_offsets)
    prefix_masks = np.tri(_BLOCK + 1, _BLOCK, -1, bool)
    for batch in batched(_iter_steps(lengths), _STRETCH):
        steps, block_offsets = zip(*batch)
        text_indices = np.concatenate(steps)
        block_offsets = np.repeat(block_offsets, list(map(len, steps)))
        windows = all_windows[text_offsets[text_indices] + block_offsets]
        windows[block_offsets == 0, :_HISTORY] = _END_BYTE
        yield steps, windows, prefix_masks.take(
            lengths[text_indices] - block_offsets, axis=0, mode="clip"
        )


def _extract_contexts(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the history (packed into one integer), value and gate of each byte in the blocks."""
    history = np.ndarray(
        (len(windows), _BLOCK), ">u8", windows, strides=windows.strides
    )
    byte = windows[:, _HISTORY:]
    gates = _compute_gates(windows)[:, _HISTORY:]
    return (
        history.astype(np.uint64).ravel(),
        byte.astype(np.uint64).ravel(),
        gates.ravel(),
    )


def _compute_gates(windows: np.ndarray) -> np.ndarray:
    """Return each byte's position within its word, capped at the last gate."""
    in_word = windows.ravel() > ord(" ")
    in_same_word = np.ones_like(in_word)
    gates = np.zeros(len(in_word), np.uint8)
    for lag in range(1, _GATES):
        in_same_word[lag:] &= in_word[:-lag]
        gates += in_same_word.view(np.uint8)
    return gates.reshape(windows.shape)


def _keys(order: np.ndarray | int, history: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """Compute each byte's key, using the preceding ``order`` bytes as its context.

    The first four context bytes are hashed and the rest are added to the hash. Contexts with a
    common prefix therefore get nearby keys, which compress well.

    A word prefix plus its preceding byte is treated like any other context of that length, since
    its bytes already mark the word boundary. It shares counts with any predictor of that order.
    """
    order = np.uint64(order)
    context = history << 64 - 8 * order
    keys = context >> 32
    keys += order << 32
    keys *= arrays.GOLDEN_GAMMA
    keys &= ~np.uint64(255)
    context <<= 32
    context >>= 24
    keys += context
    keys |= byte
    return keys


def _high_order_keys(
    history: np.ndarray, byte: np.ndarray, gates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all highest-order keys followed by word keys, and the word keys' byte indices.

    Word keys are included only where the word context extends beyond the tail but is shorter than
    the highest order.
    """
    word_indices = np.flatnonzero((gates >= _TAIL_BYTES) & (gates < _HISTORY - 1))
    word_keys = _keys(
        gates.take(word_indices) + 1,
        history.take(word_indices),
        byte.take(word_indices),
    )
    return np.concatenate([_keys(_HISTORY, history, byte), word_keys]), word_indices


def _extract_tails(history: np.ndarray, byte: np.ndarray) -> np.ndarray:
    tails = history & 256**_TAIL_BYTES - 1
    tails <<= 8
    tails |= byte
    return tails


def _low_order_keys(tails: np.ndarray) -> np.ndarray:
    """Return one row of keys per low order, plus one for the word context truncated to the tail."""
    gates = _compute_gates(tails.astype(">u8").view(np.uint8).reshape(-1, 8))[:, -1]
    history = tails >> 8
    byte = tails & 255
    orders = (*_NEAR, np.minimum(gates + 1, _TAIL_BYTES))
    return np.stack([_keys(order, history, byte) for order in orders])


def _drop_shared_word_values(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Flatten the values for :func:`_low_order_keys`, skipping word keys shared with an order."""
    is_word_only = np.all(keys[:-1] != keys[-1], axis=0)
    return np.concatenate([*values[:-1], values[-1].compress(is_word_only)])


def _low_order_entries(tails: np.ndarray, counts: np.ndarray) -> Entries:
    """Aggregate tail counts into counts per low-order key."""
    low_order_keys = _low_order_keys(tails)
    keys, inverse = np.unique(
        _drop_shared_word_values(low_order_keys, low_order_keys), return_inverse=True
    )
    counts = _drop_shared_word_values(
        low_order_keys, np.broadcast_to(counts, low_order_keys.shape)
    )
    return keys, np.bincount(inverse, counts).astype(np.uint64)


def _iter_uncounted_keys(
    streams: pa.Array, tail_counter: HotKeyCounter
) -> Iterator[np.ndarray]:
    """Yield all bytes' keys in batches, except those of tails counted by ``tail_counter``."""
    for _, windows, is_valid in _iter_block_batches(streams):
        history, byte, gates = (
            array[is_valid.ravel()] for array in _extract_contexts(windows)
        )
        low_order_keys = _low_order_keys(
            tail_counter.rest(_extract_tails(history, byte))
        )
        yield _drop_shared_word_values(low_order_keys, low_order_keys)
        yield _high_order_keys(history, byte, gates)[0]


def _iter_training_keys(batches: arrays.Batches) -> Iterator[np.ndarray | Entries]:
    tail_counter = HotKeyCounter()
    stream_batches = (
        _to_byte_streams(batch["text"])
        for batch in arrays.slice_batches(batches, _CHUNK_BYTES)
    )
    yield from gathered(
        keys
        for streams in stream_batches
        for keys in _iter_uncounted_keys(streams, tail_counter)
    )
    yield _low_order_entries(*tail_counter.counted())


def _iter_chunk_keys(chunk: pa.Buffer) -> Iterator[np.ndarray]:
    return _iter_uncounted_keys(_deserialize_chunk(chunk)["text"], HotKeyCounter())


def _chunks(texts_df: DataFrame) -> DataFrame:
    """Normalize the texts and serialize the rows into compressed chunks with unique IDs."""

    def serialize_chunks(batches: arrays.Batches) -> Iterator[Sequence]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in arrays.slice_batches(batches, _CHUNK_BYTES):
            normalized = batch.drop_columns("text").append_column(
                "text", _to_byte_streams(batch["text"])
            )
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, normalized.schema, options=options) as writer:
                writer.write_batch(normalized)
            yield [[sink.getvalue().to_pybytes()]]

    chunks_df = map_batches(texts_df, serialize_chunks, "data binary")
    return chunks_df.withColumn("chunk", F.monotonically_increasing_id())


def _deserialize_chunk(chunk: pa.Buffer) -> pa.RecordBatch:
    # Copy to get aligned memory; a value inside a column may be unaligned.
    return pa.ipc.open_stream(chunk.to_pybytes()).read_next_batch()


def _tune_initial_state(
    counts: ContextCounts, state: np.ndarray, enriched_df: DataFrame
) -> np.ndarray:
    """Return the length-weighted mean of the texts' final model states."""

    def compute_final_states(chunk: pa.Buffer, log_odds: LogOdds) -> Sequence:
        streams = _deserialize_chunk(chunk)["text"]
        _, states = encode(streams, log_odds, state)
        return pc.binary_length(streams), list(states)

    schema = "n_bytes double, state array<float>"
    means = (
        map_with_log_odds(enriched_df, counts, compute_final_states, schema)
        .select("n_bytes", F.posexplode("state"))
        .groupBy("pos")
        .agg(F.expr("round(sum(col * n_bytes) / sum(n_bytes), 4)"))
        .collect()
    )
    return np.float32([mean for _, mean in sorted(means)]) if means else state
