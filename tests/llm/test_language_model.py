import math
import random
import tracemalloc
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hoopmart.llm import context_counts, context_mixing, jobs
from hoopmart.llm.context_counts import merge_packed_entries, log_odds
from hoopmart.llm.context_mixing import (
    MixingModel,
    code_lengths,
    encode,
    fit_context_mixing,
)
from hoopmart.llm.corpus import map_batches
from hoopmart.llm.language_model import score_documents
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    create_documents_df,
    sort_rows,
    text,
    split_words,
)
from tests.support.compare import to_sorted_rows
from tests.support.shuffle_files import find_leaked_shuffle_files

TRAINING_DOCS = [(100 + n, text(n % 150, 100)) for n in range(200)]


@pytest.fixture(scope="module")
def model(spark) -> MixingModel:
    return fit_context_mixing(create_documents_df(spark, TRAINING_DOCS), slot_bits=14)


def compute_encoded_bits(model: MixingModel, *streams: bytes) -> np.ndarray:
    entries = merge_packed_entries(row.data for row in model.counts.table.collect())
    return encode(pa.array(streams), partial(log_odds, entries), model.state)[0]


def test_unseen_contexts_do_not_use_counts_from_other_contexts(model):
    # The training data has no digits, so every context after the first digit is unseen.
    digits = "".join(random.Random(1).choices("0123456789", k=200)).encode()
    first_byte_bits, total_bits = compute_encoded_bits(model, digits[:1], digits)
    assert total_bits - first_byte_bits == pytest.approx(8 * 199, abs=0.01)


def test_scores_are_independent_of_broadcast_table_size(spark, model):
    rows = [*TRAINING_DOCS[:20], *((n, text(n, 300)) for n in range(900, 920))]
    expected = compute_encoded_bits(model, *(f"{body}\n".encode() for _, body in rows))
    for slot_bits in (6, 22):
        resized_model = fit_context_mixing(
            create_documents_df(spark, TRAINING_DOCS), slot_bits
        )
        assert 0 < len(resized_model.counts.common.value[0]) <= 2**slot_bits
        scores_df = code_lengths(
            create_documents_df(spark, rows).select("doc_id", "text"), resized_model
        )
        assert [
            cost for _, cost in to_sorted_rows(scores_df, "doc_id", "bits")
        ] == pytest.approx(expected)


def test_multi_pass_scoring_preserves_scores_and_cleans_up_shuffle_files(
    spark, model, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 1})
    rows = [(n, text(n, 30)) for n in range(4 * spark.sparkContext.defaultParallelism)]
    docs_df = create_documents_df(spark, rows).select("doc_id", "text")
    results = []
    assert not find_leaked_shuffle_files(
        spark, lambda: results.append(code_lengths(docs_df, model))
    )
    expected = compute_encoded_bits(model, *(f"{body}\n".encode() for _, body in rows))
    assert [
        cost for _, cost in to_sorted_rows(*results, "doc_id", "bits")
    ] == pytest.approx(expected)


def test_prediction_uses_eight_bytes_of_context(spark):
    rows = enumerate(["a 1 2 3 x", "b 1 2 3 y"] * 20)
    fitted_model = fit_context_mixing(create_documents_df(spark, rows))
    seen_bits, unseen_bits = compute_encoded_bits(
        fitted_model, b"a 1 2 3 x", b"a 1 2 3 y"
    )
    assert seen_bits + 1 < unseen_bits


def test_unigram_baseline_is_exact_for_common_and_rare_words(spark):
    training_rows = [*TRAINING_DOCS, *EDGE_CASE_DOCS[:8], EDGE_CASE_DOCS[13]]
    counts = Counter(
        token for _, body in training_rows for token in [*split_words(body), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def build_expected_row(doc_id, body) -> tuple:
        token_counts = [counts[token] for token in [*split_words(body), None]]
        score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            round(score, 5),
        )

    rows = [*EDGE_CASE_DOCS, *TRAINING_DOCS[:20]]
    docs_df = create_documents_df(spark, rows)
    training_df = create_documents_df(spark, training_rows)
    scores_df = score_documents(docs_df, training_df, slot_bits=12, max_common_words=50)
    baseline_df = scores_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", F.round("base_score", 5)
    )
    assert sort_rows(baseline_df.collect()) == sort_rows(
        build_expected_row(*row) for row in rows
    )
    assert all(-math.inf < score < 0 for (score,) in to_sorted_rows(scores_df, "score"))


@pytest.mark.parametrize("length", [0, 3, 256, 700])
def test_next_byte_probabilities_sum_to_one(model, length):
    prefix = text(1, 200).encode()[:length]
    costs = compute_encoded_bits(
        model, prefix, *(prefix + bytes([byte]) for byte in range(256))
    )
    assert np.sum(2 ** (costs[0] - costs[1:])) == pytest.approx(1, abs=1e-3)


def test_vectorized_mixing_matches_bit_by_bit_reference():
    rng = np.random.default_rng(1)
    odds = rng.integers(-127, 128, (4, 2, 5, 256, 4), np.int8)
    gates = rng.integers(0, 8, (5, 256))
    # Multiples of 1/16 keep the weighted sums exact, so both implementations round identically.
    states = np.float32(rng.integers(-4, 16, (5, 4 * 8 + 16)) / 16)
    costs = np.zeros(5)
    updates = np.zeros(states.shape)
    for nibble, lane, byte, bit in np.ndindex(odds.shape[1:]):
        inputs = odds[:, nibble, lane, byte, bit]
        weight_indices = gates[lane, byte] + 8 * np.arange(4)
        logit = np.clip(round(inputs @ states[lane, weight_indices]), -120, 120)
        bias_index = 4 * 8 + abs(logit) // 8
        calibrated_logit = np.clip(
            logit / 12 + np.sign(logit) * states[lane, bias_index], -10, 10
        )
        probability = 1 / (1 + math.exp(-calibrated_logit))
        costs[lane] -= math.log2(probability)
        updates[lane, weight_indices] += 0.005 * (1 - probability) * inputs / 12
        updates[lane, bias_index] += 0.01 * (1 - probability) * np.sign(logit)

    scratch = np.empty(14 * 32 * 256 * 4, np.float32)
    actual = context_mixing._mix(odds.view("<i4")[..., 0], gates, states, scratch)
    assert actual[0] == pytest.approx(costs, rel=1e-5)
    assert actual[1] == pytest.approx(updates, abs=1e-4)


def test_score_is_independent_of_other_documents_in_batch(model):
    streams = [text(500 + n, 20 * n).encode() for n in range(80)]
    assert compute_encoded_bits(model, *streams)[::9] == pytest.approx(
        [compute_encoded_bits(model, s)[0] for s in streams[::9]]
    )


def test_model_adapts_within_a_document(model):
    # Put random bytes after a known word, since unseen contexts have no prediction to correct.
    noise = b"".join(b"the" + bytes([byte]) for byte in random.Random(1).randbytes(64))
    bits_1x, bits_19x, bits_20x = compute_encoded_bits(
        model, noise, noise * 19, noise * 20
    )
    assert bits_20x - bits_19x < 0.95 * bits_1x


def test_unseen_prose_compresses_better_than_noise(model):
    prose = text(999, 300).encode()
    prose_cost, noise_cost = compute_encoded_bits(
        model, prose, random.Random(1).randbytes(len(prose))
    ) / len(prose)
    assert prose_cost < 4.5 and noise_cost > 7.5


def test_job_generalizes_to_held_out_documents(spark, sample_folder):
    scores_by_split = jobs.language_model_scores(spark, sample_folder).groupBy(
        "held_out"
    )
    stats_df = scores_by_split.agg(F.median("bits_per_byte"), F.count("*"))
    (_, train_median, train_count), (_, held_out_median, held_out_count) = (
        to_sorted_rows(stats_df)
    )
    assert (
        train_median < held_out_median < 2.6
        and 7 * held_out_count < train_count < 12 * held_out_count
    )


def test_handles_empty_training_set_and_empty_corpus(spark):
    empty_df = create_documents_df(spark, [])
    scores_df = score_documents(
        create_documents_df(spark, [(1, "a b"), (2, None)]), empty_df, slot_bits=10
    )
    assert to_sorted_rows(scores_df.drop("score")) == [
        (1, 3, 0, 0, 0.0, 8.0),
        (2, 1, 0, 0, 0.0, 8.0),
    ]
    assert score_documents(empty_df, empty_df, slot_bits=10).count() == 0


def measure_peak_memory(func) -> tuple:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def many_entries() -> context_counts.Entries:
    rng = np.random.default_rng(1)
    keys = np.sort(rng.integers(0, 2**64, 2**21, np.uint64))
    return keys, rng.integers(1, 100, len(keys), np.uint64)


def test_counting_peak_memory_is_close_to_buffered_entry_size(
    many_entries, monkeypatch
):
    monkeypatch.setattr(
        context_counts, "map_batches", lambda rows, kernel, _: kernel(rows)
    )
    keys, _ = many_entries
    run_count = partial(context_counts.count_keys, [keys, keys], iter, 7)
    _, peak_bytes = measure_peak_memory(lambda: sum(1 for _ in run_count()))
    assert peak_bytes < 24 * 2 * len(keys)
    merged_keys, counts = merge_packed_entries(
        data for *_, packed in run_count() for data in packed
    )
    assert np.array_equal(merged_keys, keys) and np.all(counts == 2)


def test_log_odds_peak_memory_is_close_to_output_size(many_entries):
    odds, peak_bytes = measure_peak_memory(
        lambda: log_odds(many_entries, many_entries[0])
    )
    assert peak_bytes < 1.5 * odds.nbytes


def test_log_odds_match_per_bit_count_ratios():
    rng = random.Random(1)
    counts = {
        context << 8 | byte: rng.choice([1, 2, 70, 2**40])
        for context, num_successors in enumerate([1, 0, 2, 3, 9, 100, 256], 2**56 - 7)
        for byte in rng.sample(range(256), num_successors)
    }

    def compute_logit(key: int, remaining_bits: int) -> int:
        matches, mismatches = (
            sum(
                n
                for other_key, n in counts.items()
                if (other_key ^ key) >> remaining_bits == bit_diff
            )
            for bit_diff in (0, 1)
        )
        return max(
            -127, min(127, round(12 * math.log((matches + 0.08) / (mismatches + 0.08))))
        )

    lookup_keys = rng.sample(range(2**64 - 8 * 256, 2**64), 8 * 256)
    entries = tuple(map(np.uint64, zip(*sorted(counts.items()))))
    actual = log_odds(entries, np.uint64(lookup_keys)).view(np.int8)
    assert actual.tolist() == [
        compute_logit(key, 7 - bit) for key in lookup_keys for bit in range(8)
    ]


def test_scoring_task_does_not_hold_all_keys_in_memory(spark, model, monkeypatch):
    peak_bytes = spark.sparkContext.accumulator(0)

    def map_batches_with_tracing(rows, kernel, columns):
        def traced_kernel(batches):
            tracemalloc.start()
            yield from kernel(batches)
            peak_bytes.add(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()

        return map_batches(
            rows, traced_kernel if "bits" in str(columns) else kernel, columns
        )

    monkeypatch.setattr(context_counts, "map_batches", map_batches_with_tracing)
    rows = TRAINING_DOCS * 30
    scores_df = code_lengths(
        create_documents_df(spark, rows).select("text").coalesce(1), model
    )
    assert scores_df.count() == len(rows)
    key_bytes = 4 * 8 * sum(len(body) for _, body in rows)
    assert 0 < peak_bytes.value < key_bytes / 2


def test_broadcast_table_contains_log_odds_of_most_frequent_entry(model):
    keys, counts = merge_packed_entries(
        row.data for row in model.counts.table.collect()
    )
    top_key = keys[[counts.argmax()]]
    actual = context_counts._lookup_log_odds(model.counts.common.value, top_key)
    assert actual.tolist() == log_odds((keys, counts), top_key).tolist() != [0]


def test_broadcast_table_keeps_most_frequent_entry_on_hash_collision():
    keys = np.arange(1, 1001, dtype=np.uint64)
    counts = np.random.default_rng(1).permutation(keys)
    chunks = zip(*(np.split(column, 4) for column in (keys, keys + 7, counts)))
    table = context_counts._build_frequent_table(
        (context_counts._pack_entries(*chunk) for chunk in chunks), 16
    )
    slots = context_counts._hash_to_slots(keys, table, 0)
    top_keys = [keys[(counts * (slots == slot)).argmax()] for slot in range(16)]
    assert table.tolist() == [(key, key + 7) for key in top_keys]


@pytest.mark.parametrize("broadcast", [0, 5000])
def test_lookup_responses_cover_keys_missing_from_broadcast_table(
    many_entries, broadcast
):
    keys, counts = (column[: 2**18].copy() for column in many_entries)
    keys[[0, -1]] = 0, 2**64 - 1
    entries, subset = (keys, counts), slice(broadcast)
    frequent_entries = context_counts._pack_entries(
        keys[subset], log_odds(entries, keys[subset]), counts[subset]
    )
    broadcast_table = context_counts._build_frequent_table([frequent_entries], 1024)
    lookup_keys = np.unique([keys, keys ^ 1, keys ^ 256])
    requests = list(
        map(pa.py_buffer, context_counts._partition_by_shard(70, 0, lookup_keys)[-1])
    )
    responses = list(
        map(pa.py_buffer, context_counts._build_lookup_responses(entries, requests))
    )
    actual = context_counts._lookup_log_odds(
        context_counts._index_responses([broadcast_table], responses), lookup_keys
    )
    assert np.array_equal(actual, log_odds(entries, lookup_keys))


def test_rebatching_preserves_keys_across_batch_boundaries(monkeypatch):
    monkeypatch.setattr(context_counts, "_SORTED_KEYS", 10)
    blocks = np.split(np.arange(50, dtype=np.uint64), [0, 3, 10, 37])
    batches = [batch.tolist() for batch in context_counts.gathered(blocks)]
    assert batches == [list(range(start, start + 10)) for start in range(0, 50, 10)]


def counted(texts: list[str]) -> context_counts.Entries:
    chunks = context_mixing._iter_training_keys([pa.record_batch({"text": texts})])
    partial_counts = (
        context_counts.tally(c) if isinstance(c, np.ndarray) else c for c in chunks
    )
    return merge_packed_entries(
        context_counts._pack_entries(*map(np.uint64, entries))
        for entries in partial_counts
    )


@pytest.fixture(scope="module")
def prose() -> list[str]:
    """Distinct texts with Zipf-distributed word frequencies, as in natural language."""
    words = text(1, 2_000).split()
    rng = random.Random(1)
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    return [" ".join(rng.choices(words, weights, k=500)) for _ in range(600)]


def test_counting_sorts_fewer_than_two_keys_per_byte(prose, monkeypatch):
    batch_sizes = []

    def record_batch_sizes(blocks):
        for batch in context_counts.gathered(blocks):
            batch_sizes.append(len(batch))
            yield batch

    monkeypatch.setattr(context_mixing, "gathered", record_batch_sizes)
    counted(prose)
    assert 0 < sum(batch_sizes) < 1.8 * sum(map(len, prose))


def test_scoring_looks_up_fewer_than_two_keys_per_byte(prose):
    streams = [f"{body}\n".encode() for body in prose]
    lookup_sizes = []

    def stub_log_odds(keys: np.ndarray) -> np.ndarray:
        lookup_sizes.append(keys.size)
        return np.zeros_like(keys)

    encode(pa.array(streams), stub_log_odds, np.zeros(4 * 8 + 16, np.float32))
    assert sum(lookup_sizes) < 2 * sum(map(len, streams))


@pytest.mark.parametrize("remembered", [8, 2**17])
def test_scores_match_reference_with_separate_counts_per_predictor(
    monkeypatch, remembered
):
    monkeypatch.setattr(context_counts, "_REMEMBERED_KEYS", remembered)
    monkeypatch.setattr(context_mixing, "_STRETCH", 1)
    # Synthetic words of lengths 1 to 12, some with control characters or two-byte UTF-8 characters.
    words = ["abcabdabceab"[:n] for n in range(1, 13)] + [
        "\0" * 9,
        "a\1bc",
        "äöü",
        "b\0",
    ]
    rng = random.Random(1)
    texts = [" ".join(rng.choices(words, k=n)) for n in (0, 1, 40, 150, 300, 120)]
    streams = [f"{body}\n".encode() for body in texts]

    def get_contexts(stream: bytes, pos: int) -> list[bytes]:
        history = (b"\n" * 8 + stream)[pos : pos + 8]
        word_order = next((n for n in range(1, 8) if history[-n] <= ord(" ")), 8)
        return [history[-order:] for order in (3, 4, 8, word_order)]

    def get_bit_prefixes(stream: bytes, pos: int) -> list[tuple]:
        contexts = enumerate(get_contexts(stream, pos))
        return [
            (context, bit, stream[pos] >> 7 - bit)
            for context in contexts
            for bit in range(8)
        ]

    counts = Counter(
        p
        for s in streams[:-1]
        for pos in range(len(s))
        for p in get_bit_prefixes(s, pos)
    )

    def compute_logit(context: tuple, bit: int, prefix: int) -> int:
        matches = counts[context, bit, prefix]
        mismatches = counts[context, bit, prefix ^ 1]
        return round(12 * math.log((matches + 0.08) / (mismatches + 0.08)))

    initial_state = np.float32([0.25] * 4 * 8 + [0] * 16)
    expected = np.zeros(len(streams))
    scratch = np.empty(14 * 32 * 256 * 4, np.float32)
    for stream_index, stream in enumerate(streams):
        state = initial_state[None].copy()
        for start in range(0, len(stream), 256):
            odds = np.zeros((4, 2, 1, 256, 4), np.int8)
            gates = np.zeros((1, 256), int)
            positions = range(start, min(start + 256, len(stream)))
            for pos in positions:
                logits = [
                    compute_logit(*prefix) for prefix in get_bit_prefixes(stream, pos)
                ]
                odds[:, :, 0, pos - start] = np.reshape(logits, (4, 2, 4))
                gates[0, pos - start] = len(get_contexts(stream, pos)[-1]) - 1
            cost, updates = context_mixing._mix(
                odds.view("<i4")[..., 0], gates, state, scratch
            )
            expected[stream_index] += cost[0] - 8 * (256 - len(positions))
            state += updates.clip(-0.1, 0.1)

    actual, _ = encode(
        pa.array(streams), partial(log_odds, counted(texts[:-1])), initial_state
    )
    assert actual == pytest.approx(expected)
