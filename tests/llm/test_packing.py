import math
import os
import zlib
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hoopmart.llm import jobs
from hoopmart.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack_pieces,
)
from hoopmart.llm.tokenizing import ChunkEncoder, read_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    create_documents_df,
    sort_rows,
    read_sample_rows,
    text,
)
from tests.support.compare import to_sorted_rows

FRAGMENTS = [
    "  ",
    "The",
    "'s",
    "12",
    "<|endoftext|>",
    *"  \n\ta'.é—<\x00\x1c\U0001f600",
]
FRAGMENTS += list("\u0085\u00a0\u1680\u2003\u3000")
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda doc_text: tokenizer.encode(
        doc_text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def encoder() -> ChunkEncoder:
    return ChunkEncoder(read_tokenizer())


def pack_into_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    return validate_and_group_bins(
        zip(*best_two_fit(lengths, capacity), lengths), capacity
    )


def validate_and_group_bins(placements, capacity: int) -> list[list[int]]:
    """Return the lengths per bin from (bin, offset, length) rows, asserting no gaps or overflow."""
    bins = []
    for _, items in groupby(sorted(placements), lambda placement: placement[0]):
        _, offsets, lengths = zip(*items)
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
        bins.append(list(lengths))
    return bins


@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_chunk_encoder_matches_tokenizer(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_rejects_tokenizer_that_modifies_input():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_two_short_items_replace_shortest_item_in_bin():
    # Greedy packing alone needs three bins: 5 + 4, 4 + 3 + 2, and 2.
    assert pack_into_bins([5, 4, 4, 3, 2, 2], 10) == [[5, 3, 2], [4, 4, 2]]


def test_item_is_not_paired_with_itself():
    assert pack_into_bins([8, 5, 3], 14) == [[8, 5], [3]]
    assert pack_into_bins([8, 5, 3, 3], 14) == [[8, 3, 3], [5]]


@given(st.lists(st.integers(1, 30), max_size=80))
def test_every_item_is_packed_once(lengths):
    bins = pack_into_bins(lengths, 30)
    assert sorted(length for items in bins for length in items) == sorted(lengths)
    assert sum(2 * sum(items) <= 30 for items in bins) <= 1


def test_manifest_matches_reference_for_edge_cases_and_sample(
    spark, sample_folder, ids_of
):
    rows = [
        *EDGE_CASE_DOCS,
        *read_sample_rows(sample_folder, "documents", "doc_id", "text"),
    ]
    rows += [(20_000 + n, " a" * n) for n in (2046, 2047, 2048, 4095, 4096)]
    expected = []
    for doc_id, doc_text in rows:
        ids = np.array([*ids_of(doc_text), 0], "<u4")
        ends = range(len(ids), 0, -2048)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )

    manifest = jobs.packing_manifest(create_documents_df(spark, rows)).toArrow()
    actual = to_sorted_rows(manifest, "doc_id", "piece", "start", "length", "ids_crc32")
    assert sort_rows(actual) == sort_rows(expected)
    sequences = validate_and_group_bins(
        to_sorted_rows(manifest, "sequence_id", "offset", "length"), 2048
    )
    assert len(sequences) <= 1.01 * math.ceil(sum(map(sum, sequences)) / 2048)


def test_documents_round_trip_through_sharded_packing(spark, ids_of):
    rows = [(n, text(n, n % 15)) for n in range(300)]
    packed_df = pack_pieces(
        tokenize_and_split(create_documents_df(spark, rows), capacity=64),
        64,
        shard_pieces=80,
    )
    actual = {}
    for row in assemble_sequences(packed_df).collect():
        pieces = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual.update(zip(row.doc_ids, (ids.tolist() for ids in pieces)))
    assert actual == {doc_id: [*ids_of(doc_text), 0] for doc_id, doc_text in rows}
    validate_and_group_bins(
        to_sorted_rows(packed_df, "sequence_id", "offset", "length"), 64
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), capacity=8
        )


def test_handles_empty_corpus(spark):
    assert jobs.packing_manifest(create_documents_df(spark, [])).count() == 0
