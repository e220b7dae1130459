from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hoopmart.llm import mixing
from hoopmart.llm.mixing import (
    mix_documents,
    pfair_cycle,
    schedule_mix,
    tempered_weights,
)
from tests.llm.corpora import EDGE_CASE_DOCS, create_documents_df, sort_rows
from tests.support.compare import to_sorted_rows

# 100 documents in each of three sources. Each document fills one 10-character block.
EQUAL_LENGTH_DOCS = [(n, f"{n:09}") for n in range(300)]
WEIGHTS = {"web": 5, "books": 3, None: 2}


def compute_max_lag(schedule: list, shares: dict) -> float:
    counts = Counter()
    max_lag = 0
    total = sum(shares.values())
    for num_slots, source in enumerate(schedule, 1):
        counts[source] += 1
        max_lag = max(
            max_lag,
            *(
                abs(counts[s] * total - num_slots * share)
                for s, share in shares.items()
            ),
        )
    return max_lag / total


@given(st.lists(st.integers(0, 40), min_size=1, max_size=8).filter(any))
def test_pfair_lag_stays_below_one_block(shares):
    cycle = list(pfair_cycle(shares))
    assert (
        compute_max_lag([stream for stream, *_ in cycle] * 2, dict(enumerate(shares)))
        < 1
    )
    assert all(
        release <= slot < deadline
        for slot, (_, _, release, deadline) in enumerate(cycle)
    )


@pytest.mark.parametrize("cycle_slots", [10, 1_000])
def test_mix_follows_weights_until_a_source_is_exhausted(
    spark, monkeypatch, cycle_slots
):
    monkeypatch.setattr(mixing, "CYCLE_SLOTS", cycle_slots)
    schedule = schedule_mix(
        create_documents_df(spark, EQUAL_LENGTH_DOCS), WEIGHTS, block_chars=10
    ).collect()
    selected_rows = sorted(
        (row for row in schedule if row.selected), key=lambda row: row.slot
    )
    assert sorted(row.doc_id for row in schedule) == list(range(300))
    assert [row.slot for row in selected_rows] == list(range(200))
    assert compute_max_lag([row.source for row in selected_rows], WEIGHTS) < 1
    assert all(row.release <= row.slot < row.deadline for row in selected_rows)


def test_rounding_error_does_not_accumulate_across_cycles(spark, monkeypatch):
    monkeypatch.setattr(mixing, "CYCLE_SLOTS", 7)
    weights = {"web": 100, "books": 37, None: 3}
    schedule = (
        schedule_mix(
            create_documents_df(spark, EQUAL_LENGTH_DOCS), weights, block_chars=10
        )
        .filter("selected")
        .collect()
    )
    selected_rows = sorted(schedule, key=lambda row: row.slot)
    assert Counter(row.source for row in selected_rows) == weights
    assert [row.slot for row in selected_rows] == list(range(140))
    assert compute_max_lag([row.source for row in selected_rows], weights) < 1


@given(
    st.lists(st.integers(0, 3) | st.integers(0, 90), max_size=25), st.integers(1, 30)
)
def test_per_cycle_scheduling_matches_single_pass(shares, cycle_size):
    cycles = [
        range(sum(shares))[start : start + cycle_size]
        for start in range(0, sum(shares), cycle_size)
    ]
    min_backlogs = np.int64(
        [mixing._compute_backlogs(shares, slots).min() for slots in cycles]
    )
    actual = [
        entry
        for cycle_index, slots in enumerate(cycles)
        for entry in pfair_cycle(
            shares,
            slots,
            mixing._get_pending_blocks(shares, cycle_size, min_backlogs[:cycle_index]),
        )
    ]
    assert actual == list(pfair_cycle(shares))


def test_epochs_oversample_sources_and_unweighted_source_is_excluded(spark):
    weights = {"web": 2, "books": 1, "absent": 9}
    mixed_rows = mix_documents(
        create_documents_df(spark, EQUAL_LENGTH_DOCS), weights, epochs=3, block_chars=10
    ).collect()
    assert (
        compute_max_lag([row.source for row in mixed_rows], {"web": 2, "books": 1}) < 1
    )
    repeat_counts = Counter((row.source, row.doc_id) for row in mixed_rows)
    repeat_histogram = Counter((source, n) for (source, _), n in repeat_counts.items())
    assert repeat_histogram == {("web", 3): 100, ("books", 2): 50, ("books", 1): 50}


def test_schedule_depends_on_seed_but_not_partitioning(spark):
    def collect_slots(partitions: int, seed: int) -> list:
        schedule_df = schedule_mix(
            create_documents_df(spark, EQUAL_LENGTH_DOCS, partitions),
            WEIGHTS,
            block_chars=30,
            seed=seed,
        )
        return to_sorted_rows(schedule_df, "doc_id", "slot")

    assert (
        collect_slots(1, seed=0) == collect_slots(5, seed=0) != collect_slots(5, seed=1)
    )


def test_tempering_only_downweights_large_sources():
    assert tempered_weights({"a": 400, "b": 97, "c": 1, "d": 1, None: 1}) == {
        "a": 200,
        "b": 97,
        "c": 1,
        "d": 1,
        None: 1,
    }


def test_size_proportional_weights_preserve_all_edge_case_rows(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCS)
    mixed_df = mix_documents(docs_df, weights=lambda sizes: sizes)
    assert mixed_df.columns == docs_df.columns
    assert sort_rows(to_sorted_rows(mixed_df, "doc_id", "text")) == sort_rows(
        EDGE_CASE_DOCS
    )


def test_handles_empty_inputs_and_rejects_negative_weights(spark):
    assert schedule_mix(create_documents_df(spark, [])).count() == 0
    assert mix_documents(create_documents_df(spark, EQUAL_LENGTH_DOCS), {}).count() == 0
    with pytest.raises(ValueError, match="negative"):
        schedule_mix(create_documents_df(spark, EQUAL_LENGTH_DOCS), {"web": -1})
