import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from hoopmart.llm import arrays
from tests.llm.corpora import build_shingles, split_words

TEXTS = st.lists(st.text("abAé\U0001f600\x00\u00a0 \t\n\v", max_size=30), max_size=6)


@given(TEXTS)
def test_tokenization_matches_regex_reference(texts):
    tokenized = arrays.TokenizedTexts(pa.array(["cut off", *texts]).slice(1))
    vocabulary, indices = tokenized.dictionary()
    actual = arrays.to_list_array(
        vocabulary.take(indices), tokenized.borders
    ).to_pylist()
    assert actual == [split_words(text, lower=False) for text in texts]


@given(TEXTS, st.integers(1, 4))
def test_shingle_hashing_preserves_intersection_sizes(texts, size):
    hashed = [
        set(items) for items in arrays.shingle_sets(pa.array(texts, pa.string()), size)
    ]
    raw = [build_shingles(text, size) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in raw for b in raw
    ]


@given(
    st.sets(st.text("ab", max_size=3)).map(sorted),
    st.sets(st.text("ab", max_size=3)).map(list),
)
def test_find_indices_returns_index_or_minus_one(queries, values):
    indices = arrays.find_indices(
        pa.array(queries, pa.string()), pa.array(values, pa.string())
    )
    assert indices.tolist() == [
        values.index(query) if query in values else -1 for query in queries
    ]


def test_groups_are_merged_across_batches():
    keys = [None, None, 1], [], [1], [1, 2]
    batches = [
        pa.record_batch({"k": pa.array(batch_keys, pa.int64())}) for batch_keys in keys
    ]
    groups = [
        group
        for batch, offsets in arrays.iter_group_batches(batches, ["k"])
        for group in arrays.to_list_array(batch["k"], offsets).to_pylist()
    ]
    assert groups == [[None, None], [1, 1, 1], [2]]


def test_slice_batches_does_not_split_long_texts():
    batch = pa.record_batch({"text": ["ab", "c", "0123456789", "", "d"]})
    assert [
        chunk["text"].to_pylist() for chunk in arrays.slice_batches([batch], 3)
    ] == [
        ["ab", "c"],
        ["0123456789"],
        ["", "d"],
    ]
